-- The lines of the five standard charts. The pie has its remainder even without facts.
WITH candidates AS (
  SELECT 'top_confirmed' AS chart, country_region AS label, total_confirmed AS value
  FROM country_totals
  UNION ALL
  SELECT 'top_recovered', country_region, total_recovered FROM country_totals
  UNION ALL
  SELECT 'deaths_share', country_region, total_deaths FROM country_totals
  UNION ALL
  SELECT 'fatality_rate', country_region, total_deaths / total_confirmed * 100
  FROM country_totals WHERE total_confirmed > 50000
), ranked AS (
  SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY value DESC, label) AS position,
    label, value
  FROM candidates
)
SELECT * FROM ranked WHERE position <= if(chart = 'deaths_share', 5, 10)
UNION ALL
SELECT 'deaths_share', 6, 'Autres', coalesce(sum(value), 0)
FROM ranked WHERE chart = 'deaths_share' AND position > 5
UNION ALL
SELECT 'confirmed_by_date', row_number() OVER (ORDER BY full_date), full_date::VARCHAR,
  sum(confirmed)
FROM fact_cases JOIN dim_date USING (date_id)
GROUP BY full_date
