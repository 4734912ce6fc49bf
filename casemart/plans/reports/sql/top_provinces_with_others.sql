WITH ranked AS (
  SELECT country_region,
    row_number() OVER (PARTITION BY country_region ORDER BY sum(deaths) DESC, province_state)
      AS position,
    province_state, sum(deaths) AS total_deaths
  FROM fact_cases JOIN dim_location USING (location_id)
  GROUP BY country_region, province_state
), slices AS (
  SELECT * FROM ranked WHERE position <= 5
  UNION ALL
  SELECT country_region, 6, 'Autres', coalesce(sum(total_deaths) FILTER (position > 5), 0)
  FROM ranked GROUP BY country_region
)
SELECT *,
  total_deaths / nullif(sum(total_deaths) OVER (PARTITION BY country_region), 0) * 100 AS share_pct
FROM slices
