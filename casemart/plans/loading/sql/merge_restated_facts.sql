WITH candidates AS (
  SELECT province_state, country_region, full_date, confirmed, deaths, recovered, false AS is_new
  FROM flat_facts
  UNION ALL
  SELECT province_state, country_region, full_date, confirmed, deaths, recovered, true
  FROM kept_reports
), judged AS (
  SELECT *,
    CASE
      WHEN bool_and(is_new) OVER same_day THEN 'inserted'
      WHEN bool_or(is_new) OVER same_day THEN 'replaced'
      ELSE 'kept'
    END AS outcome
  FROM candidates
  WINDOW same_day AS (PARTITION BY province_state, country_region, full_date)
)
SELECT province_state, country_region, full_date, outcome, count(*) AS fact_rows,
  sum(confirmed) AS total_confirmed, sum(deaths) AS total_deaths, sum(recovered) AS total_recovered
FROM judged
WHERE is_new OR outcome = 'kept'
GROUP BY ALL
