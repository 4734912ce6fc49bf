WITH sides AS (
  SELECT *, 1 AS staged, 0 AS stored FROM staged_reports
  UNION ALL
  SELECT full_date, province_state, country_region, confirmed, deaths, recovered, suspected, 0, 1
  FROM flat_facts
), combinations AS (
  SELECT * EXCLUDE (staged, stored), sum(staged) AS staged, sum(stored) AS stored
  FROM sides GROUP BY ALL
)
SELECT province_state, country_region, full_date,
  sum(greatest(stored - staged, 0))::BIGINT AS removed_rows,
  sum(greatest(staged - stored, 0))::BIGINT AS added_rows,
  sum(staged)::BIGINT AS fact_rows,
  sum(staged * confirmed) AS total_confirmed,
  sum(staged * deaths) AS total_deaths,
  sum(staged * recovered) AS total_recovered
FROM combinations
GROUP BY ALL
