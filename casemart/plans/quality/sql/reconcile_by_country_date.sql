WITH sides AS (
  SELECT country_region, full_date, confirmed, deaths, recovered, 1 AS side FROM staged_reports
  UNION ALL
  SELECT country_region, full_date, confirmed, deaths, recovered, -1 FROM flat_facts
)
SELECT country_region, full_date,
  count(*) FILTER (side = 1) AS source_rows,
  count(*) FILTER (side = -1) AS warehouse_rows,
  sum(side * confirmed) AS confirmed_difference,
  sum(side * deaths) AS deaths_difference,
  sum(side * recovered) AS recovered_difference,
  source_rows = warehouse_rows AND abs(confirmed_difference) < 1
    AND abs(deaths_difference) < 1 AND abs(recovered_difference) < 1 AS is_match
FROM sides
GROUP BY country_region, full_date
