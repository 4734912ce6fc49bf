WITH used AS (
  SELECT *, received_at::DATE - full_date AS delay,
    (SELECT max(received_at)::DATE FROM kept_reports) - full_date AS age
  FROM kept_reports WHERE delay BETWEEN 0 AND 14
), recent AS (
  SELECT country_region, full_date, age, sum(confirmed) AS reported_confirmed
  FROM used WHERE age < 14 GROUP BY ALL
), settled AS (
  SELECT country_region, delay FROM used WHERE age >= 14
)
SELECT country_region, full_date, reported_confirmed,
  avg((delay <= age)::INT) AS completeness,
  reported_confirmed / nullif(completeness, 0) AS expected_confirmed
FROM recent LEFT JOIN settled USING (country_region)
GROUP BY country_region, full_date, reported_confirmed
