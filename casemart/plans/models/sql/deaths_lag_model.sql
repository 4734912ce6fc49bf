WITH days AS (
  SELECT country_region, full_date, sum(confirmed) AS confirmed, sum(deaths) AS deaths
  FROM flat_facts GROUP BY ALL
), training AS (
  SELECT *, unnest(range(3, 22)) AS lag_days
  FROM (FROM days QUALIFY full_date - min(full_date) OVER (PARTITION BY country_region) >= 24)
), examples AS (
  SELECT training.country_region, lag_days, training.full_date, training.deaths,
    coalesce(sum(past.confirmed), 0) / 7 AS cases
  FROM training
  LEFT JOIN days AS past
    ON past.country_region = training.country_region
    AND abs(training.full_date - past.full_date - lag_days) <= 3
  GROUP BY ALL
), fitted AS (
  SELECT *,
    coalesce(sum(cases * deaths) OVER fit / nullif(sum(cases * cases) OVER fit, 0), 0) AS rate
  FROM examples
  WINDOW fit AS (PARTITION BY country_region, lag_days)
)
SELECT country_region, count(*) AS training_days, lag_days, rate * 100 AS fatality_rate
FROM fitted
GROUP BY country_region, lag_days, rate
HAVING count(*) >= 14
QUALIFY row_number() OVER (
  PARTITION BY country_region ORDER BY round(sum((deaths - rate * cases) ** 2), 9), lag_days
) = 1
