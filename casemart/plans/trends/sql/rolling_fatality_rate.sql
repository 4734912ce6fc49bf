WITH days AS (
  SELECT country_region, full_date, sum(confirmed) AS confirmed, sum(deaths) AS deaths
  FROM flat_facts GROUP BY ALL
), pairs AS (
  SELECT country_region, this.full_date, this.full_date - past.full_date AS age,
    past.confirmed, past.deaths
  FROM days AS this JOIN days AS past USING (country_region)
  WHERE past.full_date <= this.full_date
)
SELECT country_region, full_date,
  sum(deaths) FILTER (age < 28) AS deaths_28d,
  coalesce(sum(confirmed) FILTER (age BETWEEN 14 AND 41), 0) AS confirmed_28d,
  deaths_28d / nullif(confirmed_28d, 0) * 100 AS lagged_rate,
  sum(deaths) / nullif(sum(confirmed), 0) * 100 AS rate_to_date
FROM pairs
GROUP BY country_region, full_date
