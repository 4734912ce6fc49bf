WITH weeks AS (
  SELECT date_trunc('week', full_date)::DATE AS week_start, province_state, country_region,
    sum(confirmed) AS confirmed
  FROM flat_facts GROUP BY ALL
), growth AS (
  SELECT this.*, earlier.confirmed AS previous_confirmed,
    (this.confirmed - earlier.confirmed) / earlier.confirmed * 100 AS growth_pct
  FROM weeks AS this JOIN weeks AS earlier USING (province_state, country_region)
  WHERE earlier.week_start = this.week_start - 7 AND earlier.confirmed >= 100
)
SELECT week_start,
  row_number() OVER (
    PARTITION BY week_start ORDER BY growth_pct DESC, country_region, province_state
  ) AS position,
  province_state, country_region, confirmed, previous_confirmed, growth_pct
FROM growth
QUALIFY position <= 10
