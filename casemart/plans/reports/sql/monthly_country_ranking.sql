WITH ranked AS (
  SELECT date_trunc('month', full_date)::DATE AS month_start, country_region,
    sum(confirmed) AS total_confirmed,
    row_number() OVER (PARTITION BY month_start ORDER BY total_confirmed DESC, country_region)
      AS position,
    total_confirmed / nullif(sum(total_confirmed) OVER (PARTITION BY month_start), 0) * 100
      AS share_pct
  FROM flat_facts
  GROUP BY month_start, country_region
)
SELECT this.month_start, this.position, this.country_region, this.total_confirmed,
  earlier.position AS previous_position, this.share_pct
FROM ranked AS this
LEFT JOIN ranked AS earlier
  ON earlier.country_region = this.country_region
  AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
WHERE this.position <= 10
