SELECT *, source_total - warehouse_total AS difference, abs(difference) < 1 AS is_match
FROM (
  SELECT (SELECT coalesce(sum(confirmed), 0) FROM staged_feed) AS source_total,
    (SELECT coalesce(sum(confirmed), 0) FROM fact_cases) AS warehouse_total
)
