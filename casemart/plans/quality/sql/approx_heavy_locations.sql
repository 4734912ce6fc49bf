SELECT province_state, country_region, count(*) AS estimated_rows
FROM kept_reports
GROUP BY ALL
HAVING count(*) >= 0.0005 * (SELECT count(*) FROM kept_reports)
