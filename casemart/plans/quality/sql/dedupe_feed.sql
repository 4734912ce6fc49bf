SELECT min(row_id) AS row_id, full_date, province_state, country_region,
  confirmed, deaths, recovered, count(*) AS copies
FROM kept_reports
GROUP BY ALL
