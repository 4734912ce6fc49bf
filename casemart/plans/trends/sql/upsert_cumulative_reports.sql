SELECT province_state, country_region, report_date, row_id, confirmed, deaths, recovered, versions
FROM standing_issues
