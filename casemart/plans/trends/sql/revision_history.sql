WITH counted AS (
  SELECT * FROM dated_issues
  QUALIFY row_id = max(row_id)
    OVER (PARTITION BY province_state, country_region, report_date, received_at)
), openings AS (
  SELECT * FROM counted
  QUALIFY [confirmed, deaths, recovered] IS DISTINCT FROM lag([confirmed, deaths, recovered])
    OVER (PARTITION BY province_state, country_region, report_date ORDER BY received_at)
)
SELECT province_state, country_region, report_date, row_number() OVER same_day AS version_no,
  row_id, confirmed, deaths, recovered,
  received_at AS valid_from, lead(received_at) OVER same_day AS valid_to
FROM openings
WINDOW same_day AS (PARTITION BY province_state, country_region, report_date ORDER BY received_at)
