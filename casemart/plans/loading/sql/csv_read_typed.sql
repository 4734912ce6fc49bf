SELECT file_id, line_no, status, observation_date, province_state, country_region,
  confirmed, deaths, recovered
FROM typed_records
