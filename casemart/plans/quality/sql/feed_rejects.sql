SELECT row_id,
  CASE
    WHEN raw.observation_date = '0' THEN 'sentinel'
    WHEN coalesce(raw.observation_date, '') IN (FROM markers) THEN 'missing_date'
    ELSE 'invalid_date'
  END AS reason,
  raw.observation_date, raw.province_state, raw.country_region,
  dated.confirmed, dated.deaths, dated.recovered
FROM case_feed AS raw JOIN dated_feed AS dated USING (row_id)
WHERE full_date IS NULL
