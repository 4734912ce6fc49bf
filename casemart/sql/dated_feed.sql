-- Every raw row with its date, if that is valid, and with null for each missing value.
SELECT row_id, received_at, observation_date,
  CASE
    WHEN contains(observation_date, '0000') THEN NULL
    WHEN regexp_full_match(observation_date, '\d{1,2}/\d{1,2}/\d{4}')
      THEN try_strptime(observation_date, '%m/%d/%Y')
    WHEN regexp_full_match(observation_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
      THEN try_strptime(observation_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
  END::DATE AS full_date,
  if(province_state IN (FROM markers), NULL, province_state) AS province_state,
  if(country_region IN (FROM markers), NULL, country_region) AS country_region,
  if(remark IN (FROM markers), NULL, remark) AS remark,
  if(isnan(confirmed), NULL, confirmed) AS confirmed,
  if(isnan(deaths), NULL, deaths) AS deaths,
  if(isnan(recovered), NULL, recovered) AS recovered
FROM case_feed
