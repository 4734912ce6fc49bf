SELECT if(observation_date IN (FROM markers), NULL, observation_date) AS observation_date,
  province_state, country_region, confirmed, deaths, recovered
FROM dated_feed
