SELECT province_state, country_region, full_date, year, quarter, month,
  confirmed, deaths, recovered, suspected
FROM flat_facts
