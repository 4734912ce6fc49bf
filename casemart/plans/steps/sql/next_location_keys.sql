SELECT location_id, province_state, country_region FROM staged_locations
