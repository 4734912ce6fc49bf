SELECT location_id, province_state, country_region, is_new FROM grown_locations
