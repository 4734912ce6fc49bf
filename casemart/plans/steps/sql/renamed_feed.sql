SELECT row_id, full_date AS last_update, raw.province_state, raw.country_region AS country
FROM case_feed AS raw JOIN dated_feed USING (row_id)
