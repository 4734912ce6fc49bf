SELECT row_id, coalesce(province_state, 'Unknown') AS province_state FROM dated_feed
