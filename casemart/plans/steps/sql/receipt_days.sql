SELECT row_id, received_at::DATE AS received_date FROM case_feed
