SELECT row_id, 0 AS suspected FROM case_feed
