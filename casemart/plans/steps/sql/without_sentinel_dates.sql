SELECT row_id, observation_date FROM case_feed WHERE observation_date IS DISTINCT FROM '0'
