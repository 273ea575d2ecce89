SELECT date_id, week FROM days
