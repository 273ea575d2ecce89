SELECT date_id FROM days
