SELECT date_id, year, quarter, month FROM days
