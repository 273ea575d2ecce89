SELECT date_id, month_name, day_name FROM days
