SELECT date_id, day_of_week, is_weekend FROM days
