SELECT * EXCLUDE (sale_id) FROM facts
