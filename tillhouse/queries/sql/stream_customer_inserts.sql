SELECT * EXCLUDE (origin, line_no, received_at), origin = 'new' AS from_stream FROM merged_customers
