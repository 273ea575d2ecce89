SELECT * EXCLUDE (origin, received_at) FROM merged_customers WHERE origin = 'new'
