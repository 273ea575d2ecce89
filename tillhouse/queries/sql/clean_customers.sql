SELECT * EXCLUDE (origin, received_at) FROM customer_rows WHERE origin = 'raw'
