SELECT * EXCLUDE (origin, received_at) FROM complete_rows WHERE origin = 'new'
