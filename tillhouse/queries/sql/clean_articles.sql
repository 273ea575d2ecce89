SELECT * EXCLUDE (origin, received_at) FROM article_rows WHERE origin = 'raw'
