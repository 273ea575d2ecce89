SELECT * EXCLUDE (origin, line_no, received_at) FROM merged_articles
