FROM raw_transactions ORDER BY line_no LIMIT 50000
