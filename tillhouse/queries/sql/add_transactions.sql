SELECT row_number() OVER (ORDER BY origin, line_no) AS row_no, * EXCLUDE (origin, line_no, received_at)
FROM transaction_text WHERE origin <> 'feed'
