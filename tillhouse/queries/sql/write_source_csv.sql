SELECT row_number() OVER (ORDER BY line_no) AS row_no,
       * EXCLUDE (origin, line_no, received_at, signup_source)
FROM customer_text WHERE origin = 'raw'
