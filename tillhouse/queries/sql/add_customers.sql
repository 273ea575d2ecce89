SELECT row_number() OVER (ORDER BY origin DESC, line_no) AS row_no,
       * EXCLUDE (origin, line_no, received_at)
FROM (FROM customer_text
      QUALIFY origin = 'raw' OR customer_id IS NOT NULL
              AND row_number() OVER (PARTITION BY customer_id ORDER BY origin DESC, line_no) = 1)
