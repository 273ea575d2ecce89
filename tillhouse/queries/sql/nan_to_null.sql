SELECT line_no, fn, active, age FROM customer_rows WHERE origin = 'raw'
