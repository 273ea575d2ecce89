FROM raw_transactions SEMI JOIN purchases USING (line_no)
