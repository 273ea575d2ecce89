SELECT row_number() OVER (ORDER BY line_no) AS row_no, typed.transaction_date, written.customer_id,
       written.article_id, typed.price, typed.sales_channel
FROM transaction_rows typed JOIN transaction_text written USING (origin, line_no) WHERE origin = 'raw'
