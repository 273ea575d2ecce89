SELECT arrived.*,
       CASE WHEN typed.transaction_date IS NULL THEN 'bad_date'
            WHEN typed.customer_id IS NULL THEN 'no_customer_id'
            WHEN typed.article_id IS NULL THEN 'no_article_id'
            WHEN typed.price IS NULL THEN 'bad_price'
            WHEN typed.article_id NOT IN (SELECT article_id FROM articles) THEN 'unknown_article'
            ELSE 'unknown_customer' END AS reason
FROM raw_transactions arrived ANTI JOIN facts USING (line_no)
JOIN transaction_rows typed ON typed.origin = 'raw' AND typed.line_no = arrived.line_no
