WITH waiting AS (
    SELECT *, article_id IN (SELECT article_id FROM articles) AS has_article,
           customer_id IN (SELECT customer_id FROM customers) AS has_customer,
           (SELECT min(received_at) FROM article_rows a WHERE a.article_id = p.article_id) AS article_at,
           (SELECT min(received_at) FROM customer_rows c WHERE c.customer_id = p.customer_id)
               AS customer_at
    FROM purchases p ANTI JOIN facts USING (line_no)
)
SELECT line_no, customer_id, article_id, transaction_date, price,
       CASE WHEN has_article THEN 'customer' WHEN has_customer THEN 'article' ELSE 'both' END AS lacked,
       CASE WHEN has_article THEN customer_at WHEN has_customer THEN article_at
            WHEN article_at > customer_at THEN article_at
            WHEN article_at <= customer_at THEN customer_at END::DATE AS recovered_on
FROM waiting
