SELECT sale_id, article_id, transaction_date, price, median_price,
    if(abs(price) > median_price, 'high', 'low') AS direction
FROM facts JOIN (
    SELECT article_id, list_sort(list(abs(price)))[(count(*) + 1) // 2] AS median_price
    FROM facts WHERE price <> 0 GROUP BY article_id HAVING count(*) >= 5
) USING (article_id)
WHERE price <> 0 AND (abs(price) > 10 * median_price OR 10 * abs(price) < median_price)
