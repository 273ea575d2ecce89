WITH sold AS (
    SELECT article_id, transaction_date, date_trunc('week', transaction_date)::DATE AS monday,
           count(*) OVER (PARTITION BY article_id, date_trunc('week', transaction_date)) AS week_units
    FROM facts
)
SELECT article_id, count(transaction_date) AS units, min(transaction_date) AS first_sale,
       max(transaction_date) AS last_sale,
       list(transaction_date ORDER BY transaction_date)[(count(*) + 1) // 2] AS half_sold_on,
       first(monday ORDER BY week_units DESC, monday) AS peak_week_start,
       coalesce(max(week_units), 0) AS peak_week_units
FROM articles LEFT JOIN sold USING (article_id) GROUP BY article_id
