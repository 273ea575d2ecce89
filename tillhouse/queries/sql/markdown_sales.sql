WITH usual AS (
    SELECT article_id, price AS usual_price FROM facts WHERE price > 0 GROUP BY article_id, price
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY count(*) DESC, price DESC) = 1
)
SELECT index_group_name AS category, month_start, count(*) AS units,
       count(*) FILTER (price < usual_price) AS markdown_units, sum(price)::DOUBLE AS revenue,
       sum(greatest(usual_price - price, 0))::DOUBLE AS markdown_amount
FROM sales JOIN usual USING (article_id) WHERE price > 0 GROUP BY ALL
