SELECT month_start, count(*) AS units, sum(price)::DOUBLE AS revenue,
       min(sale_id) AS first_sale_id, max(sale_id) AS last_sale_id
FROM sales GROUP BY ALL
