SELECT (3 - bit_count(grouping(index_group_name, sales.department_name, sales.product_type_name)))
           ::INTEGER AS depth,
       coalesce(index_group_name, 'ALL') AS category,
       coalesce(sales.department_name, 'ALL') AS department_name,
       coalesce(sales.product_type_name, 'ALL') AS product_type_name,
       count(*) AS units, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT article_id) AS unique_articles, sum(price)::DOUBLE AS revenue
FROM sales GROUP BY ROLLUP (index_group_name, sales.department_name, sales.product_type_name)
HAVING count(*) > 0
