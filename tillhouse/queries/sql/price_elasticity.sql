WITH weekly AS (
    SELECT product_group_name, article_id, date_trunc('week', transaction_date)::DATE AS monday,
           count(*) AS units, sum(price)::DOUBLE / count(*) AS mean_price
    FROM sales WHERE price > 0 GROUP BY ALL
),
changes AS (
    SELECT later.product_group_name, ln(later.mean_price / earlier.mean_price) AS x,
           ln(later.units / earlier.units) AS y
    FROM weekly later JOIN weekly earlier
      ON earlier.article_id = later.article_id AND earlier.monday + 7 = later.monday
)
SELECT product_group_name, count(*) AS observations,
       CASE WHEN var_pop(x) >= 1e-9 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN var_pop(x) >= 1e-9 THEN regr_intercept(y, x) END AS drift
FROM changes GROUP BY product_group_name
