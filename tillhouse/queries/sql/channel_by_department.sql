SELECT department_name, channel_name, count(*) AS num_transactions,
       round(sum(price), 2)::DOUBLE AS total_revenue,
       (2 * sum(ticks) + sign(sum(ticks)) * count(*)) // (2 * count(*)) / 1e4 AS avg_price
FROM sales GROUP BY 1, 2 ORDER BY icu_sort_key(department_name, 'en'), 1, 4 DESC, 2
