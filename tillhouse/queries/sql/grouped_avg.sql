SELECT product_group_name, channel_name,
       (2 * sum(ticks) + sign(sum(ticks)) * count(*)) // (2 * count(*)) / 1e4 AS avg_price
FROM sales GROUP BY ALL
