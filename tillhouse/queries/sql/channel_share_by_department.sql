WITH buyers AS (
    SELECT department_name, customer_id,
           sum(if(channel_name = 'Online', price, 0)) AS online,
           sum(if(channel_name = 'In-Store', price, 0)) AS store,
           sum(if(channel_name = 'Unknown', price, 0)) AS other,
           bool_or(channel_name = 'Online') AS was_online,
           bool_or(channel_name = 'In-Store') AS was_in_store
    FROM sales GROUP BY ALL
)
SELECT department_name, sum(online)::DOUBLE AS online_revenue, sum(store)::DOUBLE AS store_revenue,
       sum(other)::DOUBLE AS unknown_revenue,
       sum(online)::DOUBLE / nullif(sum(online + store), 0)::DOUBLE AS online_share,
       count(*) FILTER (was_online AND NOT was_in_store) AS online_only_buyers,
       count(*) FILTER (was_in_store AND NOT was_online) AS store_only_buyers,
       count(*) FILTER (was_online AND was_in_store) AS both_channel_buyers
FROM buyers GROUP BY ALL
