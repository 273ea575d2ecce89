SELECT transaction_date,
       coalesce(MAP {1: 'Online', 2: 'In-Store'}[sales_channel], 'Unknown') AS channel_name,
       count(*) FILTER (NOT is_late) AS units, sum(if(is_late, 0, price))::DOUBLE AS revenue,
       count(*) FILTER (is_late) AS late_units, sum(if(is_late, price, 0))::DOUBLE AS late_revenue
FROM (SELECT *, received_at::DATE - transaction_date > 7 AS is_late FROM messages) GROUP BY ALL
