SELECT 'sales_channel_rcd' AS column_name, written.sales_channel_rcd AS value, count(*) AS row_count,
       sales_channel,
       coalesce(MAP {1: 'Online', 2: 'In-Store'}[sales_channel], 'Unknown') AS channel_name
FROM raw_transactions written JOIN transaction_rows typed USING (line_no) WHERE origin = 'raw' GROUP BY ALL
