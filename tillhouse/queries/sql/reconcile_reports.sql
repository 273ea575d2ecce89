WITH lines AS (
    SELECT 'avg_price_per_category' AS report, count(*) AS units, round(sum(price), 2) AS revenue
    FROM sales GROUP BY year, index_group_name
    UNION ALL SELECT 'monthly_trend', count(*), round(sum(price), 2) FROM sales GROUP BY month_start
    UNION ALL SELECT 'customer_segments', count(*), round(sum(price), 2)
    FROM sales GROUP BY age_group, club_member_status
    UNION ALL SELECT 'channel_by_department', count(*), round(sum(price), 2)
    FROM sales GROUP BY department_name, channel_name
),
whole AS (SELECT count(*) AS fact_units, sum(price) AS exact FROM facts)
SELECT report, count(*) AS report_rows, sum(units)::BIGINT AS report_units, fact_units,
       sum(revenue)::DOUBLE AS report_revenue, exact::DOUBLE AS fact_revenue,
       (sum(revenue) - exact)::DOUBLE AS rounding_gap,
       sum(units) = fact_units AND abs(sum(revenue) - exact) <= 0.005 * count(*) AS balanced
FROM lines, whole GROUP BY report, fact_units, exact
