SELECT customer_id, age_group, club_member_status, count(*) AS total_purchases,
       round(sum(price), 2)::DOUBLE AS lifetime_value
FROM sales GROUP BY ALL
