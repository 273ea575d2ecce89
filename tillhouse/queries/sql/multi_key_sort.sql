SELECT customer_id, age_group, club_member_status, count(*) AS total_purchases,
       round(sum(price), 2)::DOUBLE AS lifetime_value,
       row_number() OVER (ORDER BY age_group, round(sum(price), 2) DESC, customer_id) AS position
FROM sales GROUP BY customer_id, age_group, club_member_status
