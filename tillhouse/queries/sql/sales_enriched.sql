SELECT sale_id, transaction_date, year, quarter, month, month_name, week, is_weekend, article_id,
       prod_name, product_type_name, product_group_name, department_name, index_name,
       index_group_name, garment_group_name, colour_group_name, section_name, customer_id, age,
       age_group, club_member_status, fashion_news_frequency, price, sales_channel, channel_name
FROM sales
