SELECT year, garment_group_name, sum(price)::DOUBLE AS revenue FROM sales GROUP BY ALL
