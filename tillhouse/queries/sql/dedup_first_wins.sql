SELECT article_id, line_no, prod_name FROM merged_articles WHERE origin = 'raw'
