SELECT article_a, article_b, shared AS pair_baskets, shared / support_a AS confidence_a,
       shared / support_b AS confidence_b,
       shared / support_a / support_b * (SELECT max(basket) FROM basket_lines) AS lift
FROM article_pairs WHERE shared >= 5
