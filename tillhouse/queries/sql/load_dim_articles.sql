FROM articles
