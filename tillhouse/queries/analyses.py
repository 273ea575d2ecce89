"""Product, customer, trend and market basket analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, customers, products, sketches, trends
from tillhouse.plans.sampling import write_customer_sample
from tillhouse.queries.workspace import create_temp_warehouse, build_landed_star


def product_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, buyer counts and article counts at each level of the product hierarchy."""
    return products.product_hierarchy_rollup(build_landed_star(spark, data_dir))


def channel_share_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales channels by department, including buyers who use both channels."""
    return products.channel_share_by_department(build_landed_star(spark, data_dir))


def top_articles_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 articles per category and month, with their previous month's rank."""
    return products.top_articles_per_month(build_landed_star(spark, data_dir))


def article_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles by revenue and assign ABC classes."""
    return products.article_abc_classes(build_landed_star(spark, data_dir))


def article_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each article's sales started, peaked and ended."""
    return products.article_lifecycle(build_landed_star(spark, data_dir))


def markdown_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales below the regular price by category and month."""
    return products.markdown_sales(build_landed_star(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly demand for each product group."""
    return products.price_elasticity(build_landed_star(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced above 10x or below 0.1x the article's median price."""
    return products.price_outliers(build_landed_star(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth by category."""
    return trends.category_growth(build_landed_star(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with rolling 7-day revenue and rolling 28-day buyer counts."""
    return trends.daily_trend(build_landed_star(spark, data_dir))


def segment_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each age group's affinity for each section, relative to all customers."""
    return customers.segment_product_affinity(build_landed_star(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    return customers.cohort_retention(build_landed_star(spark, data_dir))


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned buyers per month."""
    return customers.monthly_customer_flow(build_landed_star(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(build_landed_star(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time between purchases for each customer segment."""
    return customers.repurchase_intervals(build_landed_star(spark, data_dir))


def customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of customers, stratified by age group, with all their sales."""
    return write_customer_sample(
        create_temp_warehouse(spark), build_landed_star(spark, data_dir)
    )


def basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize basket size and value by month and channel."""
    return baskets.basket_profile(build_landed_star(spark, data_dir))


def articles_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article pairs that co-occur in at least 5 baskets, with confidence and lift."""
    return baskets.articles_bought_together(build_landed_star(spark, data_dir))


def frequent_article_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four articles with a minimum support of 10 baskets."""
    return baskets.frequent_article_sets(build_landed_star(spark, data_dir))


def article_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's centrality in the co-purchase graph."""
    return baskets.article_centrality(build_landed_star(spark, data_dir))


def article_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into connected components over strong co-purchase edges."""
    return baskets.article_families(build_landed_star(spark, data_dir))


def article_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect style communities in the co-purchase graph."""
    return baskets.article_communities(build_landed_star(spark, data_dir))


def approx_similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article pairs with at least 20% buyer overlap."""
    return baskets.similar_articles(build_landed_star(spark, data_dir))


def approx_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per period and category from stored monthly sketches."""
    txn = create_temp_warehouse(spark).begin()
    sketches_df = txn.replace(
        "buyer_sketches", sketches.buyer_sketches(build_landed_star(spark, data_dir))
    )
    txn.commit()
    return sketches.unique_buyers(sketches_df)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale price quantiles by category and year."""
    return sketches.price_quantiles(build_landed_star(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each quarter's best sellers without keeping a count for every article."""
    return sketches.best_sellers(build_landed_star(spark, data_dir))
