"""Queries that run individual load and reporting steps, for tracing a metric to its source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, count, desc, inline, lit

from tillhouse.analytics import reports
from tillhouse.analytics.summary import summarize
from tillhouse.operators import cleaning, extension, keys
from tillhouse.operators.ordering import first_rows, number_rows, running_totals
from tillhouse.operators.star import distinct_days
from tillhouse.plans import catalog, dimensions
from tillhouse.plans.incremental import load_batch
from tillhouse.plans.load import SAMPLE_ROWS
from tillhouse.queries.workspace import (
    create_temp_warehouse,
    build_landed_dimension,
    build_landed_star,
    create_loaded_warehouse,
    round_trip_csv,
    create_warehouse_with_dimensions,
)
from tillhouse.schemas import (
    ARTICLES,
    CUSTOMERS,
    DIM_ARTICLES,
    DIM_CUSTOMERS,
    PURCHASE_COLUMNS,
    STAR_TABLES,
    TRANSACTIONS,
)
from tillhouse.sources.deliveries import add_header_columns
from tillhouse.sources.landing import read_raw_sources, read_new, read_raw, read_table

CUSTOMER_NUMBERS = ("fn", "active", "age")


def scan_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the article CSV as strings, with leading zeros preserved and missing values as null."""
    return round_trip_csv(read_raw(spark, data_dir, ARTICLES), ARTICLES)


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction CSV, keeping ids as raw strings and casting the other columns."""
    raw_df = round_trip_csv(read_raw(spark, data_dir, TRANSACTIONS), TRANSACTIONS)
    return cleaning.cast_transactions(raw_df, keep=["row_no"]).select(
        "row_no",
        "transaction_date",
        "raw.customer_id",
        "raw.article_id",
        "price",
        "sales_channel",
    )


def write_source_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the customer source through CSV, preserving row and column order."""
    return round_trip_csv(read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS)


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50,000 raw transactions, as used in sample mode."""
    return first_rows(read_raw(spark, data_dir, TRANSACTIONS), SAMPLE_ROWS)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw header name in the delivered files with its normalized name and count."""
    name_pairs = inline(arrays_zip("written_header", "header")).alias(
        "written", "column_name"
    )
    headers_df = add_header_columns(read_table(spark, data_dir, "source_files")).select(
        name_pairs
    )
    return headers_df.groupBy("written", "column_name").agg(
        count("*").alias("occurrences")
    )


def optional_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns of the new customer rows, with missing columns as null."""
    cleaned_df = cleaning.clean_customers(read_new(spark, data_dir, CUSTOMERS))
    return cleaned_df.select("line_no", *CUSTOMER_NUMBERS)


def project_known_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform new articles to the dimension schema: drop extra columns, null-fill missing ones."""
    cleaned_df = cleaning.clean_articles(read_new(spark, data_dir, ARTICLES))
    return cleaning.conform_to_schema(cleaned_df, DIM_ARTICLES, keep=["line_no"])


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric customer columns as stored, with NaN converted to null."""
    cleaned_df = cleaning.clean_customers(read_raw(spark, data_dir, CUSTOMERS))
    conformed_df = cleaning.conform_to_schema(
        cleaned_df, DIM_CUSTOMERS, keep=["line_no"]
    )
    return conformed_df.select("line_no", *CUSTOMER_NUMBERS)


def align_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the new articles with the columns of the existing article source."""
    new_df = read_new(spark, data_dir, ARTICLES)
    current_df = read_raw(spark, data_dir, ARTICLES)
    return extension.align_new_rows(new_df, current_df, ARTICLES)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete transactions and return the remaining rows with their raw values."""
    typed_df = cleaning.cast_transactions(read_raw(spark, data_dir, TRANSACTIONS))
    return typed_df.where(cleaning.is_complete()).select("line_no", "raw.*")


def tag_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file of each cleaned transaction."""
    return build_landed_star(spark, data_dir).purchases.select("line_no", "source_file")


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the new transactions and project them onto the six fact columns."""
    return cleaning.clean_transactions(read_new(spark, data_dir, TRANSACTIONS))


def filter_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned transactions whose article and customer both exist in the dimensions."""
    return (
        build_landed_star(spark, data_dir).sales().select("line_no", *PURCHASE_COLUMNS)
    )


def assign_sale_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sale ids and return each with its source line number."""
    return number_rows(
        build_landed_star(spark, data_dir).sales().select("line_no"), "sale_id"
    )


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates of the cleaned transactions."""
    return distinct_days(build_landed_star(spark, data_dir).purchases)


def dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles by id and return the first row's line number and product name."""
    cleaned_df = cleaning.clean_articles(read_raw(spark, data_dir, ARTICLES))
    deduped_df = keys.first_per_key(
        cleaned_df.dropna(subset="article_id"), ["article_id"]
    )
    return deduped_df.select("article_id", "line_no", "prod_name")


def new_keys_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first incoming row for each customer id not yet in the dimension."""
    incoming_df = cleaning.clean_customers(read_new(spark, data_dir, CUSTOMERS))
    return keys.select_new_keys(
        incoming_df, build_landed_dimension(spark, data_dir, CUSTOMERS), "customer_id"
    )


def load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new articles into an existing article dimension and return the result."""
    warehouse = create_warehouse_with_dimensions(spark, data_dir, ARTICLES)
    return dimensions.load_dimension(
        warehouse, ARTICLES, read_new(spark, data_dir, ARTICLES)
    )


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sources to an empty warehouse as one batch and return the fact table."""
    warehouse = create_temp_warehouse(spark)
    load_batch(warehouse, "history", read_raw_sources(spark, data_dir))
    return warehouse.read("fact_sales")


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a loaded warehouse and report each table's column count and before/after row counts."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    snapshot_before = warehouse.snapshot()
    catalog.reset_warehouse(warehouse)

    def compare_row_counts(table: str) -> DataFrame:
        after_df = warehouse.read(table)
        return snapshot_before.read(table).agg(
            lit(table).alias("table_name"),
            lit(len(after_df.columns)).alias("column_count"),
            count("*").alias("rows_before"),
            after_df.agg(count("*")).scalar().alias("rows_after"),
        )

    return reduce(DataFrame.unionByName, map(compare_row_counts, STAR_TABLES))


def grouped_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units by year, quarter, category and channel."""
    group_cols = ["year", "quarter", "index_group_name", "channel_name"]
    return summarize(build_landed_star(spark, data_dir), group_cols, ["units"])


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact revenue by year and garment group."""
    return summarize(
        build_landed_star(spark, data_dir), ["year", "garment_group_name"], ["revenue"]
    )


def grouped_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price by product group and channel."""
    group_cols = ["product_group_name", "channel_name"]
    return summarize(build_landed_star(spark, data_dir), group_cols, ["avg_price"])


def grouped_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units and exact distinct buyer counts by year and newsletter frequency."""
    group_cols = ["year", "fashion_news_frequency"]
    return summarize(
        build_landed_star(spark, data_dir), group_cols, ["units", "unique_customers"]
    )


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units and refunds by department."""
    return summarize(
        build_landed_star(spark, data_dir), ["department_name"], ["units", "refunds"]
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's exact revenue and the rounded measures used in reports."""
    measures = ["revenue", "total_revenue", "avg_price"]
    return summarize(build_landed_star(spark, data_dir), ["article_id"], measures)


def multi_key_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer a ``position``, ordered by age group, then descending lifetime value."""
    buyers_df = reports.customer_summary(build_landed_star(spark, data_dir))
    sort_keys = ["age_group", desc("lifetime_value"), "customer_id"]
    return running_totals(buyers_df, sort_keys, {"position": lit(1)}).drop(
        "position_total"
    )


def collated_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each department a ``position`` using the channel report's collation order."""
    departments_df = (
        build_landed_dimension(spark, data_dir, ARTICLES)
        .select("department_name")
        .distinct()
    )
    sort_keys = reports.collation_sort_keys("department_name")
    return running_totals(departments_df, sort_keys, {"position": lit(1)}).drop(
        "position_total"
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 buyers by purchase count, breaking ties by lowest customer id."""
    buyers_df = reports.customer_summary(build_landed_star(spark, data_dir))
    return buyers_df.orderBy(desc("total_purchases"), "customer_id").limit(20)
