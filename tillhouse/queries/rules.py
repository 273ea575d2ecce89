"""Queries that show each cleaning rule's output and the row count per distinct input value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.functions import labels, parsing
from tillhouse.operators.audit import value_counts
from tillhouse.operators.cleaning import DEFAULT_RULES, clean_transactions
from tillhouse.operators.star import build_dim_date
from tillhouse.schemas import (
    ARTICLES,
    CUSTOMERS,
    DIM_ARTICLES,
    TEXT,
    TRANSACTIONS,
    Source,
)
from tillhouse.sources.landing import read_raw


def _raw_value_counts(
    spark: SparkSession, data_dir: str, source: Source, *fields: str
) -> DataFrame:
    return value_counts(read_raw(spark, data_dir, source), fields)


def _select_date_attributes(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    dates_df = build_dim_date(
        clean_transactions(read_raw(spark, data_dir, TRANSACTIONS))
    )
    return dates_df.select("date_id", *attributes)


def pad_article_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad each raw article id in the transactions to ten characters."""
    counts_df = _raw_value_counts(spark, data_dir, TRANSACTIONS, "article_id")
    return counts_df.withColumn("article_id", parsing.zero_pad_id("value"))


def fill_unknown_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw article label to its cleaned value, using ``Unknown`` if it is missing."""
    fields = [
        c.name for c in DIM_ARTICLES if c.dataType == TEXT and c.name != ARTICLES.key
    ]
    counts_df = _raw_value_counts(spark, data_dir, ARTICLES, *fields)
    return counts_df.withColumn("label", DEFAULT_RULES.label("value"))


def default_label_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw club status and newsletter frequency to a label, defaulting missing values."""
    counts_df = _raw_value_counts(
        spark, data_dir, CUSTOMERS, "club_member_status", "fashion_news_frequency"
    )
    return counts_df.withColumn("label", DEFAULT_RULES.label("value"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw value of the numeric customer columns as a double."""
    counts_df = _raw_value_counts(spark, data_dir, CUSTOMERS, "fn", "active", "age")
    return counts_df.withColumn("number", parsing.parse_double("value"))


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw age to its age group."""
    counts_df = _raw_value_counts(spark, data_dir, CUSTOMERS, "age")
    return counts_df.withColumn(
        "age_group", labels.age_group(parsing.parse_double("value"))
    )


def quantize_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each raw price to the stored scale of four decimal places."""
    counts_df = _raw_value_counts(spark, data_dir, TRANSACTIONS, "price")
    return counts_df.withColumn("price", parsing.price("value"))


def channel_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw sales channel to its stored integer code."""
    counts_df = _raw_value_counts(spark, data_dir, TRANSACTIONS, "sales_channel_rcd")
    return counts_df.withColumn("sales_channel", parsing.truncated_int("value"))


def channel_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw sales channel to its code and the display name used in reports."""
    return channel_to_int(spark, data_dir).select("*", labels.channel_name())


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw transaction date string as a date."""
    counts_df = _raw_value_counts(spark, data_dir, TRANSACTIONS, "t_dat")
    return counts_df.withColumn("transaction_date", parsing.parse_date("value"))


def truncate_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct raw strings, including timestamps, per parsed date."""
    return (
        coerce_date(spark, data_dir)
        .dropna(subset="transaction_date")
        .groupBy("transaction_date")
        .agg(count("*").alias("spellings"), F.sum("row_count").alias("row_count"))
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, quarter and month of each transaction date."""
    return _select_date_attributes(spark, data_dir, "year", "quarter", "month")


def calendar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full English month and day names of each transaction date."""
    return _select_date_attributes(spark, data_dir, "month_name", "day_name")


def monday_week_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction date's week number, counted from the year's first Monday."""
    return _select_date_attributes(spark, data_dir, "week")


def weekday_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction date's day of week (Monday = 0) and weekend flag."""
    return _select_date_attributes(spark, data_dir, "day_of_week", "is_weekend")
