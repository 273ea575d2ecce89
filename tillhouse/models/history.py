"""Helpers for time-based holdout splits, measured in days before the latest sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, datediff, lit, unix_date

from tillhouse.sources.scratch import materialize


def with_days_ago(df: DataFrame) -> tuple[DataFrame, Column]:
    """Materialize ``df`` and add ``days_ago``; also return the latest ``transaction_date``."""
    materialized = materialize(df)
    max_epoch_day = materialized.agg(unix_date(F.max("transaction_date"))).first()[0]
    last_day = date_from_unix_date(lit(max_epoch_day).cast("int"))
    return (
        materialized.withColumn("days_ago", datediff(last_day, "transaction_date")),
        last_day,
    )


def as_of(df: DataFrame, days_ago: int) -> DataFrame:
    """Return a snapshot as of ``days_ago``: drop later rows and measure age from that cutoff."""
    age = col("days_ago")
    return df.where(age >= days_ago).withColumn("days_ago", age - days_ago)
