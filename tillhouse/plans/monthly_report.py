"""A materialized monthly report, updated incrementally with each batch.

``monthly_totals`` holds exact aggregates, one row per month. ``monthly_buyers`` tracks the
customers who purchased in each month, which keeps the distinct buyer count exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.analytics.reports import format_monthly_report
from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import summed_units_and_revenue
from tillhouse.operators.lookup import prune_to_batch_keys
from tillhouse.operators.star import Star
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import cached
from tillhouse.sources.warehouse import Transaction, Warehouse

TOTALS_TABLE = "monthly_totals"
BUYERS_TABLE = "monthly_buyers"

_MONTHLY_BUYER_KEY = ["month_start", "customer_id"]


def update_monthly_report(
    change: Transaction, sales: Star, is_addition: bool = True
) -> None:
    """Merge ``sales`` into the report, reading and writing only the affected months."""
    with cached(sales.customer_totals(by=[month_start()])) as buyers:
        _merge_monthly_totals(change, buyers, is_addition)


def _merge_monthly_totals(
    change: Transaction, buyers: DataFrame, is_addition: bool
) -> None:
    if TOTALS_TABLE in change:
        month_filter = _build_month_filter(buyers)
        flagged_buyers = _flag_new_buyers(
            buyers, change.read(BUYERS_TABLE).where(month_filter)
        )
        existing_totals = [change.read(TOTALS_TABLE).where(month_filter)]
    else:
        flagged_buyers = buyers.withColumn("is_new", lit(True))
        existing_totals = []

    increments = flagged_buyers.select(
        "month_start",
        "units",
        "revenue",
        col("is_new").cast("long").alias("buyers"),
        (col("units") if is_addition else lit(0)).alias("added"),
    )
    totals = (
        reduce(DataFrame.unionByName, existing_totals, increments)
        .groupBy("month_start")
        .agg(
            *summed_units_and_revenue(),
            *(F.sum(n).alias(n) for n in ("buyers", "added")),
        )
    )
    # Sort by month so that Parquet statistics let later batches skip unaffected months.
    new_buyers = (
        flagged_buyers.where("is_new")
        .select(_MONTHLY_BUYER_KEY)
        .sortWithinPartitions("month_start")
    )
    run_concurrently(
        change.warehouse.spark,
        lambda: change.upsert(TOTALS_TABLE, totals, ["month_start"]),
        lambda: change.append(BUYERS_TABLE, new_buyers),
    )


def _build_month_filter(df: DataFrame) -> Column:
    """Build a filter on the months in ``df``, using literals for Parquet predicate pushdown.

    The number of distinct months is bounded, so they are safe to collect to the driver.
    """
    months = df.select("month_start").distinct().collect()
    return col("month_start").isin(
        [lit(month.isoformat()).cast("date") for (month,) in months]
    )


def _flag_new_buyers(buyers: DataFrame, existing_buyers: DataFrame) -> DataFrame:
    seen = prune_to_batch_keys(existing_buyers, buyers, _MONTHLY_BUYER_KEY).withColumn(
        "is_new", lit(False)
    )
    return buyers.join(seen, _MONTHLY_BUYER_KEY, "left").fillna(True, "is_new")


def start_report(warehouse: Warehouse, sales: Star) -> None:
    """Initialize the report from ``sales``, replacing any existing report."""
    change = warehouse.begin()
    for table in (TOTALS_TABLE, BUYERS_TABLE):
        change.tables.pop(table, None)
    change.notes["monthly_batches"] = []
    update_monthly_report(change, sales, is_addition=False)
    change.commit()


def add_batch(warehouse: Warehouse, batch_id: str, sales: Star) -> None:
    """Merge a batch of new or late-arriving sales into the report, unless already processed."""
    change = warehouse.begin()
    processed_batches = change.notes.setdefault("monthly_batches", [])
    if batch_id not in processed_batches:
        update_monthly_report(change, sales)
        processed_batches.append(batch_id)
        change.commit()


def read_report(warehouse: Warehouse) -> DataFrame:
    """Return the monthly report, including the number of sales added since initialization."""
    return format_monthly_report(
        warehouse.read(TOTALS_TABLE), col("added").alias("added_transactions")
    )
