"""Customer segment history as a Type 2 slowly changing dimension (SCD).

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A null
``valid_from`` means no lower bound, and a null ``valid_to`` marks the current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, lag, lead, row_number, struct

from tillhouse.analytics.reports import SEGMENT_COLUMNS
from tillhouse.operators.cleaning import (
    ARRIVAL_ORDER,
    DEFAULT_RULES,
    CleaningRules,
    clean_customers,
)
from tillhouse.operators.keys import last_per_key
from tillhouse.sources.warehouse import Warehouse

HISTORY_TABLE = "customer_history"


def init_history(warehouse: Warehouse, customers: DataFrame) -> None:
    """Initialize the history table with one open-ended version per customer dimension row."""
    null_date = "CAST(NULL AS DATE)"
    versions = customers.selectExpr(
        "customer_id",
        "1 AS version_no",
        *SEGMENT_COLUMNS,
        f"{null_date} valid_from",
        f"{null_date} valid_to",
    )
    txn = warehouse.begin()
    txn.replace(HISTORY_TABLE, versions)
    txn.commit()


def merge_profiles(
    warehouse: Warehouse, profiles: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Merge incoming profiles into the history table and return the updated table.

    A customer's latest profile of each day takes effect on that day, and opens a new version if
    the segment changed. Batches must be merged in arrival order.
    """
    txn = warehouse.begin()
    history = txn.read(HISTORY_TABLE)
    updates = (
        clean_customers(profiles, rules, ARRIVAL_ORDER)
        .dropna(subset="customer_id")
        .selectExpr(
            "customer_id",
            *SEGMENT_COLUMNS,
            "date(received_at) AS valid_from",
            *ARRIVAL_ORDER,
        )
    )
    latest_per_day = last_per_key(updates, ["customer_id", "valid_from"], ARRIVAL_ORDER)
    affected_ids = updates.select("customer_id").distinct()
    columns = ["customer_id", *SEGMENT_COLUMNS, "valid_from"]
    existing = history.join(affected_ids, "customer_id", "left_semi").selectExpr(
        *columns, "0 AS is_new"
    )
    snapshots = existing.unionByName(latest_per_day.selectExpr(*columns, "1 AS is_new"))
    rebuilt = _build_versions(
        last_per_key(snapshots, ["customer_id", "valid_from"], ["is_new"])
    )
    unchanged = history.join(affected_ids, "customer_id", "left_anti")
    updated_history = txn.replace(HISTORY_TABLE, unchanged.unionByName(rebuilt))
    txn.commit()
    return updated_history


def _build_versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from at most one snapshot per customer and day."""
    window = Window.partitionBy("customer_id").orderBy(asc_nulls_first("valid_from"))
    segment = struct(*SEGMENT_COLUMNS)
    return (
        snapshots.withColumn("differs", ~segment.eqNullSafe(lag(segment).over(window)))
        .where("differs")
        .select(
            "customer_id",
            row_number().over(window).alias("version_no"),
            *SEGMENT_COLUMNS,
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
    )
