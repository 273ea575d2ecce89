"""Streaming jobs over transactions. Both dimension tables must exist in the warehouse.

Late-arriving rows are always processed, so these jobs do not use a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    map_from_entries,
    shiftright,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics.reports import (
    LOYAL_CUSTOMER_THRESHOLD,
    REPEAT_CUSTOMER_THRESHOLD,
)
from tillhouse.functions.money import round_half_up
from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_transactions,
    is_complete,
    clean_transaction_ids,
)
from tillhouse.operators.star import Star, hot_ids
from tillhouse.operators.triage import (
    select_accepted,
    select_rejected,
    validate_transactions,
)
from tillhouse.plans.dimensions import insert_missing_dates
from tillhouse.plans.incremental import append_facts, with_next_sale_ids
from tillhouse.plans.monthly_report import update_monthly_report
from tillhouse.plans.quarantine import QUARANTINE_TABLE
from tillhouse.schemas import PURCHASE_COLUMNS
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import cached
from tillhouse.sources.warehouse import Transaction, Snapshot, Warehouse
from tillhouse.streaming.inputs import transaction_stream
from tillhouse.streaming.sink import start_stream

# Maps each sale ID assigned by a stream to its source line number.
STREAMED_SALES_TABLE = "streamed_sales"
CUSTOMER_LOYALTY_TABLE = "customer_loyalty"


def _build_star_schema(
    raw_df: DataFrame, snapshot: Snapshot, sample_df: DataFrame, rules: CleaningRules
) -> Star:
    dimensions = snapshot.read("dim_articles"), snapshot.read("dim_customers")
    hot_keys = hot_ids(clean_transaction_ids(sample_df, rules))
    return Star(clean_transactions(raw_df, rules), *dimensions, hot=hot_keys)


def start_fact_load(
    warehouse: Warehouse, inbox: str, rules: CleaningRules = DEFAULT_RULES
) -> StreamingQuery:
    """Append valid sales to the fact table, insert missing dates, and quarantine rejected rows."""

    def load_sales(txn: Transaction, validated_df: DataFrame) -> None:
        with cached(with_next_sale_ids(txn, select_accepted(validated_df))) as sales_df:
            append_facts(txn, sales_df)
            txn.append(STREAMED_SALES_TABLE, sales_df.select("sale_id", "line_no"))

    def load_batch(txn: Transaction, batch_df: DataFrame) -> None:
        dimensions = txn.read("dim_articles"), txn.read("dim_customers")
        with cached(
            validate_transactions(batch_df, *dimensions, rules)
        ) as validated_df:
            run_concurrently(
                warehouse.spark,
                lambda: load_sales(txn, validated_df),
                lambda: txn.append(QUARANTINE_TABLE, select_rejected(validated_df)),
                # The date dimension also includes dates that have only orphaned transactions.
                lambda: insert_missing_dates(txn, validated_df.where(is_complete())),
            )

    stream_df = transaction_stream(warehouse.spark, inbox, rules)
    return start_stream(stream_df, warehouse, "fact_load", load_batch)


def read_streamed_facts(snapshot: Snapshot) -> DataFrame:
    """Return the fact rows loaded by a stream, each with its source ``line_no``.

    Joins on buckets of 64 consecutive sale IDs to keep a basket's rows together for compression.
    """
    id_bucket = shiftright("sale_id", 6).alias("run")
    line_map = map_from_entries(collect_list(struct("sale_id", "line_no"))).alias(
        "lines"
    )
    return (
        snapshot.read("fact_sales")
        .select("*", id_bucket)
        .join(
            snapshot.read(STREAMED_SALES_TABLE).groupBy(id_bucket).agg(line_map), "run"
        )
        .where("map_contains_key(lines, sale_id)")
        .selectExpr("lines[sale_id] AS line_no", *PURCHASE_COLUMNS)
    )


def start_monthly_trend(
    warehouse: Warehouse, inbox: str, rules: CleaningRules = DEFAULT_RULES
) -> StreamingQuery:
    """Update the stored monthly report on each micro-batch, using the batch job's logic."""

    def update_report(txn: Transaction, batch_df: DataFrame) -> None:
        update_monthly_report(txn, _build_star_schema(batch_df, txn, batch_df, rules))

    stream_df = transaction_stream(warehouse.spark, inbox, rules)
    return start_stream(stream_df, warehouse, "monthly_trend", update_report)


def start_customer_loyalty(
    warehouse: Warehouse, inbox: str, rules: CleaningRules = DEFAULT_RULES
) -> StreamingQuery:
    """Keep exact customer totals in Spark's state store and upsert changes on each micro-batch.

    The dimension snapshot and hot keys are captured once, when the query starts.
    """
    stream_df = transaction_stream(warehouse.spark, inbox, rules)
    existing_df = warehouse.spark.read.schema(stream_df.schema).parquet(
        inbox, recursiveFileLookup=True
    )
    purchase_count = count("*")
    tier = (
        when(purchase_count > LOYAL_CUSTOMER_THRESHOLD, "loyal")
        .when(purchase_count > REPEAT_CUSTOMER_THRESHOLD, "repeat")
        .otherwise("single")
    )
    loyalty_df = (
        _build_star_schema(stream_df, warehouse.snapshot(), existing_df, rules)
        .sales()
        .groupBy("customer_id")
        .agg(
            purchase_count.alias("total_purchases"),
            round_half_up(F.sum("price")).alias("lifetime_value"),
            F.min("transaction_date").alias("first_purchase"),
            F.max("transaction_date").alias("last_purchase"),
            tier.alias("tier"),
        )
    )

    def upsert_loyalty(txn: Transaction, updates_df: DataFrame) -> None:
        txn.upsert(CUSTOMER_LOYALTY_TABLE, updates_df, ["customer_id"])

    return start_stream(
        loyalty_df, warehouse, "customer_loyalty", upsert_loyalty, "update"
    )
