"""Ingest files delivered by branches and record each file's results in a ledger."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, when

from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    conform_to_schema,
    is_complete,
)
from tillhouse.operators.keys import select_new_keys
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import running_totals
from tillhouse.operators.triage import validate_transactions
from tillhouse.plans.dimensions import insert_missing_dates
from tillhouse.plans.incremental import append_facts, with_next_sale_ids
from tillhouse.schemas import (
    ARTICLES,
    DIMENSIONS,
    PURCHASE_COLUMNS,
    SOURCES,
    TRANSACTIONS,
    Source,
)
from tillhouse.session import run_concurrently
from tillhouse.sources import deliveries
from tillhouse.sources.deliveries import RECORD_KEY
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Transaction, Warehouse

LEDGER_TABLE = "delivery_ledger"
QUARANTINE_TABLE = "rejected_records"

_CONTENT_KEY = ["source_name", "digest"]


def _assign_line_numbers(records: DataFrame) -> DataFrame:
    return running_totals(records, RECORD_KEY, {"line_no": lit(1)}).drop(
        "line_no_total"
    )


def _classify_files(
    change: Transaction, files: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return each file's ``status`` and the content ``digest`` used to detect duplicates."""
    digests = materialize(
        files.select("file_id", "source_name", sha2("csv_text", 256).alias("digest"))
    )
    all_digests = digests.withColumn("is_new", lit(True))
    if LEDGER_TABLE in change:
        all_digests = all_digests.union(
            change.read(LEDGER_TABLE).select(*digests.columns, lit(False))
        )
    original_id = F.min(struct("is_new", "file_id"))["file_id"].alias("original")
    status = (
        when(col("status").isin("empty", "rejected"), col("status"))
        .when(~col("source_name").isin([source.name for source in SOURCES]), "rejected")
        .when(col("file_id") != col("original"), "duplicate")
        .otherwise("loaded")
    )
    return (
        lookup(
            digests,
            all_digests.groupBy(_CONTENT_KEY).agg(original_id),
            _CONTENT_KEY,
            "left",
            spread_by=["file_id"],
        )
        .join(
            deliveries.check_headers(files, rules).select("file_id", "status"),
            "file_id",
        )
        .select(*digests.columns, status.alias("status"))
    )


def _insert_dimension_rows(
    change: Transaction, files: DataFrame, rules: CleaningRules, source: Source
) -> DataFrame:
    ingest = (
        deliveries.ingest_articles
        if source is ARTICLES
        else deliveries.ingest_customers
    )
    records = _assign_line_numbers(ingest(files, rules))
    new_rows = materialize(
        select_new_keys(records, change.read(source.table), source.key)
    )
    change.append(source.table, conform_to_schema(new_rows, source.schema))
    return new_rows.groupBy("file_id").agg(count("*").alias("added_rows"))


def _append_sales(
    change: Transaction, files: DataFrame, rules: CleaningRules
) -> DataFrame:
    records = _assign_line_numbers(deliveries.read_records(files, TRANSACTIONS, rules))
    dimensions = [change.read(source.table) for source in DIMENSIONS]
    validated = validate_transactions(
        records, *dimensions, rules, keep=["line_no", *RECORD_KEY, "file_name"]
    )
    validated = materialize(validated.withColumn("source_file", col("file_name")))
    sales = validated.where("reason IS NULL").select(
        "line_no", "file_id", *PURCHASE_COLUMNS
    )
    sales = materialize(with_next_sale_ids(change, sales))
    rejected = validated.where("reason IS NOT NULL").select(
        *RECORD_KEY, "file_name", "raw.*", "reason"
    )
    run_concurrently(
        change.warehouse.spark,
        lambda: insert_missing_dates(change, validated.where(is_complete())),
        lambda: append_facts(change, sales),
        lambda: change.append(QUARANTINE_TABLE, rejected),
    )
    return sales.groupBy("file_id").agg(
        count("*").alias("added_rows"),
        F.min("sale_id").alias("first_sale_id"),
        F.sum("price").cast("double").alias("revenue"),
    )


def load_deliveries(
    warehouse: Warehouse, files: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Load the ``files`` not yet recorded in the ledger and return the full ledger.

    A file is ``empty`` if it has no header, ``rejected`` if its source is unknown or a required
    field is missing, ``duplicate`` if its content was seen before, and ``loaded`` otherwise. New
    articles and customers are inserted first, then sales are appended in file and record order.
    The data and the ledger are committed atomically, so reruns and restarts are idempotent.
    """
    change = warehouse.begin()
    if LEDGER_TABLE in change:
        files = files.join(
            change.read(LEDGER_TABLE).select("file_id"), "file_id", "left_anti"
        )
    if LEDGER_TABLE not in change or not files.isEmpty():
        statuses = materialize(_classify_files(change, files, rules))
        valid_files = files.join(
            statuses.where("status = 'loaded'"), "file_id", "left_semi"
        )
        insert_tasks = (
            partial(_insert_dimension_rows, change, valid_files, rules, source)
            for source in DIMENSIONS
        )
        file_stats = [
            *run_concurrently(warehouse.spark, *insert_tasks),
            _append_sales(change, valid_files, rules),
        ]
        file_stats = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), file_stats
        )
        change.append(
            LEDGER_TABLE,
            statuses.join(file_stats, "file_id", "left").fillna(0, "added_rows"),
        )
        change.commit()
    return change.read(LEDGER_TABLE).drop("digest")
