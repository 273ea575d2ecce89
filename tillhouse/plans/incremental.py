"""Incremental loads: append batches to an existing warehouse without rebuilding it."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    conform_to_schema,
    is_complete,
)
from tillhouse.operators.ordering import number_stored_rows
from tillhouse.operators.star import Star, hot_ids
from tillhouse.operators.triage import select_accepted, validate_transactions
from tillhouse.plans.dimensions import insert_unknown_ids, insert_missing_dates
from tillhouse.schemas import DIMENSIONS, FACT_SALES, SourceRows
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


def with_next_sale_ids(change: Transaction, sales: DataFrame) -> DataFrame:
    """Assign ids to materialized sales in line order, starting after the highest ``sale_id``."""
    return number_stored_rows(sales, "sale_id", change.notes.get("last_sale_id", 0) + 1)


def append_facts(change: Transaction, sales_with_ids: DataFrame) -> range:
    """Append the output of ``with_next_sale_ids`` to the fact table and return its id range."""
    first_id = change.notes.get("last_sale_id", 0) + 1
    appended = change.append(
        "fact_sales", conform_to_schema(sales_with_ids, FACT_SALES)
    )
    sale_ids = range(first_id, first_id + appended.count())
    change.notes["last_sale_id"] = sale_ids.stop - 1
    star = Star(appended, *(change.read(source.table) for source in DIMENSIONS))
    if not change.notes.get("hot_ids") and star.has_large_dimension():
        change.notes["hot_ids"] = hot_ids(appended).hashes
    return sale_ids


def load_batch(
    warehouse: Warehouse,
    batch_id: str,
    batch: SourceRows,
    rules: CleaningRules = DEFAULT_RULES,
) -> range:
    """Load a batch's new articles, customers, dates and sales; return the assigned sale ids.

    Existing facts keep their values and ids. The batch id is committed atomically with the
    data, so resubmitting a batch or retrying after a failure is idempotent.
    """
    change = warehouse.begin()
    loaded_batches = change.notes.setdefault("batches", {})
    if batch_id in loaded_batches:
        log.info("batch %s is already loaded", batch_id)
        return range(*loaded_batches[batch_id])

    spark = warehouse.spark
    insert_tasks = (
        partial(insert_unknown_ids, change, s, batch.of(s), rules) for s in DIMENSIONS
    )
    run_concurrently(spark, *insert_tasks)
    dimensions = [change.read(source.table) for source in DIMENSIONS]
    validated = materialize(
        validate_transactions(batch.transactions, *dimensions, rules).drop(
            "raw", "unread"
        )
    )

    sale_ids, _ = run_concurrently(
        spark,
        lambda: append_facts(
            change, with_next_sale_ids(change, select_accepted(validated))
        ),
        lambda: insert_missing_dates(change, validated.where(is_complete())),
    )
    loaded_batches[batch_id] = [sale_ids.start, sale_ids.stop]
    change.commit()
    log.info("batch %s added %d sales", batch_id, len(sale_ids))
    return sale_ids
