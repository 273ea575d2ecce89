"""Maintain dimension tables: insert new keys and dates, and upsert corrections."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.operators.cleaning import (
    ARRIVAL_ORDER,
    DEFAULT_RULES,
    CleaningRules,
    clean_dimension,
    conform_to_schema,
    normalize_headers,
)
from tillhouse.operators.constraints import require_primary_key
from tillhouse.operators.keys import first_per_key, last_per_key, select_new_keys
from tillhouse.operators.lookup import lookup
from tillhouse.operators.star import build_dim_date
from tillhouse.schemas import DIM_DATE, Source
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


def insert_unknown_ids(
    change: Transaction,
    source: Source,
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Append the first row for each key not yet in the dimension and return the inserted rows."""
    cleaned = clean_dimension(raw, source, rules)
    if source.table in change:
        new_rows = select_new_keys(cleaned, change.read(source.table), source.key)
    else:
        new_rows = first_per_key(cleaned.dropna(subset=source.key), [source.key])
    return change.append(source.table, conform_to_schema(new_rows, source.schema))


def insert_missing_dates(change: Transaction, purchases: DataFrame) -> DataFrame:
    """Append purchase dates missing from the date dimension and return the inserted rows."""
    dates = build_dim_date(purchases)
    if "dim_date" in change:
        dates = dates.join(change.read("dim_date"), "date_id", "left_anti")
    return change.append("dim_date", conform_to_schema(dates, DIM_DATE))


def load_dimension(
    warehouse: Warehouse,
    source: Source,
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Load source rows into a dimension, creating it if needed, and return the stored table.

    Existing keys are skipped and never updated, so the load is idempotent.
    """
    change = warehouse.begin()
    insert_unknown_ids(change, source, raw, rules)
    dimension = change.read(source.table)
    row_count = require_primary_key(dimension, source.table, source.key)
    change.commit()
    log.info("%s holds %d rows", source.table, row_count)
    return dimension


def merge_dimension_rows(
    change: Transaction,
    source: Source,
    incoming: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Insert new keys into an existing dimension and return the outcome of each incoming row.

    ``outcome`` is ``no_id``, ``existing``, ``inserted`` or, for later duplicates of an inserted
    key, ``repeated``. ``stored`` is the dimension's row for that key after the merge.
    """
    existing_keys = change.read(source.table).select(
        source.key, lit(True).alias("was_held")
    )
    insert_unknown_ids(change, source, incoming, rules)
    merged = change.read(source.table)
    require_primary_key(merged, source.table, source.key)
    incoming_keys = clean_dimension(incoming, source, rules).select(
        "line_no", source.key
    )
    key_lookup = (
        incoming_keys.groupBy(source.key)
        .agg(F.min("line_no").alias("first_line"))
        .join(merged.select(source.key, struct("*").alias("stored")), source.key)
        .join(existing_keys, source.key, "left")
    )
    outcome = (
        when(col(source.key).isNull(), "no_id")
        .when(col("was_held"), "existing")
        .when(col("line_no") == col("first_line"), "inserted")
        .otherwise("repeated")
    )
    return lookup(
        incoming_keys, key_lookup, [source.key], "left", spread_by=["line_no"]
    ).select("line_no", col(source.key).alias("id"), outcome.alias("outcome"), "stored")


def upsert_dimension(
    warehouse: Warehouse,
    source: Source,
    incoming: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert rows into a dimension and return the table with each row's ``outcome``.

    Incoming rows are deduplicated by key, keeping the last one received. Columns present in the
    input are overwritten; the others keep their existing values. ``outcome`` is ``inserted``,
    ``updated`` or ``unchanged``.
    """
    incoming_cols = set(normalize_headers(incoming).columns)
    if "age" in incoming_cols:
        incoming_cols.add("age_group")
    attribute_cols = [name for name in source.schema.names if name != source.key]
    merged_cols = [
        f"{'sent' if name in incoming_cols else 'held'}.{name}"
        for name in attribute_cols
    ]

    change = warehouse.begin()
    existing = change.read(source.table)
    cleaned = clean_dimension(incoming, source, rules, ARRIVAL_ORDER).dropna(
        subset=source.key
    )
    latest = last_per_key(cleaned, [source.key], ARRIVAL_ORDER).alias("sent")
    existing_values = existing.select(source.key, struct(*attribute_cols).alias("held"))
    changed = materialize(
        latest.join(existing_values, source.key, "left")
        .where(~col("held").eqNullSafe(struct(*merged_cols)))
        .selectExpr(
            source.key,
            *merged_cols,
            "IF(held IS NULL, 'inserted', 'updated') AS outcome",
        )
    )
    unchanged = existing.join(changed, source.key, "left_anti")
    dimension = change.replace(
        source.table, unchanged.unionByName(conform_to_schema(changed, source.schema))
    )
    change.commit()
    outcomes = changed.select(source.key, "outcome")
    return dimension.join(outcomes, source.key, "left").fillna("unchanged", "outcome")
