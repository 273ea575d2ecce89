"""Deduplication by key and detection of new keys.

Deduplication uses an aggregation rather than a window. Partial aggregation reduces a hot key to
one row per task before the shuffle, and columns unused downstream are never computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.functions.parsing import quoted
from tillhouse.operators.lookup import prune_to_batch_keys


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    sort_key = ", ".join(map(quoted, order))
    agg_exprs = [
        expr(f"{agg_func}({name}, ({sort_key})) AS {name}")
        for name in (quoted(name) for name in rows.columns if name not in key)
    ]
    return rows.groupBy(*key).agg(*agg_exprs).selectExpr(*map(quoted, rows.columns))


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Return the first row per key by ``order``, which must be non-null and unique per key."""
    return _deduplicate_by_key(rows, key, order, "min_by")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``, which must be non-null and unique per key."""
    return _deduplicate_by_key(rows, key, order, "max_by")


def select_new_keys(candidates: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the first candidate row for each non-null key that is not in ``existing``."""
    deduplicated = first_per_key(candidates.where(col(key).isNotNull()), [key])
    existing_keys = prune_to_batch_keys(
        existing.select(key), candidates, [key]
    ).distinct()
    new_rows = deduplicated.join(existing_keys, key, "left_anti")
    return new_rows.selectExpr(*map(quoted, candidates.columns))
