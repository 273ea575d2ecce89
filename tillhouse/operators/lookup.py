"""Lookup joins for data with skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
shuffle. A freshly deduplicated dimension does not, so all rows of a hot key would land in one
task. These joins handle the skew explicitly, by broadcasting or salting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.sources.scratch import materialize

# Number of most frequent values to salt per key. Any other has at most about 0.4% of the rows.
HOT_VALUES = 256
SAMPLE_FRACTION = 0.01

# Caps the replication of a hot key's lookup rows. AQE can split the partitions further.
MAX_SALTS = 1024

# The optimizer estimates table size from compressed files. In memory, ids and labels have been
# measured at up to seven times that size.
EXPANSION = 8

# Broadcast limit for tables whose in-memory size is computed from the data rather than estimated.
MAX_COUNTED_BYTES = 128 << 20
_BYTES_PER_ENTRY = 64

# Target rows per task for partial aggregation, so that each task's keys fit in memory.
COALESCED_ROWS_PER_TASK = 6_000_000


class HotKeys:
    """The most frequent values in ``rows`` of one or more ``keys``, each a list of columns.

    Hot keys are computed lazily, in one pass over a sample, when a join first needs them. They
    affect only partitioning, never results.
    """

    def __init__(self, rows: DataFrame, *keys: Sequence[str]):
        self._rows = rows
        self._keys = keys

    @cached_property
    def hashes(self) -> list[int]:
        key_hash = explode(array(*(xxhash64(*key) for key in self._keys))).alias(
            "value"
        )
        counts = (
            self._rows.sample(SAMPLE_FRACTION, seed=0)
            .select(key_hash)
            .groupBy("value")
            .count()
        )
        most_frequent = counts.orderBy(desc("count")).take(HOT_VALUES * len(self._keys))
        return [row.value for row in most_frequent]

    def holds(self, key: Sequence[str]) -> Column:
        """Return a predicate that is true for rows whose ``key`` value is a hot key."""
        literals = ", ".join(f"{value}L" for value in self.hashes)
        return (
            expr(f"xxhash64({', '.join(key)}) IN ({literals})")
            if literals
            else lit(False)
        )


class RecordedHotKeys(HotKeys):
    """Hot key ``hashes`` precomputed by an earlier job, so no sampling scan is needed."""

    def __init__(self, hashes: list[int]):
        self.hashes = hashes


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(rows: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether ``table``, once unpacked, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes * EXPANSION <= broadcast_limit(table)


def keys_fit_broadcast(keys: DataFrame) -> bool:
    """Check whether a materialized column of ``keys`` can be broadcast, by summing its bytes."""
    if broadcast_limit(keys) < 0:
        return False
    entry_bytes = octet_length(keys[0].cast("string")) + _BYTES_PER_ENTRY
    return (keys.agg(F.sum(entry_bytes)).first()[0] or 0) <= MAX_COUNTED_BYTES


def coalesce_small_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce small partitions of materialized ``rows`` before a high-cardinality aggregation.

    Each task shuffles every distinct key it reads, so many small tasks shuffle the same keys
    repeatedly.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(rows.count() // COALESCED_ROWS_PER_TASK, parallelism))


class UnmatchedKeys:
    """String foreign keys in ``rows`` with no match in ``tables``, which is keyed by column name.

    For a large table, far fewer keys are unmatched than matched. Finding them shuffles only the
    distinct keys, after which the rows can be checked without a shuffle.
    """

    def __init__(self, rows: DataFrame, tables: Mapping[str, DataFrame]):
        self._rows = rows
        self._tables = tables

    def of(self, key: str, table: DataFrame) -> DataFrame | None:
        """Return the unmatched values of ``key`` with a broadcast hint.

        Return None if they cannot be broadcast, if ``table`` is small enough to broadcast itself,
        or if it is not the table registered for ``key``.
        """
        return self._lists.get(key) if table is self._tables[key] else None

    @cached_property
    def _lists(self) -> dict[str, DataFrame]:
        large_table_keys = [
            key
            for key, table in self._tables.items()
            if not fits_broadcast(table.select(key))
        ]
        if not large_table_keys or broadcast_limit(self._rows) < 0:
            return {}
        rows = coalesce_small_partitions(self._rows)
        unmatched = materialize(
            reduce(
                DataFrame.union, (self._lacking(rows, key) for key in large_table_keys)
            )
        )
        by_column = {
            key: unmatched.where(col("key") == key).select(col("value").alias(key))
            for key in large_table_keys
        }
        return {
            key: broadcast(df)
            for key, df in by_column.items()
            if keys_fit_broadcast(df)
        }

    def _lacking(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the distinct non-null values of ``key`` that are missing from its table.

        The join uses only ``key``, so a table already grouped by it is not shuffled again.
        """
        table_keys = self._tables[key].selectExpr(key, "true AS is_held")
        joined = rows.select(key).distinct().join(table_keys, key, "left")
        unmatched = joined.where(f"is_held IS NULL AND {key} IS NOT NULL")
        return unmatched.select(lit(key).alias("key"), col(key).alias("value"))


def prune_to_batch_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the keys in ``batch`` if they can be broadcast and the table cannot.

    Joining a small batch to the result then scans a large table without shuffling it.
    """
    if fits_broadcast(table):
        return table
    keys = batch.select(*on).distinct()
    return (
        table.join(broadcast(keys), list(on), "left_semi")
        if fits_broadcast(keys)
        else table
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    hot: HotKeys,
    is_unique: bool = False,
) -> DataFrame:
    """Shuffle-join ``rows`` to ``table``, salting hot keys to spread them across partitions.

    Only the hot keys' rows in ``table`` are replicated. The salt is a hash of ``spread_by`` rather
    than a random number, so partitioning is deterministic across task retries.

    ``is_unique`` tells Spark that ``table`` has one row per key, which lets the optimizer eliminate
    a left join from any query that reads none of the table's columns.
    """
    if not hot.hashes:
        return rows.join(table, list(on), how)
    num_salts = when(hot.holds(on), min(shuffle_partitions(rows), MAX_SALTS)).otherwise(
        1
    )
    salted = rows.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    if is_unique:
        replicated = replicated.dropDuplicates([*on, "_salt"])
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` with a broadcast join if it fits, otherwise with a salted join.

    ``how`` is inner, left, left_semi or left_anti. ``spread_by`` names the columns to derive the
    salt from, which should vary within a key. Pass ``hot`` if hot keys can be found more cheaply
    than by sampling ``rows``.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, how, spread_by, hot or HotKeys(rows, on))
