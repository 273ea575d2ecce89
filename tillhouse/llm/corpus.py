"""Helpers for reading a corpus and joining per-document decisions back to its rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from tillhouse.sources.landing import read_table

# Broadcast up to this many decisions, about 100 MB in memory. Above that, use a sort-merge join,
# which shuffles the texts.
MAX_BROADCAST_DECISIONS = 1_000_000

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 8 MB, unless the session already sets a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8m")


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` and cap the session's Arrow batch size for long texts."""
    limit_arrow_batch_size(spark)
    return read_table(spark, folder, table)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark clean up each step's shuffle files as soon as its result is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def row_identity_columns() -> list[Column]:
    """Return ``doc_id`` and ``text_hash``, a join key that works even with null or duplicate ids.

    Also includes ``row``, a unique surrogate key that is stable once the rows are materialized.
    """
    return [
        monotonically_increasing_id().alias("row"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def join_decisions(docs_df: DataFrame, decisions_df: DataFrame, how: str) -> DataFrame:
    """Join ``docs_df`` to narrow, materialized decisions on ``doc_id`` and ``text_hash``."""
    can_broadcast = decisions_df.count() <= MAX_BROADCAST_DECISIONS
    decisions_df = decisions_df.hint("broadcast" if can_broadcast else "merge")
    same_id = docs_df["doc_id"].eqNullSafe(decisions_df["doc_id"])
    return docs_df.join(
        decisions_df,
        same_id & (xxhash64(docs_df["text"]) == decisions_df["text_hash"]),
        how,
    )
