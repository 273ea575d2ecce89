"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources.files import join, generate_unique_name


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    app_folder = f"tillhouse-{spark.sparkContext.applicationId}"
    return join(get_scratch_root(spark), app_folder, generate_unique_name(prefix))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and
    gives the optimizer accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    folder = generate_scratch_path(spark, "step")
    rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_bucketed(rows: DataFrame, join_key: str, num_buckets: int) -> DataFrame:
    """Like ``materialize``, but bucketed so a join on ``join_key`` does not shuffle these rows."""
    spark = rows.sparkSession
    table_name = generate_unique_name("step").replace("-", "_")
    rows.write.bucketBy(num_buckets, join_key).saveAsTable(
        table_name,
        format="parquet",
        path=generate_scratch_path(spark, "step"),
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    # Bucketing metadata requires a catalog table. It is external, so dropping it keeps the files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within the context. Preserves lineage and leaves no files behind."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
