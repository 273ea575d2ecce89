"""Read landing zone Parquet tables, stored as ``<folder>/<table>.parquet``.

``raw_*`` tables hold the sources, ``new_*`` the incremental rows, ``transaction_feed`` the live
messages and ``source_files`` the files delivered by branches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.schemas import SOURCES, TEXT, Source, SourceRows
from tillhouse.sources.files import join


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(join(folder, f"{table}.parquet"))


def read_raw(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read a raw source table with its fixed schema, avoiding a schema inference job."""
    fields = [StructField(name, TEXT) for name in source.fields]
    schema = StructType([StructField("line_no", LongType()), *fields])
    return spark.read.schema(schema).parquet(join(folder, f"raw_{source.name}.parquet"))


def read_new(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read incremental rows with ``received_at``. They may have missing or extra columns."""
    return read_table(spark, folder, f"new_{source.name}")


def read_raw_sources(spark: SparkSession, folder: str) -> SourceRows:
    return SourceRows(*(read_raw(spark, folder, source) for source in SOURCES))


def read_new_sources(spark: SparkSession, folder: str) -> SourceRows:
    return SourceRows(*(read_new(spark, folder, source) for source in SOURCES))
