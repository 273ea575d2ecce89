"""Parquet tables under one root, with atomic multi-table commits.

Spark writes all data, always to a new folder ``<root>/tables/<table>/<unique name>``. A small
versioned JSON manifest under ``<root>/commits`` then lists the folders of each table. Readers use
the latest manifest, so they never see uncommitted data from a failed or running job.
The fact table is partitioned by year and month inside each folder.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit, month, spark_partition_id, year
from pyspark.sql.types import IntegerType, StructType

from tillhouse.operators.keys import last_per_key
from tillhouse.sources.files import FileSystemClient, join, generate_unique_name

# An incrementally written table is compacted once it has this many folders.
MAX_FOLDERS = 16

# Maps each partitioned table to the date column from which its year and month are derived.
PARTITION_DATE_COLUMNS = {"fact_sales": "transaction_date"}
MONTH_PARTITION_COLUMNS = ("year", "month")

# Repartition by month only if output files would otherwise average fewer rows than this.
MIN_ROWS_PER_FILE = 20_000

# Lets a task keep one writer open per month partition instead of sorting and spilling its rows.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "48"}

_STATE_FILE = "state.json"


def _add_partition_columns(table: str, rows: DataFrame) -> DataFrame:
    date_col = PARTITION_DATE_COLUMNS[table]
    return rows.withColumns({"year": year(date_col), "month": month(date_col)})


def can_write_without_repartition(table: str, rows: DataFrame) -> bool:
    """Return whether a partitioned write of materialized ``rows`` as is would avoid small files."""
    rows_per_file = (
        _add_partition_columns(table, rows)
        .groupBy(spark_partition_id(), *MONTH_PARTITION_COLUMNS)
        .count()
    )
    return (rows_per_file.agg(avg("count")).first()[0] or 0) >= MIN_ROWS_PER_FILE


class ConflictError(RuntimeError):
    """Another job committed first. Nothing was published, so the job can be retried."""


class Snapshot:
    """The tables as of one commit, plus ``notes``: small JSON metadata values stored by jobs."""

    def __init__(
        self, warehouse: Warehouse, version: int, tables: dict, notes: dict[str, Any]
    ):
        self.warehouse = warehouse
        self.version = version
        self.tables = tables
        self.notes = notes

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str, with_months: bool = False) -> DataFrame:
        """Read a table. If partitioned, ``with_months`` adds ``year`` and ``month`` for pruning."""
        if table not in self.tables:
            raise KeyError(
                f"the warehouse at {self.warehouse.root} has no table {table}"
            )
        metadata = self.tables[table]
        rows = self._scan(table, metadata["folders"], with_months)
        if "key" in metadata and len(metadata["folders"]) > 1:
            rows = last_per_key(rows, metadata["key"], ["_version"])
        return rows.drop("_version")

    def folders(self, table: str) -> list[str]:
        return self.tables[table]["folders"] if table in self.tables else []

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.tables[table]["schema"])

    def is_partitioned(self, table: str) -> bool:
        return self.tables[table].get("partitioned", False)

    def _scan(
        self, table: str, folders: Iterable[str], with_months: bool = False
    ) -> DataFrame:
        paths = [self.warehouse.table_folder(table, folder) for folder in folders]
        schema = self.schema(table)
        if not self.is_partitioned(table):
            return self.warehouse.spark.read.schema(schema).parquet(*paths)
        for name in MONTH_PARTITION_COLUMNS:
            schema.add(name, IntegerType())
        # Spark's partition discovery handles one root path at a time.
        rows = reduce(
            DataFrame.union,
            map(self.warehouse.spark.read.schema(schema).parquet, paths),
        )
        return rows if with_months else rows.drop(*MONTH_PARTITION_COLUMNS)


class Transaction(Snapshot):
    """Writes staged on a snapshot. It reads its own writes; others see them after ``commit``.

    Each write returns its rows, read back from storage. Different tables may be written
    concurrently.
    """

    def __init__(self, base: Snapshot):
        super().__init__(
            base.warehouse, base.version, *copy.deepcopy((base.tables, base.notes))
        )

    def replace(self, table: str, rows: DataFrame, in_place: bool = False) -> DataFrame:
        metadata = {
            "schema": rows.schema.jsonValue(),
            "partitioned": table in PARTITION_DATE_COLUMNS,
        }
        self.tables[table] = metadata | {"folders": []}
        return self._write(table, rows, in_place)

    def append(
        self, table: str, rows: DataFrame, tidy: bool = True, in_place: bool = False
    ) -> DataFrame:
        """Append rows, which must match the table's schema.

        With ``tidy``, the smaller half of the folders is compacted first once the table reaches
        ``MAX_FOLDERS``. With ``in_place``, rows are written without repartitioning by month.
        """
        if table not in self.tables:
            return self.replace(table, rows, in_place)
        schema = self.schema(table)
        if dict(rows.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise TypeError(
                f"{table} is {schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        if tidy and len(self.folders(table)) >= MAX_FOLDERS:
            self.compact(table, spare=MAX_FOLDERS // 2)
        return self._write(table, rows, in_place)

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert one row per ``key``. Only these rows are written; reads return the latest per key."""
        if len(self.folders(table)) >= MAX_FOLDERS:
            self.compact(table)
        written_df = self.append(
            table, rows.withColumn("_version", lit(len(self.folders(table))))
        )
        self.tables[table]["key"] = list(key)
        return written_df.drop("_version")

    def compact(self, table: str, spare: int = 0) -> None:
        """Compact a table's incremental writes into one folder of evenly sized files.

        The ``spare`` largest folders are left untouched, unless the table is upserted.
        """
        if key := self.tables[table].get("key"):
            rows = self.read(table).hint("rebalance")
            del self.tables[table]
            self.upsert(table, rows, key)
            return
        folders_by_size = sorted(
            self.folders(table), key=lambda name: -self.warehouse.size(table, name)
        )
        rows = self._scan(table, folders_by_size[spare:])
        self.tables[table]["folders"] = folders_by_size[:spare]
        self._write(
            table, rows if self.is_partitioned(table) else rows.hint("rebalance")
        )

    def start_over(
        self, source: Snapshot | None = None, tables: Iterable[str] = ()
    ) -> None:
        """Reset all tables and notes, then shallow-clone ``tables`` from ``source`` (no data copy)."""
        self.tables = {table: copy.deepcopy(source.tables[table]) for table in tables}
        self.notes = {"generation": generate_unique_name("generation")}

    def commit(self) -> None:
        """Publish the writes, or raise ``ConflictError`` if another job committed first."""
        if not self.warehouse.save(self.version + 1, self.tables, self.notes):
            raise ConflictError("another job changed the warehouse while this one ran")
        self.version += 1

    def _write(self, table: str, rows: DataFrame, in_place: bool = False) -> DataFrame:
        folder = generate_unique_name("rows")
        writer = rows.write
        if self.is_partitioned(table):
            with_months_df = _add_partition_columns(table, rows)
            output_df = (
                with_months_df
                if in_place
                else with_months_df.hint("rebalance", *MONTH_PARTITION_COLUMNS)
            )
            writer = output_df.write.partitionBy(*MONTH_PARTITION_COLUMNS)
        writer.parquet(self.warehouse.table_folder(table, folder), compression="zstd")
        self.folders(table).append(folder)
        return self._scan(table, [folder])


class Warehouse:
    """The tables under ``root``, which may be any location that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str, commits: str = "commits"):
        self.spark = spark
        self.root = root
        self._files = FileSystemClient(spark)
        self._commits = join(root, commits)
        self._version = max(
            (int(e.name) for e in self._files.entries(self._commits)), default=0
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the latest snapshot, or the one at ``version``. Later commits do not affect it."""
        if version is None:
            version = self._version
            while self._files.exists(self._state_file(version + 1)):
                version += 1
            self._version = version
        if not version:
            return Snapshot(self, 0, {}, {})
        state = json.loads(self._files.read_text(self._state_file(version)))
        return Snapshot(self, version, state["tables"], state["notes"])

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        return Transaction(self.snapshot())

    def draft(self, name: str) -> Warehouse:
        """Open a separate commit log where a long job can checkpoint progress, hidden from readers."""
        return Warehouse(self.spark, self.root, join("drafts", name))

    def unused_folders(self) -> list[str]:
        """List data folders not in the latest commit, deletable once no job or reader needs them."""
        latest = self.snapshot()
        return sorted(
            folder.path
            for table in self._files.entries(join(self.root, "tables"))
            for folder in self._files.entries(table.path)
            if folder.name not in latest.folders(table.name)
        )

    def table_folder(self, table: str, folder: str) -> str:
        return join(self.root, "tables", table, folder)

    def size(self, table: str, folder: str) -> int:
        return self._files.total_size(self.table_folder(table, folder))

    def save(self, version: int, tables: dict, notes: dict[str, Any]) -> bool:
        """Write the manifest for ``version``. Return False if another job already committed it."""
        state = json.dumps(
            {"id": generate_unique_name("commit"), "tables": tables, "notes": notes}
        )
        return self._files.claim(self._state_file(version), state)

    def _state_file(self, version: int) -> str:
        return join(self._commits, f"{version:010d}", _STATE_FILE)
