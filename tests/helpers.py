"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.star import Star
from tillhouse.queries.directory import with_shared_ctes
from tillhouse.schemas import TRANSACTIONS, SourceRows

_COLUMN_TYPES = {
    "line_no": pa.int64(),
    "message_id": pa.int64(),
    "received_at": pa.timestamp("us"),
}


def make_source_table(columns: Sequence[str], rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow source table, adding a sequential ``line_no`` if there is no key column."""
    records = [
        {"line_no": line_no, **dict(zip(columns, row))}
        for line_no, row in enumerate(rows, 1)
    ]
    names = (
        columns if {"line_no", "message_id"} & set(columns) else ["line_no", *columns]
    )
    return pa.Table.from_pylist(
        records, pa.schema((n, _COLUMN_TYPES.get(n, pa.string())) for n in names)
    )


def make_source_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    table = make_source_table(columns, rows)
    sql_types = {"line_no": "BIGINT", "received_at": "TIMESTAMP_NTZ"}
    schema = ", ".join(
        f"`{name}` {sql_types.get(name, 'STRING')}" for name in table.column_names
    )
    return spark.createDataFrame(table, schema)


def make_df(spark: SparkSession, columns: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with the space-separated ``columns``, inferring types from the values."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


def make_sources(spark: SparkSession, transactions: Sequence[Sequence]) -> SourceRows:
    """Build sources from (day, customer, article, price[, channel]) rows, with no orphan keys."""
    return SourceRows(
        make_source_df(
            spark, ["article_id"], sorted({(row[2],) for row in transactions})
        ),
        make_source_df(
            spark, ["customer_id"], sorted({(row[1],) for row in transactions})
        ),
        make_source_df(spark, TRANSACTIONS.fields, transactions),
    )


def make_star(spark: SparkSession, transactions: Sequence[Sequence]) -> Star:
    return Star.from_sources(make_sources(spark, transactions))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def query_duckdb(connection, query: str) -> list[tuple]:
    """Run a DuckDB query against the cleaned tables, such as ``sales``, and return its rows."""
    return connection.sql(with_shared_ctes(query)).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered=False
) -> None:
    """Assert that the rows are equal, allowing a small tolerance for floating-point values only."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
        return left == right

    normalize = list if ordered else lambda rows: sorted(rows, key=sort_key)
    actual = normalize(actual)
    expected = normalize(expected)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
