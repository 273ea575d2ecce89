"""Tests that queries expressible in SQL match their reference SQL in DuckDB."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows
from tillhouse.analytics.reports import REPORTS
from tillhouse.queries.directory import discover_queries, load_reference_sql

QUERIES = discover_queries()
STATEMENTS = load_reference_sql()
ORDERED_QUERY_NAMES = {report.name for report in REPORTS}


def assert_matches_reference_query(actual, shop_db, name):
    expected = shop_db.sql(STATEMENTS[name]).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    result_sets = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (actual, expected)
    )
    assert_same_rows(*result_sets, ordered=name in ORDERED_QUERY_NAMES)


@pytest.mark.parametrize(
    "name", ["sales_enriched", "recover_orphans", "markdown_sales", "load_fact"]
)
def test_query_matches_reference_without_broadcast_joins(
    spark, shop, shop_db, no_broadcasts, name
):
    assert_matches_reference_query(QUERIES[name](spark, shop).toArrow(), shop_db, name)


@pytest.mark.parametrize("name", ["clean_articles", "clean_transactions"])
def test_query_matches_reference_without_ansi_mode(
    spark, shop, shop_db, settings, name
):
    settings("spark.sql.ansi.enabled", False)
    assert_matches_reference_query(QUERIES[name](spark, shop).toArrow(), shop_db, name)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())


@pytest.mark.parametrize(
    "name, rows",
    [
        ("extract_sources", 35),
        ("check_constraints", 32),
        ("check_foreign_keys", 6),
        ("load_audit", 11),
    ],
)
def test_checks_return_all_rows_with_zero_counts_for_empty_tables(
    spark, shop, tmp_path, name, rows
):
    for file in Path(shop).iterdir():
        pq.write_table(pq.read_schema(file).empty_table(), tmp_path / file.name)
    actual = QUERIES[name](spark, str(tmp_path)).collect()
    assert len(actual) == rows
    assert all(
        isinstance(value, str) or value is True or value == 0
        for row in actual
        for value in row
    )
