"""Tests that a load, its checks and its reports minimize shuffles of the sales data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import get_physical_plan, make_sources, collect_tuples
from tillhouse.operators.audit import foreign_key_report
from tillhouse.plans import refresh
from tillhouse.plans.load import FullLoad
from tillhouse.schemas import STAR_TABLES
from tillhouse.session import with_settings
from tillhouse.sources import warehouse as storage

TRANSACTION_ROWS = [
    (f"2024-0{1 + n % 3}-01", f"c{n % 5}", f"{n % 7}", "1") for n in range(60)
]


@pytest.fixture
def sources(spark, settings):
    """Return sources with interleaved sale months, all too large to broadcast."""
    settings("spark.sql.autoBroadcastJoinThreshold", 1)
    return make_sources(spark, TRANSACTION_ROWS)


@pytest.fixture
def fact_writes(monkeypatch):
    """Capture the DataFrames written to the ``fact_sales`` table."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        if "/tables/fact_sales/" in path:
            written_dfs.append(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.mark.parametrize("rows_per_file, is_shuffled", [(1, False), (21, True)])
def test_facts_are_shuffled_only_to_avoid_small_files(
    sources, warehouse, fact_writes, monkeypatch, rows_per_file, is_shuffled
):
    monkeypatch.setattr(storage, "MIN_ROWS_PER_FILE", rows_per_file)
    FullLoad(warehouse, sources).run()
    (facts_df,) = fact_writes
    assert (
        "Exchange hashpartitioning(year" in get_physical_plan(facts_df)
    ) == is_shuffled
    assert (
        storage.CONCURRENT_WRITER_CONF.items()
        <= facts_df.sparkSession.conf.getAll.items()
    )
    stored_df = warehouse.snapshot().read("fact_sales", with_months=True)
    expected = [(n + 1, f"c{n % 5}", 2024, 1 + n % 3) for n in range(60)]
    assert (
        sorted(collect_tuples(stored_df, "sale_id", "customer_id", "year", "month"))
        == expected
    )


def test_task_can_write_more_month_partitions_than_max_open_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MIN_ROWS_PER_FILE", 1)
    years = range(1900, 2000)
    FullLoad(
        warehouse, make_sources(spark, [(f"{y}-01-01", "a", "1", "1") for y in years])
    ).run()
    stored_df = warehouse.snapshot().read("fact_sales", with_months=True)
    assert sorted(collect_tuples(stored_df, "sale_id", "year")) == list(
        enumerate(years, 1)
    )


def test_with_settings_does_not_modify_parent_session(spark, settings):
    settings("spark.sql.shuffle.partitions", 5)
    original_conf = spark.conf.getAll
    session = with_settings(spark, {"spark.sql.files.maxRecordsPerFile": "7"})
    assert session.conf.get("spark.sql.files.maxRecordsPerFile") == "7"
    assert session.conf.get("spark.sql.shuffle.partitions") == "5"
    assert spark.conf.getAll == original_conf


def test_foreign_key_report_shuffles_aggregates_once(sources, warehouse):
    FullLoad(
        warehouse, sources._replace(customers=sources.customers.where("line_no > 1"))
    ).run()
    report_df = foreign_key_report(
        sources.transactions, {t: warehouse.read(t) for t in STAR_TABLES}
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", get_physical_plan(report_df)
    )
    # Each of the two report stages has one shuffle for its aggregates and one for the dimension keys.
    assert (
        len([key for key in shuffle_keys if "value#" in key or "customer_id#" in key])
        == 4
    )
    assert collect_tuples(report_df.where("orphan_rows > 0")) == [
        ("clean", "customer_id", 60, 12, 1, 12.0)
    ]
