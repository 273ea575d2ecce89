"""Tests that incremental warehouse jobs are idempotent and rewrite only the affected data."""

from datetime import date, datetime

import pytest

from tests.helpers import (
    make_df,
    make_sources,
    make_star,
    make_source_df,
    collect_tuples,
)
from tillhouse.plans import delivered_files, monthly_report
from tillhouse.plans.customer_history import merge_profiles, init_history
from tillhouse.plans.dimensions import (
    upsert_dimension,
    load_dimension,
    merge_dimension_rows,
)
from tillhouse.plans.incremental import load_batch
from tillhouse.schemas import ARTICLES, CUSTOMERS

PROFILE_COLUMNS = ["customer_id", "age", "received_at"]


def test_load_dimension_is_noop_for_existing_keys_or_empty_input(spark, warehouse):
    columns = ["customer_id", "age"]
    for rows in ([("a", "20"), ("a", "30"), (None, "40")], [("a", "50")], []):
        dimension_df = load_dimension(
            warehouse, CUSTOMERS, make_source_df(spark, columns, rows)
        )
        assert collect_tuples(dimension_df, *columns) == [("a", 20.0)]


def test_load_batch_continues_sale_ids_adds_dates_and_is_idempotent(spark, warehouse):
    old_batch = make_sources(spark, [("2024-01-01", "a", "1", "1")] * 2)
    new_batch = make_sources(
        spark, [("2024-01-01", "b", "1", "2"), ("2023-05-05", "a", "2", "3")]
    )
    assert load_batch(warehouse, "old", old_batch) == range(1, 3)
    old_files = set(warehouse.read("fact_sales").inputFiles())

    assert (
        load_batch(warehouse, "new", new_batch)
        == load_batch(warehouse, "new", new_batch)
        == range(3, 5)
    )

    facts_df = warehouse.read("fact_sales")
    assert sorted(collect_tuples(facts_df, "sale_id", "price")) == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 3),
    ]
    assert old_files < set(facts_df.inputFiles())
    dates = sorted(collect_tuples(warehouse.read("dim_date"), "date_id"))
    assert dates == [(date(2023, 5, 5),), (date(2024, 1, 1),)]


def test_add_batch_updates_only_affected_months_from_unrounded_totals(spark, warehouse):
    initial_sales = [("2024-01-05", "a", "1", "1"), ("2024-02-05", "a", "1", "0.004")]
    late_sales = [("2024-02-06", "a", "1", "0.004"), ("2024-02-07", "b", "1", "0")]
    late_sales += [("0001-01-09", "a", "1", "2")]
    monthly_report.start_report(warehouse, make_star(spark, initial_sales))
    old_files = set(warehouse.read(monthly_report.TOTALS_TABLE).inputFiles())
    for _ in range(2):
        monthly_report.add_batch(warehouse, "late", make_star(spark, late_sales))

    assert collect_tuples(monthly_report.read_report(warehouse)) == [
        (1, 1, "January", 1, 1, 2.0, 2.0, 1),
        (2024, 1, "January", 1, 1, 1.0, 1.0, 0),
        (2024, 2, "February", 3, 2, 0.01, 0.0027, 2),
    ]
    new_files = (
        set(warehouse.read(monthly_report.TOTALS_TABLE).inputFiles()) - old_files
    )
    written_months = collect_tuples(spark.read.parquet(*new_files), "month_start")
    assert sorted(written_months) == [(date.min,), (date(2024, 2, 1),)]


def test_upsert_overwrites_only_supplied_columns_and_is_idempotent(spark, warehouse):
    columns = ["article_id", "prod_name", "section_no"]
    articles_df = make_source_df(spark, columns, [("1", "old", "5"), ("2", "b", "6")])
    load_dimension(warehouse, ARTICLES, articles_df)
    early_ts = datetime(2025, 1, 1)
    late_ts = datetime(2025, 1, 2)
    updates = [
        ("1", None, late_ts),
        ("01", "early", early_ts),
        ("2", "b", late_ts),
        ("3", "c", late_ts),
    ]
    updates_df = make_source_df(
        spark, ["article_id", "prod_name", "received_at"], updates
    )
    expected_values = [
        ("0000000001", "Unknown", 5),
        ("0000000002", "b", 6),
        ("0000000003", "c", None),
    ]
    for outcomes in (["updated", "unchanged", "inserted"], ["unchanged"] * 3):
        result_df = upsert_dimension(warehouse, ARTICLES, updates_df)
        expected = [(*row, outcome) for row, outcome in zip(expected_values, outcomes)]
        assert sorted(collect_tuples(result_df, *columns, "outcome")) == expected


def test_upsert_recomputes_age_group_and_changes_nothing_on_failure(spark, warehouse):
    load_dimension(
        warehouse,
        CUSTOMERS,
        make_source_df(spark, ["customer_id", "age"], [("a", "20")]),
    )
    updates_df = make_source_df(
        spark, PROFILE_COLUMNS, [("a", "60", datetime(2025, 1, 1))]
    )
    with pytest.raises(Exception, match="disk full"):
        upsert_dimension(
            warehouse, CUSTOMERS, updates_df.where("raise_error('disk full') IS NULL")
        )
    assert collect_tuples(warehouse.read("dim_customers"), "age_group") == [("18-24",)]
    assert collect_tuples(
        upsert_dimension(warehouse, CUSTOMERS, updates_df), "age_group"
    ) == [("55+",)]


def test_scd2_history_is_unaffected_by_batch_boundaries_or_replays(spark, warehouse):
    customers_df = make_source_df(spark, ["customer_id", "age"], [("a", "20")])
    init_history(warehouse, load_dimension(warehouse, CUSTOMERS, customers_df))
    first_batch = [
        ("a", "21", datetime(2025, 1, 1)),
        ("a", "30", datetime(2025, 1, 2, 8)),
    ]
    second_batch = [
        ("a", "60", datetime(2025, 1, 2, 9)),
        ("a", None, datetime(2025, 1, 5)),
    ]
    for batch in (first_batch, second_batch, second_batch):
        history_df = merge_profiles(
            warehouse, make_source_df(spark, PROFILE_COLUMNS, batch)
        )
    assert sorted(
        collect_tuples(history_df, "version_no", "age_group", "valid_from", "valid_to")
    ) == [
        (1, "18-24", None, date(2025, 1, 2)),
        (2, "55+", date(2025, 1, 2), date(2025, 1, 5)),
        (3, "Unknown", date(2025, 1, 5), None),
    ]


def test_keys_stay_unique_when_merge_is_rerun(spark, warehouse):
    load_dimension(warehouse, ARTICLES, make_source_df(spark, ["article_id"], [("1",)]))
    incoming_df = make_source_df(spark, ["article_id"], [("01",), ("2",), ("02",)])
    for expected in (["existing", "inserted", "repeated"], ["existing"] * 3):
        txn = warehouse.begin()
        outcomes = sorted(
            collect_tuples(
                merge_dimension_rows(txn, ARTICLES, incoming_df), "line_no", "outcome"
            )
        )
        txn.commit()
        assert [outcome for _, outcome in outcomes] == expected
        assert warehouse.read("dim_articles").count() == 2


def test_load_deliveries_loads_files_once_in_order_and_logs_status(spark, warehouse):
    load_batch(
        warehouse, "start", make_sources(spark, [("2024-01-01", "ann", "1", "1")])
    )
    # Synthetic test data.
    header = "price,t_dat,article_id,customer_id\n"
    sales_csv = (
        header
        + "2,2024-02-01,2,bo\n2,2024-02-01,2,bo\n9,2024-02-02,1,nobody\nfree,,1,ann\n"
    )
    deliveries = [
        ("transactions", sales_csv),
        ("articles", "article_id\n01\n2\n02\n"),
        ("customers", "customer_id\nbo\n"),
        ("transactions", sales_csv),
        ("transactions", header + "0.5,2024-01-01,1,ann\n"),
        ("articles", None),
        ("returns", "article_id\n3\n"),
        ("customers", "name\ncy\n"),
    ]
    rows = [
        (n, source, f"{n}.csv", csv_text)
        for n, (source, csv_text) in enumerate(deliveries)
    ]
    files_df = make_df(spark, "file_id source_name file_name csv_text", rows)
    for _ in range(2):
        load_log_df = delivered_files.load_deliveries(warehouse, files_df)
        assert [row[2:] for row in sorted(collect_tuples(load_log_df))] == [
            ("loaded", 2, 2, 4.0),
            ("loaded", 1, None, None),
            ("loaded", 1, None, None),
            ("duplicate", 0, None, None),
            ("loaded", 1, 4, 0.5),
            ("empty", 0, None, None),
            ("rejected", 0, None, None),
            ("rejected", 0, None, None),
        ]
    facts = sorted(
        collect_tuples(warehouse.read("fact_sales"), "sale_id", "source_file")
    )
    assert facts[1:] == [(2, "0.csv"), (3, "0.csv"), (4, "4.csv")]
    rejects = collect_tuples(
        warehouse.read(delivered_files.QUARANTINE_TABLE),
        "file_id",
        "record_no",
        "reason",
    )
    assert sorted(rejects) == [(0, 3, "unknown_customer"), (0, 4, "bad_date")]
