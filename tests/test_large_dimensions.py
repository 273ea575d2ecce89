"""Tests that shuffles of purchases are minimized when dimensions are too large to broadcast."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, xxhash64

from tests.helpers import (
    make_df,
    get_physical_plan,
    make_star,
    make_source_df,
    collect_tuples,
)
from tillhouse.models import sales_channel
from tillhouse.operators import lookup
from tillhouse.operators.constraints import ConstraintError
from tillhouse.operators.star import Star
from tillhouse.operators.triage import validate_source_transactions
from tillhouse.plans.load import FullLoad, LoadOptions
from tillhouse.queries.workspace import round_trip_csv
from tillhouse.schemas import TRANSACTIONS, SourceRows
from tillhouse.sources.csv_source import SourceRoots, read_source, write_sources
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.sales import STREAMED_SALES_TABLE, read_streamed_facts

PURCHASES = [
    ("a", "1"),
    ("a", "9"),
    ("z", "1"),
    (None, "1"),
    ("a", None),
    ("b", "2"),
    ("b", "2"),
]
SALES = [(1, "a"), (2, "b"), (3, "b")]


@pytest.fixture
def sources(spark, settings):
    """Return sources with valid sales, orphans and duplicate IDs, all too large to broadcast."""
    settings("spark.sql.autoBroadcastJoinThreshold", 1)
    return SourceRows(
        make_source_df(spark, ["article_id"], [("1",), ("2",), ("02",), (None,)]),
        make_source_df(spark, ["customer_id"], [("a",), ("b",), ("b",), (None,)]),
        make_source_df(
            spark,
            TRANSACTIONS.fields,
            [("2024-01-01", *ids, "1", "1") for ids in PURCHASES],
        ),
    )


def has_hash_shuffle(df):
    return "Exchange hashpartitioning" in get_physical_plan(df)


def test_transactions_are_validated_without_shuffle(sources):
    validated_df = validate_source_transactions(sources)
    assert not has_hash_shuffle(validated_df)
    assert sorted(
        collect_tuples(validated_df, "line_no", "has_article", "has_customer", "reason")
    ) == [
        (1, True, True, None),
        (2, False, True, "unknown_article"),
        (3, True, False, "unknown_customer"),
        (4, True, False, "no_customer_id"),
        (5, False, True, "no_article_id"),
        (6, True, True, None),
        (7, True, True, None),
    ]


def get_last_join_key(df):
    return re.search(r"Join \[(\w+)", get_physical_plan(df))[1]


def test_enriched_sales_are_shuffled_only_for_dimension_joins(sources):
    enriched_df = Star.from_sources(sources).enriched()
    assert get_last_join_key(
        enriched_df
    ) == "article_id" and "row_number" not in get_physical_plan(enriched_df)
    assert sorted(collect_tuples(enriched_df, "sale_id", "customer_id")) == SALES


def test_orphans_are_filtered_from_sales_without_shuffle(sources):
    star = Star.from_sources(sources)
    assert not has_hash_shuffle(star.sales())
    assert sorted(collect_tuples(star.sales(), "line_no")) == [(1,), (6,), (7,)]
    filtered_star = replace(star, customers=star.customers.where("customer_id = 'a'"))
    assert collect_tuples(filtered_star.sales(), "line_no") == [(1,)]


def test_unmatched_keys_over_size_limit_are_not_broadcast(sources, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_COUNTED_BYTES", 10)
    sales_df = Star.from_sources(sources).sales()
    assert "Broadcast" not in get_physical_plan(sales_df)
    assert sorted(collect_tuples(sales_df, "line_no")) == [(1,), (6,), (7,)]


def test_full_load_assigns_sale_ids_without_window(sources, warehouse, monkeypatch):
    plans, original_append = [], Transaction.append

    def append_spy(txn, table, df, **options):
        plans.append(get_physical_plan(df))
        return original_append(txn, table, df, **options)

    monkeypatch.setattr(Transaction, "append", append_spy)
    FullLoad(warehouse, sources).run()
    assert len(plans) == 1 and "row_number" not in plans[0]
    assert (
        sorted(collect_tuples(warehouse.read("fact_sales"), "sale_id", "customer_id"))
        == SALES
    )


@pytest.mark.parametrize("limit", [None, 3])
def test_compressed_source_preserves_row_order(spark, sources, tmp_path, limit):
    roots = SourceRoots(str(tmp_path), str(tmp_path))
    write_sources(roots, [(TRANSACTIONS, sources.transactions)], compression="gzip")
    assert list(tmp_path.glob("*/*.csv.gz"))
    df = read_source(spark, str(tmp_path), TRANSACTIONS, limit=limit)
    assert (
        collect_tuples(df.orderBy("line_no"), "customer_id", "article_id")
        == PURCHASES[:limit]
    )


def test_streamed_facts_avoid_sale_id_shuffle_and_exclude_other_loads(
    spark, sources, warehouse
):
    FullLoad(warehouse, sources).run()
    txn = warehouse.begin()
    txn.append(
        STREAMED_SALES_TABLE, make_df(spark, "sale_id line_no", [(1, 10), (3, 30)])
    )
    facts_df = read_streamed_facts(txn)
    assert "hashpartitioning(sale_id" not in get_physical_plan(facts_df)
    assert sorted(collect_tuples(facts_df, "line_no", "customer_id")) == [
        (10, "a"),
        (30, "b"),
    ]


def test_csv_round_trip_numbers_rows_without_window(sources):
    df = round_trip_csv(sources.transactions, TRANSACTIONS)
    assert "row_number" not in get_physical_plan(df)
    expected = [(row_no, *ids) for row_no, ids in enumerate(PURCHASES, 1)]
    assert sorted(collect_tuples(df, "row_no", "customer_id", "article_id")) == expected


def test_strict_load_fails_on_invalid_dimensions_without_orphan_files(
    spark, sources, warehouse
):
    invalid_price_df = make_source_df(
        spark, TRANSACTIONS.fields, [("2024-01-01", "a", "1", "1e9", "1")]
    )
    load = FullLoad(
        warehouse,
        sources._replace(transactions=invalid_price_df),
        LoadOptions(strict=True),
    )
    with pytest.raises(ConstraintError) as exc_info:
        load.run()
    assert exc_info.value.violations == [
        ("articles", "article_id", "not_null", 1),
        ("customers", "customer_id", "not_null", 1),
        ("transactions", "price", "range", 1),
    ]
    assert warehouse.unused_folders() == []


def test_only_hot_key_sales_are_joined_to_baskets(spark, monkeypatch):
    transactions = [
        (
            f"2024-01-0{1 + n % 7}",
            "aaabc"[n % 5],
            f"{n % 2}",
            "1",
            ("1", "2", None)[n % 3],
        )
        for n in range(100)
    ]
    star = make_star(spark, transactions)
    join_row_counts = []

    def lookup_spy(df, table, on, **options):
        if "customer_id" in on:
            join_row_counts.append(df.count())
        return lookup.lookup(df, table, on, **options)

    def fit_logistic_stub(examples, features, label):
        return array(*features)

    def collect_features(hot_customer_ids):
        hashes_df = make_df(spark, "id", list(hot_customer_ids)).select(xxhash64("id"))
        hot_keys = lookup.RecordedHotKeys(
            [value for (value,) in collect_tuples(hashes_df)]
        )
        monkeypatch.setattr(sales_channel, "HotKeys", lambda *_: hot_keys)
        return sorted(collect_tuples(sales_channel.infer_sales_channel(star)))

    monkeypatch.setattr(sales_channel, "lookup", lookup_spy)
    monkeypatch.setattr(sales_channel, "fit_logistic", fit_logistic_stub)
    assert collect_features("b") == collect_features("abc")
    assert join_row_counts == [20, 100]


def test_foreign_key_check_coalesces_partitions_and_shuffles_each_side_once(
    spark, sources, monkeypatch
):
    plans = []
    original_materialize = lookup.materialize

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(lookup, "materialize", materialize_spy)
    assert sorted(collect_tuples(Star.from_sources(sources).sales(), "line_no")) == [
        (1,),
        (6,),
        (7,),
    ]
    (plan,) = plans
    shuffle_keys = sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan))
    assert shuffle_keys == ["article_id", "article_id", "customer_id", "customer_id"]
    assert plan.count(f"Coalesce {spark.sparkContext.defaultParallelism}") == 2
