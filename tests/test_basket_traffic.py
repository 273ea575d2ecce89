"""Test that basket analyses minimize shuffles of basket rows."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.helpers import (
    make_df,
    get_physical_plan,
    make_sources,
    make_star,
    make_source_df,
    collect_tuples,
)
from tillhouse.analytics import baskets
from tillhouse.operators import cooccurrence, itemsets, lookup, star
from tillhouse.operators.cooccurrence import ItemGroups, join_item_attributes

BASKETS = ["abc", "abc", "ab", "bc", "cd", "d", "abcdefg"]


@pytest.fixture
def rows(spark, settings):
    """Return one row per basket item, with the broadcast threshold set too low for any table."""
    settings("spark.sql.autoBroadcastJoinThreshold", 1)
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(BASKETS) for item in basket
    ]
    return make_df(spark, "number item", basket_items)


@pytest.fixture
def stored(monkeypatch):
    """Capture intermediate DataFrames in the order they are materialized."""
    materialized_dfs = []
    materialize = cooccurrence.materialize

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(cooccurrence, "materialize", materialize_spy)
    return materialized_dfs


def test_large_group_does_not_reshuffle_small_groups(rows, stored):
    groups = ItemGroups.of(rows, ["number"], 3)
    row_counts = [df.count() for df in stored]
    assert row_counts[0] == 20 and max(row_counts[1:]) == 7
    assert get_physical_plan(groups.small).count("Exchange hashpartitioning") == 1
    assert sorted(
        "".join(members) for (members,) in collect_tuples(groups.small)
    ) == sorted(BASKETS[:-1])
    assert sorted(collect_tuples(groups.large)) == [
        (6, item, 7) for item in BASKETS[-1]
    ]


def test_hash_collision_does_not_merge_groups(spark):
    ids_df = spark.range(300_000).selectExpr("md5(string(id)) AS id")
    by_hash_df = ids_df.groupBy(F.hash("id")).agg(F.min("id"), F.max("id"))
    _, id_a, id_b = by_hash_df.toDF("hash", "one", "other").where("one < other").first()
    basket_items = [(id_a, "a"), (id_a, "b"), (id_b, "c"), (id_b, "d")]
    groups = ItemGroups.of(make_df(spark, "number item", basket_items), ["number"], 3)
    assert groups.large is None
    assert sorted(collect_tuples(groups.pairs(1))) == [("a", "b", 1), ("c", "d", 1)]


def test_pair_counts_are_partitioned_by_first_item_except_for_hot_keys(
    rows, monkeypatch
):
    monkeypatch.setattr(lookup, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(lookup, "HOT_VALUES", 1)
    pairs_df = ItemGroups.of(rows, ["number"]).pairs(1)
    assert re.search(
        r"Exchange hashpartitioning\(item#\d+, \d+\)", get_physical_plan(pairs_df)
    )
    all_pairs = [pair for basket in BASKETS for pair in combinations(basket, 2)]
    assert sorted(collect_tuples(pairs_df)) == sorted(
        (*pair, all_pairs.count(pair)) for pair in set(all_pairs)
    )


@pytest.mark.parametrize(
    "analysis, found",
    [
        (baskets.article_centrality, 2),
        (baskets.article_families, 130),
        (baskets.article_communities, 2),
        (baskets.frequent_article_sets, 1),
        (baskets.articles_bought_together, 1),
    ],
)
def test_bulk_order_does_not_rematerialize_all_sales(spark, stored, analysis, found):
    purchases = [("2024-01-01", "bulk", str(n), "1") for n in range(130)]
    purchases += [
        ("2024-01-01", f"both{n}", item, "1") for n in range(10) for item in "12"
    ]
    purchases += [("2024-01-01", f"one{n}", "3", "1") for n in range(20)]
    assert analysis(make_star(spark, purchases)).count() == found
    row_counts = [df.count() for df in stored if "customer_id" in df.columns]
    assert row_counts[0] == 170 and max(row_counts[1:]) == 130


@pytest.mark.parametrize(
    "counted_bytes, most_sent", [(lookup.MAX_COUNTED_BYTES, 3), (0, 13)]
)
def test_only_baskets_that_could_contain_an_itemset_are_joined(
    rows, monkeypatch, counted_bytes, most_sent
):
    lookup_row_counts = []

    def lookup_spy(df, *args, **kwargs):
        if "members" in df.columns:
            lookup_row_counts.append(df.count())
        return lookup.lookup(df, *args, **kwargs)

    monkeypatch.setattr(itemsets, "lookup", lookup_spy)
    monkeypatch.setattr(lookup, "MAX_COUNTED_BYTES", counted_bytes)
    groups = ItemGroups.of(rows, ["number"]).stored()
    itemsets_df = itemsets.find_frequent_itemsets(
        groups, join_item_attributes(groups.pairs(3), groups.support()), 3, 3
    )
    assert collect_tuples(itemsets_df.where("size(items) = 3")) == [
        (["a", "b", "c"], 3)
    ]
    assert max(lookup_row_counts) == most_sent


@pytest.mark.parametrize(
    "analysis, found",
    [
        (baskets.article_families, 3),
        (baskets.article_communities, 2),
        (baskets.articles_bought_together, 1),
    ],
)
def test_baskets_are_grouped_by_bigint_customer_keys(spark, stored, analysis, found):
    purchases = [
        ("2024-01-01", f"both{n}", item, "1") for n in range(5) for item in "12"
    ]
    purchases += [("2024-01-01", f"one{n}", "3", "1") for n in range(10)]
    assert analysis(make_star(spark, purchases)).count() == found
    assert {dict(df.dtypes).get("customer_id") for df in stored} == {"bigint", None}


@pytest.mark.parametrize("known, shared", [(["a", "b", "cc"], 3), (["a", "cc"], 2)])
def test_hash_collision_does_not_merge_customers(spark, monkeypatch, known, shared):
    monkeypatch.setattr(star, "_short_id", length)
    items_by_customer = {"a": "12", "b": "123", "cc": "12"}
    purchases = [
        ("2024-01-01", customer, item, "1")
        for customer in items_by_customer
        for item in items_by_customer[customer]
    ]
    customers_df = make_source_df(spark, ["customer_id"], zip(known))
    sources = make_sources(spark, purchases)._replace(customers=customers_df)
    pairs_df = baskets.articles_bought_together(
        star.Star.from_sources(sources), min_baskets=1
    )
    b_only_pair_counts = [(1,), (1,)] if "b" in known else []
    assert sorted(collect_tuples(pairs_df, "pair_baskets")) == [
        *b_only_pair_counts,
        (shared,),
    ]


def test_shuffle_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "ROWS_PER_TASK", 10)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    items_df = spark.range(10 * num_partitions).selectExpr(
        "id DIV 2 AS number", "id % 2 AS item"
    )
    small_groups_df = ItemGroups.of(items_df, ["number"]).small
    _, pre_shuffle_plan = re.split(
        rf"hashpartitioning\(number#\d+L, {num_partitions}\)",
        get_physical_plan(small_groups_df),
    )
    assert "collect_set" not in pre_shuffle_plan
    assert collect_tuples(small_groups_df) == [([0, 1],)] * 5 * num_partitions


def test_baskets_encode_article_ids_as_integers(spark, stored):
    purchases = [
        ("2024-01-01", f"both{n}", item, "1")
        for n in range(5)
        for item in ("1", "gift")
    ]
    pairs_df = baskets.articles_bought_together(make_star(spark, purchases))
    assert collect_tuples(pairs_df) == [("0000000001", "000000gift", 5, 1.0, 1.0, 1.0)]
    dtypes = {dtype for df in stored for _, dtype in df.dtypes}
    assert "array<int>" in dtypes and not dtypes & {"string", "array<string>"}


@pytest.mark.parametrize("counted_bytes", [lookup.MAX_COUNTED_BYTES, 0])
def test_article_ids_of_any_format_round_trip(spark, monkeypatch, counted_bytes):
    monkeypatch.setattr(lookup, "MAX_COUNTED_BYTES", counted_bytes)
    # Synthetic IDs: several parse to the same number or overflow an integer.
    ids = [
        "0000000000",
        "0000000001",
        "00000000001",
        "+000000001",
        "-000000001",
        "0000000001\n",
    ]
    ids += [" 000000001", "000000000١", "1999999999", "2147483648", "gift-voucher"]
    star_schema = make_star(
        spark,
        [("2024-01-01", customer, item, "1") for customer in "ab" for item in ids],
    )
    pairs = collect_tuples(baskets.articles_bought_together(star_schema, 2))
    assert sorted(pairs) == [
        (*pair, 2, 1.0, 1.0, 1.0) for pair in combinations(sorted(ids), 2)
    ]
    expected_itemsets = [
        ("|".join(itemset), size, 2)
        for size in (2, 3)
        for itemset in combinations(sorted(ids), size)
    ]
    assert sorted(
        collect_tuples(baskets.frequent_article_sets(star_schema, 2, 3))
    ) == sorted(expected_itemsets)


def test_support_is_computed_once_even_with_a_large_group(rows, stored):
    groups = ItemGroups.of(rows, ["number"], 3).stored()
    assert sorted(collect_tuples(groups.pairs(4))) == [("a", "b", 4), ("b", "c", 4)]
    assert dict(collect_tuples(groups.support())) == {
        item: "".join(BASKETS).count(item) for item in "abcdefg"
    }
    assert "Exchange" not in get_physical_plan(groups.support())
    assert sum("support" in df.columns for df in stored) == 1
