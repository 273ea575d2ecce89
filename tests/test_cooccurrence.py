"""Test pair counts, frequent itemsets and set similarity against brute-force results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from tests.helpers import query_duckdb, make_df, collect_tuples
from tillhouse.operators import set_similarity
from tillhouse.operators.cooccurrence import ItemGroups, join_item_attributes
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.set_similarity import find_candidate_pairs, find_similar_pairs
from tillhouse.queries import analyses


def generate_random_groups():
    """Generate many small groups with duplicate items, and a few containing most of the items."""
    rng = random.Random(7)
    items = [f"i{n:02}" for n in range(30)]
    groups = [
        rng.choices(items, range(30, 0, -1), k=rng.randint(1, 6)) for _ in range(150)
    ]
    groups += [rng.sample(items, size) for size in (9, 12, 12, 17, 20, 25, 30)]
    return [*groups, ["i00"] * 40]


def make_groups(spark, groups, chunk_items):
    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    return ItemGroups.of(make_df(spark, "number item", rows), ["number"], chunk_items)


def count_frequent_itemsets(groups, size, min_support):
    counts = Counter(
        itemset
        for group in groups
        for itemset in combinations(sorted(set(group)), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


@pytest.mark.parametrize(
    "chunk_items, least", [(100, 3), (6, 1), (6, 4), (6, 10), (2, 4), (1, 10)]
)
def test_pair_counts_are_exact_for_any_large_group_threshold(spark, chunk_items, least):
    groups = generate_random_groups()
    item_groups = make_groups(spark, groups, chunk_items)
    expected = [
        (*pair, count)
        for pair, count in count_frequent_itemsets(groups, 2, least).items()
    ]
    assert sorted(collect_tuples(item_groups.pairs(least))) == sorted(expected)
    assert item_groups.count() == len(groups)
    assert {
        (item,): n for item, n in collect_tuples(item_groups.support())
    } == count_frequent_itemsets(groups, 1, 1)


def test_huge_group_is_probed_without_enumerating_its_pairs(spark):
    """Enumerating all pairs in the huge group would produce five billion rows."""
    huge_group_df = spark.range(100_000).selectExpr("0L AS number", "id AS item")
    small_groups_df = make_df(
        spark, "number item", [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)]
    )
    assert collect_tuples(
        ItemGroups.of(huge_group_df.union(small_groups_df), ["number"]).pairs(3)
    ) == [(1, 2, 3)]


@pytest.mark.parametrize("chunk_items", [100, 6])
def test_frequent_itemsets_are_exact(spark, chunk_items):
    groups = generate_random_groups()
    item_groups = make_groups(spark, groups, chunk_items).stored()
    itemsets_df = find_frequent_itemsets(
        item_groups,
        join_item_attributes(item_groups.pairs(5), item_groups.support()),
        5,
        4,
    )
    expected = [
        entry
        for size in (2, 3, 4)
        for entry in count_frequent_itemsets(groups, size, 5).items()
    ]
    assert any(len(items) == 4 for items, _ in expected)
    assert sorted(
        (tuple(items), count) for items, count in collect_tuples(itemsets_df)
    ) == sorted(expected)


def assert_similar_pairs_match(actual, memberships):
    members_by_item = defaultdict(set)
    for item, member in memberships:
        members_by_item[item].add(member)
    expected = set()
    for a, b in combinations(
        sorted(i for i in members_by_item if len(members_by_item[i]) >= 5), 2
    ):
        intersection_size = len(members_by_item[a] & members_by_item[b])
        union_size = (
            len(members_by_item[a]) + len(members_by_item[b]) - intersection_size
        )
        if 5 * intersection_size >= union_size:
            expected.add((a, b, intersection_size, intersection_size / union_size))
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) == len(expected) > 0


def test_includes_pairs_exactly_at_jaccard_threshold(spark):
    rows = [("too few", "0-2-0"), ("too few", "0-2-0")]
    for pair_id in range(15):
        for overlap in (2, 10, 600):
            members = [f"{pair_id}-{overlap}-{n}" for n in range(5 * overlap)]
            rows += [
                (f"a{pair_id}-{overlap}", member) for member in members[: 3 * overlap]
            ]
            rows += [
                (f"b{pair_id}-{overlap}", member) for member in members[2 * overlap :]
            ]
            rows += [
                (f"c{pair_id}-{overlap}", member)
                for member in members[2 * overlap + 1 :]
            ]
    pairs_df = find_similar_pairs(
        make_df(spark, "item member", rows), Fraction(1, 5), 5
    )
    assert_similar_pairs_match(collect_tuples(pairs_df), rows)


def test_similar_articles(spark, chain, chain_db):
    actual = collect_tuples(analyses.approx_similar_articles(spark, chain))
    purchases = query_duckdb(chain_db, "SELECT article_id, customer_id FROM facts")
    assert_similar_pairs_match(actual, purchases)


def test_rejects_thresholds_that_allow_a_match_on_one_shared_member(spark):
    with pytest.raises(ValueError, match="share two members"):
        find_similar_pairs(make_df(spark, "item member", [(1, 1)]), Fraction(1, 5), 3)


def test_two_resellers_buying_every_item_produce_no_candidates(spark):
    rows = [(item, f"{item}-{n}") for item in range(1000) for n in range(10)]
    rows += [(item, reseller) for item in range(1000) for reseller in ("one", "other")]
    assert (
        find_candidate_pairs(
            make_df(spark, "item member", rows), Fraction(1, 5), 5
        ).count()
        == 0
    )


def test_items_sharing_one_member_are_not_candidates(spark):
    rows = [
        (item, f"{a}-{b}") for a, b in combinations(range(31), 2) for item in (a, b)
    ]
    assert (
        find_candidate_pairs(
            make_df(spark, "item member", rows), Fraction(1, 5), 5
        ).count()
        == 0
    )


def test_similar_pairs_are_exact_across_item_lists_and_arrow_batches(
    spark, no_broadcasts, settings, monkeypatch
):
    monkeypatch.setattr(set_similarity, "LIST_ITEMS", 4)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [
        (item, group_id)
        for group_id, group in enumerate(generate_random_groups())
        for item in group
    ]
    pairs_df = find_similar_pairs(
        make_df(spark, "item member", rows), Fraction(1, 5), 5
    )
    assert_similar_pairs_match(collect_tuples(pairs_df), rows)
