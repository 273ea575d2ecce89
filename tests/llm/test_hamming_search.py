"""Tests comparing multi-index hashing with a brute-force scan of all codes."""

import numpy as np
import pytest

from tests.helpers import collect_tuples
from tests.llm.corpora import assert_matches_sql, collect_with_max_partition_size, table
from tillhouse.llm import hamming_search, queries, result_sql
from tillhouse.llm.hamming_search import find_nearest_codes, sign_code


def make_codes_df(spark, rows, bits):
    vectors = table(
        spark, "id bigint, vector array<double>", rows, ("query", "value", "distance")
    )
    return vectors.withColumn("code", sign_code("vector", bits))


@pytest.mark.parametrize("bits, broadcast_bytes", [(12, 1 << 20), (70, 0)])
def test_neighbours_match_brute_force_with_ties_and_skewed_codes(
    spark, monkeypatch, bits, broadcast_bytes
):
    monkeypatch.setattr(hamming_search, "MAX_BROADCAST_BYTES", broadcast_bytes)
    vectors = np.random.default_rng(bits).normal(size=(600, bits))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    items = make_codes_df(
        spark, [*rows, rows[50], (None, rows[1][1]), (700, None), (750, [])], bits
    )
    expected = []
    for query in range(0, 600, 50):
        distances = ((vectors > 0) != (vectors[query] > 0)).sum(axis=1).tolist()
        top_k = sorted(
            (dist, item) for item, dist in enumerate(distances) if item != query
        )[:5]
        expected += [
            (query, rank, item, dist) for rank, (dist, item) in enumerate(top_k, 1)
        ]
    assert (
        sorted(
            collect_tuples(
                find_nearest_codes(items, items.where("id % 50 = 0"), bits, k=5)
            )
        )
        == expected
    )


def test_returns_all_items_when_fewer_than_k_and_encodes_missing_values_as_zero(spark):
    items = make_codes_df(spark, [(1, [1.0, 1.0, 1.0]), (2, [float("nan"), None])], 3)
    result_df = find_nearest_codes(items, items.where("id = 1"), 3, skip_own_id=False)
    assert sorted(collect_tuples(result_df)) == [(1, 1, 1, 0), (1, 2, 2, 3)]


def test_queries_with_same_code_are_distributed_across_partitions(
    spark, settings, no_broadcasts
):
    settings("spark.sql.adaptive.enabled", False)
    items = make_codes_df(spark, [(n, [1.0, -1.0]) for n in range(2000)], 2)
    actual, max_partition_size = collect_with_max_partition_size(
        find_nearest_codes(items, items, 2, k=1)
    )
    assert sorted(actual) == [(n, 1, 0 if n else 1, 0) for n in range(2000)]
    assert max_partition_size < 1000


def test_handles_empty_items_or_queries(spark):
    codes_df = make_codes_df(spark, [(1, [1.0])], 1)
    empty_df = make_codes_df(spark, [], 1)
    assert (
        find_nearest_codes(codes_df, empty_df, 1).collect()
        == find_nearest_codes(empty_df, codes_df, 1).collect()
        == []
    )


def test_nearest_embeddings_matches_reference_sql(spark, chain, chain_db):
    result_df = queries.nearest_embeddings(spark, chain)
    assert_matches_sql(result_df, chain_db, result_sql.NEAREST_EMBEDDINGS)
