"""Tests comparing the Jaccard similarity join with a brute-force all-pairs search."""

import random
from itertools import combinations

import pytest

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_with_max_partition_size,
    tokenize_words,
)
from tillhouse.llm import jaccard_join as joining
from tillhouse.llm.chosen_path import ChosenPath


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def brute_force_jaccard_join(rows):
    def get_shingles(text):
        words = tokenize_words(text)
        return set(zip(*(words[offset:] for offset in range(5)))) or {
            tuple(words) or text
        }

    shingles = {
        i: get_shingles(text) for i, (_, text) in enumerate(rows) if text is not None
    }
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            degrees[left] += 1
            degrees[right] += 1
            merged = clusters[left] | clusters[right]
            for i in merged:
                clusters[i] = merged
    member_ids = [{rows[i][0] for i in members} - {None} for members in clusters]
    return [
        (row[0], min(ids, default=None), n)
        for row, ids, n in zip(rows, member_ids, degrees)
    ]


def test_clusters_and_degrees_match_brute_force_across_splits_tiles_and_cores(
    spark, monkeypatch
):
    monkeypatch.setattr(joining, "BLOCK_WEIGHT", 12_000)
    base = generate_text(0, 200)
    prefix = generate_text(1, 70)
    chain_words = generate_text(2, 400).split()
    texts = [apply_random_edits(base, n, n % 7) for n in range(150)]
    texts += [f"{prefix} {generate_text(n, 40)}" for n in range(10, 130)]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 120, 10)]
    texts += [
        generate_text(3, 104),
        generate_text(3, 84),
        generate_text(4, 104),
        generate_text(4, 83),
        "Said, TWICE!",
        "",
        None,
    ]
    rows = [
        *zip(random.Random(0).sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
    ]
    result_df = joining.jaccard_join(
        make_documents_df(spark, rows), path=ChosenPath(bucket_limit=24)
    )
    assert_same_rows(collect_tuples(result_df), brute_force_jaccard_join(rows))


def test_keeps_one_row_per_cluster_and_skips_pairwise_comparison_of_dense_cluster(
    spark, monkeypatch
):
    tiles, make_tiles = [], joining._tiles
    monkeypatch.setattr(
        joining, "_tiles", lambda *args: tiles.append(make_tiles(*args)) or tiles[0]
    )
    base = generate_text(0, 200)
    rows = [
        (n, apply_random_edits(base, n, n % 2)) for n in range(3000)
    ] + EDGE_CASE_ROWS[:-1]
    docs = make_documents_df(spark, rows)
    deduplicated_df = joining.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text"),
        {rows[0], *EDGE_CASE_ROWS[:-1]},
    )
    assert tiles[0].count() == 0


def test_large_duplicate_clusters_and_null_texts_are_distributed_across_partitions(
    spark, monkeypatch, settings, no_broadcasts
):
    settings("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(joining, "BLOCK_WEIGHT", 100_000)
    base = generate_text(0, 200)
    duplicate = generate_text(1, 20)
    texts = (
        [duplicate] * 1000
        + [None] * 1000
        + [apply_random_edits(base, n, 1) for n in range(600)]
    )
    actual, max_partition_size = collect_with_max_partition_size(
        joining.jaccard_join(make_documents_df(spark, enumerate(texts)))
    )
    expected = (
        [(0, 999)] * 1000 + [(n, 0) for n in range(1000, 2000)] + [(2000, 599)] * 600
    )
    assert sorted(actual) == [(n, *values) for n, values in enumerate(expected)]
    assert max_partition_size < 1000


def test_empty_input_returns_no_rows(spark):
    assert joining.jaccard_join(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1])
def test_uses_minimum_runs_to_reach_target_recall(threshold):
    path = ChosenPath(threshold)
    runs = path.runs_for(depth=8)
    assert path.recall(runs - 1, 8) < path.target_recall <= path.recall(runs, 8)
