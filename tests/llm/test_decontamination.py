"""Tests comparing winnowing-based decontamination with a brute-force sliding-window search."""

import random

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents_df,
    generate_text,
    table,
    tokenize_words,
)
from tillhouse.llm import corpus, queries, result_sql
from tillhouse.llm.decontamination import drop_contaminated, find_contamination, winnow
from tillhouse.llm.text import TokenizedTexts


def make_benchmark_df(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def brute_force_contamination(text, items):
    words = tokenize_words(text)
    windows = {}
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        for start in range(max(len(item) - 9, 1) if item else 0):
            windows.setdefault(tuple(item[start : start + 10]), set()).add(item_id)
    for width in set(map(len, windows)):
        for start in range(len(words) - width + 1):
            if item_ids := windows.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                matched_ids |= item_ids - {None}
    return len(words), len(hit_positions), sorted(matched_ids), sorted(hit_positions)


@pytest.mark.parametrize("gram", [2, 7])
def test_find_contamination_matches_brute_force(spark, no_broadcasts, gram):
    rng = random.Random(gram)

    def make_random_text(length):
        # The tiny vocabulary produces many hash ties within a window and many near matches.
        return "".join(
            rng.choice(["a ", "A, ", "a\n", "é ", "é-"]) for _ in range(length)
        )

    items = [
        (n, make_random_text(length))
        for n, length in enumerate((7, 8, 9, 10, 11, 25, 40))
    ]
    items += [
        items[4],
        (None, "Another text"),
        (20, None),
        (21, "..."),
        (22, "w976 w0"),
        (23, "a " * 30),
    ]
    rows = [(n, make_random_text(n)) for n in range(120)] + EDGE_CASE_ROWS
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), gram=gram
    )
    assert_same_rows(
        [
            (*row[:4], [position for span in row[4] for position in range(*span)])
            for row in collect_tuples(
                result_df, "doc_id", "n_words", "n_hit", "item_ids", "spans"
            )
        ],
        [(doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows],
    )


def test_winnowing_density_is_two_fifths_with_four_ngrams_per_window():
    positions, _ = winnow(
        TokenizedTexts(pa.array([generate_text(1, 20_000)])), window=10, gram=7
    )
    assert len(positions) / 20_000 == pytest.approx(0.4, abs=0.02)


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_DECISIONS", broadcast_limit)
    docs = make_documents_df(spark, EDGE_CASE_ROWS[:-1])
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, "another text"), (2, "without an id")])
    )
    assert clean_df.columns == docs.columns
    assert_same_rows(collect_tuples(clean_df, "doc_id", "text"), EDGE_CASE_ROWS[:5])


def test_handles_empty_documents_or_benchmark(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_tuples(result_df, "n_words", "n_hit", "spans", "item_ids") == [
        (2, 0, [], [])
    ]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_benchmark_overlap_matches_reference_sql(spark, chain, chain_db):
    assert_matches_sql(
        queries.benchmark_overlap(spark, chain), chain_db, result_sql.BENCHMARK_OVERLAP
    )
