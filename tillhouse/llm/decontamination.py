"""Detect passages that documents share with a benchmark, using winnowing.

Within each window of words, only the k-gram with the minimum hash is kept as a fingerprint
(Schleimer et al., SIGMOD 2003). Identical windows select the same k-gram, so joining both sides on
their fingerprints finds every shared window. Each fingerprint includes its context words, which are
used to verify and extend a match, so full texts are never shuffled and hash collisions are harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zip_with,
)

from tillhouse.llm.corpus import join_decisions, row_identity_columns
from tillhouse.llm.text import TokenizedTexts, apply_text_udf
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

# Caps the Bloom filter at 32 MB. A larger benchmark only lets more false positives reach the join.
_MAX_BLOOM_FILTER_WORDS = 1 << 22

# ``window`` is the window size that selected the k-gram, and ``place`` is its first word's index.
_FINGERPRINT_TYPE = (
    "struct<fingerprint: bigint, window: bigint, place: bigint, "
    "before: array<string>, gram: array<string>, after: array<string>>"
)
_WINNOWED_TYPE = f"struct<n_words: bigint, marks: array<{_FINGERPRINT_TYPE}>>"
_ARROW_FINGERPRINT_TYPE = pa.struct(
    dict.fromkeys(("fingerprint", "window", "place"), pa.int64())
    | dict.fromkeys(("before", "gram", "after"), pa.list_(pa.string()))
)
_ARROW_WINNOWED_TYPE = pa.struct(
    {"n_words": pa.int64(), "marks": pa.list_(_ARROW_FINGERPRINT_TYPE)}
)

_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: bigint, end: bigint>>)"

# Takes fingerprints, their texts' word counts and the window size; returns a mask of those to keep.
_FingerprintFilter = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def winnow(
    words: TokenizedTexts, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each window's minimum-hash k-gram, the rightmost on ties."""
    hashes = words.grams(gram)
    window_starts = words.runs(window)
    n_windows = max(len(words.starts) - window + 1, 0)
    min_hashes = hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int32)
    for step in range(1, window - gram + 1):
        candidates = hashes[step : step + n_windows]
        np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(step), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[window_starts + min_offsets[window_starts]] = True
    positions = np.flatnonzero(is_selected)
    return positions, hashes[positions].view(np.int64)


def _compute_fingerprints(
    windows: Sequence[int], gram: int, sieve: _FingerprintFilter, texts: pa.Array
) -> pa.Array:
    """Return each text's word count and the fingerprints that pass ``sieve``, with context words."""
    words = TokenizedTexts(texts)
    fingerprints = [[] for _ in range(len(texts))]
    bounds = words.bounds.tolist()
    for window in windows:
        gram_size = min(gram, window)
        positions, hashes = winnow(words, window, gram_size)
        text_indices = words.text_of[positions]
        keep_mask = sieve(hashes, words.counts[text_indices], window)
        for position, fingerprint, text_index in zip(
            *(a[keep_mask].tolist() for a in (positions, hashes, text_indices))
        ):
            n_before = min(window - gram_size, position - bounds[text_index])
            context = words.spelled(
                position - n_before,
                n_before + min(window, bounds[text_index + 1] - position),
            )
            parts = (
                context[:n_before][::-1],
                context[n_before : n_before + gram_size],
                context[n_before + gram_size :],
            )
            fingerprints[text_index].append(
                (fingerprint, window, position - bounds[text_index], *parts)
            )
    return pa.array(
        list(zip(words.counts.tolist(), fingerprints)), _ARROW_WINNOWED_TYPE
    )


def _fingerprint_benchmark(
    benchmark_df: DataFrame, window: int, gram: int
) -> DataFrame:
    def matches_item_window(
        _: np.ndarray, word_counts: np.ndarray, window_size: int
    ) -> np.ndarray:
        return np.minimum(word_counts, window) == window_size

    fingerprint_fn = partial(
        _compute_fingerprints, range(1, window + 1), gram, matches_item_window
    )
    fingerprints = inline(
        apply_text_udf(fingerprint_fn, "text", _WINNOWED_TYPE)["marks"]
    )
    return benchmark_df.select("item_id", fingerprints).drop("place").distinct()


def _build_bloom_filter(
    fingerprints_df: DataFrame, n_fingerprints: int
) -> _FingerprintFilter:
    """Build a Bloom filter over ``fingerprints_df``, sized for ``n_fingerprints`` entries."""
    n_slots = min(1 << (4 * n_fingerprints).bit_length(), _MAX_BLOOM_FILTER_WORDS)
    shifts = (40, 46, 52)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))" for shift in shifts
    )
    slots_df = fingerprints_df.selectExpr(
        f"fingerprint & {n_slots - 1} AS slot", f"{mask_expr} AS bits"
    )
    slot_masks = slots_df.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    bitset = np.zeros(n_slots, np.int64)
    bitset[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()

    def might_contain(fingerprints: np.ndarray, *_: object) -> np.ndarray:
        masks = np.bitwise_or.reduce(
            [1 << (fingerprints >> shift & 63) for shift in shifts]
        )
        return bitset[fingerprints & (n_slots - 1)] & masks == masks

    return might_contain


def _count_matching_words(context_col: str) -> Column:
    """Return the common prefix length of the document's and the item's ``context_col`` words."""
    matches = zip_with(
        context_col,
        f"item_{context_col}",
        lambda left, right: (left == right).eqNullSafe(True),
    )
    return array_position(array_append(matches, False), False) - 1


def _extend_matches(
    doc_fingerprints_df: DataFrame, item_fingerprints_df: DataFrame
) -> DataFrame:
    """Return ``row``, ``item_id`` and ``span`` for each match that extends to a full window."""
    item_fingerprints_df = item_fingerprints_df.withColumnsRenamed(
        {name: f"item_{name}" for name in ("before", "gram", "after")}
    )
    candidates_df = lookup(
        doc_fingerprints_df,
        item_fingerprints_df,
        ["fingerprint", "window"],
        spread_by=["row", "place"],
    )
    span = struct(
        (col("place") - _count_matching_words("before")).alias("start"),
        (col("place") + size("gram") + _count_matching_words("after")).alias("end"),
    )
    extended_df = candidates_df.where("gram = item_gram").withColumn("span", span)
    return extended_df.where("span.end - span.start >= window").select(
        "row", "item_id", "span"
    )


def _merge_spans(spans: Column) -> Column:
    """Sort the spans and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        merged_span = last_span.withField(
            "end", greatest(last_span["end"], span["end"])
        )
        preceding_spans = F.slice(acc, 1, size(acc) - 1)
        can_merge = span["start"] <= last_span["end"]
        return when(can_merge, array_append(preceding_spans, merged_span)).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), expr(_EMPTY_SPANS_SQL), merge_span)


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Find each document's overlap with the ``text`` of any ``item_id`` in ``benchmark_df``.

    Matches every occurrence of ``window`` consecutive words of an item, or of the whole item if it
    is shorter; ``gram`` affects only performance. Words are runs of digits, case-insensitive letters
    A-Z and non-ASCII characters. Returns ``doc_id``, ``text_hash``, ``n_words``, the matched word
    ``spans`` (zero-based ``start``, exclusive ``end``), their total length ``n_hit`` and ``item_ids``.

    Null and empty texts have no words on either side, and long texts are not truncated. Every row
    gets its own result, even with a null or duplicate id. Duplicate items count once; an item with a
    null id adds spans but is omitted from ``item_ids``. Extra columns are ignored, and an empty
    benchmark produces no matches.
    """
    if min(window, gram) < 1:
        raise ValueError("window and gram must be at least one word")
    item_fingerprints_df = materialize(
        _fingerprint_benchmark(benchmark_df, window, gram)
    )
    counts_by_window = dict(item_fingerprints_df.groupBy("window").count().collect())
    bloom_filter = _build_bloom_filter(
        item_fingerprints_df, sum(counts_by_window.values())
    )
    winnowed = apply_text_udf(
        partial(_compute_fingerprints, sorted(counts_by_window), gram, bloom_filter),
        "text",
        _WINNOWED_TYPE,
    )
    winnowed_df = materialize(
        docs_df.select(*row_identity_columns(), winnowed.alias("found"))
        .select("*", "found.*")
        .drop("found")
    )
    matches_df = (
        _extend_matches(
            winnowed_df.select("row", inline("marks")), item_fingerprints_df
        )
        .groupBy("row")
        .agg(
            collect_set("span").alias("spans"), collect_set("item_id").alias("item_ids")
        )
    )
    return (
        winnowed_df.join(matches_df, "row", "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            coalesce(_merge_spans(col("spans")), expr(_EMPTY_SPANS_SQL)).alias("spans"),
            coalesce(sort_array("item_ids"), array()).alias("item_ids"),
        )
        .withColumn(
            "n_hit",
            expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows of ``docs_df`` flagged by ``find_contamination``, preserving all columns."""
    contaminated_df = find_contamination(docs_df, benchmark_df, window).where(
        "n_hit > 0"
    )
    return join_decisions(
        docs_df,
        materialize(contaminated_df.select("doc_id", "text_hash").distinct()),
        "anti",
    )
