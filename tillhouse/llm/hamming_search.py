"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi et al., TPAMI 2014).

A code is split into m segments and indexed by each. Two codes that differ in fewer than
m * (r + 1) bits differ in at most r bits of some segment. The search therefore probes increasing
radii around a query's segments, verifies candidates against the full code, and stops for that query
as soon as its k-th smallest distance is within the range already searched.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_set,
    dense_rank,
    explode,
    expr,
    get,
    inline_outer,
    isnan,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

# Broadcast the probes up to this size. Above it, use a sort-merge join with the index.
MAX_BROADCAST_BYTES = 8 << 20


class _Segment(NamedTuple):
    """A range of ``width`` bits starting at bit ``low`` in one ``word`` of a code."""

    word: int
    low: int
    width: int

    def of(self, code: str) -> str:
        return f"(shiftrightunsigned({code}[{self.word}], {self.low}) & {(1 << self.width) - 1}L)"


def sign_code(vector: Column | str, n_bits: int) -> Column:
    """Encode a vector as a binary code, 64 bits per long, setting a bit for each positive element.

    Null, NaN and missing elements map to 0. A null or empty vector has a null code.
    """

    def encode_bit(value: Column, position: Column) -> Column:
        bit_mask = call_function("shiftleft", lit(1).cast("bigint"), position)
        return when((value > 0) & ~isnan(value), bit_mask).otherwise(0)

    chunks = (
        F.slice(vector, offset + 1, min(64, n_bits - offset))
        for offset in range(0, n_bits, 64)
    )
    zero = lit(0).cast("bigint")
    words = (
        aggregate(transform(chunk, encode_bit), zero, lambda acc, x: acc.bitwiseOR(x))
        for chunk in chunks
    )
    return when(size(vector) > 0, array(*words))


def _plan_segments(n_bits: int, n_codes: int) -> list[_Segment]:
    """Plan segments with no more values than there are codes, so probing costs at most a scan."""
    max_width = max(n_codes.bit_length() - 1, 2)
    segments = []
    for word_index, offset in enumerate(range(0, n_bits, 64)):
        word_bits = min(64, n_bits - offset)
        n_segments = math.ceil(word_bits / max_width)
        boundaries = [word_bits * i // n_segments for i in range(n_segments + 1)]
        segments += [
            _Segment(word_index, low, high - low) for low, high in pairwise(boundaries)
        ]
    return segments


def _explode_segments(
    rows: DataFrame, code: str, segments: list[_Segment]
) -> DataFrame:
    stack_args = ", ".join(
        f"{i}, {segment.width}, {segment.of(code)}"
        for i, segment in enumerate(segments)
    )
    return rows.selectExpr(
        "*", f"stack({len(segments)}, {stack_args}) AS (segment, width, value)"
    )


def _generate_probes(
    queries_df: DataFrame, segments: list[_Segment], radius: int
) -> DataFrame:
    """Generate each ``value`` exactly ``radius`` bits from a segment that can improve ``bound``."""
    probes_df = _explode_segments(
        queries_df.select("query", "bound"), "query", segments
    )
    probes_df = probes_df.where(f"{radius * len(segments)} + segment <= bound")
    for _ in range(radius):
        probes_df = (
            probes_df.where("width > 0")
            .withColumn("width", expr("explode(sequence(0, width - 1))"))
            .withColumn("value", expr("value ^ shiftleft(1L, width)"))
        )
    return probes_df.drop("width")


def _verify_candidates(
    index_df: DataFrame, probes_df: DataFrame, segments: list[_Segment], radius: int
) -> DataFrame:
    """Return probe matches within ``bound``, deduplicated by keeping only the closest segment."""
    distance_exprs = [
        f"bit_count({segment.of('query')} ^ {segment.of('code')})"
        for segment in segments
    ]
    probe_orders = ", ".join(
        f"{distance} * {len(segments)} + {i}"
        for i, distance in enumerate(distance_exprs)
    )
    current_order = f"{radius * len(segments)} + segment"
    return (
        index_df.join(probes_df, ["segment", "value"])
        .withColumn("distance", expr(" + ".join(distance_exprs)))
        .where(
            f"distance <= bound AND least({current_order}, {probe_orders}) = {current_order}"
        )
        .select("query", "distance", explode("ids").alias("id"))
    )


def _smallest_k_per_key(rows: DataFrame, key: str, value: Column, k: int) -> DataFrame:
    """Collect the ``k`` smallest distinct values per ``key`` as ``lowest``, pruning pre-shuffle."""
    rank = dense_rank().over(Window.partitionBy(key).orderBy(asc_nulls_last("value")))
    ranked_df = rows.select(key, value.alias("value")).withColumn("place", rank)
    top_k_groups = ranked_df.where(col("place") <= k).groupBy(key)
    return top_k_groups.agg(sort_array(collect_set("value")).alias("lowest"))


def _search_nearest(
    items_df: DataFrame, queries_df: DataFrame, n_bits: int, k: int
) -> DataFrame:
    """Return each distinct ``query`` code with its ``nearest`` items, as ``distance`` and ``id``."""
    # Ties are broken by lowest id, so only the k lowest ids per code can appear in a result.
    codes_df = materialize(
        _smallest_k_per_key(items_df, "code", col("id"), k).toDF("code", "ids")
    )
    segments = _plan_segments(n_bits, codes_df.count())
    index_df = _explode_segments(codes_df, "code", segments).drop("width")
    empty_nearest = expr(
        "CAST(array() AS array<struct<distance: int, id: bigint>>)"
    ).alias("nearest")
    distance_bound = coalesce(get("nearest", k - 1)["distance"], lit(n_bits))

    state_df = materialize(
        queries_df.select(col("code").alias("query"), empty_nearest).distinct()
    )
    finished_dfs = []
    for radius in count():
        is_finished = distance_bound < radius * len(segments)
        finished_dfs.append(state_df.where(is_finished))
        pending_df = state_df.where(~is_finished).withColumn("bound", distance_bound)
        if not (n_pending := pending_df.count()):
            return reduce(DataFrame.unionByName, finished_dfs)
        estimated_bytes = (
            n_pending
            * sum(math.comb(segment.width, radius) for segment in segments)
            * (64 + n_bits // 8)
        )
        probes_df = _generate_probes(pending_df, segments, radius)
        probes_df = probes_df.hint(
            "broadcast" if estimated_bytes <= MAX_BROADCAST_BYTES else "merge"
        )
        current_nearest_df = pending_df.select("query", inline_outer("nearest"))
        candidates_df = current_nearest_df.unionByName(
            _verify_candidates(index_df, probes_df, segments, radius)
        )
        neighbour = when(isnotnull("id"), struct("distance", "id"))
        state_df = materialize(
            _smallest_k_per_key(candidates_df, "query", neighbour, k).toDF(
                "query", "nearest"
            )
        )


def find_nearest_codes(
    items_df: DataFrame,
    queries_df: DataFrame,
    n_bits: int,
    k: int = 10,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return each query's ``k`` nearest items as ``query_id``, ``rank``, ``id`` and ``distance``.

    Both inputs have an integer ``id`` and a ``code`` of ``n_bits`` bits, as built by ``sign_code``.
    The result matches a brute-force search by Hamming distance, with ties broken by lowest id and
    ranks starting at 1. With ``skip_own_id``, the item with the query's own id is excluded.

    Rows with a null id or code are dropped from both inputs. Duplicate rows count once, but an id
    with several codes counts as one item or query per code. Extra columns are ignored. If there are
    fewer than ``k`` items, all are returned; if either input is empty, so is the result.
    """
    if min(n_bits, k) < 1:
        raise ValueError("bits and k must be at least 1")
    items_df, queries_df = (
        df.select(col("id").cast("bigint"), "code").dropna()
        for df in (items_df, queries_df)
    )
    queries_df = materialize(queries_df.distinct())
    neighbours_df = _search_nearest(items_df, queries_df, n_bits, k + skip_own_id)
    nearest = col("nearest")
    if skip_own_id:
        nearest = F.filter(
            nearest, lambda neighbour: neighbour["id"] != col("query_id")
        )
    return (
        lookup(
            queries_df.toDF("query_id", "query"),
            neighbours_df,
            ["query"],
            spread_by=["query_id"],
        )
        .select("query_id", posexplode(F.slice(nearest, 1, k)).alias("place", "hit"))
        .selectExpr("query_id", "place + 1 AS rank", "hit.id", "hit.distance")
    )
