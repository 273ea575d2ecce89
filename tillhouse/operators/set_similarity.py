"""All-pairs set similarity join over each item's members (Bayardo et al., WWW 2007).

For each of its members, an item is joined to that member's posting list: an array of the other
items that pass the size filter. One task then counts the item's co-occurrences, so the many pairs
that co-occur only by chance are never shuffled as rows.

Very frequent members are subject to prefix filtering: with members ordered rarest first, two
similar sets must overlap in their prefixes, so a member common to all items, such as a reseller,
generates no candidates. Candidates are then verified exactly, so there are no false negatives or
false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    size,
    xxhash64,
)

from tillhouse.operators.cooccurrence import PAIR_KEY, join_item_attributes
from tillhouse.operators.lookup import keys_fit_broadcast, lookup, shuffle_partitions
from tillhouse.operators.ordering import running_totals
from tillhouse.sources.scratch import materialize

# A member with more items than this is frequent; its posting list is chunked to about this length.
LIST_ITEMS = 1024


def find_similar_pairs(
    rows: DataFrame, threshold: Fraction, min_members: int
) -> DataFrame:
    """Return pairs with Jaccard ``similarity >= threshold`` and their ``shared`` member count.

    ``rows`` has ``item`` and ``member`` columns and may contain duplicates.
    """
    if threshold * (2 * min_members - 1) <= 1:
        raise ValueError(
            "raise min_members or threshold, so that similar items share two members"
        )
    members = materialize(rows.distinct().sortWithinPartitions("member"))
    candidates = materialize(find_candidate_pairs(members, threshold, min_members))
    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        _count_shared_members(candidates, members)
        .where(
            col("shared") * threshold.denominator >= union_size * threshold.numerator
        )
        .select(*PAIR_KEY, "shared", (col("shared") / union_size).alias("similarity"))
    )


def _ceil_fraction(fraction: Fraction, count_expr: str) -> Column:
    """Compute ``ceil(fraction * count_expr)`` using exact integer arithmetic."""
    numerator = fraction.numerator
    denominator = fraction.denominator
    return expr(f"(({count_expr}) * {numerator} + {denominator - 1}) DIV {denominator}")


def find_candidate_pairs(
    members: DataFrame, threshold: Fraction, min_members: int
) -> DataFrame:
    """Return the item pairs that pass the size and overlap filters, with their set sizes."""
    # Member hash collisions only add co-occurrences, so they cannot cause false negatives.
    members = members.select("item", xxhash64("member").alias("member"))
    frequencies = members.groupBy("member").agg(count("*").alias("frequency"))
    frequent = materialize(frequencies.where(col("frequency") > LIST_ITEMS))
    members = lookup(members, frequent, ["member"], "left", spread_by=["item"])
    items = _encode_items_by_size(members, threshold, min_members)
    encoded = materialize(
        lookup(members, items, ["item"], spread_by=["member"]).drop("item")
    )
    cooccurrences = materialize(_count_cooccurrences(_build_candidate_lists(encoded)))

    items_by_code = items.selectExpr(
        "bigint(code) AS item",
        "item AS id",
        "size",
        "frequent",
        "with_smaller",
        "with_larger",
    )
    # Any uncounted shared members are frequent and lie beyond whichever prefix ends first.
    max_uncounted = expr(
        "least(frequent_a, frequent_b, greatest(with_larger_a, with_smaller_b) - 1)"
    )
    min_overlap = _ceil_fraction(threshold / (1 + threshold), "size_a + size_b")
    return (
        join_item_attributes(cooccurrences, items_by_code)
        .where(col("meetings") + max_uncounted >= min_overlap)
        .selectExpr(
            "least(id_a, id_b) AS item_a",
            "greatest(id_a, id_b) AS item_b",
            "IF(id_a < id_b, size_a, size_b) AS size_a",
            "IF(id_a < id_b, size_b, size_a) AS size_b",
        )
    )


def _encode_items_by_size(
    members: DataFrame, threshold: Fraction, min_members: int
) -> DataFrame:
    """Assign each item an integer ``code`` in ascending order of set ``size``.

    ``reach`` is the highest code that a similar item can have.
    """
    sizes = members.groupBy("item").agg(
        count("*").alias("size"), count("frequency").alias("frequent")
    )
    sizes = sizes.where(col("size") >= min_members)
    ranked = running_totals(sizes, ["size", "item"], {"code": lit(1)})
    # This unpartitioned window has one row per distinct size: at most sqrt(2n) for n input rows.
    size_frame = (
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {1e-9 - log(threshold)}D FOLLOWING"
    )
    max_codes = (
        ranked.groupBy("size")
        .agg(F.max("code").alias("code"))
        .selectExpr(
            "size", f"int(max(code) OVER (ORDER BY ln(size) {size_frame})) AS reach"
        )
    )
    # Lower bounds on a set's overlap with a similar set that is smaller or larger.
    min_overlaps = {
        "with_smaller": _ceil_fraction(threshold, "size"),
        "with_larger": _ceil_fraction(2 * threshold / (1 + threshold), "size"),
    }
    encoded = ranked.join(max_codes, "size").withColumn("code", col("code").cast("int"))
    return materialize(encoded.withColumns(min_overlaps).drop("code_total"))


def _build_candidate_lists(encoded: DataFrame) -> DataFrame:
    """For each ``code`` and member, list the larger candidates sharing that member as ``others``.

    ``needed`` is the minimum co-occurrence count that a candidate must reach.
    """
    most_frequent_first = Window.partitionBy("code").orderBy(
        desc("frequency"), desc("member")
    )
    frequent = encoded.where("frequency IS NOT NULL")
    ranked = encoded.where("frequency IS NULL").unionByName(
        frequent.withColumn("remaining", row_number().over(most_frequent_first)),
        allowMissingColumns=True,
    )
    posting_lists = (
        ranked.where("remaining IS NULL OR remaining >= with_smaller")
        .groupBy("member", expr(f"pmod(hash(code), ceil(frequency / {LIST_ITEMS}))"))
        .agg(collect_list("code").alias("others"))
    )
    return (
        ranked.where("remaining IS NULL OR remaining >= with_larger")
        .selectExpr(
            "member",
            "code",
            "reach",
            "int(greatest(with_larger - frequent, 1)) AS needed",
        )
        .join(posting_lists.hint("merge"), "member")
        # The single-row generator stops Spark from re-evaluating the array for the filter below.
        .selectExpr(
            "code",
            "needed",
            "stack(1, filter(others, x -> x > code AND x <= reach)) AS others",
        )
        .where(size("others") > 0)
    )


def _count_cooccurrences(candidates: DataFrame) -> DataFrame:
    """Count co-occurrences per code pair as ``meetings``, keeping pairs that reach ``needed``."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_record_batch(mask: np.ndarray) -> pa.RecordBatch:
            columns = [pairs[mask] >> 32, pairs[mask] & 0xFFFFFFFF, counts[mask]]
            return pa.record_batch(columns, names=[*PAIR_KEY, "meetings"])

        codes, min_counts, pairs, counts = np.empty((4, 0), np.int64)
        is_pending = meets_minimum = np.empty(0, bool)
        for batch in batches:
            shifted_codes = batch["code"].to_numpy().astype(np.int64) << 32
            other_codes = batch["others"]
            batch_pairs = (
                np.repeat(shifted_codes, other_codes.value_lengths())
                | other_codes.flatten().to_numpy()
            )
            # The last code's rows may continue in the next batch, so carry its counts over.
            codes = np.append(codes[-1:], shifted_codes)
            min_counts = np.append(min_counts[-1:], batch["needed"])
            pending_pairs = pairs[is_pending]
            pending_counts = counts[is_pending]
            pairs, counts = np.unique(
                np.append(pending_pairs, batch_pairs), return_counts=True
            )
            counts[np.searchsorted(pairs, pending_pairs)] += pending_counts - 1
            pairs_per_code = np.diff(np.searchsorted(pairs, codes), append=len(pairs))
            meets_minimum = counts >= np.repeat(min_counts, pairs_per_code)
            is_pending = pairs >= codes[-1]
            yield to_record_batch(meets_minimum & ~is_pending)
        yield to_record_batch(meets_minimum & is_pending)

    by_code = candidates.repartition(
        shuffle_partitions(candidates), "code"
    ).sortWithinPartitions("code")
    return by_code.mapInArrow(count_pairs, "item_a long, item_b long, meetings long")


def _count_shared_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add the intersection size ``shared`` by semi-joining the smaller set to the larger one."""
    paired_items = materialize(
        pairs.select(explode(array(*PAIR_KEY)).alias("item")).distinct()
    )
    if keys_fit_broadcast(paired_items):
        members = members.join(broadcast(paired_items), "item", "left_semi")
    ordered_pairs = pairs.selectExpr(
        "*",
        "IF(size_a <= size_b, item_a, item_b) AS item",
        "IF(size_a <= size_b, item_b, item_a) AS larger",
    )
    return (
        lookup(members, ordered_pairs, ["item"], spread_by=["member"])
        .join(
            members.withColumnRenamed("item", "larger"),
            ["larger", "member"],
            "left_semi",
        )
        .groupBy(pairs.columns)
        .agg(count("*").alias("shared"))
    )
