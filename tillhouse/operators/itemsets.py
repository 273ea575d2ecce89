"""Frequent itemset mining with the Apriori algorithm (Agrawal and Srikant, VLDB 1994).

An itemset is counted only if all its subsets are frequent, and only in groups that contain its
prefix, so a group's subsets are never enumerated. Items are ordered by ascending support: a very
frequent item comes last, where it is checked for membership but never extended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    broadcast,
    col,
    explode,
    expr,
    sort_array,
)

from tillhouse.operators.cooccurrence import ItemGroups
from tillhouse.operators.lookup import keys_fit_broadcast, lookup
from tillhouse.sources.scratch import materialize


def find_frequent_itemsets(
    groups: ItemGroups, pairs: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` items that occur in at least ``min_support`` groups.

    Each row has a sorted ``items`` array and its support count, ``shared``. ``pairs`` contains the
    frequent pairs, with each item's support count in ``support_a`` and ``support_b``.
    """
    rarest_first = (
        "IF(support_a <= support_b, array(item_a, item_b), array(item_b, item_a))"
    )
    levels = [materialize(pairs.selectExpr(f"{rarest_first} AS items", "shared"))]
    for size in range(3, max_size + 1):
        candidates = materialize(_generate_candidates(levels[-1], levels[0], size))
        if candidates.isEmpty():
            break
        support_counts = (
            _find_occurrences(groups, candidates, size).groupBy("items").count()
        )
        frequent = support_counts.where(col("count") >= min_support).toDF(
            "items", "shared"
        )
        levels.append(materialize(frequent) if size < max_size else frequent)
    return reduce(DataFrame.unionByName, levels).withColumn(
        "items", sort_array("items")
    )


def _generate_candidates(frequent: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Return itemsets of ``size`` items whose ``size - 1`` subsets are all in ``frequent``."""
    extensions = pairs.selectExpr("items[0] AS last", "items[1] AS item")
    prefixes = frequent.selectExpr("items", "element_at(items, -1) AS last")
    extended = lookup(prefixes, extensions, ["last"], spread_by=["items"])
    candidates = extended.selectExpr("array_append(items, item) AS items")
    frequent_subsets = frequent.selectExpr("items AS subset")
    for omitted_index in range(size - 1):
        matches_subset = expr(f"array_remove(items, items[{omitted_index}]) = subset")
        candidates = candidates.join(frequent_subsets, matches_subset, "left_semi")
    return candidates


def _find_occurrences(
    groups: ItemGroups, candidates: DataFrame, size: int
) -> DataFrame:
    """Return one ``items`` row per candidate and group containing it, matching item by item."""
    steps = [
        candidates.selectExpr(
            f"slice(items, 1, {n}) AS items", f"items[{n}] AS item"
        ).distinct()
        for n in range(1, size)
    ]

    def append_item(df: DataFrame) -> DataFrame:
        return df.withColumn("items", array_append("items", col("item"))).drop("item")

    small = groups.small.where(F.size("members") >= size).withColumn(
        "item", explode("members")
    )
    small = small.select("members", array("item").alias("items"))
    remaining_steps = steps
    # Few groups contain a candidate's two-item prefix, so filter on it to reduce the shuffle.
    # False positives from hash collisions are dropped by the next step.
    prefix_hashes = materialize(
        candidates.selectExpr("hash(slice(items, 1, 2)) AS opening").distinct()
    )
    if keys_fit_broadcast(prefix_hashes):
        pairs = append_item(small.withColumn("item", explode("members")))
        small = pairs.join(
            broadcast(prefix_hashes), F.hash("items") == col("opening"), "left_semi"
        )
        small = materialize(small)
        remaining_steps = steps[1:]
    for step in remaining_steps:
        extensions = lookup(small, step, ["items"], spread_by=["members"])
        small = append_item(extensions.where(array_contains("members", col("item"))))
    if groups.large is None:
        return small.select("items")

    large = groups.large.select(*groups.key, array("item").alias("items"))
    for step in steps:
        extensions = lookup(large, step, ["items"], spread_by=groups.key)
        large = append_item(
            extensions.join(groups.large, ["item", *groups.key], "left_semi")
        )
    return small.select("items").unionByName(large.select("items"))
