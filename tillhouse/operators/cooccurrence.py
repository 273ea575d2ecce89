"""Exact co-occurrence counts for item pairs, such as the number of baskets containing two articles.

A self-join on the group key would send every pair of a huge group to one task. Instead, groups are
collected into arrays of bounded length, which bounds the work per row. Oversized groups are not
dropped, but handled with two techniques that keep the counts exact:

* Chunking: items below the minimum support are pruned, the rest are split into chunks, and tasks
  process two chunks at a time.
* Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): a pair that shares ``t`` groups still
  shares one after excluding up to ``t - 1`` of each item's largest groups. Huge groups are excluded
  from pair generation this way, and are only probed for candidate pairs found elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
)

from tillhouse.operators.lookup import (
    HotKeys,
    keys_fit_broadcast,
    coalesce_small_partitions,
    lookup,
    shuffle_partitions,
)
from tillhouse.sources.scratch import materialize

# Maximum group size for a single array, and the chunk count above which prefix filtering applies.
CHUNK_ITEMS = 128
HUGE_GROUP_CHUNKS = 8

# Target number of co-occurrences per task, so that the aggregation fits in memory.
COOCCURRENCES_PER_TASK = 500_000

# Target number of rows per task when collecting arrays, so that the sort fits in memory.
ROWS_PER_TASK = 1_000_000

PAIR_KEY = ["item_a", "item_b"]


@dataclass(frozen=True)
class ItemGroups:
    """Groups of distinct items.

    ``small`` has one sorted array of ``members`` per group of up to ``chunk_items`` rows. ``large``
    has the oversized groups, if any, as one row per ``key`` and ``item`` with the group ``size``.
    """

    small: DataFrame
    large: DataFrame | None
    key: list[str]
    chunk_items: int
    is_stored: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], chunk_items: int = CHUNK_ITEMS
    ) -> ItemGroups:
        """Group the ``item`` column by ``key``. The input may contain duplicates."""
        key = list(key)
        rows = materialize(rows.select(*key, "item"))
        oversized = _find_oversized_groups(rows, key, chunk_items)
        num_partitions = _num_partitions(rows, rows.count() // ROWS_PER_TASK)
        if oversized is None:
            return cls(
                _collect_item_arrays(rows, key, num_partitions), None, key, chunk_items
            )
        small = _collect_item_arrays(
            _join_group_list(rows, oversized, key, "left_anti"), key, num_partitions
        )
        large = materialize(_join_group_list(rows, oversized, key, "inner").distinct())
        return cls(small, large, key, chunk_items)

    def stored(self) -> ItemGroups:
        """Return these groups materialized for reuse."""
        if self.is_stored:
            return self
        return replace(self, small=materialize(self.small), is_stored=True)

    def count(self) -> int:
        num_large = (
            self.large.select(self.key).distinct().count()
            if self.large is not None
            else 0
        )
        return self.small.count() + num_large

    def support(self) -> DataFrame:
        """Return the number of groups containing each ``item``, as ``support``. Computed once."""
        return self._support

    @cached_property
    def _support(self) -> DataFrame:
        small = coalesce_small_partitions(self.small) if self.is_stored else self.small
        items = small.select(explode("members").alias("item"))
        if self.large is not None:
            items = items.unionByName(self.large.select("item"))
        return materialize(items.groupBy("item").agg(F.count("*").alias("support")))

    def pairs(self, min_support: int) -> DataFrame:
        """Return pairs ``item_a < item_b`` with at least ``min_support`` ``shared`` groups."""
        if not self.is_stored:
            return self.stored().pairs(min_support)
        if self.large is None:
            return _count_pairs_by_item(self.small).where(col("shared") >= min_support)

        frequent = self.support().where(col("support") >= min_support)
        rows = materialize(
            lookup(self.large, frequent, ["item"], "left_semi", spread_by=self.key)
        )
        largest_first = Window.partitionBy("item").orderBy(desc("size"), *self.key)
        deferred = materialize(
            rows.where(col("size") > HUGE_GROUP_CHUNKS * self.chunk_items)
            .withColumn("place", row_number().over(largest_first))
            .where(col("place") < min_support)
            .select("item", *self.key)
        )
        max_probe_hits = min(
            deferred.select(self.key).distinct().count(), min_support - 1
        )
        if max_probe_hits:
            rows = materialize(rows.join(deferred, ["item", *self.key], "left_anti"))
        pair_counts = _count_pairs_by_item(
            self.small, _count_pairs(self._pairs_by_chunks(rows))
        )
        if max_probe_hits:
            candidates = materialize(
                pair_counts.where(col("shared") + max_probe_hits >= min_support)
            )
            pair_counts = candidates.unionByName(
                _count_pairs(self._probe(candidates, deferred))
            )
            pair_counts = pair_counts.groupBy(PAIR_KEY).agg(
                F.sum("shared").alias("shared")
            )
        return pair_counts.where(col("shared") >= min_support)

    def _pairs_by_chunks(self, rows: DataFrame) -> DataFrame:
        num_chunks = ceil(F.count("*") / self.chunk_items).cast("int").alias("chunks")
        chunks = (
            lookup(
                rows,
                rows.groupBy(self.key).agg(num_chunks),
                self.key,
                spread_by=["item"],
            )
            .groupBy(*self.key, "chunks", pmod(F.hash("item"), "chunks").alias("chunk"))
            .agg(collect_list("item").alias("members"))
        )
        # Build one tile for each pair of chunks in a group. Tiles are small but compute-heavy,
        # so set the partition count explicitly to prevent AQE from coalescing them.
        tiles = (
            chunks.withColumn("partner", explode(sequence(lit(0), col("chunks") - 1)))
            .where("partner <> chunk")
            .withColumn("tile", sort_array(array("chunk", "partner")))
            .repartition(shuffle_partitions(rows), *self.key, "tile")
            .groupBy(*self.key, "tile")
            .agg(collect_list("members").alias("sides"))
            .where(F.size("sides") == 2)
        )
        cross_pairs = tiles.selectExpr(
            "explode(sides[0]) AS item", "sides[1] AS others"
        ).select("item", explode("others").alias("other"))
        return _pairs_within_chunks(chunks).unionByName(cross_pairs)

    def _probe(self, pairs: DataFrame, deferred: DataFrame) -> DataFrame:
        """Return one row per pair and shared group that was prefix-filtered for either item."""
        symmetric = pairs.selectExpr(
            "stack(2, item_a, item_b, item_b, item_a) AS (item, other)"
        )
        return (
            lookup(symmetric, deferred, ["item"], spread_by=["other"])
            .join(
                self.large.withColumnRenamed("item", "other"),
                ["other", *self.key],
                "left_semi",
            )
            .selectExpr(
                "least(item, other) AS item",
                "greatest(item, other) AS other",
                *self.key,
            )
            .distinct()
        )


def join_item_attributes(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Join the columns of ``items`` to both sides of each pair, suffixed ``_a`` and ``_b``."""
    hot_keys = HotKeys(pairs, ["item_a"], ["item_b"])
    for side, other in ("ab", "ba"):
        attrs = items.toDF(*(f"{name}_{side}" for name in items.columns))
        pairs = lookup(
            pairs, attrs, [f"item_{side}"], spread_by=[f"item_{other}"], hot=hot_keys
        )
    return pairs


def _find_oversized_groups(
    rows: DataFrame, key: list[str], max_size: int
) -> DataFrame | None:
    """Return the ``key`` and ``size`` of groups exceeding ``max_size`` rows, or None if none do.

    Rows are first counted by a hash, which is much smaller than the key. Collisions only add false
    positives, which are removed by recounting the candidates by their full key.
    """

    def find_oversized(df: DataFrame, group_columns: list[str]) -> DataFrame:
        sizes = df.groupBy(group_columns).agg(F.count("*").alias("size"))
        return materialize(sizes.where(col("size") > max_size))

    hashed = rows.withColumn("_hash", F.hash(*key))
    candidates = find_oversized(hashed, ["_hash"])
    if candidates.isEmpty():
        return None
    oversized = find_oversized(
        _join_group_list(hashed, candidates, ["_hash"], "left_semi"), key
    )
    return None if oversized.isEmpty() else oversized


def _join_group_list(
    rows: DataFrame, groups: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Join rows to materialized ``groups``, broadcasting if small enough to avoid a shuffle."""
    if keys_fit_broadcast(groups.select(struct(*groups.columns))):
        return rows.join(broadcast(groups), key, how)
    return lookup(rows, groups, key, how, spread_by=["item"])


def _num_partitions(rows: DataFrame, min_partitions: int) -> int:
    return max(min_partitions, rows.sparkSession.sparkContext.defaultParallelism)


def _collect_item_arrays(
    rows: DataFrame, key: list[str], num_partitions: int
) -> DataFrame:
    """Collect each group's distinct items into a sorted array.

    Repartition first, because the aggregation sorts its input and a whole input split would spill.
    """
    members = sort_array(collect_set("item")).alias("members")
    return (
        rows.repartition(num_partitions, *key)
        .groupBy(key)
        .agg(members)
        .select("members")
    )


def _count_pairs_by_item(
    arrays: DataFrame, partial_counts: DataFrame | None = None
) -> DataFrame:
    """Count the sorted ``arrays`` containing each pair, plus any ``partial_counts``, as ``shared``.

    Most pairs occur only once, so map-side aggregation fills memory and saves little. Instead,
    successor lists are partitioned by item and exploded into pairs after the shuffle. Only hot
    items, whose lists would skew a partition, are aggregated before the shuffle.
    """

    def sum_pair_counts(df: DataFrame) -> DataFrame:
        pairs = df.selectExpr("item AS item_a", "explode(others) AS item_b", "shared")
        return pairs.groupBy(PAIR_KEY).agg(F.sum("shared").alias("shared"))

    successors = _explode_with_successors(arrays).withColumn(
        "shared", lit(1).cast("long")
    )
    is_hot = HotKeys(successors, ["item"]).holds(["item"])
    size = F.size("members").cast("long")
    num_cooccurrences = (arrays.agg(F.sum(size * (size - 1))).first()[0] or 0) // 2
    if partial_counts is not None:
        partial_counts = materialize(partial_counts)
        num_cooccurrences += partial_counts.count()
        successors = successors.union(
            partial_counts.selectExpr("item_a", "array(item_b)", "shared")
        )
    num_partitions = _num_partitions(
        arrays, num_cooccurrences // COOCCURRENCES_PER_TASK
    )
    by_item = successors.where(~is_hot).repartition(num_partitions, "item")
    return sum_pair_counts(by_item).union(sum_pair_counts(successors.where(is_hot)))


def _count_pairs(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy(
        least("item", "other").alias("item_a"),
        greatest("item", "other").alias("item_b"),
    ).agg(F.count("*").alias("shared"))


def _explode_with_successors(chunks: DataFrame) -> DataFrame:
    successors = F.slice("members", col("place") + 2, F.size("members"))
    return (
        chunks.select("members", posexplode("members").alias("place", "item"))
        .where(col("place") + 1 < F.size("members"))
        .select("item", successors.alias("others"))
    )


def _pairs_within_chunks(chunks: DataFrame) -> DataFrame:
    return _explode_with_successors(chunks).select(
        "item", explode("others").alias("other")
    )
