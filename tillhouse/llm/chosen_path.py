"""Set similarity join candidates via Chosen Path (Christiani, Pagh and Sivertsen, ICDE 2018).

Each set is reduced to a sketch of MinHash tokens. A bucket of sets is split into several branches,
each sampling a few token positions; sets that match on all sampled tokens share a child bucket.
Small buckets are searched by brute force on the sketches, and large ones are split recursively.

Splitting never separates near-duplicates, so a set that is close to its bucket's leader also exits
the recursion and joins the leader's *cell*. Every set is in one cell, and candidates are pairs of
cells. A group of near-duplicates thus yields only a few rows, however many pairs it contains.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.llm.text import counts_to_offsets, to_list_array, mix64
from tillhouse.operators.lookup import HotKeys, lookup
from tillhouse.sources.scratch import materialize

# A sketch has 128 one-byte tokens, packed eight per long.
_POSITION_BITS = 7
_SKETCH_POSITIONS = 1 << _POSITION_BITS
_LONGS_PER_SKETCH = _SKETCH_POSITIONS // 8
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(0, 1 << 32, _SKETCH_POSITIONS, np.uint32) | 1
)

# Recursion depth assumed for the initial runs. More runs are added if the recursion goes deeper.
_TYPICAL_DEPTH = 6


def compute_sketches(hash_sets: Sequence[np.ndarray]) -> pa.Array:
    """Compute the MinHash sketch of each set of hashes. All sets must be non-empty."""
    hashes = np.concatenate(hash_sets).astype(np.uint32)
    offsets = counts_to_offsets([len(hash_set) for hash_set in hash_sets])[:-1]
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(hashes * multiplier, offsets)
            for multiplier in _HASH_MULTIPLIERS
        ]
    )
    tokens = mix64(min_hashes.astype(np.uint64)).astype(np.uint8)
    return to_list_array(
        tokens.ravel().view(np.int64), [_LONGS_PER_SKETCH] * len(hash_sets)
    )


@dataclass(frozen=True)
class ChosenPath:
    """Settings to find a pair with similarity ``threshold`` with probability ``target_recall``.

    Recall is higher for more similar pairs. Buckets of up to ``bucket_limit`` sets are not split.
    """

    threshold: float = 0.8
    target_recall: float = 0.999
    bucket_limit: int = 128

    def __post_init__(self) -> None:
        if not (0.1 <= self.threshold <= 1 and 0 < self.target_recall <= 0.9999):
            raise ValueError(
                "threshold must be from 0.1 to 1, and target_recall up to 0.9999"
            )

    @property
    def tokens(self) -> int:
        """Tokens sampled per branch, so that about a third of pairs at the threshold collide."""
        max_tokens = 64 // _POSITION_BITS
        return min(
            range(1, max_tokens + 1),
            key=lambda n_tokens: abs(self.threshold**n_tokens - 1 / 3),
        )

    @property
    def branches(self) -> int:
        """Branches per split, so that a pair at the threshold is expected to collide in two."""
        return round(2 / self.threshold**self.tokens)

    @property
    def reach(self) -> float:
        """Hamming distance cutoff for sketches: mean + 4.5 standard deviations at the threshold."""
        expected_mismatches = _SKETCH_POSITIONS * (1 - self.threshold)
        return 4 * expected_mismatches + 4.5 * math.sqrt(
            expected_mismatches * (2 + 16 * self.threshold)
        )

    def recall(self, n_runs: int, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` in any run."""
        match_counts = np.arange(_SKETCH_POSITIONS + 1)
        binomial_coeffs = np.array(
            [math.comb(_SKETCH_POSITIONS, n_matches) for n_matches in match_counts],
            float,
        )
        match_probs = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (_SKETCH_POSITIONS - match_counts)
        )
        collision_probs = np.ones(len(match_counts))
        for _ in range(depth):
            collision_probs = (
                1
                - (
                    1
                    - collision_probs
                    * (match_counts / _SKETCH_POSITIONS) ** self.tokens
                )
                ** self.branches
            )
        return 1 - float(match_probs @ (1 - collision_probs) ** n_runs)

    def runs_for(self, depth: int) -> int:
        return next(
            n_runs
            for n_runs in count(1)
            if self.recall(n_runs, depth) >= self.target_recall
        )


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return expr(
        " + ".join(
            f"bit_count({left_col}[{i}] ^ {right_col}[{i}])"
            for i in range(_LONGS_PER_SKETCH)
        )
    )


def _split_buckets(members_df: DataFrame, config: ChosenPath) -> DataFrame:
    """Assign each member to one child ``bucket`` per branch, keyed by its sampled tokens."""
    position_exprs = [
        f"int(shiftright(seed, {_POSITION_BITS * i}) & {_SKETCH_POSITIONS - 1})"
        for i in range(config.tokens)
    ]
    token_exprs = [
        f"shiftright(sketch[shiftright({p}, 3)], 8 * ({p} & 7)) & 255"
        for p in position_exprs
    ]
    return (
        members_df.withColumn("branch", explode(lit(list(range(config.branches)))))
        .withColumn("seed", xxhash64("bucket", "branch"))
        .selectExpr(
            f"xxhash64(seed, {', '.join(token_exprs)}) AS bucket", "id", "sketch"
        )
    )


def _split_root_buckets(
    sketches_df: DataFrame, run_ids: range, config: ChosenPath
) -> DataFrame:
    """Run the first split, dropping singletons (most sets) before any sketch is shuffled."""
    roots_df = sketches_df.withColumn("bucket", explode(lit(list(run_ids))))
    members_df = _split_buckets(roots_df, config).drop("sketch")
    shared_buckets_df = materialize(
        members_df.groupBy("bucket").count().where("count > 1").drop("count")
    )
    colliding_df = members_df.join(shared_buckets_df, "bucket", "left_semi")
    return materialize(colliding_df.join(sketches_df.hint("merge"), "id"))


def _assign_bucket_leaders(members_df: DataFrame, config: ChosenPath) -> DataFrame:
    """Assign each bucket's ``leader`` to close members; ``settled`` means no further splitting."""
    buckets_df = members_df.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("id").alias("leader"),
        min_by("sketch", "id").alias("leader_sketch"),
    )
    joined_df = lookup(
        members_df, buckets_df.where("size > 1"), ["bucket"], spread_by=["id"]
    )
    is_settled = (col("size") <= config.bucket_limit) | col("close")
    return joined_df.withColumn(
        "close", _hamming_distance("sketch", "leader_sketch") <= config.reach
    ).select(
        "bucket",
        "id",
        when(col("close"), col("leader")).alias("leader"),
        is_settled.alias("settled"),
        when(~is_settled, col("sketch")).alias("sketch"),
    )


def _build_bucket_levels(
    sketches_df: DataFrame, run_ids: range, config: ChosenPath
) -> list[DataFrame]:
    """Split until all members are settled and return each level's non-singleton bucket members."""
    levels = [
        materialize(
            _assign_bucket_leaders(
                _split_root_buckets(sketches_df, run_ids, config), config
            )
        )
    ]
    while not (pending_df := levels[-1].where("NOT settled")).isEmpty():
        levels.append(
            materialize(
                _assign_bucket_leaders(_split_buckets(pending_df, config), config)
            )
        )
    return levels


def _assign_cells(members_df: DataFrame, sketches_df: DataFrame) -> DataFrame:
    """Assign each set a ``cell``, its lowest close leader id, with that sketch as ``centre``."""
    cell_id = coalesce(F.min("leader"), col("id")).alias("cell")
    cells_df = materialize(members_df.groupBy("id").agg(cell_id))
    centres_df = sketches_df.selectExpr("id AS cell", "sketch AS centre")
    hot_keys = HotKeys(cells_df, ["cell"])
    joined_df = lookup(
        cells_df.join(sketches_df, "id"),
        centres_df,
        ["cell"],
        spread_by=["id"],
        hot=hot_keys,
    )
    return joined_df.select(
        "id", "cell", "centre", _hamming_distance("sketch", "centre").alias("radius")
    )


def _brute_force_cell_pairs(
    members_df: DataFrame, cells_df: DataFrame, config: ChosenPath
) -> DataFrame:
    """Return the cell pairs that share a bucket and cannot be pruned by the triangle inequality."""
    bucket_cells_df = materialize(
        members_df.join(cells_df, "id")
        .groupBy("bucket", "cell", "centre")
        .agg(bool_or("settled").alias("settled"), F.max("radius").alias("radius"))
    )
    other_cells_df = bucket_cells_df.toDF(
        "bucket", "other", "other_centre", "other_settled", "other_radius"
    )
    lower_bound = (
        _hamming_distance("centre", "other_centre")
        - col("radius")
        - col("other_radius")
    )
    return (
        bucket_cells_df.where("settled")
        .join(other_cells_df, "bucket")
        .where("cell < other OR (cell > other AND NOT other_settled)")
        .where(lower_bound <= config.reach)
        .selectExpr("least(cell, other) AS cell", "greatest(cell, other) AS other")
        .distinct()
    )


def find_candidate_cells(
    sketches_df: DataFrame, config: ChosenPath
) -> tuple[DataFrame, DataFrame]:
    """Return cell assignments (``id``, ``cell``) and candidate pairs (``cell``, ``other``).

    ``sketches_df`` must be materialized. Similar sets are in the same cell or in a candidate pair
    of cells. Sets that never shared a bucket are omitted. Runs are added until the target recall is
    met at the observed recursion depth.
    """
    sketches_df = sketches_df.select("id", "sketch")
    levels, n_runs, depth = [], 0, _TYPICAL_DEPTH
    while (required_runs := config.runs_for(depth)) > n_runs:
        new_levels = _build_bucket_levels(
            sketches_df, range(n_runs, required_runs), config
        )
        levels = levels + new_levels
        n_runs = required_runs
        depth = max(depth, len(new_levels))
    members_df = reduce(DataFrame.unionByName, levels).drop("sketch")
    cells_df = materialize(_assign_cells(members_df, sketches_df))
    return cells_df.select("id", "cell"), _brute_force_cell_pairs(
        members_df, cells_df, config
    )
