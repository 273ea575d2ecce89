"""Algorithms on undirected graphs, represented as edge lists of ``src``, ``dst`` and ``weight``.

Each iteration is a join and an aggregation, so a hub's edges are distributed across tasks.
Intermediate results are materialized to truncate lineage and limit recomputation if an executor
is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from tillhouse.operators.lookup import HotKeys, fits_broadcast, lookup, salted_join
from tillhouse.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    attribute_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *attribute_columns
    )


def _join_node_attributes(
    edges: DataFrame, nodes: DataFrame, end: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join the columns of ``nodes`` to one endpoint of each edge, as ``<end>_<name>``."""
    attrs = nodes.toDF(
        *(end if name == "node" else f"{end}_{name}" for name in nodes.columns)
    )
    return lookup(edges, attrs, [end], spread_by=["src", "dst"], hot=hot_keys)


def _compute_node_strengths(directed_edges: DataFrame) -> DataFrame:
    return directed_edges.groupBy(col("src").alias("node")).agg(
        count("*").alias("links"), F.sum("weight").alias("strength")
    )


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its degree (``links``) and weighted PageRank ``score``."""
    symmetric = materialize(_symmetrize_edges(edges))
    nodes = materialize(_compute_node_strengths(symmetric))
    uniform_score = 1 / max(nodes.count(), 1)
    transitions = materialize(
        _join_node_attributes(symmetric, nodes, "src").selectExpr(
            "src", "dst", "weight / src_strength share"
        )
    )
    # Scores have one row per node, so the join strategy can be chosen once for all iterations.
    can_broadcast = fits_broadcast(nodes)
    hot_keys = HotKeys(transitions, ["src"])

    scores = nodes.select(col("node").alias("src"), lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        if can_broadcast:
            contributions = transitions.join(broadcast(scores), "src")
        else:
            contributions = salted_join(
                transitions, scores, ["src"], "inner", ["dst"], hot_keys
            )
        incoming_score = F.sum(col("score") * col("share"))
        scores = contributions.groupBy(col("dst").alias("src")).agg(
            ((1 - damping) * uniform_score + damping * incoming_score).alias("score")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores = materialize(scores)
    return nodes.select("node", "links").join(
        scores.withColumnRenamed("src", "node"), "node"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, labelled by its minimum node id.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014), so a chain of
    any length takes a logarithmic number of iterations. Edges always point to the smaller node id.
    """
    edges = materialize(
        edges.where("src <> dst").selectExpr(
            "greatest(src, dst) AS src", "least(src, dst) AS dst"
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.selectExpr("dst AS node", "dst AS component").distinct()
    return edges.toDF("node", "component").unionByName(roots)


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy(col("src").alias("node")).agg(
        F.min("dst").alias("lowest")
    )
    return _join_node_attributes(edges, min_neighbours, "src")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = _with_min_neighbour(_symmetrize_edges(edges)).where("dst > src")
    return ascending_edges.selectExpr(
        "dst AS src", "least(src, src_lowest) AS dst"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(edges)
    return joined.selectExpr(
        "IF(dst = src_lowest, src, dst) AS src", "src_lowest AS dst"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    edges_by_node = _symmetrize_edges(edges).groupBy("src")
    not_converged = expr("count(*) > 1 AND bool_or(dst < src)").alias("unsettled")
    return edges_by_node.agg(not_converged).where("unsettled").isEmpty()


def detect_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each ``node`` in ``edges`` a ``community`` label by greedy modularity optimisation.

    Each node starts in its own community. Every iteration merges communities where that increases
    modularity (Newman, 2004) and contracts the graph to one node per community, until no merges
    remain. A higher ``resolution`` gives smaller communities.
    """
    edges = materialize(edges)
    original_nodes = nodes = materialize(
        _compute_node_strengths(_symmetrize_edges(edges)).drop("links")
    )
    total_weight = nodes.agg(F.sum("strength")).first()[0] or 1
    cut_edges = materialize(_join_endpoint_attributes(edges.where("src <> dst"), nodes))
    merge_history = []
    while not (
        merges := materialize(_select_merges(cut_edges, resolution / total_weight))
    ).isEmpty():
        merge_history.append(merges)
        cut_edges, nodes = _contract_graph(cut_edges, nodes, merges)
    return _resolve_communities(original_nodes, merge_history)


def _join_endpoint_attributes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    hot_keys = HotKeys(edges, ["src"], ["dst"])
    return _join_node_attributes(
        _join_node_attributes(edges, nodes, "src", hot_keys), nodes, "dst", hot_keys
    )


def _contract_graph(
    cut_edges: DataFrame, nodes: DataFrame, merges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply ``merges`` and return the inter-community edges and the community strengths.

    Strengths are additive, so intra-community edges can be dropped. One join per endpoint gives
    each remaining edge both the new label and the new strength of that endpoint.
    """
    assigned = nodes.join(merges, "node", "left").withColumn(
        "target", coalesce("target", "node")
    )
    assigned = materialize(assigned)
    strengths = assigned.groupBy("target").agg(F.sum("strength").alias("strength"))
    node_mapping = materialize(
        lookup(assigned.drop("strength"), strengths, ["target"], spread_by=["node"])
    )
    endpoints = [
        expr(f"struct({end}_target AS node, {end}_strength AS strength)")
        for end in ("src", "dst")
    ]
    contracted = (
        _join_endpoint_attributes(
            cut_edges.select("src", "dst", "weight"), node_mapping
        )
        .where("src_target <> dst_target")
        .select(
            least(*endpoints).alias("low"), greatest(*endpoints).alias("high"), "weight"
        )
        .select("low.*", "high.*", "weight")
        .toDF("src", "src_strength", "dst", "dst_strength", "weight")
        .groupBy("src", "src_strength", "dst", "dst_strength")
        .agg(F.sum("weight").alias("weight"))
    )
    return materialize(contracted), node_mapping.where("node = target").drop("target")


def _resolve_communities(
    nodes: DataFrame, merge_history: Sequence[DataFrame]
) -> DataFrame:
    """Resolve the final ``community`` of each ``node`` from ``merge_history``.

    Later iterations have fewer merges, so in reverse order only the final joins are large.
    """
    labels = nodes.selectExpr("node AS target", "node AS community").limit(0)

    def resolve_targets(merges: DataFrame) -> DataFrame:
        joined = lookup(merges, labels, ["target"], "left", spread_by=["node"])
        return joined.select("node", coalesce("community", "target").alias("community"))

    for merges in reversed(merge_history):
        labels = materialize(labels.union(resolve_targets(merges)))
    return resolve_targets(nodes.selectExpr("node", "node AS target"))


def _select_merges(cut_edges: DataFrame, null_model_scale: float) -> DataFrame:
    """Select the communities to merge into a neighbour, as ``node`` and ``target``.

    Each community picks the neighbour with the highest modularity gain. If that neighbour has a
    lower strength, the community becomes an anchor. The others merge into their pick only if it is
    an anchor. Anchors are not reassigned in the same iteration, so communities stay connected.
    """
    expected_weight = (
        col("src_strength").cast("double") * col("dst_strength") * null_model_scale
    )
    candidates_expr = "stack(2, src, dst, is_stronger, dst, src, NOT is_stronger) AS (node, dst, is_anchor)"
    best_candidates = materialize(
        cut_edges.withColumn("gain", col("weight") - expected_weight)
        .where("gain > 0")
        .withColumn("is_stronger", expr("(src_strength, src) > (dst_strength, dst)"))
        .selectExpr("gain", candidates_expr)
        .groupBy("node")
        .agg(F.max(struct("gain", "dst", "is_anchor")).alias("pick"))
        .selectExpr("node", "pick.dst AS target", "pick.is_anchor")
    )
    anchors = best_candidates.where("is_anchor").selectExpr("node AS target")
    proposed_merges = best_candidates.where("NOT is_anchor").select("node", "target")
    return lookup(proposed_merges, anchors, ["target"], "left_semi", spread_by=["node"])
