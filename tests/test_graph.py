"""Tests for graph algorithms against reference implementations and graphs of known structure."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tests.helpers import query_duckdb, make_df, collect_tuples
from tillhouse.operators import graph
from tillhouse.queries import analyses


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    shuffled_nodes = random.Random(3).sample(range(1000, 1100), 100)
    components = {
        0: list(pairwise(range(130))),
        1000: list(pairwise(shuffled_nodes)),
        2000: [(2999, leaf) for leaf in range(2000, 2200)],
        3000: [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000), (3002, 3002)],
    }
    edges_df = make_df(
        spark, "src dst", [edge for edges in components.values() for edge in edges]
    )
    expected = {
        (node, label)
        for label, edges in components.items()
        for edge in edges
        for node in edge
    }
    assert sorted(collect_tuples(graph.connected_components(edges_df))) == sorted(
        expected
    )


def test_pagerank_with_shuffle_joins_matches_power_iteration(spark, no_broadcasts):
    edges = [(0, leaf, leaf % 7 + 1) for leaf in range(1, 400)] + [
        (1, 2, 9),
        (500, 501, 1),
    ]
    directed_edges = [*edges, *((b, a, weight) for a, b, weight in edges)]
    weighted_degree = Counter()
    for node, _, weight in directed_edges:
        weighted_degree[node] += weight
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(7):
        previous_scores = scores
        scores = dict.fromkeys(weighted_degree, 0.15 / len(weighted_degree))
        for src, dst, weight in directed_edges:
            scores[dst] += 0.85 * previous_scores[src] * weight / weighted_degree[src]
    result_df = graph.pagerank(make_df(spark, "src dst weight", edges), iterations=7)
    assert dict(collect_tuples(result_df, "node", "score")) == pytest.approx(
        scores, rel=1e-12
    )


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [range(start, start + 6) for start in range(0, 48, 6)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[0], (clique[0] + 7) % 48, 1) for clique in cliques]
    members = defaultdict(list)
    for node, label in sorted(
        collect_tuples(
            graph.detect_communities(make_df(spark, "src dst weight", edges))
        )
    ):
        members[label].append(node)
    assert sorted(members.values()) == [list(clique) for clique in cliques]


def test_article_communities_have_higher_modularity_than_departments(
    spark, chain, chain_db
):
    rows = analyses.article_communities(spark, chain).collect()
    edges = query_duckdb(
        chain_db,
        """SELECT article_a, article_b, shared FROM article_pairs WHERE shared >= 3
           AND shared / support_a / support_b * (SELECT max(basket) FROM basket_lines) >= 2""",
    )
    assert sorted(row.article_id for row in rows) == sorted(
        {node for edge in edges for node in edge[:2]}
    )

    def compute_modularity(labels):
        total_volume = 2 * sum(weight for *_, weight in edges)
        volumes = Counter()
        for a, b, weight in edges:
            volumes[labels[a]] += weight
            volumes[labels[b]] += weight
        internal_weight = sum(
            2 * weight for a, b, weight in edges if labels[a] == labels[b]
        )
        return internal_weight / total_volume - sum(
            (volume / total_volume) ** 2 for volume in volumes.values()
        )

    modularity = compute_modularity({row.article_id: row.community_id for row in rows})
    assert modularity > max(
        0.7, compute_modularity({row.article_id: row.department_name for row in rows})
    )
    for community_id in {row.community_id for row in rows}:
        members = [row for row in rows if row.community_id == community_id]
        department_count = len({row.department_name for row in members})
        assert community_id == min(row.article_id for row in members)
        assert {row[3:] for row in members} == {(len(members), department_count)}


def test_communities_merge_until_convergence(spark):
    # On a path with increasing weights, only the heaviest end can merge in each of the 8 iterations.
    edges_df = make_df(spark, "src dst weight", [(n, n + 1, 2**n) for n in range(9)])
    labels = collect_tuples(
        graph.detect_communities(edges_df, resolution=0), "community"
    )
    assert len(labels) == 10 and len(set(labels)) == 1


def compute_greedy_communities(edges):
    """Return each node's community using a pure-Python version of the greedy modularity merge."""
    labels = {node: node for edge in edges for node in edge[:2]}
    null_model_scale = 1 / (2 * sum(weight for *_, weight in edges))
    while True:
        volumes, edge_weights, best_moves = Counter(), Counter(), {}
        for a, b, weight in edges:
            for src, dst in (labels[a], labels[b]), (labels[b], labels[a]):
                volumes[src] += weight
                edge_weights[src, dst] += weight
        for (src, dst), weight in edge_weights.items():
            gain = weight - volumes[src] * volumes[dst] * null_model_scale
            if src != dst and gain > 0:
                best_moves[src] = max(best_moves.get(src, ()), (gain, dst))
        roots = {
            a for a, (_, b) in best_moves.items() if (volumes[a], a) > (volumes[b], b)
        }
        merges = {
            a: b for a, (_, b) in best_moves.items() if a not in roots and b in roots
        }
        if not merges:
            return labels
        labels = {node: merges.get(label, label) for node, label in labels.items()}


def test_community_detection_materializes_each_edge_in_one_direction(
    spark, no_broadcasts, monkeypatch
):
    materialized_dfs = []
    original_materialize = graph.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    rng = random.Random(5)
    node_pairs = rng.sample(list(combinations(range(30), 2)), 70)
    edges = [(a, b, rng.randint(1, 3)) for a, b in node_pairs] + [(40, 41, 1)]
    result_df = graph.detect_communities(make_df(spark, "src dst weight", edges))
    assert sorted(collect_tuples(result_df)) == sorted(
        compute_greedy_communities(edges).items()
    )
    edge_lists = [
        collect_tuples(df, "src", "dst")
        for df in materialized_dfs
        if "src" in df.columns
    ]
    assert len(edge_lists) > 2
    for edge_list in edge_lists:
        assert len(
            {frozenset(pair) for pair in edge_list if pair[0] != pair[1]}
        ) == len(edge_list)


def test_unmerged_nodes_form_singleton_communities(spark):
    edges_df = make_df(
        spark, "src dst weight", [(1, 1, 9), (2, 2, 9), (1, 2, 1), (3, 3, 1)]
    )
    assert sorted(collect_tuples(graph.detect_communities(edges_df))) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert collect_tuples(graph.detect_communities(edges_df.limit(0))) == []
