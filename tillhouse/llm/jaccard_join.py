"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingles into one set with a duplicate count.
2. Use Chosen Path to partition the sets into cells and generate candidate cell pairs.
3. Verify the candidates exactly, in tiles of bounded size. Each tile emits per-set link counts
   and local connectivity rather than the matching pairs themselves.
4. Run connected components on the tile results to form near-duplicate clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    nvl,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.chosen_path import ChosenPath, find_candidate_cells, compute_sketches
from tillhouse.llm.corpus import (
    join_decisions,
    releasing_shuffles,
    row_identity_columns,
)
from tillhouse.llm.text import (
    TokenizedTexts,
    counts_to_offsets,
    chunk_ranges,
    to_list_array,
    apply_text_udf,
    sorted_unique,
)
from tillhouse.operators.graph import connected_components
from tillhouse.operators.lookup import HotKeys, lookup, shuffle_partitions
from tillhouse.sources.scratch import materialize

# A tile compares two blocks of about this many shingles each. A set's weight is its shingle count
# plus a fixed overhead of 256, which limits a block to about a thousand sets.
BLOCK_WEIGHT = 1 << 18
_SET_WEIGHT = 256
_COLUMN_BATCH_SIZE = 2048

# A large cell's centre consists of the shingles found in a majority of this many sampled members.
# It is only used to reduce the number of comparisons.
_CENTRE_SAMPLE_SIZE = 15

# A set's role in its host cell: core (near the centre), fringe (any other member) or guest (from
# a paired cell). Core-core and guest-guest comparisons can be skipped.
_CORE, _FRINGE, _GUEST = range(3)

_SUMMARY_TYPE = "struct<digest: binary, size: bigint, sketch: array<bigint>>"


def _build_shingle_sets(width: int, texts: pa.Array) -> list[np.ndarray]:
    """Return each text's sorted shingle hashes. A text under ``width`` words is one shingle."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    ngrams, sets = words.grams(width), []
    for text_idx, (start, count) in enumerate(
        zip(words.bounds.tolist(), words.counts.tolist())
    ):
        if count >= width:
            sets.append(sorted_unique(ngrams[start : start + count - width + 1]))
        else:
            shingle = (
                " ".join(words.spelled(start, count))
                if count
                else texts[text_idx].as_py() or ""
            )
            sets.append(np.frombuffer(_digest(shingle.encode()), np.uint64, 1))
    return sets


def _digest(data: bytes | np.ndarray) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _summarize_shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    sets = _build_shingle_sets(width, texts)
    fields = [
        pa.array(map(_digest, sets)),
        pa.array(map(len, sets)),
        compute_sketches(sets),
    ]
    return pa.StructArray.from_arrays(
        fields, ["digest", "size", "sketch"], mask=texts.is_null()
    )


def _shingles_column(width: int) -> Column:
    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = _build_shingle_sets(width, texts)
        return to_list_array(
            np.concatenate(sets).view(np.int64), [len(hashes) for hashes in sets]
        )

    return apply_text_udf(hash_shingles, "text", "array<bigint>")


def _compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of distinct sets using incidence matrices."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_repeat = np.diff(values[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_prev | equals_next
    rows = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])[order][
        is_shared
    ]
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += incidence @ incidence.T
    return intersections


def _build_adjacency_matrix(sets: Sequence[np.ndarray], threshold: float) -> np.ndarray:
    sizes = np.array([len(hashes) for hashes in sets])
    intersections = _compute_intersection_sizes(sets)
    adjacency = (
        intersections / (np.add.outer(sizes, sizes) - intersections) >= threshold
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the lowest node index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _compare_tiles(
    width: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked set's document link count and lowest connected id (``anchor``) per tile."""
    for batch in batches:
        *numeric_columns, texts = batch["members"].flatten().flatten()
        ids, copies, blocks = (column.to_numpy() for column in numeric_columns)
        sets = [
            hashes
            for chunk in chunk_ranges(texts)
            for hashes in _build_shingle_sets(width, texts[chunk])
        ]
        offsets = counts_to_offsets(batch["members"].value_lengths().to_numpy())
        links, anchors = np.zeros((2, len(ids)), np.int64)
        for start, end, is_cross_block in zip(
            offsets, offsets[1:], batch["across"].to_pylist()
        ):
            tile = slice(start, end)
            adjacency = _build_adjacency_matrix(sets[tile], threshold)
            anchors[tile] = ids[tile][_label_components(adjacency)]
            if is_cross_block:
                adjacency &= np.not_equal.outer(blocks[tile], blocks[tile])
            links[tile] = adjacency @ copies[tile]
        yield pa.record_batch({"id": ids, "links": links, "anchor": anchors}).filter(
            links > 0
        )


def _assign_host_cells(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Map each ``cell`` to every ``host`` it is compared in: itself or a heavier paired cell."""
    totals = materialize(
        members.groupBy("cell").agg(
            F.sum("weight").alias("total"), F.count("*").alias("sets")
        )
    )
    weighted_pairs = pairs.join(totals, "cell").join(
        totals.toDF("other", "other_total", "_"), "other"
    )
    host = expr("IF(total >= other_total, cell, other)").alias("host")
    assignments = weighted_pairs.select(
        explode(array("cell", "other")).alias("cell"), host
    )
    return assignments.union(totals.where("sets > 1").select("cell", "cell")).distinct()


def _skew_join_on_cell(
    sets: DataFrame, table: DataFrame, hot: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join ``sets`` to ``table`` on cell, spreading the ``hot`` keys across tasks."""
    return lookup(sets, table, ["cell"], how, spread_by=["id"], hot=hot)


def _find_core_sets(
    texts: DataFrame, hot: HotKeys, width: int, threshold: float
) -> DataFrame:
    """Find the sets in large cells within half the maximum Jaccard distance of the cell's centre.

    By the triangle inequality they form a clique, so a dense cluster of any size needs only one
    comparison per member.
    """
    large_cells = texts.groupBy("cell").agg(F.sum("weight").alias("total"))
    large_cells = large_cells.where(col("total") > BLOCK_WEIGHT).select("cell")
    members = _skew_join_on_cell(texts, large_cells, hot, "left_semi")
    sample_rank = row_number().over(Window.partitionBy("cell").orderBy(xxhash64("id")))
    sample = members.withColumn("turn", sample_rank).where(
        col("turn") <= _CENTRE_SAMPLE_SIZE
    )
    shingles = sample.select("cell", explode(_shingles_column(width)).alias("shingle"))
    majority_shingles = (
        shingles.groupBy("cell", "shingle")
        .count()
        .where(2 * col("count") > _CENTRE_SAMPLE_SIZE)
    )
    centres = materialize(
        majority_shingles.groupBy("cell").agg(collect_list("shingle").alias("centre"))
    )
    candidates = _skew_join_on_cell(texts, centres, hot).withColumn(
        "shingles", _shingles_column(width)
    )
    intersection_size = size(array_intersect("shingles", "centre"))
    union_size = size("shingles") + size("centre") - intersection_size
    return candidates.where(
        intersection_size / union_size > (1 + threshold) / 2
    ).select("id", "cell", "copies")


def _tiles(
    texts: DataFrame, visits: DataFrame, cores: DataFrame, hot: HotKeys
) -> DataFrame:
    """Collect the ``members`` of each block pair to compare; ``across`` flags cross-block tiles.

    Each host's blocks are numbered in core, fringe, guest order. A pair of sets is compared in at
    most one tile, so link counts can be summed across tiles.
    """
    role = when(col("cell") != col("host"), _GUEST).otherwise(nvl("kind", lit(_FRINGE)))
    assignments = materialize(
        _skew_join_on_cell(texts.select("id", "cell", "weight"), visits, hot)
        .join(cores.select("id", lit(_CORE).alias("kind")), "id", "left")
        .select("id", "host", "weight", role.alias("kind"))
    )
    weights = [
        F.sum(expr(f"IF(kind = {role}, weight, 0)"))
        for role in (_CORE, _FRINGE, _GUEST)
    ]
    n_core, n_fringe, n_guest = (ceil(weight / BLOCK_WEIGHT) for weight in weights)
    offsets = array(
        lit(0), n_core, n_core + n_fringe, n_core + n_fringe + n_guest
    ).alias("bounds")
    hosts = assignments.groupBy("host").agg(offsets)
    other_start = f"IF(kind = {_CORE}, bounds[1], 0)"
    other_end = f"bounds[IF(kind = {_GUEST}, 2, 3)]"
    tile_members = (
        lookup(assignments, hosts, ["host"], spread_by=["id"])
        .where(f"{other_start} < {other_end}")
        .join(texts.select("id", "copies", "text"), "id")
        .selectExpr(
            "*",
            "bounds[kind] + pmod(xxhash64(id), bounds[kind + 1] - bounds[kind]) AS block",
            f"explode(sequence({other_start}, {other_end} - 1)) AS met",
        )
        .selectExpr(
            "host",
            "least(block, met) AS low",
            "greatest(block, met) AS high",
            "struct(id, copies, block, text) AS member",
        )
    )
    # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    tiles = tile_members.repartition(
        shuffle_partitions(tile_members), "host", "low", "high"
    )
    return (
        tiles.groupBy("host", "low", "high")
        .agg(sort_array(collect_list("member")).alias("members"))
        .where("size(members) > 1")
        .selectExpr("members", "low <> high AS across")
    )


def _verify_candidate_links(
    docs: DataFrame, sets: DataFrame, width: int, path: ChosenPath
) -> DataFrame:
    """Verify candidates, returning set ``id``, partial ``links`` count and connected ``anchor``."""
    cells, pairs = find_candidate_cells(sets, path)
    members = materialize(cells.join(sets.drop("sketch", "digest"), "id"))
    cell_hosts = materialize(_assign_host_cells(members, pairs))
    hot = HotKeys(members, ["cell"])
    candidate_sets = materialize(
        _skew_join_on_cell(members, cell_hosts, hot, "left_semi")
    )
    candidate_docs = join_decisions(
        docs.select("doc_id", "text"), candidate_sets, "inner"
    )
    texts = materialize(
        candidate_docs.select("id", "cell", "copies", "weight", "text").dropDuplicates(
            ["id"]
        )
    )

    cores = materialize(_find_core_sets(texts, hot, width, path.threshold))
    cliques = cores.groupBy("cell").agg(
        F.sum("copies").alias("total"), F.min("id").alias("anchor")
    )
    clique_links = _skew_join_on_cell(cores, cliques, hot)
    tile_links = _tiles(texts, cell_hosts, cores, hot).mapInArrow(
        partial(_compare_tiles, width, path.threshold),
        "id bigint, links bigint, anchor bigint",
    )
    return materialize(
        tile_links.union(clique_links.selectExpr("id", "total - copies", "anchor"))
    )


def _cluster_documents(docs: DataFrame, width: int, path: ChosenPath) -> DataFrame:
    """Return each row's identity, ``n_links`` and cluster representative's identity (``first``)."""
    summary = apply_text_udf(
        partial(_summarize_shingle_sets, width), "text", _SUMMARY_TYPE
    ).alias("summary")
    row_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "row")
    with releasing_shuffles(docs.sparkSession):
        rows = materialize(docs.select(*row_identity_columns(), summary)).select(
            "*", "summary.*"
        )
        sets = materialize(
            rows.dropna(subset="digest")
            .groupBy("digest", "size", "sketch")
            .agg(F.min(row_key).alias("first"), F.count("*").alias("copies"))
            .selectExpr("*", "first.row AS id", f"size + {_SET_WEIGHT} AS weight")
        )
        keyed_sets = sets.select("*", "first.doc_id", "first.text_hash").drop("first")
        links = _verify_candidate_links(docs, keyed_sets, width, path)
        components = connected_components(
            links.selectExpr("id AS src", "anchor AS dst").distinct()
        )
        linked_sets = materialize(
            links.groupBy("id")
            .agg(F.sum("links").alias("links"))
            .join(components.toDF("id", "component"), "id")
            .join(sets, "id", "right")
            .where("copies > 1 OR links > 0")
            .selectExpr(
                "digest",
                "first",
                "copies - 1 + nvl(links, 0) AS n_links",
                "nvl(component, id) AS component",
            )
        )
        representatives = linked_sets.groupBy("component").agg(
            F.min("first").alias("first")
        )
        linked_sets = materialize(
            lookup(
                linked_sets.drop("first"),
                representatives,
                ["component"],
                spread_by=["digest"],
            )
        )
    return lookup(rows, linked_sets, ["digest"], "left", spread_by=["row"]).select(
        "row",
        "doc_id",
        "text_hash",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("first", row_key).alias("first"),
    )


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, path: ChosenPath = ChosenPath()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` for each row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``path.threshold``, ignoring case and punctuation. Every link is verified on the 64-bit hashes
    of all shingles and is found with probability at least ``path.target_recall``; exact duplicates
    are always found. Each cluster is a connected component, and its ``class_id`` is its lowest
    ``doc_id``.

    Texts are not truncated. A text shorter than a shingle links only to texts with the same words,
    a text without words only to equal texts, and a null text to none. Every row counts as a
    document, even with a null or duplicate id. Other columns are ignored, and empty input produces
    empty output.
    """
    clusters = _cluster_documents(docs, shingle_words, path)
    return clusters.select("doc_id", col("first.doc_id").alias("class_id"), "n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, path: ChosenPath = ChosenPath()
) -> DataFrame:
    """Keep the row with the lowest id in each ``jaccard_join`` cluster, preserving all columns."""
    duplicates = _cluster_documents(docs, shingle_words, path).where("row <> first.row")
    is_repeat = expr("doc_id <=> first.doc_id AND text_hash = first.text_hash").alias(
        "is_repeat"
    )
    duplicates = materialize(
        duplicates.select("doc_id", "text_hash", is_repeat).distinct()
    )
    deduplicated = join_decisions(docs, duplicates, "anti")
    repeated_keys = duplicates.where("is_repeat")
    if repeated_keys.isEmpty():
        return deduplicated
    # The anti join also drops representatives that share id and text with a duplicate; restore them.
    return deduplicated.union(
        join_decisions(docs, repeated_keys, "semi").dropDuplicates(["doc_id", "text"])
    )
