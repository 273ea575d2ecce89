"""Pack conversations into prefix trees for training, so that shared turns are computed once.

Sorting conversations by their turns puts them in the depth-first order of their prefix tree. A
task can then build the tree in a single pass, and range partitioning distributes even a heavily
skewed first turn across the cluster. The tree is split into *packs*, the training sequences.

A conversation with very many turns is processed in *parts*. A later part continues the position ids
of the previous part and references it as context; everything else is self-contained in its pack.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, takewhile
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    char_length,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Duplicate conversations add no tokens, so the token limit alone would not bound a pack's size.
MAX_PACK_CONVERSATIONS = 4096

# Pre-tokenization pattern that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Long texts are tokenized in chunks, split before a word if possible, to bound each regex match.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,8192}(?= \S|\Z)|.{1,8192}", re.DOTALL)

_ROWS_PER_BATCH = 64

# Sentinel part for turns with a null turn number, which sort last.
_LAST_PART = (1 << 63) - 1

_PACK_SCHEMA = """
    input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, parent: int, weight: int,
        ancestors: array<struct<start: int, end: int>>,
        continues: struct<conv_id: {id}, part: bigint>>>,
    conversations array<struct<conv_id: {id}, part: bigint, n_parts: bigint, node: int>>
"""
_PART_SIZE_SCHEMA = "conv_id {id}, part bigint, digest bigint, tokens bigint"
_UNPACKED_SCHEMA = """
    conv_id {id}, part bigint, n_parts bigint, turns array<struct<role: string, text: string>>,
    loss_text string, formatted_chars bigint
"""
_DIGEST_SCHEMA = """
    conv_id {id}, n_turns bigint, turns_sha256 string,
    loss_chars bigint, loss_sha256 string, formatted_chars bigint
"""


def escape(text: str) -> str:
    r"""Escape special tokens by inserting an extra backslash between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class _Turn(NamedTuple):
    ids: list[int]
    loss_mask: list[bool]


class ChatTemplate:
    """Formats a turn as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.

    ``ranks_file`` is a tiktoken vocabulary, by default ``byte_bpe_50k.tiktoken`` in
    ``TOKENIZER_DIR``. The two special token ids follow the vocabulary and one id reserved for
    end-of-text. The loss mask covers only the text of turns with the role ``loss_role``.
    """

    def __init__(self, ranks_file: str | None = None, loss_role: str = "assistant"):
        path = ranks_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.start_id = len(ranks) + 1
        self.end_id = len(ranks) + 2
        special_tokens = {TURN_START: self.start_id, TURN_END: self.end_id}
        self.tokenizer = tiktoken.Encoding(
            "chat",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._learned_role = loss_role

    def encode(self, role: str, text: str) -> _Turn:
        tokenize = self.tokenizer.encode_ordinary
        header = [self.start_id, *tokenize(f"{quote(role)}\n")]
        body = [
            token
            for chunk in _TEXT_CHUNK_PATTERN.findall(escape(text))
            for token in tokenize(chunk)
        ]
        footer = [self.end_id, *tokenize("\n")]
        body_mask = [role == self._learned_role] * len(body)
        return _Turn(
            header + body + footer,
            [False] * len(header) + body_mask + [False] * len(footer),
        )

    def decode(self, ids: np.ndarray, loss_mask: np.ndarray) -> dict:
        """Decode one conversation into its ``turns``, ``loss_text`` and ``formatted_chars``."""
        formatted = self.tokenizer.decode(ids.tolist())
        turns = []
        for turn in formatted.split(TURN_START)[1:]:
            role, _, text = turn.removesuffix(f"{TURN_END}\n").partition("\n")
            turns.append({"role": unquote(role), "text": unescape(text)})
        loss_spans = np.flatnonzero(
            np.diff(loss_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        loss_texts = (
            unescape(self.tokenizer.decode(ids[start:end].tolist()))
            for start, end in loss_spans
        )
        return {
            "turns": turns,
            "loss_text": "".join(loss_texts),
            "formatted_chars": len(formatted),
        }


def _get_context_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node's ancestors and the node itself, merged if adjacent."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


class _Pack:
    """Prefix tree builder. Conversations must be added in depth-first order."""

    def __init__(self) -> None:
        self.input_ids = []
        self.position_ids = []
        self.loss_mask = []
        self.nodes, self.conversations = [], []
        self._path: list[int] = []

    def add(
        self,
        conversation: dict,
        turns: Sequence[_Turn],
        prefix_len: int,
        history: dict | None,
    ) -> None:
        """Add a conversation that shares its first ``prefix_len`` turns with the previous one.

        If ``turns`` is a later part of the conversation, ``history`` describes the earlier parts.
        """
        offset, previous_part = 0, None
        if history:
            offset = history["tokens"]
            previous_part = {
                "conv_id": conversation["conv_id"],
                "part": history["part"],
            }
        del self._path[prefix_len:]
        for turn in turns[len(self._path) :]:
            self._add_node(turn, offset, previous_part)
        for node_index in self._path:
            self.nodes[node_index]["weight"] += 1
        self.conversations.append(conversation | {"node": self._path[-1]})

    def _add_node(self, turn: _Turn, offset: int, previous_part: dict | None) -> None:
        start = len(self.input_ids)
        position = offset
        parent = None
        ancestors = []
        if self._path:
            parent = self._path[-1]
            ancestors = _get_context_intervals(self.nodes[parent])
            position = self.position_ids[self.nodes[parent]["end"] - 1] + 1
        self.input_ids += turn.ids
        self.loss_mask += turn.loss_mask
        self.position_ids += range(position, position + len(turn.ids))
        self._path.append(len(self.nodes))
        span = {"start": start, "end": len(self.input_ids)}
        links = {"parent": parent, "ancestors": ancestors, "continues": previous_part}
        self.nodes.append(span | links | {"weight": 0})


def _build_packs(
    rows: Iterable[dict], template: ChatTemplate, max_tokens: int
) -> Iterator[dict]:
    pack = _Pack()
    previous_turns = []
    previous_history = None
    encoded_turns = []
    for row in rows:
        turns, history = row.pop("turns"), row.pop("history")
        if history != previous_history:
            previous_turns = []
        prefix_len = len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(previous_turns, turns)))
        )
        encoded_turns[prefix_len:] = [
            template.encode(**turn) for turn in turns[prefix_len:]
        ]
        n_new_tokens = sum(len(turn.ids) for turn in encoded_turns[prefix_len:])
        overflows = (
            n_new_tokens
            and pack.nodes
            and len(pack.input_ids) + n_new_tokens > max_tokens
        )
        if overflows or len(pack.conversations) == MAX_PACK_CONVERSATIONS:
            yield vars(pack)
            pack = _Pack()
        pack.add(row, encoded_turns, prefix_len, history)
        previous_turns, previous_history = turns, history
    if pack.nodes:
        yield vars(pack)


def _map_partitions(df: DataFrame, partition_fn, schema_ddl: str) -> DataFrame:
    """Apply ``partition_fn``, which maps Arrow rows to dictionaries, to each partition."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_struct_array())
        for output_rows in batched(partition_fn(records), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _split_conversations(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Collect the sorted ``turns`` per ``conv_id`` and ``part``, with the part count ``n_parts``."""
    message_cols = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    ]
    part = coalesce(expr(f"turn div {max_turns}"), lit(_LAST_PART)).alias("part")
    turn_struct = struct(
        isnull("turn").alias("unnumbered"), "turn", struct(*message_cols).alias("said")
    )
    keyed_df = turns_df.select("conv_id", part, turn_struct.alias("row")).where(
        "conv_id IS NOT NULL"
    )
    # Union the part counts into each group as extra rows, to avoid another shuffle of the texts.
    part_counts_df = (
        keyed_df.select("conv_id", "part")
        .distinct()
        .withColumn("n_parts", count("*").over(Window.partitionBy("conv_id")))
        .where("n_parts > 1")
    )
    return (
        keyed_df.unionByName(part_counts_df, allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(
            coalesce(F.max("n_parts"), lit(1)).alias("n_parts"),
            sort_array(collect_list("row"))["said"].alias("turns"),
        )
    )


def _compute_part_histories(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute the ``history`` of each ``conv_id`` and ``part``, excluding first parts.

    It holds the ``digest`` and total ``tokens`` of all preceding parts, and the previous ``part``.
    """

    def count_tokens(rows: Iterator[pa.StructScalar]) -> Iterator[dict]:
        for row in (row.as_py() for row in rows):
            n_tokens = sum(
                len(template.encode(**turn).ids) for turn in row.pop("turns")
            )
            yield row | {"tokens": n_tokens}

    multipart_df = parts_df.where("n_parts > 1").select(
        "conv_id", "part", xxhash64("part", to_json("turns")).alias("digest"), "turns"
    )
    sizes_df = _map_partitions(
        multipart_df,
        count_tokens,
        _PART_SIZE_SCHEMA.format(id=dict(parts_df.dtypes)["conv_id"]),
    )
    part_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    history = struct(
        bit_xor("digest").over(preceding_window).alias("digest"),
        F.sum("tokens").over(preceding_window).alias("tokens"),
        F.max("part").over(preceding_window).alias("part"),
    )
    return sizes_df.select("conv_id", "part", history.alias("history")).where(
        "history.tokens > 0"
    )


def pack_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    max_tokens: int = 8192,
    max_turns: int = 1024,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per pack.

    ``input_ids``, ``position_ids`` and ``loss_mask`` hold the tokens of each distinct turn once, in
    depth-first order; a position id is the token's offset in its own conversation. Each entry in
    ``nodes`` is a turn spanning ``start`` to ``end``, with its ``parent`` and a ``weight``, the
    number of conversations that share it. A token attends to its node's ``ancestors`` intervals
    and to earlier tokens in its node. ``conversations`` lists each conversation's last ``node``.

    Nothing is truncated: a conversation exceeding ``max_tokens`` gets an oversized pack. Each range
    of ``max_turns`` turn numbers forms one ``part`` of ``n_parts``, which limits how much one task
    collects without affecting positions or attention. In the nodes of a later part, ``continues``
    references the previous part's entry in ``conversations``, which may be in another pack. These
    nodes also attend to that entry's ``node`` and to everything it attends to.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are
    dropped and extra columns are ignored. Empty input produces no packs.
    """
    parts_df = _split_conversations(turns_df, max_turns)
    sorted_df = (
        parts_df.join(
            _compute_part_histories(parts_df, template), ["conv_id", "part"], "left"
        )
        .withColumn("path", transform("turns", lambda turn: xxhash64(turn)))
        .repartitionByRange("history", F.slice("path", 1, 16), "conv_id", "part")
        .sortWithinPartitions("history", "path", "conv_id", "part")
        .drop("path")
    )

    def pack_partition(rows: Iterator[pa.StructScalar]) -> Iterator[dict]:
        return _build_packs((row.as_py() for row in rows), template, max_tokens)

    return _map_partitions(
        sorted_df,
        pack_partition,
        _PACK_SCHEMA.format(id=dict(sorted_df.dtypes)["conv_id"]),
    )


def unpack_conversations(packs_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each conversation ``part`` from the tokens of its last node and that node's ancestors.

    Returns ``conv_id``, ``part``, ``n_parts``, the unescaped ``turns``, the ``loss_text`` selected
    by the loss mask and the ``formatted_chars`` count.
    """

    def unpack_partition(rows: Iterator[pa.StructScalar]) -> Iterator[dict]:
        for pack in rows:
            ids, mask = (
                np.asarray(pack[name].values) for name in ("input_ids", "loss_mask")
            )
            nodes = pack["nodes"].as_py()
            for conversation in pack["conversations"].as_py():
                spans = _get_context_intervals(nodes[conversation["node"]])
                indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                yield conversation | template.decode(ids[indices], mask[indices])

    id_type = (
        packs_df.schema["conversations"]
        .dataType.elementType["conv_id"]
        .dataType.simpleString()
    )
    return _map_partitions(
        packs_df.drop("position_ids"),
        unpack_partition,
        _UNPACKED_SCHEMA.format(id=id_type),
    )


def compute_conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Checksum ``unpack_conversations`` output per ``conv_id``, to reconcile it with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and
    ``loss_sha256`` covers the text selected by the loss mask. Single-part conversations are hashed
    before the shuffle. Only multi-part texts are shuffled, then hashed incrementally in part order.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    text_cols = {"turns": array_join(lines, ""), "loss": col("loss_text")}
    is_single_part = col("n_parts") == 1
    part_stats_df = parts_df.select(
        "conv_id",
        "part",
        "formatted_chars",
        size("turns").alias("n_turns"),
        char_length("loss_text").alias("loss_chars"),
        *(
            when(is_single_part, sha2(text_cols[name], 256)).alias(f"{name}_sha256")
            for name in text_cols
        ),
        *(
            when(~is_single_part, text_cols[name]).alias(f"{name}_text")
            for name in text_cols
        ),
    )

    def hash_partition(rows: Iterator[pa.StructScalar]) -> Iterator[dict]:
        for conv_id, parts in groupby(
            (row.as_py() for row in rows), lambda row: row["conv_id"]
        ):
            first_part = next(parts)
            if first_part["turns_sha256"]:
                yield first_part
                continue
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
            for part in chain([first_part], parts):
                turns_hash.update(part["turns_text"].encode())
                loss_hash.update(part["loss_text"].encode())
                totals = {name: total + part[name] for name, total in totals.items()}
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {"conv_id": conv_id} | totals | digests

    sorted_df = part_stats_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _map_partitions(
        sorted_df,
        hash_partition,
        _DIGEST_SCHEMA.format(id=dict(parts_df.dtypes)["conv_id"]),
    )
