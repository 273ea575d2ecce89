"""SentencePiece encoding and decoding, with the lattice built from relational operations.

Texts are pre-tokenized into *words* at boundaries that no piece can span, then stored in
dictionary-encoded blocks. Only the block dictionaries are shuffled. Each distinct word is exploded
into substrings, which are joined to the piece table and grouped into the word's lattice. A
higher-order ``aggregate`` runs Viterbi over it, and the resulting ids are joined back to the blocks.

The aggregate copies its accumulator at each step, so rare words longer than ``MAX_LATTICE_BYTES``
are encoded in Python with the same algorithm and piece table. Both paths produce the same ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_size,
    arrow_udf,
    avg,
    broadcast,
    char_length,
    coalesce,
    col,
    collect_list,
    crc32,
    expr,
    first,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.corpus import releasing_shuffles
from tillhouse.llm.long_words import encode_long_word
from tillhouse.llm.piece_model import SPACE_MARK, PieceModel
from tillhouse.llm.text import (
    sliding_int_view,
    counts_to_offsets,
    chunk_ranges,
    concat_utf8,
    to_list_array,
)
from tillhouse.operators.lookup import shuffle_partitions
from tillhouse.sources.scratch import materialize, materialize_bucketed

# Limits the size of the piece table, which is broadcast.
MAX_PIECES = 1_000_000

# Approximate amount of text that a task buffers in memory at a time.
BLOCK_BYTES = 32 << 20

# Lattice cost is quadratic in word length. Longer words use a linear-time fallback.
MAX_LATTICE_BYTES = 512

# Each word is encoded once per shard of this many input partitions. This bounds the list of
# block locations collected for even the most frequent word.
_PARTITIONS_PER_SHARD = 4096

# Target sort size per task: word locations, plus a few edges per character of each distinct word.
PLACES_PER_TASK = 1 << 19
CHARACTERS_PER_TASK = 1 << 18

_MAX_BUCKETS = 100_000
_WORDS_PER_ROW = 1 << 14

# ``best[n]`` is the last edge of the best path over the first n characters. Edges are sorted by
# end position, longest first. The path is recovered by backtracking from the end of the word.
_VITERBI_SQL = """
aggregate(
    edges,
    array({origin}),
    (best, edge) -> {step},
    best -> aggregate(
        reverse(slice(best, 2, size(best))),
        named_struct('start', size(best) - 1, 'ids', CAST(array() AS array<int>)),
        (path, edge) -> IF(edge.end <> path.start, path, named_struct(
            'start', edge.start,
            'ids', concat(IF(edge.id IS NULL, {unknown}, array(edge.id)), path.ids)))).ids)
"""

# For a unigram model, an edge replaces the current best if its path has a higher total score.
_UNIGRAM_STEP_SQL = """
IF(size(best) = edge.end OR best[edge.start].score + edge.score > best[edge.end].score,
    array_append(slice(best, 1, edge.end), named_struct(
        'end', edge.end, 'start', edge.start, 'id', edge.id,
        'score', best[edge.start].score + edge.score)),
    best)
"""

# For a BPE model, a transition is either zero-cost or invalid, so the first valid edge is the best.
_BPE_STEP_SQL = """
IF(size(best) = edge.end AND (edge.right = 0 OR (
        best[edge.end - edge.right].state >= edge.low
        AND best[edge.end - edge.right].state < edge.high)),
    array_append(best, edge),
    best)
"""

_CHARACTER_BYTES_SQL = "binary(substr(word, edge.end, 1))"
_BYTE_FALLBACK_SQL = (
    f"transform(sequence(1, length({_CHARACTER_BYTES_SQL})), "
    f"at -> {{first}} + int(conv(hex(substr({_CHARACTER_BYTES_SQL}, at, 1)), 16, 10)))"
)


def _build_lattices(
    words: DataFrame, pieces: DataFrame, model: PieceModel
) -> DataFrame:
    """Build each word's lattice ``edges`` from its matching pieces and unknown characters."""
    max_piece_length = max(map(len, model.ids))
    substrings = (
        words.selectExpr("*", "explode(sequence(1, char_length(word))) AS end")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(end - {max_piece_length}, 0), end - 1)) AS start",
        )
        .withColumn("piece", expr("substr(word, start + 1, end - start)"))
    )
    edge = struct("end", "start", *pieces.columns[1:]).alias("edge")
    return (
        substrings.join(broadcast(pieces), "piece", "left")
        .where("id IS NOT NULL OR end = start + 1")
        .fillna(model.unknown_edge)
        .select("word", "shard", edge, expr("IF(end = 1, places, NULL) AS places"))
        .groupBy("word", "shard")
        .agg(
            sort_array(collect_list("edge")).alias("edges"),
            first("places", ignorenulls=True).alias("places"),
        )
    )


def _decode_lattices(
    words: DataFrame, pieces: DataFrame, model: PieceModel
) -> DataFrame:
    """Return each word's ``places`` and Viterbi ``ids``. Words must be unique per ``shard``."""
    fields = ["end", "start", *pieces.columns[1:]]
    initial_fields = ", ".join(
        f"'{name}', {'0F' if name == 'score' else 'int(NULL)'}" for name in fields
    )
    if model.first_byte_id is None:
        unknown_sql = f"array({model.unknown_id})"
    else:
        unknown_sql = _BYTE_FALLBACK_SQL.format(first=model.first_byte_id)
    step_sql = _BPE_STEP_SQL if model.is_bpe else _UNIGRAM_STEP_SQL
    ids = expr(
        _VITERBI_SQL.format(
            origin=f"named_struct({initial_fields})", step=step_sql, unknown=unknown_sql
        )
    )
    return _build_lattices(words, pieces, model).select("places", ids.alias("ids"))


def _estimate_lattice_partitions(block_words: DataFrame) -> int:
    """Estimate the partition count. Input size is a poor guide, as only distinct words expand."""
    distinct_count = approx_count_distinct(xxhash64("word", "shard"))
    num_locations, num_chars = block_words.agg(
        F.count("*"), distinct_count * avg(char_length("word"))
    ).first()
    num_partitions = max(
        num_locations // PLACES_PER_TASK, int(num_chars or 0) // CHARACTERS_PER_TASK
    )
    return max(num_partitions, shuffle_partitions(block_words))


def _encode_words(block_words: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each distinct ``word`` once per ``shard``, returning its ``places`` and ``ids``."""
    if len(model.ids) > MAX_PIECES:
        raise ValueError(f"a model may have at most {MAX_PIECES} pieces")

    def deduplicate_words(words: DataFrame) -> DataFrame:
        locations = collect_list(struct("block", "number")).alias("places")
        return words.groupBy("word", "shard").agg(locations)

    pieces = model.piece_table()
    fits_lattice = octet_length("word") <= MAX_LATTICE_BYTES
    short_words = block_words.where(fits_lattice)
    short_words = deduplicate_words(
        short_words.repartition(
            _estimate_lattice_partitions(short_words), "word", "shard"
        )
    )
    encoded_long_words = deduplicate_words(block_words.where(~fits_lattice)).select(
        "places", encode_long_word("word", pieces, model)
    )
    return _decode_lattices(
        short_words, block_words.sparkSession.createDataFrame(pieces), model
    ).union(encoded_long_words)


class _PreTokenizer:
    """Normalises texts and splits them between adjacent bytes that are adjacent in no piece."""

    def __init__(self, model: PieceModel):
        self._adds_space = model.adds_space
        self._normalizer = model.normalizer and SentencePieceProcessor(
            model_proto=model.normalizer
        )
        # Indexed by little-endian byte pair. Never split inside a UTF-8 character.
        self._separable = (np.arange(1 << 16) >> 14) != 0b10
        piece_bytes = b"\xff".join(piece.encode() for piece in model.ids) + b"\xff"
        self._separable[sliding_int_view(piece_bytes, np.uint16)] = False

    def _normalised(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        if self._normalizer:
            texts = pa.array(
                [self._normalizer.normalize(text) for text in texts.to_pylist()]
            )
        elif self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return all words as a dictionary array, and each text's word count (null if null)."""
        data, text_offsets = concat_utf8(self._normalised(texts), after="")
        is_boundary = np.append(
            True, self._separable[sliding_int_view(data, np.uint16)]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets.astype(np.int32)), pa.py_buffer(data)
        word_counts = np.diff(np.searchsorted(word_offsets, text_offsets))
        is_null = texts.is_null().to_numpy(zero_copy_only=False)
        words = pa.StringArray.from_buffers(len(word_offsets) - 1, *buffers)
        return words.dictionary_encode(), pa.array(word_counts, mask=is_null)


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them, as most of their high bytes are zero."""
    return pa.compress(
        numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_ints(compressed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(pa.decompress(compressed, 4 * count, "zstd"), np.uint8)
    return byte_planes.reshape(4, -1).T.ravel().view(np.int32)


def _release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _serialize_block(
    chunks: Sequence[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.RecordBatch]:
    """Yield a block's document chunks, then its words by descending frequency, in one schema."""
    _release_memory()
    passthrough, words, word_counts = zip(*chunks)
    merged = (
        pa.chunked_array([chunk_words.dictionary for chunk_words in words])
        .dictionary_encode()
        .chunks
    )
    vocabulary = merged[-1].dictionary if merged else words[0].dictionary
    block_indices = pa.chunked_array(
        [chunk_vocab.indices for chunk_vocab in merged], pa.int32()
    ).to_numpy()
    index_maps = np.split(
        block_indices, np.cumsum([len(chunk_words.dictionary) for chunk_words in words])
    )
    frequencies = np.zeros(len(vocabulary), np.int64)
    for chunk_words, index_map in zip(words, index_maps):
        frequencies[index_map] += np.bincount(chunk_words.indices.to_numpy())
    order = np.argsort(-frequencies, kind="stable")
    ranks = np.argsort(order).astype(np.int32)
    row_template = {
        "block": pa.array([uuid.uuid4().int % (1 << 62)]),
        "kept": pa.nulls(1, pa.list_(passthrough[0].type)),
        "counts": pa.nulls(1, pa.list_(pa.int64())),
        "numbers": pa.nulls(1, pa.binary()),
        "first": pa.nulls(1, pa.int64()),
        "words": pa.nulls(1, pa.list_(pa.string())),
    }
    for rows, counts, chunk_words, index_map in zip(
        passthrough, word_counts, words, index_maps
    ):
        chunk = {
            "kept": to_list_array(rows, [len(rows)]),
            "counts": to_list_array(counts, [len(counts)]),
        }
        compressed = _compress_ints(ranks[index_map][chunk_words.indices.to_numpy()])
        yield pa.record_batch(row_template | chunk | {"numbers": [compressed]})
    for start in range(0, len(order), _WORDS_PER_ROW):
        chunk_words = vocabulary.take(order[start : start + _WORDS_PER_ROW])
        yield pa.record_batch(
            row_template
            | {
                "first": [start],
                "words": to_list_array(chunk_words, [len(chunk_words)]),
            }
        )


def _build_blocks(
    split: _PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks, buffered_bytes = [], 0
    for batch in batches:
        for chunk in chunk_ranges(batch["text"]):
            texts = batch["text"][chunk]
            # Copy the rows, because a slice would keep the whole batch of texts in memory.
            passthrough = pa.concat_arrays([batch["kept"][chunk]])
            chunks.append((passthrough, *split(texts)))
            buffered_bytes += texts.nbytes + passthrough.nbytes
            if buffered_bytes >= BLOCK_BYTES:
                yield from _serialize_block(chunks)
                chunks, buffered_bytes = [], 0
    if chunks:
        yield from _serialize_block(chunks)
        chunks.clear()
    _release_memory()


class _Decoder:
    """Decodes lists of piece ids into text bytes."""

    def __init__(self, model: PieceModel):
        self._unknown = model.unknown_id
        self._size = len(model.surfaces)
        # A second copy of the pieces, used at the start of a text, omits the dummy prefix space.
        strippable_ids = set(model.ids.values()) if model.adds_space else set()
        initial_surfaces = [
            s.removeprefix(b" ") if i in strippable_ids else s
            for i, s in enumerate(model.surfaces)
        ]
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.binary())
        self._is_visible = np.array([len(surface) > 0 for surface in model.surfaces])

    def __call__(self, rows: pa.Array) -> pa.Array:
        ids = rows.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        offsets = counts_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        empty_indices = np.flatnonzero(~self._is_visible[ids])
        ids = np.delete(ids, empty_indices)
        offsets = offsets - np.searchsorted(empty_indices, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += self._size
        pieces = self._surfaces.take(ids)
        piece_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), pieces, mask=rows.is_null()
        )
        return pc.binary_join(piece_lists, b"")


def _make_document_assembler(
    model: PieceModel, checksum: bool
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that assembles a block's ids per document, collapsing runs of unknowns."""
    unknown_id = model.unknown_id if model.first_byte_id is None else None
    decoder = _Decoder(model) if checksum else None

    def assemble_documents(chunks: pa.Table, encoded_words: pa.Table) -> pa.Table:
        ids_by_word = (
            encoded_words["ids"]
            .combine_chunks()
            .take(np.argsort(encoded_words["number"].to_numpy()))
        )
        _release_memory()
        batches = []
        for passthrough, word_counts, compressed in zip(
            chunks["kept"], chunks["counts"], chunks["numbers"]
        ):
            word_offsets = counts_to_offsets(word_counts.values.fill_null(0).to_numpy())
            words = ids_by_word.take(
                _decompress_ints(compressed.as_py(), word_offsets[-1])
            )
            ids, offsets = (
                words.flatten().to_numpy(),
                words.offsets.to_numpy()[word_offsets],
            )
            if unknown_id is not None:
                repeat_indices = (
                    np.flatnonzero((ids[1:] == unknown_id) & (ids[:-1] == unknown_id))
                    + 1
                )
                repeat_indices = np.setdiff1d(repeat_indices, offsets)
                ids, offsets = np.delete(
                    ids, repeat_indices
                ), offsets - np.searchsorted(repeat_indices, offsets)
            null_mask = word_counts.values.is_null()
            ids = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids, mask=null_mask
            )
            columns = {"kept": passthrough.values, "ids": ids}
            if decoder:
                checksums = [
                    zlib.crc32(text or b"") for text in decoder(ids).to_pylist()
                ]
                columns["decoded_crc"] = pa.array(checksums, pa.int64())
            batches.append(pa.record_batch(columns))
            _release_memory()
        return pa.Table.from_batches(batches)

    return assemble_documents


def encode(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    checksum: bool = False,
) -> DataFrame:
    """Encode each row's full ``text``, returning the ``keep`` columns and the piece ``ids``.

    The ids match SentencePiece for words of any length. Ties between unigram paths are broken in
    favour of the longer last piece. ``checksum`` adds ``decoded_crc``, the CRC-32 of the decoded
    text, without requiring a second Python worker.

    Null text gives null ids and empty text gives an empty array. Every input row produces one
    output row, even if its id is null or duplicated. Other columns are ignored, and empty input
    gives empty output.
    """
    texts = docs.select(
        struct(*keep).alias("kept"), make_valid_utf8("text").alias("text")
    )
    passthrough_type = texts.schema["kept"].dataType.toNullable()
    block_schema = (
        f"block bigint, kept array<struct<{passthrough_type.toDDL()}>>, counts array<bigint>, numbers binary, "
        "first bigint, words array<string>"
    )
    blocks = texts.mapInArrow(
        partial(_build_blocks, _PreTokenizer(model)), block_schema
    )
    blocks = blocks.withColumn(
        "shard", expr(f"spark_partition_id() div {_PARTITIONS_PER_SHARD}")
    )
    blocks = materialize_bucketed(
        blocks, "block", min(shuffle_partitions(docs), _MAX_BUCKETS)
    )

    exploded = blocks.selectExpr(
        "block", "shard", "first", "posexplode(words) AS (at, word)"
    )
    block_words = exploded.selectExpr(
        "word", "shard", "block", "int(first + at) AS number"
    )
    with releasing_shuffles(docs.sparkSession):
        encoded_words = materialize(_encode_words(block_words, model))
    encoded_block_words = encoded_words.select(inline("places"), "ids")

    chunks = blocks.where("numbers IS NOT NULL").select(
        "block", "kept", "counts", "numbers"
    )
    output_schema = (
        StructType().add("kept", passthrough_type).add("ids", ArrayType(IntegerType()))
    )
    if checksum:
        output_schema.add("decoded_crc", LongType())
    cogrouped = chunks.groupBy("block").cogroup(encoded_block_words.groupBy("block"))
    assembled = cogrouped.applyInArrow(
        _make_document_assembler(model, checksum), output_schema
    )
    return assembled.select("kept.*", *output_schema.names[1:])


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids into text, returning null for a null array.

    Control ids are skipped. Null and out-of-vocabulary ids decode as the unknown piece, and
    invalid UTF-8 bytes as replacement characters. As in SentencePiece, a space mark in the
    original text decodes as a space.
    """
    decoder = _Decoder(model)

    @arrow_udf("binary")
    def decode_ids(rows: pa.Array) -> pa.Array:
        return decoder(rows)

    return make_valid_utf8(decode_ids(ids).cast("string"))


def encode_and_check(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's ``doc_id``, ``ids``, ``n_pieces`` and a CRC-based ``round_trip`` flag."""
    crc = coalesce(crc32("text"), lit(0)).alias("crc")
    return encode(
        docs.select("doc_id", "text", crc), model, ["doc_id", "crc"], checksum=True
    ).select(
        "doc_id",
        "ids",
        array_size("ids").alias("n_pieces"),
        (col("decoded_crc") == col("crc")).alias("round_trip"),
    )
