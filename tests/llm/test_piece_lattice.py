"""Test the lattice encoder against the SentencePiece library."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as schema

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, table
from tillhouse.llm import piece_lattice
from tillhouse.llm.piece_lattice import decode, encode, encode_and_check
from tillhouse.llm.piece_model import PieceModel


@pytest.fixture(scope="module")
def bpe():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def assert_matches_sentencepiece(spark, model_proto, rows):
    processor = SentencePieceProcessor(model_proto=model_proto)
    expected = [
        (doc_id, None if text is None else processor.encode(text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_tuples(encode(make_documents_df(spark, rows), PieceModel(model_proto))),
        expected,
    )


def test_viterbi_with_merge_constraints_matches_bpe_ids(spark, bpe, monkeypatch):
    monkeypatch.setattr(piece_lattice, "BLOCK_BYTES", 1)
    rng = random.Random(0)
    pieces = list(PieceModel(bpe).ids)
    edge_cases = [
        " ",
        "\n",
        "\r\n",
        "\t",
        "\0",
        "▁",
        "🦄",
        "é",
        "é",
        "<s>",
        "<0x41>",
        "=",
        "a",
    ]
    texts = ["".join(rng.choices(pieces[: 200 + 100 * n], k=12)) for n in range(300)]
    texts += [
        "".join(c * rng.randint(1, 20) for c in rng.sample(edge_cases, 4))
        for _ in range(99)
    ]
    texts += [" " * length for length in range(1, 50)]
    assert_matches_sentencepiece(spark, bpe, [*enumerate(texts), *EDGE_CASE_ROWS[:-1]])


@pytest.mark.parametrize("lattice_bytes", [3, piece_lattice.MAX_LATTICE_BYTES])
def test_words_of_any_length_match_bpe_ids(spark, bpe, monkeypatch, lattice_bytes):
    monkeypatch.setattr(piece_lattice, "MAX_LATTICE_BYTES", lattice_bytes)
    rng = random.Random(2)
    texts = [
        unit * length for unit in ("=", " ", "я", "the") for length in (511, 513, 3001)
    ]
    texts += [
        "".join(rng.choices("aeinst", k=2000)),
        "ab" * 30_000,
        "a 🦄 in plain prose",
    ]
    assert_matches_sentencepiece(spark, bpe, list(enumerate(texts * 2)))


@pytest.mark.parametrize("lattice_bytes", [0, piece_lattice.MAX_LATTICE_BYTES])
def test_viterbi_matches_unigram_model_ids(spark, monkeypatch, lattice_bytes):
    monkeypatch.setattr(piece_lattice, "MAX_LATTICE_BYTES", lattice_bytes)
    # Synthetic vocabulary. Integer scores make ties common; "z" is out of vocabulary.
    rng, model = random.Random(1), schema.ModelProto()
    model.pieces.add(piece="<unk>", type=schema.ModelProto.SentencePiece.UNKNOWN)
    stems = {"".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(40)}
    for piece in sorted(
        {*"▁abc", *stems, *(f"▁{stem}" for stem in stems if stem < "b")}
    ):
        model.pieces.add(piece=piece, score=-rng.randint(1, 6))
    texts = ["".join(rng.choices("aaabbbccc zz", k=n)) for n in range(120)]
    assert_matches_sentencepiece(
        spark, model.SerializeToString(), list(enumerate(texts))
    )


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (1, "я" * 3001)], EDGE_CASE_ROWS[:2], []]
)
def test_edge_case_rows_and_long_words_round_trip(spark, bpe, rows):
    processor = SentencePieceProcessor(model_proto=bpe)
    actual = collect_tuples(
        encode_and_check(make_documents_df(spark, rows), PieceModel(bpe))
    )
    assert all(round_trip for *_, round_trip in actual)
    assert_same_rows(
        [(r[0], None if r[1] is None else processor.decode(r[1])) for r in actual], rows
    )


def test_decode_matches_sentencepiece_on_special_ids(spark, bpe):
    processor = SentencePieceProcessor(model_proto=bpe)
    hello_ids = processor.encode("hello  wörld 🦄")
    id_lists = [[1, *hello_ids, 2], [0, *hello_ids], [], [1], [*hello_ids[:2], 258]]
    df = table(
        spark,
        "ids array<int>",
        [(ids,) for ids in [*id_lists, None, [-1, None, 10**6]]],
        (),
    )
    expected = [*map(processor.decode, id_lists), None, processor.decode([0, 0, 0])]
    assert [
        text for (text,) in collect_tuples(df.select(decode("ids", PieceModel(bpe))))
    ] == expected


@pytest.mark.parametrize(
    "word, fewest, most",
    [("'same'", 10, 10), ("lpad(id, 5, 'x')", 40, 60), ("lpad(id, 50, 'x')", 400, 600)],
)
def test_lattice_partitions_scale_with_total_length_of_distinct_words(
    spark, monkeypatch, word, fewest, most
):
    monkeypatch.setattr(piece_lattice, "PLACES_PER_TASK", 1000)
    monkeypatch.setattr(piece_lattice, "CHARACTERS_PER_TASK", 1000)
    words_df = spark.range(10_000).selectExpr(f"{word} AS word", "0 AS shard")
    assert fewest <= piece_lattice._estimate_lattice_partitions(words_df) <= most
