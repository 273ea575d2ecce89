"""Linear-time Viterbi for words too long for a lattice, such as separator lines or encoded data."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.text import apply_text_udf

# (length, piece table row) for a piece that ends at the current character.
_Edge = tuple[int, dict]


def _select_bpe_edge(edges: Iterable[_Edge], states: deque) -> tuple[int, int]:
    """Return the length and state of the longest piece that BPE merges produce at this position."""
    return next(
        (length, edge["state"])
        for length, edge in edges
        if not edge["right"] or edge["low"] <= states[-edge["right"]] < edge["high"]
    )


def _select_unigram_edge(
    edges: Iterable[_Edge], scores: deque
) -> tuple[int, np.float32]:
    """Return the last piece's length and the total score of the best path to this position."""
    paths = (
        (length, scores[-length] + np.float32(edge["score"])) for length, edge in edges
    )
    return max(paths, key=lambda path: path[1])


class _ViterbiEncoder:
    """Encodes each word independently, storing one backpointer (a piece length) per character."""

    def __init__(self, pieces: pa.Table, model: PieceModel):
        self._pieces = pieces
        self._longest = max(map(len, model.ids))
        self._choose = _select_bpe_edge if model.is_bpe else _select_unigram_edge
        self._unknown = model.unknown_edge | {"id": None}
        self._unknown_id = model.unknown_id
        self._first_byte_id = model.first_byte_id

    def __call__(self, words: pa.Array) -> pa.Array:
        edges = {edge["piece"]: edge for edge in self._pieces.to_pylist()}
        token_ids = [self._ids(word, edges) for word in words.to_pylist()]
        return pa.array(token_ids, pa.list_(pa.int32()))

    def _last_lengths(self, word: str, edges: dict[str, dict]) -> list[int]:
        """Return the length of the last piece on the best path for each prefix of ``word``."""
        lengths = [0]
        history = deque([0], maxlen=self._longest)
        for end in range(1, len(word) + 1):
            substrings = (
                word[start:end] for start in range(max(end - self._longest, 0), end - 1)
            )
            candidates = [
                (len(piece), edges[piece]) for piece in substrings if piece in edges
            ]
            candidates.append((1, edges.get(word[end - 1], self._unknown)))
            length, state_or_score = self._choose(candidates, history)
            lengths.append(length)
            history.append(state_or_score)
        return lengths

    def _ids(self, word: str, edges: dict[str, dict]) -> list[int]:
        lengths = self._last_lengths(word, edges)
        reversed_ids = []
        end = len(word)
        while end:
            piece = word[end - lengths[end] : end]
            if (piece_id := edges.get(piece, self._unknown)["id"]) is not None:
                reversed_ids.append(piece_id)
            elif self._first_byte_id is None:
                reversed_ids.append(self._unknown_id)
            else:
                reversed_ids += [
                    self._first_byte_id + byte for byte in reversed(piece.encode())
                ]
            end -= len(piece)
        return reversed_ids[::-1]


def encode_long_word(word: Column | str, pieces: pa.Table, model: PieceModel) -> Column:
    """Encode ``word`` as the token ids on its best path; ``pieces`` is the model's piece table."""
    return apply_text_udf(_ViterbiEncoder(pieces, model), word, "array<int>")
