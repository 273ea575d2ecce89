"""Parse a SentencePiece model file into the piece table used to build lattices.

A unigram model scores each piece, and its encoding is the path with the highest total score. A BPE
model defines merge ranks instead, which no additive score can reproduce. Its encoding is the path
on which each piece may follow the previous one, so the ranks become transition constraints:

``left`` and ``right`` merge if and only if the text before ``right`` still ends in ``left`` when
that merge's rank is reached. This holds if the last piece of that text is ``left``, or was formed
by later merges that extend ``left`` leftwards. Numbering pieces depth-first by their chains of right
children reduces this to a range check, ``low <= state < high``. The longest valid piece is chosen.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from functools import cache
from pathlib import Path

import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2 as schema

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_PIECE_TYPE = schema.ModelProto.SentencePiece

_UNIGRAM_PIECE_STRUCT = pa.struct(
    {"piece": pa.string(), "id": pa.int32(), "score": pa.float32()}
)

# ``right`` is the length of a piece's right child, or 0 for a single character (always valid).
_BPE_PIECE_STRUCT = pa.struct(
    {"piece": pa.string()}
    | dict.fromkeys(("id", "state", "right", "low", "high"), pa.int32())
)


def _find_last_merge(piece: str, scores: dict[str, float]) -> tuple[str, str] | None:
    """Return the pair whose merge produces ``piece``, or None if no merge produces it."""
    parts, previous_score = list(piece), float("inf")
    while len(parts) > 1:
        pairs = [
            (scores.get(parts[i] + parts[i + 1]), -i) for i in range(len(parts) - 1)
        ]
        score, neg_index = max(
            (pair for pair in pairs if pair[0] is not None), default=(None, 0)
        )
        if score is None:
            return None
        if score > previous_score:
            raise ValueError(
                f"the piece {piece!r} ranks before a piece that it is made of"
            )
        if len(parts) == 2:
            return parts[0], parts[1]
        parts[-neg_index : 2 - neg_index], previous_score = [
            parts[-neg_index] + parts[1 - neg_index]
        ], score
    return None


def _compute_merge_constraints(
    scores: dict[str, float],
) -> dict[str, tuple[int, int, int, int]]:
    """Compute ``state``, ``right``, ``low`` and ``high`` for each piece that BPE can produce."""
    merges = {
        piece: pair for piece in scores if (pair := _find_last_merge(piece, scores))
    }

    @cache
    def get_right_chain(piece: str) -> tuple:
        return (
            (*get_right_chain(merges[piece][1]), (scores[piece], piece))
            if piece in merges
            else (piece,)
        )

    sorted_pieces = sorted({*merges, *"".join(scores)}, key=get_right_chain)
    chains = [get_right_chain(piece) for piece in sorted_pieces]
    constraints = {piece: (state, 0, 0, 0) for state, piece in enumerate(sorted_pieces)}
    for piece, (left, right) in merges.items():
        high = bisect_left(chains, (*get_right_chain(left), (scores[piece],)))
        low = constraints[left][0]
        constraints[piece] = (constraints[piece][0], len(right), low, high)
    return constraints


class PieceModel:
    """A unigram or BPE model without user-defined pieces. Space marks are stored as spaces."""

    def __init__(self, serialized: bytes):
        model = schema.ModelProto.FromString(serialized)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        piece_types = [piece.type for piece in model.pieces]
        if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
            raise ValueError(
                "only unigram and BPE models can be encoded with a lattice"
            )
        if {_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED} & set(
            piece_types
        ) or trainer.treat_whitespace_as_suffix:
            raise ValueError(
                "user-defined pieces, unused ones and trailing marks are not supported"
            )
        self.is_bpe = trainer.model_type == trainer.BPE
        self.adds_space = normalizer.add_dummy_prefix
        self.unknown_id = piece_types.index(_PIECE_TYPE.UNKNOWN)
        self.first_byte_id = (
            piece_types.index(_PIECE_TYPE.BYTE) if trainer.byte_fallback else None
        )
        needs_normalizer = (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        self.normalizer = serialized if needs_normalizer else None

        names = [piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces]
        self.ids = {
            names[piece_id]: piece_id
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _PIECE_TYPE.NORMAL
        }
        self._scores = {
            name: model.pieces[piece_id].score for name, piece_id in self.ids.items()
        }
        special_surfaces = {
            _PIECE_TYPE.CONTROL: b"",
            _PIECE_TYPE.UNKNOWN: trainer.unk_surface.encode(),
        }
        self.surfaces = [
            (
                bytes.fromhex(name[3:5])
                if piece_type == _PIECE_TYPE.BYTE
                else special_surfaces.get(piece_type, name.encode())
            )
            for name, piece_type in zip(names, piece_types)
        ]

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Read a model file; by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
        path = path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        return cls(Path(path).read_bytes())

    def piece_table(self) -> pa.Table:
        """Return each ``piece`` with its ``id`` and its unigram ``score`` or BPE constraint."""
        if not self.is_bpe:
            rows = [
                (name, piece_id, self._scores[name])
                for name, piece_id in self.ids.items()
            ]
            return pa.Table.from_struct_array(pa.array(rows, _UNIGRAM_PIECE_STRUCT))
        constraints = _compute_merge_constraints(self._scores)
        rows = [
            (name, self.ids.get(name), *constraint)
            for name, constraint in constraints.items()
        ]
        return pa.Table.from_struct_array(pa.array(rows, _BPE_PIECE_STRUCT))

    @property
    def unknown_edge(self) -> dict[str, float]:
        """Default piece table values for an out-of-vocabulary character."""
        if self.is_bpe:
            return {"state": -1, "right": 0}
        return {"score": min(self._scores.values()) - 10}
