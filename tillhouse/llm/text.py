"""Words and their hashes for many texts at once, as the operators need them inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Texts are worked on this many bytes at a time, so memory follows the longest text and not the
# batch. Each text counts for some more bytes, which keeps a chunk under 2^15 texts.
CHUNK_BYTES = 1 << 20
_BYTES_PER_TEXT = 64

SPACE_BYTE = ord(" ")

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE_BYTE for b in range(256)
).lower()


def chunk_ranges(texts: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of whole texts, each of about ``CHUNK_BYTES`` or one longer text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_TEXT
    )
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
    return (slice(*bounds) for bounds in pairwise([0, *cuts.tolist(), len(texts)]))


def apply_text_udf(
    compute: Callable[[pa.Array], pa.Array], text: Column | str, kind: str
) -> Column:
    """A column of type ``kind``, which ``compute`` works out for a chunk of texts at a time."""

    @arrow_udf(kind)
    def in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[chunk]) for chunk in chunk_ranges(texts)]
        )

    return in_chunks(make_valid_utf8(text))


def concat_utf8(
    texts: pa.Array, before: str = "", after: str = " "
) -> tuple[bytes, np.ndarray]:
    """All texts in UTF-8, each between ``before`` and ``after``, and the bounds between them."""
    joined = pc.binary_join_element_wise(
        before, texts.cast(pa.string()).fill_null(""), after, ""
    )
    _, bounds, data = joined.buffers()
    bounds = np.frombuffer(bounds, np.int32, len(texts) + 1)
    return data[: bounds[-1]].to_pybytes(), bounds


def sliding_int_view(data: bytes, kind: type) -> np.ndarray:
    """The integer of type ``kind`` that starts at each byte, reading blanks beyond the end."""
    return np.ndarray(len(data), kind, data + b" " * 8, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of ``counts`` elements begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... counted anew in each of the consecutive runs of ``counts`` elements."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    return np.unique(values, return_counts=True)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """``values`` cut into consecutive lists of ``counts`` elements."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


class TokenizedTexts:
    """The words of some texts, numbered through: runs of digits, letters A-Z and non-ASCII.

    A-Z are lower-cased and null has no words. Word ``i`` is ``data[starts[i]:ends[i]]``, and text
    ``t`` has the ``counts[t]`` words from ``bounds[t]`` on.
    """

    def __init__(self, texts: pa.Array):
        data, text_bounds = concat_utf8(texts)
        self.data = data.translate(_WORD_BYTES)
        inside = np.frombuffer(self.data, np.uint8) != SPACE_BYTE
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, text_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """64 bits for each word: the sum of its scrambled blocks of eight bytes."""
        blocks = sliding_int_view(self.data, np.uint64)
        hashes = mix64(
            blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long = np.flatnonzero(self.lengths > 8)
        further = (self.lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * (positions_in_runs(further) + 1)
        rest = blocks[self.starts[word] + skipped]
        rest &= LOW_BYTE_MASKS[np.minimum(self.lengths[word] - skipped, 8)]
        np.add.at(
            hashes, word, mix64(rest + skipped.astype(np.uint64) * _GOLDEN_RATIO_64)
        )
        return hashes

    def runs(self, width: int) -> np.ndarray:
        """The words at which ``width`` consecutive words of one text begin."""
        last = self.text_of[width - 1 :]
        return np.flatnonzero(self.text_of[: len(last)] == last)

    def grams(self, width: int) -> np.ndarray:
        """The hash of the ``width`` words from each word on. Only those at ``runs`` are real."""
        combined = np.zeros(max(len(self.starts) - width + 1, 0), np.uint64)
        for step in range(width):
            combined *= _GOLDEN_RATIO_64
            combined += self.hashes[step : step + len(combined)]
        return mix64(combined)

    def spelled(self, first: int, count: int) -> list[str]:
        """``count`` words, one at least, from word ``first`` on."""
        return [
            w.decode()
            for w in self.data[
                self.starts[first] : self.ends[first + count - 1]
            ].split()
        ]


class KeyIndex:
    """Distinct 64-bit keys, for finding the few among very many values that are one of them."""

    _SLOT_BITS = 18

    def __init__(self, keys: np.ndarray):
        self.keys = sorted_unique(keys)

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return ((values * _GOLDEN_RATIO_64) >> (64 - self._SLOT_BITS)).view(np.int64)

    @cached_property
    def _taken(self) -> np.ndarray:
        return np.bincount(self._slots(self.keys), minlength=1 << self._SLOT_BITS) > 0

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the values that are keys, and for each its place in ``keys``."""
        likely = np.flatnonzero(self._taken[self._slots(values)])
        ranks = np.minimum(
            np.searchsorted(self.keys, values[likely]), len(self.keys) - 1
        )
        found = self.keys[ranks] == values[likely]
        return likely[found], ranks[found]
