"""Detect license text anywhere in a document.

Overlapping windows of the text are MinHashed to retrieve candidate templates from an LSH index.
Each candidate is then verified by exact containment: the fraction of its shingles in the text.
The index is size-limited and sent to every task, so a scan takes one pass with no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.license_texts import STANDARD_TEMPLATES
from tillhouse.llm.text import KeyIndex, TokenizedTexts, apply_text_udf, sorted_unique

# Limits the size of the index sent to every task.
MAX_TEMPLATE_CHARACTERS = 2_000_000

# A match may be longer than its template by this factor, e.g. when names are filled in.
_WINDOW_SIZE_FACTOR = 1.25

# Typographic spaces, quotes and dashes, which separate words like their ASCII equivalents.
_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"

_MATCHES_TYPE = (
    "array<struct<license: string, containment: double, start: bigint, end: bigint>>"
)
_ARROW_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class _Match(NamedTuple):
    """A template match, ordered by shared shingle count: a higher count is more specific."""

    shared: int
    containment: float
    license: str
    start: int
    end: int


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION_PATTERN, " ")
    )


def _build_shingles(words: Sequence[str], width: int) -> list[str]:
    return [
        " ".join(words[start : start + width])
        for start in range(len(words) - width + 1)
    ]


def compute_num_bands(similarity: float, collision_probability: float) -> int:
    """Return the number of two-row LSH bands to reach ``collision_probability`` at ``similarity``."""
    return math.ceil(math.log1p(-collision_probability) / math.log1p(-(similarity**2)))


class _Template:
    """A shingled license template. Text under ``shingle_words`` words forms a single shingle."""

    def __init__(
        self,
        license_id: str,
        words: TokenizedTexts,
        shingle_words: int,
        containment: float,
    ):
        length = int(words.counts[0])
        self.license = license_id
        self.width = min(shingle_words, length)
        self.hashes = words.grams(self.width)
        self.shingles = frozenset(_build_shingles(words.spelled(0, length), self.width))
        self.needed = math.ceil(round(containment * len(self.shingles), 9))
        self.stretch = int(_WINDOW_SIZE_FACTOR * len(self.hashes))
        # Windows are two strides long, so every candidate span fits entirely within one window.
        self.stride = 1 << (self.stretch - 1).bit_length()

    @property
    def least_similarity(self) -> float:
        """The minimum Jaccard similarity between this template and a window containing a match."""
        return self.needed / (2 * self.stride + len(self.shingles) - self.needed)

    def verify(self, window: Sequence[str], offset: int) -> Iterator[_Match]:
        """Yield the best-matching span in a shingle window if it meets the containment threshold."""
        hits, counts, best = deque(), Counter(), (0, 0, 0)
        for position, shingle in enumerate(window, offset):
            if shingle in self.shingles:
                hits.append((position, shingle))
                counts[shingle] += 1
                while hits[0][0] <= position - self.stretch:
                    _, evicted = hits.popleft()
                    counts[evicted] -= 1
                    if not counts[evicted]:
                        del counts[evicted]
                if len(counts) > best[0]:
                    best = (len(counts), hits[0][0], position + self.width)
        n_shared, start, end = best
        if n_shared >= self.needed:
            yield _Match(
                n_shared, n_shared / len(self.shingles), self.license, start, end
            )


class _BandIndex:
    """MinHash LSH index over templates with the same shingle width and window size."""

    def __init__(self, templates: Sequence[_Template], collision_probability: float):
        self._templates = templates
        self.width = templates[0].width
        self._stride = templates[0].stride
        n_bands = compute_num_bands(
            min(t.least_similarity for t in templates), collision_probability
        )
        self._multipliers = (
            np.random.default_rng(0).integers(0, 1 << 32, 2 * n_bands, np.uint32) | 1
        )
        keys = np.concatenate([self._bands(template.hashes) for template in templates])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = order // n_bands
        self._known = KeyIndex(
            np.concatenate([template.hashes for template in templates])
        )

    def _bands(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the band keys, packing two 32-bit MinHashes into each 64-bit key."""
        return (
            np.outer(hashes.astype(np.uint32), self._multipliers)
            .min(axis=0)
            .view(np.uint64)
        )

    def _retrieve(self, hashes: np.ndarray) -> list[_Template]:
        keys = self._bands(hashes)
        starts, ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        template_ids = set()
        while (remaining := starts < ends).any():
            template_ids.update(self._owners[starts[remaining]].tolist())
            starts += 1
        return [self._templates[template_id] for template_id in template_ids]

    def matches(
        self, words: TokenizedTexts, ngrams: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        """Yield (text index, match) for each verified match across all windows."""
        # Skip hashing windows with no template shingles, since they cannot collide in any band.
        hit_positions, _ = self._known.find(ngrams)
        text_starts = words.bounds[words.text_of[hit_positions]]
        window_starts = hit_positions - (hit_positions - text_starts) % self._stride
        for start in sorted_unique(
            np.append(
                window_starts, np.maximum(window_starts - self._stride, text_starts)
            )
        ):
            text_idx = words.text_of[start]
            size = min(
                2 * self._stride, words.bounds[text_idx + 1] - self.width + 1 - start
            )
            if size > 0 and (
                candidates := self._retrieve(ngrams[start : start + size])
            ):
                window = _build_shingles(
                    words.spelled(start, size + self.width - 1), self.width
                )
                for template in candidates:
                    for match in template.verify(
                        window, int(start - words.bounds[text_idx])
                    ):
                        yield text_idx, match


def _select_best_per_license(matches: Iterable[_Match]) -> list[dict]:
    """Return the best match per license, suppressing matches mostly covered by better ones.

    For example, a GPL-2.0 match inside a GPL-3.0 match is dropped.
    """
    covered, best = set(), {}
    for match in sorted(
        matches, key=lambda m: (-m.shared, -m.containment, m.start, m.license)
    ):
        span = range(match.start, match.end)
        if 2 * len(covered.intersection(span)) <= len(span):
            covered.update(span)
            best.setdefault(match.license, match)
    return [best[license_id]._asdict() for license_id in sorted(best)]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    containment: float = 0.8,
    shingle_words: int = 5,
    collision_probability: float = 0.9999,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses`` and best ``matches``, one per license.

    ``templates`` holds (license id, text) pairs. A template matches when a span up to 25% longer
    than the template contains at least the fraction ``containment`` of its distinct shingles. The
    band count is chosen so that even the worst-case matching span is retrieved with
    ``collision_probability``. Each match reports its exact ``containment``, and its ``start`` and
    ``end`` as zero-based word offsets. Case and punctuation are ignored.

    Null and empty texts have no licenses, and templates without words match nothing. Texts are not
    truncated. Ties go to the earliest match. Each input row produces one output row, even with a
    null or duplicate id. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < containment <= 1 and 0 < collision_probability < 1):
        raise ValueError(
            "containment and collision_probability must lie between 0 and 1"
        )
    if sum(len(text or "") for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates"
        )
    templates_by_shape = defaultdict(list)
    for license_id, text in templates:
        if (words := _tokenize(pa.array([text], pa.string()))).counts[0]:
            template = _Template(license_id, words, shingle_words, containment)
            templates_by_shape[template.width, template.stride].append(template)
    indexes = [
        _BandIndex(group, collision_probability)
        for group in templates_by_shape.values()
    ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        ngrams = {
            width: words.grams(width) for width in {index.width for index in indexes}
        }
        matches_by_text = [[] for _ in range(len(texts))]
        for index in indexes:
            for text_idx, match in index.matches(words, ngrams[index.width]):
                matches_by_text[text_idx].append(match)
        return pa.array(
            [_select_best_per_license(matches) for matches in matches_by_text],
            pa.list_(_ARROW_MATCH_TYPE),
        )

    scanned = docs.select(
        "doc_id", apply_text_udf(scan_batch, "text", _MATCHES_TYPE).alias("matches")
    )
    return scanned.select("doc_id", col("matches.license").alias("licenses"), "matches")
