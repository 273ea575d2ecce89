"""Language identification that treats each document as a mixture of languages.

Each text is split into short segments, which are assumed to be monolingual and are scored against
every language using byte n-grams. Expectation-maximisation (EM) estimates the mixture weights.
Languages are then added in descending weight order, keeping the set with the best penalised
likelihood.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from tillhouse.llm.text import (
    SPACE_BYTE,
    sliding_int_view,
    counts_to_offsets,
    chunk_ranges,
    concat_utf8,
    apply_text_udf,
    positions_in_runs,
)
from tillhouse.sources.scratch import materialize

UNDETERMINED = "und"

# Limits the size of the model sent to every task: each language takes half a megabyte.
MAX_LANGUAGES = 256

SEGMENT_BYTES = 32

# Byte bigrams map directly to the first 2^16 buckets; 4-grams are hashed into the rest.
_NUM_BUCKETS = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE_BIGRAM = SPACE_BYTE << 8 | SPACE_BYTE

# Scale down log-likelihoods because each byte appears in six highly correlated n-grams.
_TEMPERATURE = 6

# Smoothing weight of the background n-gram distribution, which is averaged over all languages.
_BACKGROUND = 0.02

_LETTER_BYTES = bytes(
    b if b > 127 or chr(b).isalpha() else SPACE_BYTE for b in range(256)
)

_PREDICTION_TYPE = "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>"
_ARROW_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_ARROW_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "mixture": pa.list_(_ARROW_SHARE_TYPE)}
)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte bigram and 4-gram buckets at each position, and the text offsets."""
    data, offsets = concat_utf8(pc.utf8_lower(texts), before=" ", after="   ")
    fourgrams = sliding_int_view(data.translate(_LETTER_BYTES), np.uint32).copy()
    positions = np.flatnonzero(fourgrams.astype(np.uint16) != _SPACE_BIGRAM)
    fourgrams = fourgrams[positions]
    hashed = (fourgrams * _HASH_MULTIPLIER >> 16) + (1 << 16)
    return (
        (fourgrams & 0xFFFF).astype(np.intp),
        hashed.astype(np.intp),
        np.searchsorted(positions, offsets),
    )


class _Mixtures:
    """Language mixture models for a batch of texts.

    ``log_likelihoods`` has shape (languages, segments); ``counts`` is each text's segment count.
    """

    def __init__(self, log_likelihoods: np.ndarray, counts: np.ndarray):
        self._likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=0), dtype=float
        )
        self._counts = counts
        self._firsts = counts_to_offsets(counts)[:-1]

    def _joint(self, weights: np.ndarray) -> np.ndarray:
        return np.repeat(weights, self._counts, axis=1) * self._likelihoods

    def expected_shares(self, weights: np.ndarray) -> np.ndarray:
        """Run one EM step, averaging each language's posterior over each text's segments."""
        joint = self._joint(weights)
        joint /= joint.sum(axis=0)
        return np.add.reduceat(joint, self._firsts, axis=1) / self._counts

    def estimate(self, language_mask: np.ndarray, iterations: int) -> np.ndarray:
        """Estimate mixture weights by language and text, restricted to ``language_mask``."""
        weights = language_mask / language_mask.sum(axis=0)
        for _ in range(iterations):
            weights = self.expected_shares(weights)
        return weights

    def select(self, penalty: float, iterations: int) -> np.ndarray:
        """Return the weights of each text's best language set, with zero for other languages."""
        shape = (len(self._likelihoods), len(self._counts))
        ranks = np.argsort(
            np.argsort(-self.estimate(np.ones(shape), iterations), 0, "stable"), 0
        )
        cost = penalty + np.log(self._counts) / 2
        best_weights = np.zeros(shape)
        best_score = np.full(len(self._counts), -np.inf)
        improving = np.ones(len(self._counts), bool)
        for size in range(1, shape[0] + 1):
            weights = self.estimate(ranks < size, iterations if size > 1 else 0)
            log_likelihood = np.add.reduceat(
                np.log(self._joint(weights).sum(axis=0)), self._firsts
            )
            improving &= log_likelihood - size * cost > best_score
            if not improving.any():
                break
            best_weights[:, improving], best_score = (
                weights[:, improving],
                log_likelihood - size * cost,
            )
        return best_weights


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log-probabilities (``log_chances``) for each of the sorted ``languages``."""

    languages: list[str]
    log_chances: np.ndarray

    def identify(
        self, text: Column | str, penalty: float = 8.0, iterations: int = 8
    ) -> Column:
        """Return a struct with the full text's primary ``lang``, ``score`` and ``mixture``.

        Each additional language must raise the log-likelihood by ``penalty`` plus half the log of
        the segment count. ``mixture`` lists the selected languages by descending ``share``, with
        ties broken alphabetically. ``score``, from 0 to 1, is the probability that a segment is in
        the primary language, so it is low for both mixed and ambiguous texts. The result is ``und``
        with a score of 0 if the text is null or has no letters, or if the model is empty.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
            valid_indices = pc.indices_nonzero(pc.match_substring_regex(texts, r"\pL"))
            if self.languages and len(valid_indices):
                inferred = self._infer(texts.take(valid_indices), penalty, iterations)
                for index, prediction in zip(valid_indices.to_pylist(), inferred):
                    predictions[index] = prediction
            return pa.array(predictions, _ARROW_PREDICTION_TYPE)

        return apply_text_udf(predict_batch, text, _PREDICTION_TYPE)

    def _infer(
        self, texts: pa.Array, penalty: float, iterations: int
    ) -> Iterator[tuple]:
        bigrams, fourgrams, offsets = _hash_ngrams(texts)
        counts = np.maximum(np.diff(offsets) // SEGMENT_BYTES, 1)
        starts = np.repeat(offsets[:-1], counts) + SEGMENT_BYTES * positions_in_runs(
            counts
        )
        log_likelihoods = [
            np.add.reduceat(logp[bigrams] + logp[fourgrams], starts)
            for logp in self.log_chances
        ]
        mixtures = _Mixtures(np.array(log_likelihoods) / _TEMPERATURE, counts)
        selected_weights = mixtures.select(penalty, iterations)
        # Spread a one-segment pseudocount over all languages to avoid overconfidence on short texts.
        scores = mixtures.expected_shares(
            selected_weights * counts + 1 / len(self.languages)
        )
        for weights, probs in zip(selected_weights.T.tolist(), scores.T.tolist()):
            order = sorted(range(len(weights)), key=weights.__getitem__, reverse=True)
            mixture = [
                (self.languages[index], weights[index])
                for index in order
                if weights[index]
            ]
            yield self.languages[order[0]], min(probs[order[0]], 1.0), mixture


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_ranges(texts):
                for buckets in _hash_ngrams(texts[chunk])[:2]:
                    totals[language.as_py()] += np.bincount(
                        buckets, minlength=_NUM_BUCKETS
                    )
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        labels = pa.repeat(language, len(nonzero))
        yield pa.record_batch(
            {"lang": labels, "bucket": nonzero, "times": counts[nonzero]}
        )


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit a model in one pass by counting the n-grams of each full ``text`` per ``lang``.

    Each task shuffles only its pre-aggregated counts, however large a language is. Rows with a null
    or ``und`` language, or a null or empty text, do not contribute. Duplicate rows are counted each
    time, and other columns are ignored. Empty input produces a model with no languages.
    """
    labelled_docs = docs.where(col("lang") != UNDETERMINED)
    partial_counts = labelled_docs.select(
        "lang", make_valid_utf8("text").alias("text")
    ).mapInArrow(_count_ngrams, "lang string, bucket bigint, times bigint")
    counts = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("times").alias("times"))
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    table = counts.toArrow()
    probs = np.zeros((len(languages), _NUM_BUCKETS))
    rows = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    probs[rows, table["bucket"].to_numpy()] = table["times"].to_numpy()
    probs /= probs.sum(axis=1, keepdims=True)
    background = (probs.sum(axis=0) + 1 / _NUM_BUCKETS) / (len(languages) + 1)
    smoothed = (1 - _BACKGROUND) * probs + _BACKGROUND * background
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))
