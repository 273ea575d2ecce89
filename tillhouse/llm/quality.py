"""A calibrated quality classifier using kernel ridge regression over document statistics.

Random Fourier features (Rahimi and Recht, NeurIPS 2007) approximate a Gaussian kernel. Each task
accumulates the normal equations for its partition, so training uses all labelled rows but collects
only a fixed-size matrix. Isotonic regression then maps leave-one-out scores to probabilities.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, stddev_pop

from tillhouse.llm.text import (
    TokenizedTexts,
    concat_utf8,
    to_list_array,
    apply_text_udf,
    count_values,
)
from tillhouse.sources.scratch import materialize

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "blanks": b" \t",
    "line_breaks": b"\n",
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ).encode(),
}
_BYTE_CLASS_MATRIX = np.array(
    [[b in byte_class for byte_class in _BYTE_CLASSES.values()] for b in range(256)],
    float,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    *_BYTE_CLASSES,
    "short_words",
    "repeated_words",
    "top_word",
    "doubled_words",
    "repeated_trigrams",
)

# Clip z-scores to this limit so that an outlier is scored like the most extreme training
# examples instead of falling outside the kernel's effective range.
_MAX_Z_SCORE = 5.0

# The normal equations are aggregated in chunks of this many values, one chunk per row.
_PIECE = 32

# Ridge scores cluster around 0 and 1. Calibration uses bins of width 1/500 over this range.
_SCORE_STEPS, _SCORE_RANGE = 500, (-1.0, 2.0)


def _count_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate hashes per text, both in total and for the most frequent hash."""
    keys, counts = count_values(text_indices.astype(np.uint64) << 48 | hashes >> 16)
    key_text_indices = (keys >> 48).view(np.int64)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, key_text_indices, counts - 1)
    return np.bincount(key_text_indices, counts - 1, num_texts), max_repeats


def _compute_statistics(texts: pa.Array) -> pa.Array:
    num_texts = len(texts)
    words = TokenizedTexts(texts)
    data, offsets = concat_utf8(texts, after="")
    data = np.frombuffer(data, np.uint8)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    is_adjacent_repeat = (np.diff(words.hashes) == 0) & (np.diff(words.text_of) == 0)
    trigram_starts = words.runs(3)
    word_feature_counts = [
        np.bincount(words.text_of, words.lengths <= 3, num_texts),
        *_count_repeats(words.hashes, words.text_of, num_texts),
        np.bincount(words.text_of[1:], is_adjacent_repeat, num_texts),
        _count_repeats(
            words.grams(3)[trigram_starts], words.text_of[trigram_starts], num_texts
        )[0],
    ]
    word_counts = np.maximum(words.counts, 1)
    # Take square roots of proportions to stabilise the variance across rare and common features.
    columns = [
        np.log1p(words.counts),
        np.log1p(np.bincount(words.text_of, words.lengths, num_texts) / word_counts),
        np.sqrt(
            byte_counts @ _BYTE_CLASS_MATRIX / np.maximum(np.diff(offsets), 1)[:, None]
        ),
        *(np.sqrt(count / word_counts) for count in word_feature_counts),
    ]
    return to_list_array(
        np.column_stack(columns).astype(np.float32).ravel(),
        [len(STATISTICS)] * num_texts,
    )


def text_statistics(text: Column | str) -> Column:
    """Compute the ``STATISTICS`` of a full text as an array; all zeros for null or empty text."""
    return apply_text_udf(_compute_statistics, text, "array<float>")


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``statistics`` so later steps do not reread texts."""
    return materialize(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.centre) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features`` and a calibration curve from ``knots`` to ``chances``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability of good quality from ``text_statistics``; 0 if no words."""

        @arrow_udf("double")
        def predict_probabilities(rows: pa.Array) -> pa.Array:
            values = _to_matrix(rows)
            probabilities = np.interp(
                self.features(values) @ self.weights, self.knots, self.chances
            )
            return pa.array(
                np.where(values[:, 0] > 0, np.clip(probabilities, 0, 1), 0.0)
            )

        return predict_probabilities(statistics)


def _sample_fourier_features(
    doc_stats: DataFrame, num_frequencies: int, bandwidth: float
) -> FourierFeatures:
    stat_columns = [col("statistics")[index] for index in range(len(STATISTICS))]
    moments = doc_stats.agg(
        array(*map(avg, stat_columns)), array(*map(stddev_pop, stat_columns))
    )
    mean, stddev = np.nan_to_num(np.array(moments.first(), float))
    frequencies = (
        np.random.default_rng(0).normal(size=(len(STATISTICS), num_frequencies))
        / bandwidth
    )
    return FourierFeatures(mean, np.maximum(stddev, 0.05), frequencies)


def _compute_normal_equations(
    labelled: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute the augmented matrix ``[Z'Z | Z'y]`` for features ``Z`` and labels ``y``."""
    shape = (features.size, features.size + 1)
    num_chunks = math.ceil(math.prod(shape) / _PIECE)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            design_matrix = features(_to_matrix(batch["statistics"]))
            total += design_matrix.T @ np.column_stack(
                [design_matrix, batch["good"].to_numpy()]
            )
        if total.any():
            sums = to_list_array(
                np.resize(total, num_chunks * _PIECE), [_PIECE] * num_chunks
            )
            yield pa.record_batch({"piece": np.arange(num_chunks), "sums": sums})

    elementwise_sum = array(*(F.sum(col("sums")[index]) for index in range(_PIECE)))
    partial_sums = labelled.mapInArrow(
        sum_partition, "piece bigint, sums array<double>"
    )
    total = np.zeros((num_chunks, _PIECE))
    for chunk_index, sums in (
        partial_sums.groupBy("piece").agg(elementwise_sum).collect()
    ):
        total[chunk_index] = sums
    return np.resize(total, shape)


def fit_isotonic(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit the closest non-decreasing sequence using the pool adjacent violators algorithm."""
    pools = []
    for mean, weight in zip(means, weights):
        length = 1
        while pools and pools[-1][0] > mean:
            prev_mean, prev_weight, prev_length = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight, length = weight + prev_weight, length + prev_length
        pools.append((mean, weight, length))
    return np.array([mean for mean, _, length in pools for _ in range(length)])


def _fit_calibration(
    labelled: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve to leave-one-out scores, returning its knots and probabilities."""

    @arrow_udf("double")
    def bin_loo_scores(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design_matrix = features(_to_matrix(statistics))
        leverage = np.einsum("ij,ij->i", design_matrix @ gram_inverse, design_matrix)
        loo_scores = (design_matrix @ weights - leverage * labels.to_numpy()) / (
            1 - leverage
        )
        return pa.array(
            np.round(np.clip(loo_scores, *_SCORE_RANGE) * _SCORE_STEPS) / _SCORE_STEPS
        )

    binned = labelled.select(bin_loo_scores("statistics", "good").alias("knot"), "good")
    bin_stats = sorted(binned.groupBy("knot").agg(avg("good"), F.count("*")).collect())
    knots, means, counts = np.array(bin_stats or [(0.0, 0.5, 1)]).T
    return knots, fit_isotonic(means, counts)


def fit_quality(
    doc_stats: DataFrame,
    labels: DataFrame,
    num_frequencies: int = 128,
    bandwidth: float = 4.0,
    ridge_penalty: float = 0.1,
) -> QualityModel:
    """Train on ``compute_document_statistics`` output and ``labels`` (``doc_id``, ``quality``).

    Statistics are standardised over labelled and unlabelled rows, and ``bandwidth`` is the kernel
    width in those units. Training uses every row labelled 0 or 1, without sampling. Multiple
    labels for one id are averaged, null ids and labels are skipped, and other columns are
    ignored. If there are no labelled rows, every text with at least one word scores 0.5.
    """
    doc_stats = doc_stats.select("doc_id", "statistics").where("statistics[0] > 0")
    features = _sample_fourier_features(doc_stats, num_frequencies, bandwidth)
    labels_by_doc = labels.where("quality IN (0, 1)").groupBy("doc_id")
    labelled = doc_stats.join(labels_by_doc.agg(avg("quality").alias("good")), "doc_id")
    labelled = materialize(labelled.select("statistics", "good"))
    equations = _compute_normal_equations(labelled, features)
    # Avoid ``solve``: OpenBLAS's threaded LU can hang once a process has forked, as PySpark's has.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    gram_inverse = (
        eigenvectors / (np.maximum(eigenvalues, 0) + ridge_penalty) @ eigenvectors.T
    )
    weights = gram_inverse @ equations[:, -1]
    return QualityModel(
        features, weights, *_fit_calibration(labelled, features, weights, gram_inverse)
    )
