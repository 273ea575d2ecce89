"""A toxicity classifier trained on labelled toxic examples, with no labelled negatives.

Training uses non-negative positive-unlabelled (nnPU) learning (Kiryo et al., NeurIPS 2017). The
corpus is a mixture of toxic and clean text, so the loss on clean text is estimated by treating the
whole corpus as negative and subtracting the toxic contribution implied by the class prior.

The features are stems: the 3- to 8-byte prefixes of each word, plus longer words in full. Each stem
uses its maximum count over passages, so a long document does not dilute a short toxic passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    make_valid_utf8,
    md5,
    pmod,
    rint,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import MAX_BROADCAST_DECISIONS
from tillhouse.llm.text import (
    LOW_BYTE_MASKS,
    KeyIndex,
    TokenizedTexts,
    sliding_int_view,
    chunk_ranges,
    to_list_array,
    apply_text_udf,
    sorted_unique,
    count_values,
)
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

PASSAGE_WORDS = 256

# Minimum log-likelihood ratio for a stem to count as overrepresented in toxic text.
_MIN_SIGNIFICANCE = 4.0

# Number of text chunks whose stem counts a task pre-aggregates before returning them to Spark.
_CHUNKS_PER_PARTIAL_SUM = 8

_ADAM_DECAYS = (0.9, 0.999)


class _SparseFeatures(NamedTuple):
    """A sparse text-by-stem matrix with ``size`` rows, in COO format and sorted by text."""

    size: int
    text: np.ndarray
    stem: np.ndarray
    value: np.ndarray

    def chances(self, weights: np.ndarray, bias: float) -> np.ndarray:
        margins = (
            np.bincount(self.text, self.value * weights[self.stem], self.size) + bias
        )
        return (1 + np.tanh(margins / 2)) / 2


def _iter_stem_keys(tokens: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token indices and stem keys per stem length. The word terminator counts as a byte."""
    prefixes = sliding_int_view(tokens.data, np.uint64)[tokens.starts]
    for length in range(3, 9):
        token_idx = np.flatnonzero(tokens.lengths + 1 >= length)
        yield token_idx, prefixes[token_idx] & LOW_BYTE_MASKS[length]
    token_idx = np.flatnonzero(tokens.lengths >= 8)
    yield token_idx, tokens.hashes[token_idx]


def _extract_distinct_stems(texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts(pc.utf8_lower(texts))
    keys_by_length = [
        np.split(keys, np.searchsorted(idx, tokens.bounds[1:-1]))
        for idx, keys in _iter_stem_keys(tokens)
    ]
    stem_sets = [sorted_unique(np.concatenate(parts)) for parts in zip(*keys_by_length)]
    return to_list_array(
        np.concatenate(stem_sets).view(np.int64), [len(stems) for stems in stem_sets]
    )


def _extract_features(vocabulary: KeyIndex, texts: pa.Array) -> _SparseFeatures:
    tokens = TokenizedTexts(pc.utf8_lower(texts))
    num_stems = max(len(vocabulary.keys), 1)
    max_passages = len(tokens.starts) // PASSAGE_WORDS + 1
    flat_indices = []
    for token_idx, keys in _iter_stem_keys(tokens):
        found, stem_idx = vocabulary.find(keys)
        text_idx = tokens.text_of[token_idx[found]].astype(np.int64)
        passage_idx = (token_idx[found] - tokens.bounds[text_idx]) // PASSAGE_WORDS
        flat_indices.append(
            (text_idx * num_stems + stem_idx) * max_passages + passage_idx
        )
    flat_indices, counts = count_values(np.concatenate(flat_indices))
    entries, group_starts = np.unique(flat_indices // max_passages, return_index=True)
    max_counts = np.maximum.reduceat(counts, group_starts)
    return _SparseFeatures(
        len(texts), *np.divmod(entries, num_stems), np.log2(1 + max_counts)
    )


def _extract_feature_lists(vocabulary: KeyIndex, texts: pa.Array) -> pa.Array:
    num_texts, text_idx, stem_idx, values = _extract_features(vocabulary, texts)
    fields = [stem_idx.astype(np.int32), values.astype(np.float32)]
    entries = pa.StructArray.from_arrays(fields, ["stem", "value"])
    return to_list_array(entries, np.bincount(text_idx, minlength=num_texts))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with one weight per stem in ``vocabulary``."""

    vocabulary: KeyIndex
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score the full text, regardless of length, from 0 (clean) to 1 (toxic).

        Text with no in-vocabulary stems, including null or empty text, gets the minimum score.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _extract_features(self.vocabulary, texts).chances(
                    self.weights, self.bias
                )
            )

        return apply_text_udf(score_batch, text, "double")


def _sample_by_id_hash(df: DataFrame, max_ids: int) -> DataFrame:
    """Sample the rows of at most ``max_ids`` ids, using a hash so task retries are deterministic."""
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 53)) / (1 << 53)
    candidates = df.select(sample_key.alias("ticket")).where(
        col("ticket") <= 2 * max_ids / max(df.count(), 1)
    )
    threshold = (
        candidates.orderBy("ticket").limit(max_ids).agg(F.max("ticket")).first()[0]
    )
    return df.where(sample_key <= lit(threshold))


def _sum_stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate ``positive`` and ``unlabelled`` over the texts that contain each ``stem``."""
    count_cols = ["positive", "unlabelled"]

    def sum_by_stem(table: pa.Table) -> pa.Table:
        sums = table.group_by("stem", use_threads=False).aggregate(
            [(c, "sum") for c in count_cols]
        )
        return pa.table(
            {"stem": sums["stem"]} | {name: sums[f"{name}_sum"] for name in count_cols}
        )

    def count_chunk_stems(chunk: pa.RecordBatch) -> pa.Table:
        stems = _extract_distinct_stems(chunk["text"])
        doc_weights = pa.table(chunk.select(count_cols)).take(
            pc.list_parent_indices(stems)
        )
        return sum_by_stem(doc_weights.append_column("stem", stems.flatten()))

    chunks = (
        batch[chunk] for batch in batches for chunk in chunk_ranges(batch["text"])
    )
    for partial_counts in batched(
        map(count_chunk_stems, chunks), _CHUNKS_PER_PARTIAL_SUM
    ):
        yield from sum_by_stem(pa.concat_tables(partial_counts)).to_batches()


def _count_stems(docs: DataFrame, toxic_ids: DataFrame) -> tuple[DataFrame, int, int]:
    """Compute the document frequency of each ``stem`` in the positives and in the whole corpus.

    Also returns the number of distinct texts in each. Duplicates are detected by content hash and
    weighted so that they count once in total.
    """
    docs = docs.withColumn("digest", unhex(md5(coalesce("text", lit("")))))
    digest_stats = materialize(
        docs.select("doc_id", "digest")
        .join(toxic_ids.distinct().withColumn("confirmed", lit(True)), "doc_id", "left")
        .groupBy("digest")
        .agg(count("*").alias("copies"), (count("confirmed") > 0).alias("confirmed"))
    )
    num_positives, num_unlabelled = digest_stats.agg(
        count_if("confirmed"), count("*")
    ).first()
    toxic_or_duplicate = materialize(digest_stats.where("confirmed OR copies > 1"))
    if toxic_or_duplicate.count() <= MAX_BROADCAST_DECISIONS:
        docs = docs.join(broadcast(toxic_or_duplicate), "digest", "left")
    else:
        docs = lookup(
            docs, toxic_or_duplicate, ["digest"], "left", spread_by=["doc_id"]
        )
    doc_weight = 1 / coalesce("copies", lit(1))
    weighted_docs = docs.select(
        make_valid_utf8("text").alias("text"),
        when(col("confirmed"), doc_weight).otherwise(0.0).alias("positive"),
        doc_weight.alias("unlabelled"),
    )
    partial_counts = weighted_docs.mapInArrow(
        _sum_stem_counts, "stem bigint, positive double, unlabelled double"
    )
    count_exprs = (rint(F.sum(name)).alias(name) for name in ("positive", "unlabelled"))
    return (
        partial_counts.groupBy("stem").agg(*count_exprs),
        num_positives,
        num_unlabelled,
    )


def _select_significant_stems(
    docs: DataFrame, toxic_ids: DataFrame, prior: float
) -> KeyIndex:
    """Select all stems that are significantly more frequent in the positives than in the corpus."""
    stem_counts, num_positives, num_unlabelled = _count_stems(docs, toxic_ids)
    # The corpus also contains toxic text, so a stem's true lift cannot exceed 1 / prior.
    expected = greatest(
        col("unlabelled") * (num_positives / max(num_unlabelled, 1)),
        col("positive") * prior,
    )
    excess = col("positive") - expected
    log_likelihood_ratio = when(
        excess > 0, col("positive") * log1p(excess / expected) - excess
    )
    significant = (
        stem_counts.where(log_likelihood_ratio >= _MIN_SIGNIFICANCE)
        .select("stem")
        .toArrow()
    )
    return KeyIndex(significant["stem"].to_numpy().view(np.uint64))


def _minimise_risk(
    features: _SparseFeatures,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    num_stems: int,
    prior: float,
    num_steps: int = 300,
    learning_rate: float = 0.05,
    weight_decay: float = 1e-4,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam, minimising the nnPU risk under sigmoid loss.

    For score ``s``, the risk is ``prior * mean_P(1 - s) + max(0, mean_U(s) - prior * mean_P(s))``.
    """
    pos_coeffs = prior * is_positive / is_positive.sum()
    neg_coeffs = is_unlabelled / is_unlabelled.sum() - pos_coeffs
    parameters = np.append(np.zeros(num_stems), math.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, num_stems + 1))
    for step in range(1, num_steps + 1):
        weights = parameters[:-1]
        scores = features.chances(weights, parameters[-1])
        # A negative estimated loss on clean text means overfitting, so undo it by gradient ascent.
        score_grad = (
            neg_coeffs - pos_coeffs if neg_coeffs @ scores >= 0 else -neg_coeffs
        )
        margin_grad = score_grad * scores * (1 - scores)
        weight_grad = np.bincount(
            features.stem, features.value * margin_grad[features.text], num_stems
        )
        gradient = np.append(weight_grad + weight_decay * weights, margin_grad.sum())
        first_moment += (1 - _ADAM_DECAYS[0]) * (gradient - first_moment)
        second_moment += (1 - _ADAM_DECAYS[1]) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _ADAM_DECAYS[1] ** step)) + 1e-8
        parameters -= (
            learning_rate * first_moment / (1 - _ADAM_DECAYS[0] ** step) / denominator
        )
        np.maximum(weights, 0, out=weights)
    return parameters[:-1], float(parameters[-1])


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_positives: int = 5_000,
    max_unlabelled: int = 20_000,
) -> ToxicityModel:
    """Fit a model on ``docs``, given the ``doc_id`` of each known toxic document in ``toxic_ids``.

    ``prior`` is the fraction of toxic documents in the corpus. Feature selection runs over all
    documents and keeps every stem significantly associated with the positives. Only the weights are
    fitted on a sample, of at most ``max_positives`` positives and ``max_unlabelled`` documents from
    the whole corpus. Each is read in full and reduced to the selected stems before being collected
    to the driver. Stems absent from the sample get zero weight.

    Duplicate texts count once. Rows with a null id and any other columns are ignored. If there are
    no positives or no significant stems, the model returns the prior for every text.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    docs = docs.select("doc_id", "text").dropna(subset="doc_id")
    toxic_ids = toxic_ids.select("doc_id").dropna()
    vocabulary = _select_significant_stems(docs, toxic_ids, prior)
    if not len(vocabulary.keys):
        return ToxicityModel(vocabulary, np.zeros(0), math.log(prior / (1 - prior)))

    sampled_toxic_ids = _sample_by_id_hash(toxic_ids, max_positives).distinct()
    toxic_docs = docs.join(broadcast(sampled_toxic_ids), "doc_id", "left_semi")
    sampled_docs = toxic_docs.withColumn("confirmed", lit(True)).unionByName(
        _sample_by_id_hash(docs, max_unlabelled).withColumn("confirmed", lit(False))
    )
    examples = materialize(
        sampled_docs.groupBy("text").agg(
            bool_or("confirmed").alias("positive"),
            bool_or(~col("confirmed")).alias("unlabelled"),
        )
    )
    return_type = "array<struct<stem: int, value: float>>"
    entries_col = apply_text_udf(
        partial(_extract_feature_lists, vocabulary), "text", return_type
    ).alias("entries")
    table = examples.select("positive", "unlabelled", entries_col).toArrow()
    entries = table["entries"].combine_chunks()
    columns = (pc.list_parent_indices(entries), *entries.flatten().flatten())
    features = _SparseFeatures(len(table), *(column.to_numpy() for column in columns))
    labels = (table[name].to_numpy() for name in ("positive", "unlabelled"))
    return ToxicityModel(
        vocabulary, *_minimise_risk(features, *labels, len(vocabulary.keys), prior)
    )
