"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a session, the output of the previous stage and the directory of the other tables
(``labels`` and ``benchmark``). All but the last return the retained rows unchanged, with all their
columns regardless of name. Texts are never truncated, rows with null or duplicate ids are treated
like any other, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import limit_arrow_batch_size, read_corpus_table
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.language import fit_languages
from tillhouse.llm.piece_lattice import encode_and_check
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.quality import (
    compute_document_statistics,
    fit_quality,
    text_statistics,
)
from tillhouse.llm.queries import QUALITY_THRESHOLD
from tillhouse.sources.scratch import materialize

# Slightly below 0.5 so that bilingual documents are retained.
MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a classifier trained on ``labels``."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = fit_quality(compute_document_statistics(docs), labels)
    # Recomputing the statistics is cheaper than shuffling the texts to join them to their scores.
    return docs.where(model.score(text_statistics("text")) >= QUALITY_THRESHOLD)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or in which no known language is dominant.

    Languages are learned from the ``lang`` column. If it is entirely null, all rows are dropped.
    """
    limit_arrow_batch_size(spark)
    return docs.where(
        fit_languages(docs).identify("text")["score"] >= MIN_LANGUAGE_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per cluster and all null texts."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids (null for null text) and verify the round trip."""
    limit_arrow_batch_size(spark)
    return encode_and_check(docs, PieceModel.load())


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("sentence_pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
