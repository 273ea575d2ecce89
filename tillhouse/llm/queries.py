"""Predefined jobs that run the corpus operators on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url,
html).

The classifiers exclude a fixed fraction of documents from training and flag them as ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    avg,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)

from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.hamming_search import find_nearest_codes, sign_code
from tillhouse.llm.jaccard_join import jaccard_join
from tillhouse.llm.language import fit_languages
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.piece_lattice import encode_and_check
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.quality import compute_document_statistics, fit_quality
from tillhouse.llm.toxicity import fit_toxicity
from tillhouse.llm.url_filter import extract_url_aliases, filter_urls

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

URL_RULES = """
SELECT * FROM (VALUES
    ('allow', 'com', '/'),
    ('block', 'example.com', '/en/'),
    ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'),
    ('block', 'net', '/fr/')
) AS rules(action, host, path)
"""


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _predict_labels(
    df: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = df.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licenses named or quoted in each document, with their positions."""
    return scan_licenses(read_corpus_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Negative labels are only used to estimate the class prior."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _in_fold(0, 5)
    labels = read_corpus_table(spark, folder, "labels").where(~held_out)
    prior = labels.agg(avg("toxic")).first()[0] or 0.0
    model = fit_toxicity(docs.where(~held_out), labels.where("toxic = 1"), prior)
    return _predict_labels(docs, held_out, model.score("text"), TOXICITY_THRESHOLD)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    contamination = find_contamination(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's primary language and language mixture."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    prediction = fit_languages(docs.where(~held_out)).identify("text").alias("found")
    return docs.select("doc_id", held_out.alias("held_out"), prediction).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.mixture"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    doc_stats = compute_document_statistics(
        read_corpus_table(spark, folder, "documents")
    )
    held_out = _in_fold(0, 5)
    model = fit_quality(
        doc_stats, read_corpus_table(spark, folder, "labels").where(~held_out)
    )
    return _predict_labels(
        doc_stats, held_out, model.score("statistics"), QUALITY_THRESHOLD
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each document's near-duplicate class and links at Jaccard 0.8 over 5-word shingles."""
    return jaccard_join(read_corpus_table(spark, folder, "documents"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's piece ids, piece count and round-trip check result."""
    return encode_and_check(
        read_corpus_table(spark, folder, "documents"), PieceModel.load()
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector by sign-bit Hamming distance."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    num_bits = vectors.agg(F.max(array_size("embedding"))).first()[0] or 1
    codes = vectors.select(
        col("vec_id").alias("id"), sign_code("embedding", num_bits).alias("code")
    )
    neighbours = find_nearest_codes(codes, codes.where("id % 100 = 0"), num_bits)
    return neighbours.withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page based on ``URL_RULES`` and the aliases that the pages declare."""
    pages = read_corpus_table(spark, folder, "pages")
    return filter_urls(pages, spark.sql(URL_RULES), extract_url_aliases(pages))
