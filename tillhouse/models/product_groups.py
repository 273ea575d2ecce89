"""Product group classification from article names and descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    first,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from tillhouse.functions.labels import UNKNOWN
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

# Additive smoothing: the pseudocount added to every (word, group) pair.
SMOOTHING = 0.3


def _tokenize(column: str) -> Column:
    """Split the full text into distinct words, each prefixed with the source column name.

    An empty end-of-text token is included, so every text has at least one token.
    """
    text = lower(coalesce(column, lit("")))
    words = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+|\z"), 0))
    return transform(words, lambda word: concat(lit(f"{column}:"), word))


def classify_product_group(articles: DataFrame) -> DataFrame:
    """Predict the product group of unlabelled articles, and of a holdout set to measure accuracy.

    Products whose code ends in 0 or 5 are held out, including all colour variants. The model is
    naive Bayes, stored as a table of counts by word and group so that even rare words are used.
    """
    is_labelled = coalesce("product_group_name", lit(UNKNOWN)) != UNKNOWN
    is_held_out = coalesce(col("product_code").rlike(r"[05]\z"), lit(False))
    tokenized = materialize(
        articles.select(
            "article_id",
            "product_group_name",
            concat(_tokenize("prod_name"), _tokenize("detail_desc")).alias("words"),
            (is_labelled & ~is_held_out).alias("is_example"),
        )
    )
    # Deduplicate colour variants, which share the same text and would otherwise be overcounted.
    train_df = (
        tokenized.where("is_example").select("product_group_name", "words").distinct()
    )
    inference_df = tokenized.where("NOT is_example")
    article_words = inference_df.select("article_id", explode("words").alias("word"))
    weighted_words = lookup(
        article_words,
        _compute_word_weights(train_df),
        ["word"],
        spread_by=["article_id"],
    )
    # Count each in-vocabulary word once, under just one of the groups in which it occurs.
    scores = weighted_words.groupBy("article_id", "group").agg(
        F.sum("support").alias("support"),
        count_if("stands_for_word").alias("known_words"),
        first("unseen_cost").alias("unseen_cost"),
    )
    num_known_words = F.sum("known_words").over(Window.partitionBy("article_id"))
    predictions = (
        scores.withColumn("cost", num_known_words * col("unseen_cost") - col("support"))
        .groupBy("article_id")
        .agg(F.min(struct("cost", "group"))["group"].alias("predicted_group"))
    )
    return inference_df.select("article_id", "product_group_name").join(
        predictions, "article_id", "left"
    )


def _compute_word_weights(train_df: DataFrame) -> DataFrame:
    """Compute the naive Bayes weights for each ``word`` and ``group``.

    ``support`` is the word's log-likelihood ratio against a word unseen in the group, and
    ``unseen_cost`` is the negative log-probability of such an unseen word. The product name's
    end-of-text token occurs in every example, so its row also includes the group's log prior.
    """
    word_counts = materialize(
        train_df.select(
            col("product_group_name").alias("group"), explode("words").alias("word")
        )
        .groupBy("word", "group")
        .count()
    )
    vocabulary_size = word_counts.select("word").distinct().count()
    unseen_cost = log(F.sum("count") / SMOOTHING + vocabulary_size).alias("unseen_cost")
    group_costs = word_counts.groupBy("group").agg(unseen_cost)
    log_prior = when(col("word") == "prod_name:", log("count")).otherwise(0)
    # Decimal sums are order-independent, so identical texts get identical predictions.
    support = (log1p(col("count") / SMOOTHING) + log_prior).cast("decimal(18,9)")
    is_first_group = col("group") == F.min("group").over(Window.partitionBy("word"))
    word_stats = lookup(word_counts, group_costs, ["group"], spread_by=["word"])
    return materialize(
        word_stats.withColumns({"support": support, "stands_for_word": is_first_group})
    )
