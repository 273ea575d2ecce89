"""Recommend the articles that each customer is most likely to buy next week.

Purchase probability is a mixture of three components, each a distribution over articles:

* ``rebuy``: repeat purchases of articles the customer has already bought;
* ``taste``: recent popularity within a section, weighted by the customer's affinity for it;
* ``trend``: recent popularity across all sections.

The mixture weights are fitted by maximum likelihood on the last week of the training history.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    expr,
    flatten,
    lit,
    log,
    posexplode,
    row_number,
    sort_array,
    stack,
    struct,
    transform,
)

from tillhouse.functions.labels import UNKNOWN
from tillhouse.models.history import as_of, with_days_ago
from tillhouse.operators.lookup import HotKeys, lookup, shuffle_partitions
from tillhouse.operators.star import Star
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

# Half-lives of a purchase's weight, in days, for customer affinity and for article popularity.
TASTE_HALF_LIFE = 120
TREND_HALF_LIFE = 10


class MixtureWeights(NamedTuple):
    rebuy: float
    taste: float
    trend: float

    def score(
        self, rebuy: Column | float, taste: Column | float, trend: Column
    ) -> Column:
        return self.rebuy * rebuy + self.taste * taste + self.trend * trend


# Grid of positive weights summing to 1, in steps of 0.1. The first is used without training data.
CANDIDATE_MIXTURES = [
    MixtureWeights(rebuy / 10, (10 - rebuy - trend) / 10, trend / 10)
    for rebuy in range(1, 9)
    for trend in range(1, 10 - rebuy)
]


def recommend_articles(
    star: Star, count: int = 10, held_out_days: int = 7
) -> DataFrame:
    """Recommend ``count`` articles per buyer, excluding the last ``held_out_days`` from training.

    ``hit`` indicates whether the customer bought the article during the holdout period.
    """
    sales, customers = star.numbered_buyers()
    sections = star.articles.select("article_id", "section_name").fillna(
        UNKNOWN, "section_name"
    )
    sections = materialize(sections)
    purchases, _ = with_days_ago(
        sales.select("customer_no", "article_id", "transaction_date").distinct()
    )
    history = as_of(purchases, held_out_days)
    signals, mixture = run_concurrently(
        history.sparkSession,
        lambda: PurchaseSignals(history, history, sections),
        lambda: fit_mixture(history, sections),
    )
    held_out = purchases.where(col("days_ago") < held_out_days)
    ground_truth = held_out.groupBy("customer_no").agg(
        collect_set("article_id").alias("bought")
    )
    return (
        signals.best(mixture, count)
        .join(ground_truth, "customer_no", "left")
        .join(customers, "customer_no")
        .select(
            "customer_id", "bought", posexplode("best").alias("place", "article_id")
        )
        .selectExpr(
            "customer_id",
            "place + 1 AS rank_no",
            "article_id",
            "coalesce(array_contains(bought, article_id), false) AS hit",
        )
    )


def fit_mixture(
    history: DataFrame, sections: DataFrame, validation_days: int = 7
) -> MixtureWeights:
    """Select the maximum-likelihood mixture for the last ``validation_days``, given earlier data."""
    train_df = as_of(history, validation_days)
    validation_df = history.where(col("days_ago") < validation_days)
    buyers = validation_df.select("customer_no").distinct()
    buyer_history = lookup(
        train_df, buyers, ["customer_no"], "left_semi", spread_by=["article_id"]
    )
    probs_df = PurchaseSignals(train_df, buyer_history, sections).chances(validation_df)
    prob_cols = [col(component) for component in MixtureWeights._fields]
    log_likelihoods = probs_df.agg(
        *(F.sum(log(m.score(*prob_cols))) for m in CANDIDATE_MIXTURES)
    ).first()
    return max(
        zip(log_likelihoods, CANDIDATE_MIXTURES), key=lambda pair: pair[0] or 0.0
    )[1]


def _decay_weight(half_life: int) -> Column:
    """Return a purchase's time-decay weight in integer millionths, for order-independent sums."""
    return expr(f"greatest(bigint(1e6 * pow(0.5, days_ago / {half_life})), 1)")


class PurchaseSignals:
    """Article popularity from ``history`` and customer preferences from ``buyer_history``."""

    def __init__(
        self, history: DataFrame, buyer_history: DataFrame, sections: DataFrame
    ):
        self._articles = self._trends(history, sections)
        self._best_sellers = HotKeys(history, ["article_id"])
        weight = F.sum(_decay_weight(TASTE_HALF_LIFE)).alias("owned")
        self._owned = self._with_trends(
            buyer_history.groupBy("customer_no", "article_id").agg(weight)
        )

    @staticmethod
    def _trends(history: DataFrame, catalogue: DataFrame) -> DataFrame:
        """Compute each article's share of recent sales, overall (``trend``) and ``in_section``."""
        popularity = F.sum(_decay_weight(TREND_HALF_LIFE)).alias("heat")
        article_popularity = history.groupBy("article_id").agg(popularity)
        articles = materialize(article_popularity.join(catalogue, "article_id"))
        section_totals = articles.groupBy("section_name").agg(
            F.sum("heat").alias("section_heat")
        )
        return materialize(
            lookup(
                articles, section_totals, ["section_name"], spread_by=["article_id"]
            ).select(
                "article_id",
                "section_name",
                (col("heat") / articles.agg(F.sum("heat")).scalar()).alias("trend"),
                (col("heat") / col("section_heat")).alias("in_section"),
            )
        )

    def _with_trends(self, df: DataFrame) -> DataFrame:
        hot_keys = self._best_sellers
        return lookup(
            df, self._articles, ["article_id"], spread_by=["customer_no"], hot=hot_keys
        )

    @staticmethod
    def _tastes(purchase_weights: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute each section's share (``liking``) of a customer's ``total`` purchase weight."""
        return (
            purchase_weights.groupBy("customer_no", "section_name")
            .agg(F.sum("owned").alias("weight"), *extra_aggs)
            .withColumn(
                "total", F.sum("weight").over(Window.partitionBy("customer_no"))
            )
            .withColumn("liking", col("weight") / col("total"))
        )

    def chances(self, purchases: DataFrame) -> DataFrame:
        """Return per-component probabilities for purchases with a known customer and article."""
        purchase_weights = materialize(self._owned.drop("trend", "in_section"))
        affinities = materialize(self._tastes(purchase_weights))
        buyers = affinities.select("customer_no")
        matched = lookup(
            purchases, buyers, ["customer_no"], "left_semi", spread_by=["article_id"]
        )
        enriched = materialize(self._with_trends(matched))
        join_keys = ["customer_no", "section_name"]
        enriched = lookup(
            enriched, affinities, join_keys, "left", spread_by=["article_id"]
        )
        return enriched.join(
            purchase_weights, [*join_keys, "article_id"], "left"
        ).selectExpr(
            "coalesce(owned / total, 0) AS rebuy",
            "coalesce(liking * in_section, 0) AS taste",
            "trend",
        )

    def best(self, mixture: MixtureWeights, count: int) -> DataFrame:
        """Return each customer's top ``count`` articles in the catalogue as the array ``best``.

        Within a section, articles a customer has not bought rank by recent sales. It is therefore
        exact to score only the customer's past purchases, the top sellers in their sections and
        the overall top sellers. Candidates are scored in the partition that holds the customer's
        purchases, which avoids shuffling them.
        """

        def score_candidate(
            article: Column, rebuy: Column | float, taste: Column | float
        ) -> Column:
            score = mixture.score(rebuy, taste, article["trend"])
            return struct(
                (-score).alias("order"), article["article_id"].alias("article_id")
            )

        def score_for_customer(article: Column) -> Column:
            rebuy = article["owned"] / col("total")
            return score_candidate(
                article, rebuy, col("liking") * article["in_section"]
            )

        article_list = collect_list(
            struct("article_id", "owned", "in_section", "trend")
        )
        candidates = self._articles.withColumn("owned", lit(0).cast("long"))
        trend_order = [desc("trend"), asc("article_id")]
        section_rank = row_number().over(
            Window.partitionBy("section_name").orderBy(trend_order)
        )
        top_articles = candidates.withColumn("place", section_rank).where(
            col("place") <= count
        )
        top_by_section = materialize(
            top_articles.groupBy("section_name").agg(article_list.alias("leaders"))
        )
        top_overall = (
            candidates.orderBy(trend_order).limit(count).agg(article_list).scalar()
        )

        # Candidates far outnumber these rows, so fix the partition count to prevent AQE coalescing.
        purchase_weights = self._owned.repartition(
            shuffle_partitions(self._owned), "customer_no"
        )
        affinities = self._tastes(purchase_weights, article_list.alias("own"))
        sections = lookup(
            affinities, top_by_section, ["section_name"], spread_by=["customer_no"]
        )
        trend_candidates = transform(
            "shop_leaders", lambda article: score_candidate(article, 0.0, 0.0)
        )
        # An article may be a candidate more than once. Its most complete score sorts first.
        ranked = array_distinct(
            sort_array(concat("offers", trend_candidates))["article_id"]
        )
        return (
            sections.withColumn(
                "offers", transform(concat("own", "leaders"), score_for_customer)
            )
            .groupBy("customer_no")
            .agg(flatten(collect_list("offers")).alias("offers"))
            .withColumn("shop_leaders", top_overall)
            # A single-row generator stops Spark recomputing the ranking for each downstream filter.
            .select(
                "customer_no", stack(lit(1), F.slice(ranked, 1, count)).alias("best")
            )
        )
