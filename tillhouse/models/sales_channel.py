"""Infer whether sales with an unknown channel were made online."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    lit,
    log,
    rank,
    row_number,
    signum,
    when,
)

from tillhouse.functions.calendar import calendar_columns
from tillhouse.functions.labels import IN_STORE, ONLINE
from tillhouse.models.linear import fit_logistic
from tillhouse.operators.lookup import HotKeys, lookup
from tillhouse.operators.star import Star
from tillhouse.sources.scratch import materialize

FEATURES = ("basket_lean", "customer_lean", "article_lean", "is_weekend")

_BASKET_KEY = ["customer_id", "transaction_date"]
_CHANNELS = ("online", "store")


def _smoothed_log_odds(online: Column, store: Column) -> Column:
    """Return the Laplace-smoothed log odds of online vs. in-store, or 0 if both counts are 0."""
    return log((online + 1) / (store + 1))


def _channel_counts(name: str) -> list[Column]:
    return [F.sum(channel).alias(f"{name}_{channel}") for channel in _CHANNELS]


def _customer_log_odds(is_first_row: Column) -> Column:
    """Return the log odds of online vs. in-store across the customer's other baskets.

    ``is_first_row`` must be true for exactly one row per basket.
    """

    def count_other_baskets(channel: str) -> Column:
        flag = signum(f"basket_{channel}")
        return (
            F.sum(when(is_first_row, flag)).over(Window.partitionBy("customer_id"))
            - flag
        )

    return _smoothed_log_odds(*map(count_other_baskets, _CHANNELS))


def _with_customer_features(sales: DataFrame, hot: HotKeys) -> DataFrame:
    """Add per-basket channel counts and the ``customer_lean`` feature to each sale.

    Most customers are handled by window functions that share one shuffle. Hot customers would
    skew those partitions, so their baskets are aggregated separately and joined back.
    """
    is_hot = hot.holds(["customer_id"])
    customer_window = Window.partitionBy("customer_id").orderBy("transaction_date")
    basket_window = customer_window.rangeBetween(Window.currentRow, Window.currentRow)
    regular_sales = (
        sales.where(~is_hot)
        .withColumns({f"basket_{c}": F.sum(c).over(basket_window) for c in _CHANNELS})
        .withColumn(
            "is_first",
            row_number().over(customer_window) == rank().over(customer_window),
        )
        .withColumn("customer_lean", _customer_log_odds(col("is_first")))
        .drop("is_first")
    )
    hot_sales = sales.where(is_hot)
    baskets = hot_sales.groupBy(_BASKET_KEY).agg(*_channel_counts("basket"))
    baskets = baskets.withColumn("customer_lean", _customer_log_odds(lit(True)))
    return regular_sales.unionByName(
        lookup(hot_sales, baskets, _BASKET_KEY, spread_by=["sale_id"], hot=hot)
    )


def infer_sales_channel(star: Star, held_out_every: int = 5) -> DataFrame:
    """Predict the probability that each unlabelled or held-out sale was made online.

    Every ``held_out_every``-th day of the month is held out, so baskets are never split. Features
    use the channels of the rest of the basket, the customer's other baskets and the article's
    other sales. To prevent leakage, they exclude the sale's own label and all held-out labels.
    """
    is_training_day = dayofmonth("transaction_date") % held_out_every != 0
    channel = star.channel_name()
    sales = materialize(
        star.with_sale_ids()
        .sales()
        .select(
            "sale_id",
            "article_id",
            *_BASKET_KEY,
            channel,
            (is_training_day & (channel == ONLINE)).cast("int").alias("online"),
            (is_training_day & (channel == IN_STORE)).cast("int").alias("store"),
        )
    )

    def leave_one_out_counts(name: str) -> list[Column]:
        return [col(f"{name}_{c}") - col(c) for c in _CHANNELS]

    article_counts = sales.groupBy("article_id").agg(*_channel_counts("article"))
    hot = HotKeys(sales, ["customer_id"], _BASKET_KEY, ["article_id"])
    enriched = _with_customer_features(sales, hot)
    enriched = lookup(
        enriched, article_counts, ["article_id"], spread_by=["sale_id"], hot=hot
    )
    features_df = materialize(
        enriched.select(
            "sale_id",
            "channel_name",
            expr("IF(online + store > 0, online > 0, NULL)").alias("is_online"),
            signum(_smoothed_log_odds(*leave_one_out_counts("basket"))).alias(
                "basket_lean"
            ),
            "customer_lean",
            _smoothed_log_odds(*leave_one_out_counts("article")).alias("article_lean"),
            calendar_columns("transaction_date")["is_weekend"]
            .cast("double")
            .alias("is_weekend"),
        )
    )
    probability = fit_logistic(
        features_df.where("is_online IS NOT NULL"), FEATURES, "is_online"
    )
    return features_df.where("is_online IS NULL").select(
        "sale_id", "channel_name", probability.alias("online_probability")
    )
