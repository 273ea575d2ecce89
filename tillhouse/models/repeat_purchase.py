"""Repeat purchase prediction, used to identify customers at risk of churn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, log, log1p, when

from tillhouse.models.history import as_of, with_days_ago
from tillhouse.models.linear import fit_logistic
from tillhouse.operators.star import Star

FEATURES = ("idle", "log_idle", "tenure", "visits", "recent_visits", "pace", "overdue")


def predict_repeat_purchase(star: Star, horizon_days: int = 90) -> DataFrame:
    """Return each buyer's purchase probability and actual outcome for the last ``horizon_days``.

    To avoid leakage, no data after the cutoff is used for training. The model is trained one
    horizon earlier, on labels that were already known at the cutoff.
    """
    purchase_dates = star.customer_totals(by=["transaction_date"]).select(
        "customer_id", "transaction_date"
    )
    visits, _ = with_days_ago(purchase_dates)
    train_df = _build_examples(as_of(visits, horizon_days), horizon_days)
    probability = fit_logistic(train_df, FEATURES, "bought_again")
    return _build_examples(visits, horizon_days).select(
        "customer_id", probability.alias("probability"), "bought_again"
    )


def _build_examples(visits: DataFrame, horizon_days: int) -> DataFrame:
    """Build per-buyer features as of ``horizon_days`` ago, with a label for any later purchase."""
    age = when(col("days_ago") >= horizon_days, col("days_ago") - horizon_days)
    recency = F.min(age)
    tenure = F.max(age)
    num_visits = count(age)
    visit_rate = num_visits / (tenure - recency + horizon_days)
    return (
        visits.groupBy("customer_id")
        .agg(
            (recency / 365).alias("idle"),
            log1p(recency).alias("log_idle"),
            log1p(tenure).alias("tenure"),
            log1p(num_visits).alias("visits"),
            log1p(count_if(age < 2 * horizon_days)).alias("recent_visits"),
            log(visit_rate).alias("pace"),
            log1p(recency * visit_rate).alias("overdue"),
            bool_or(age.isNull()).alias("bought_again"),
        )
        .where("idle IS NOT NULL")
    )
