"""Weekly demand forecasting by department."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    var_pop,
)

from tillhouse.models.history import with_days_ago
from tillhouse.models.linear import linear_score
from tillhouse.operators.star import Star
from tillhouse.sources.scratch import materialize

WEEKS_PER_YEAR = 52
FEATURES = ("momentum", "reversion", "season")

# Training uses all earlier weeks, with sample weights that decay at this half-life.
HALF_LIFE_WEEKS = 13

# Number of training examples at which the correction gets half of its large-sample weight.
SHRINKAGE_EXAMPLES = 200


def forecast_department_demand(star: Star, horizon_weeks: int = 4) -> DataFrame:
    """Forecast the last ``horizon_weeks`` from earlier sales, returning forecast and actual units.

    The forecast is a department's trailing four-week mean plus a correction. The correction comes
    from a single regression, pooled across departments and fitted on rolling-origin backtests.
    """
    daily_sales, last_day = with_days_ago(
        star.sales("department_name")
        .groupBy("department_name", "transaction_date")
        .agg(F.count("*").alias("units"))
    )
    series = materialize(
        daily_sales.groupBy(
            "department_name", expr("int(days_ago DIV 7)").alias("weeks_ago")
        )
        .agg(F.sum("units").alias("units"))
        .groupBy("department_name")
        .agg(
            expr("map_from_entries(collect_list((weeks_ago, units)))").alias("weekly"),
            F.max("weeks_ago").alias("first_week"),
        )
    )
    train_origins = expr(
        f"sequence({2 * horizon_weeks}, greatest(first_week, {2 * horizon_weeks}))"
    )
    correction = _fit_correction(_build_examples(series, train_origins, horizon_weeks))
    return _build_examples(series, lit([horizon_weeks]), horizon_weeks).select(
        "department_name",
        "horizon",
        date_sub(last_day, expr("(origin - horizon) * 7 + 6")).alias("week_start"),
        greatest(col("level") + correction, lit(0.0)).alias("forecast_units"),
        "actual_units",
    )


def _trailing_mean_sql(latest_week: str, num_weeks: int) -> str:
    """Build SQL for a department's mean units over the ``num_weeks`` ending at ``latest_week``."""
    week_range = f"sequence({latest_week}, {latest_week} + {num_weeks - 1})"
    return f"(aggregate({week_range}, 0L, (sum, week) -> sum + coalesce(weekly[week], 0)) / {num_weeks})"


def _build_examples(
    series: DataFrame, origins: Column, horizon_weeks: int
) -> DataFrame:
    """Build one row per department, horizon and ``origin`` (the latest week a forecast may use)."""
    level = _trailing_mean_sql("origin", 4)
    target_last_year = _trailing_mean_sql(
        f"greatest(origin, origin - horizon + {WEEKS_PER_YEAR - 2})", 5
    )
    level_last_year = _trailing_mean_sql(f"origin + {WEEKS_PER_YEAR}", 4)
    has_last_year = f"first_week >= origin + {WEEKS_PER_YEAR + 4}"
    return (
        series.withColumn("origin", explode(origins))
        .where("first_week >= origin")
        .withColumn("horizon", explode(sequence(lit(1), lit(horizon_weeks))))
        .selectExpr(
            "department_name",
            "origin",
            "horizon",
            f"{level} AS level",
            f"{_trailing_mean_sql('origin', 2)} - {level} AS momentum",
            f"IF(first_week >= origin + 13, {_trailing_mean_sql('origin', 13)} - {level}, 0) AS reversion",
            f"IF({has_last_year}, {target_last_year} - {level_last_year}, 0) AS season",
            "coalesce(weekly[origin - horizon], 0) AS actual_units",
            "first_week >= origin + 4 AS is_established",
        )
    )


def _fit_correction(examples: DataFrame, damping: float = 0.7) -> Column:
    """Fit the forecast correction and return it as a column expression.

    It is scaled by ``damping`` because seasons differ, and shrunk further for small training sets.
    Examples are weighted by recency and by inverse level, since a count's variance grows with its
    level.
    """
    weight_sql = f"pow(0.5, origin / {HALF_LIFE_WEEKS}) / (level + 1) AS weight"
    train_df = materialize(
        examples.where("is_established").selectExpr(
            *FEATURES, "actual_units - level AS label", weight_sql
        )
    )
    count, label_variance = train_df.agg(F.count("*"), var_pop("label")).first()
    if not label_variance:
        return lit(0.0)
    features_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    estimator = LinearRegression(weightCol="weight", fitIntercept=False, regParam=0.01)
    model = estimator.fit(features_df)
    return (
        damping
        * count
        / (count + SHRINKAGE_EXAMPLES)
        * linear_score(FEATURES, model.coefficients)
    )
