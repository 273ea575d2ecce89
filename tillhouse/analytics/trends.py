"""Sales trends over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
    year,
)

from tillhouse.functions.calendar import month_number, month_start
from tillhouse.functions.money import (
    zero_if_null,
    safe_divide,
    summed_units_and_revenue,
)
from tillhouse.operators.star import Star
from tillhouse.sources.scratch import materialize


def category_growth(star: Star) -> DataFrame:
    """Return monthly and YTD category revenue with month-over-month and year-over-year ratios."""
    monthly_df = (
        star.article_totals("index_group_name", by=[month_start()])
        .groupBy(col("index_group_name").alias("category"), "month_start")
        .agg(*summed_units_and_revenue())
    )
    month_window = Window.partitionBy("category").orderBy(month_number("month_start"))
    ytd_window = Window.partitionBy("category", year("month_start")).orderBy(
        "month_start"
    )

    def revenue_ratio(lag_months: int) -> Column:
        prior_revenue = F.max("revenue").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_divide(col("revenue"), prior_revenue)

    return monthly_df.withColumns(
        {"month_ratio": revenue_ratio(1), "year_ratio": revenue_ratio(12)}
    ).select(
        "category",
        "month_start",
        col("revenue").cast("double"),
        F.sum("revenue").over(ytd_window).cast("double").alias("year_to_date_revenue"),
        "month_ratio",
        "year_ratio",
    )


def daily_trend(star: Star, revenue_days: int = 7, buyer_days: int = 28) -> DataFrame:
    """Return gap-filled daily sales with rolling revenue and exact rolling distinct buyers.

    A customer is active from each visit until the next, for at most ``buyer_days``. A customer's
    intervals never overlap, so the distinct count reduces to a sum. Intervals are pre-aggregated
    by start date and length before they are exploded into the dates they cover.
    """
    date_col = col("transaction_date")
    next_visit = lead(date_col).over(
        Window.partitionBy("customer_id").orderBy(date_col)
    )
    intervals_df = materialize(
        star.customer_totals(by=[date_col])
        .withColumn(
            "active_days", least(datediff(next_visit, date_col), lit(buyer_days))
        )
        .groupBy(date_col, "active_days")
        .agg(count("*").alias("buyers"), *summed_units_and_revenue())
    )

    def rolling_sum(col_name: str, window_days: Column | int) -> Column:
        return zero_if_null(F.sum(when(col("age") < window_days, col(col_name))))

    day_offsets = sequence(lit(0), greatest("active_days", lit(revenue_days)) - 1)
    daily_metrics_df = (
        intervals_df.withColumn("age", explode(day_offsets))
        .groupBy(date_add(date_col, "age").alias("sales_day"))
        .agg(
            rolling_sum("units", 1).alias("units"),
            rolling_sum("revenue", 1).cast("double").alias("revenue"),
            rolling_sum("revenue", revenue_days)
            .cast("double")
            .alias(f"revenue_{revenue_days}d"),
            rolling_sum("buyers", col("active_days")).alias(f"buyers_{buyer_days}d"),
        )
    )
    date_spine_df = intervals_df.select(
        explode(sequence(F.min(date_col), F.max(date_col))).alias("sales_day")
    )
    return date_spine_df.join(daily_metrics_df, "sales_day", "left").fillna(0)
