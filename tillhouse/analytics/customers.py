"""Customer analytics.

Window functions run over one row per customer and day or month, so partition size is bounded by
the date range even for a skewed key, such as a reseller with a large share of all sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    lag,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from tillhouse.analytics.reports import SEGMENT_COLUMNS, aggregate_segment_metrics
from tillhouse.functions.calendar import month_number, month_start
from tillhouse.functions.money import (
    zero_if_null,
    safe_divide,
    summed_units_and_revenue,
)
from tillhouse.operators.ordering import running_totals
from tillhouse.operators.star import Star, hot_ids
from tillhouse.sources.scratch import materialize


def segment_product_affinity(star: Star) -> DataFrame:
    """Compute each section's unit share per age group and its ``lift`` over its overall share."""
    totals = materialize(
        star.sales("age_group", "section_name")
        .groupBy("age_group", "section_name")
        .agg(count("*").alias("units"), count_distinct("customer_id").alias("buyers"))
    )

    def sum_units_by(column: str) -> Column:
        return F.sum("units").over(Window.partitionBy(column))

    share = col("units") / sum_units_by("age_group")
    overall_share = sum_units_by("section_name") / totals.agg(F.sum("units")).scalar()
    return totals.withColumns({"unit_share": share, "lift": share / overall_share})


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention by first-purchase cohort, including months without sales."""
    cohort = F.min("month_start").over(Window.partitionBy("customer_id"))
    activity = materialize(
        star.customer_totals(by=[month_start()])
        .withColumn("cohort_month", cohort)
        .groupBy("cohort_month", month_number("month_start").alias("month"))
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    first_month = month_number("cohort_month")
    cohort_spine = (
        activity.where(col("month") == first_month)
        .withColumn("last_month", activity.agg(F.max("month")).scalar())
        .select(
            "cohort_month",
            col("active_customers").alias("cohort_size"),
            explode(sequence("month", "last_month")).alias("month"),
        )
    )
    return cohort_spine.join(activity, ["cohort_month", "month"], "left").select(
        "cohort_month",
        (col("month") - first_month).alias("months_since"),
        "cohort_size",
        zero_if_null("active_customers").alias("active_customers"),
        safe_divide(zero_if_null("active_customers"), col("cohort_size")).alias(
            "retention"
        ),
        zero_if_null("revenue").cast("double").alias("revenue"),
    )


def monthly_customer_flow(star: Star) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month, from first to last sale."""
    by_month = Window.partitionBy("customer_id").orderBy("month_start")
    gap_months = month_number("month_start") - month_number(
        lag("month_start").over(by_month)
    )
    flows = materialize(
        star.customer_totals(by=[month_start()])
        .withColumn("pause", gap_months)
        .groupBy("month_start")
        .agg(
            count("*").alias("buyers"),
            count_if(col("pause").isNull()).alias("first_time_customers"),
            count_if(col("pause") == 1).alias("retained_customers"),
            count_if(col("pause") > 1).alias("returned_customers"),
        )
    )
    first = F.min("month_start")
    last = F.max("month_start")
    month_spine = (
        flows.agg(
            first.alias("first"),
            (month_number(last) - month_number(first)).alias("span"),
        )
        .select("first", explode(sequence(lit(0), "span")).alias("step"))
        .select(add_months("first", "step").alias("month_start"))
    )
    previous_month = flows.select(
        add_months("month_start", 1).alias("month_start"), "buyers"
    )
    return (
        month_spine.join(flows.drop("buyers"), "month_start", "left")
        .join(previous_month, "month_start", "left")
        .fillna(0)
        .withColumn("lapsed_customers", col("buyers") - col("retained_customers"))
        .drop("buyers")
    )


def rfm_scores(star: Star, levels: int = 5) -> DataFrame:
    """Score customers from 1 to ``levels`` on recency, frequency and monetary value.

    Scores are based on the share of customers ranked strictly lower, so ties get the same score.
    Only distinct values are ranked, giving the lower bound of each score. Comparing customers
    with these few thresholds avoids sorting all customers three times.
    """
    customer_rfm = materialize(
        star.customer_totals(by=["transaction_date"])
        .groupBy("customer_id")
        .agg(
            unix_date(F.max("transaction_date")).alias("latest_day"),
            count("*").alias("frequency"),
            F.sum("revenue").alias("monetary"),
        )
    )
    measures = {"r_score": "latest_day", "f_score": "frequency", "m_score": "monetary"}
    unpivoted = customer_rfm.unpivot([], [*measures.values()], "measure", "value")
    ranked = running_totals(
        unpivoted.groupBy("measure", "value").count(),
        order=["value"],
        amounts={"reached": col("count")},
        within=["measure"],
    )
    thresholds = (
        ranked.groupBy(
            "measure", expr(f"1 + {levels} * (reached - count) DIV reached_total")
        )
        .agg(F.min("value"))
        .collect()
    )

    def score_measure(measure: str) -> Column:
        result = lit(1)
        for _, level, lower_bound in sorted(
            row for row in thresholds if row.measure == measure
        ):
            result = when(col(measure) >= lower_bound, level).otherwise(result)
        return result

    return customer_rfm.select(
        "customer_id",
        (customer_rfm.agg(F.max("latest_day")).scalar() - col("latest_day")).alias(
            "recency_days"
        ),
        "frequency",
        col("monetary").cast("double"),
        *(score_measure(measure).alias(name) for name, measure in measures.items()),
    )


def repurchase_intervals(star: Star) -> DataFrame:
    """Summarize days between purchases by segment, with exact percentiles from a histogram."""
    day = col("transaction_date")
    by_day = Window.partitionBy("customer_id").orderBy(day)
    gap_histogram = (
        star.customer_totals(*SEGMENT_COLUMNS, by=[day])
        .select(
            *SEGMENT_COLUMNS,
            datediff(day, lag(day).over(by_day)).alias("days"),
            row_number().over(by_day).alias("visit_no"),
        )
        .where("visit_no > 1")
        .groupBy(*SEGMENT_COLUMNS, "days")
        .agg(
            count("*").alias("gaps"), count_if(col("visit_no") == 2).alias("first_gaps")
        )
    )
    by_segment = Window.partitionBy(*SEGMENT_COLUMNS)
    cumulative_counts = gap_histogram.withColumns(
        {
            "no_longer": F.sum("gaps").over(by_segment.orderBy("days")),
            "all_gaps": F.sum("gaps").over(by_segment),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("no_longer") * 100 >= col("all_gaps") * percent, col("days"))
        )

    return cumulative_counts.groupBy(*SEGMENT_COLUMNS).agg(
        F.sum("first_gaps").alias("returning_customers"),
        F.sum("gaps").alias("gaps"),
        (F.sum(col("days") * col("gaps")) / F.sum("gaps")).alias("mean_gap_days"),
        percentile(50).alias("median_gap_days"),
        percentile(90).alias("p90_gap_days"),
    )


def segments_as_of_sale(
    purchases: DataFrame, articles: DataFrame, history: DataFrame
) -> DataFrame:
    """Build the segment report with a point-in-time join to the SCD Type 2 customer ``history``.

    Each purchase uses the version valid on its date, or the first version if it predates them all.
    """
    day = col("transaction_date")
    star = Star(
        purchases, articles, history.where("version_no = 1"), hot=hot_ids(purchases)
    )
    has_started = (col("version_no") == 1) | (day >= col("valid_from"))
    has_not_expired = col("valid_to").isNull() | (day < col("valid_to"))
    return aggregate_segment_metrics(
        star.customer_totals(by=[day])
        .join(history, "customer_id")
        .where(has_started & has_not_expired)
        .groupBy("customer_id", *SEGMENT_COLUMNS)
        .agg(*summed_units_and_revenue())
    )
