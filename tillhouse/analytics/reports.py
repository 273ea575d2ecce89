"""The six business reports.

Sums stay exact until the final projection. Reports are sorted by their rounded metrics, with
dimension columns as tie-breakers, so the rows and their order are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collate,
    count_if,
    desc,
    expr,
    lit,
    month,
    struct,
    year,
)

from tillhouse.functions.calendar import month_name, month_start
from tillhouse.functions.money import (
    REVENUE_SCALE,
    TOTAL_DECIMAL_TYPE,
    zero_if_null,
    round_half_up,
    rounded_mean,
    summed_units_and_revenue,
)
from tillhouse.operators.star import Star

# Row limit for top articles, and the purchase counts a customer must exceed to be repeat or loyal.
TOP_ARTICLES = 20
REPEAT_CUSTOMER_THRESHOLD = 1
LOYAL_CUSTOMER_THRESHOLD = 5

SEGMENT_COLUMNS = ("age_group", "club_member_status")


def _ascending(*col_names: str) -> list[Column]:
    return [asc_nulls_last(col_name) for col_name in col_names]


def collation_sort_keys(col_name: str) -> list[Column]:
    """Return sort keys that order text by Unicode collation, breaking ties by code point."""
    return [collate(col_name, "UNICODE").asc_nulls_last(), asc_nulls_last(col_name)]


def _category_order() -> list[Column]:
    return [asc("year"), desc("total_revenue"), *_ascending("category")]


def _article_order() -> list[Column]:
    return [desc("times_purchased"), asc("article_id")]


def _month_order() -> list[Column]:
    return _ascending("year", "month")


def _segment_order() -> list[Column]:
    return [desc("total_revenue"), *_ascending(*SEGMENT_COLUMNS)]


def _department_order() -> list[Column]:
    return [
        *collation_sort_keys("department_name"),
        desc("total_revenue"),
        asc("channel_name"),
    ]


def _loyalty_order() -> list[Column]:
    return [desc("avg_lifetime_value"), *_ascending(*SEGMENT_COLUMNS)]


def aggregate_category_totals(star: Star) -> DataFrame:
    """Aggregate exact ``units`` and ``revenue`` by ``year`` and ``category``."""
    return (
        star.article_totals(
            "index_group_name", by=[year("transaction_date").alias("year")]
        )
        .groupBy("year", col("index_group_name").alias("category"))
        .agg(*summed_units_and_revenue())
    )


def avg_price_per_category(star: Star) -> DataFrame:
    """Return transaction count, average price and revenue by year and category."""
    report_df = aggregate_category_totals(star).select(
        "year",
        "category",
        col("units").alias("num_transactions"),
        rounded_mean("revenue", "units").alias("avg_unit_price"),
        round_half_up("revenue").alias("total_revenue"),
    )
    return report_df.orderBy(_category_order())


def top_articles(star: Star, count: int = TOP_ARTICLES) -> DataFrame:
    """Return the ``count`` most purchased articles, breaking ties by lowest article ID."""
    article_cols = ("prod_name", "product_type_name", "index_group_name")
    report_df = star.article_totals(*article_cols).select(
        "article_id",
        *article_cols,
        col("units").alias("times_purchased"),
        round_half_up("revenue").alias("total_revenue"),
        rounded_mean("revenue", "units").alias("avg_price"),
    )
    return report_df.orderBy(_article_order()).limit(count)


def format_monthly_report(
    monthly_df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Format exact ``units``, ``buyers`` and ``revenue`` per ``month_start`` as report rows."""
    return monthly_df.select(
        year("month_start").alias("year"),
        month("month_start").alias("month"),
        month_name("month_start").alias("month_name"),
        col("units").alias("num_transactions"),
        col("buyers").alias("unique_customers"),
        round_half_up("revenue").alias("total_revenue"),
        rounded_mean("revenue", "units").alias("avg_price"),
        *extra_cols,
    ).orderBy(_month_order())


def monthly_trend(star: Star) -> DataFrame:
    """Return transactions, distinct customers, revenue and average price per month with sales."""
    return format_monthly_report(
        star.customer_totals(by=[month_start()])
        .groupBy("month_start")
        .agg(F.count("*").alias("buyers"), *summed_units_and_revenue())
    )


def aggregate_segment_metrics(customer_totals_df: DataFrame) -> DataFrame:
    """Roll up ``units`` and ``revenue`` by segment, given one row per customer and segment."""
    return (
        customer_totals_df.groupBy(*SEGMENT_COLUMNS)
        .agg(F.count("*").alias("unique_customers"), *summed_units_and_revenue())
        .select(
            *SEGMENT_COLUMNS,
            "unique_customers",
            col("units").alias("num_purchases"),
            round_half_up("revenue").alias("total_revenue"),
            rounded_mean("revenue", "units").alias("avg_spend_per_purchase"),
        )
        .orderBy(_segment_order())
    )


def customer_segments(star: Star) -> DataFrame:
    """Return buyer counts and spend by age group and club member status."""
    return aggregate_segment_metrics(star.customer_totals(*SEGMENT_COLUMNS))


def channel_by_department(star: Star) -> DataFrame:
    """Return transaction count, revenue and average price by department and sales channel."""
    return (
        star.article_totals("department_name", by=["sales_channel"])
        .groupBy("department_name", star.channel_name())
        .agg(*summed_units_and_revenue())
        .select(
            "department_name",
            "channel_name",
            col("units").alias("num_transactions"),
            round_half_up("revenue").alias("total_revenue"),
            rounded_mean("revenue", "units").alias("avg_price"),
        )
        .orderBy(_department_order())
    )


def customer_summary(star: Star) -> DataFrame:
    """Return each buyer's purchase count and lifetime value."""
    return star.customer_totals(*SEGMENT_COLUMNS).select(
        "customer_id",
        *SEGMENT_COLUMNS,
        col("units").alias("total_purchases"),
        round_half_up("revenue").alias("lifetime_value"),
    )


def customer_loyalty(
    star: Star,
    repeat_above: int = REPEAT_CUSTOMER_THRESHOLD,
    loyal_above: int = LOYAL_CUSTOMER_THRESHOLD,
) -> DataFrame:
    """Return repeat purchase and lifetime value metrics by segment.

    Purchases are counted in units, not visits. Lifetime values are rounded before averaging, so
    the mean is consistent with ``customer_summary``.
    """
    return (
        star.customer_totals(*SEGMENT_COLUMNS)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.count("*").alias("total_customers"),
            F.sum("units").alias("units"),
            F.sum(F.round("revenue", REVENUE_SCALE)).alias("value"),
            count_if(col("units") > repeat_above).alias("repeat_buyers"),
            count_if(col("units") > loyal_above).alias("loyal_buyers"),
        )
        .select(
            *SEGMENT_COLUMNS,
            "total_customers",
            rounded_mean("units", "total_customers", 2).alias("avg_purchases"),
            rounded_mean("value", "total_customers", REVENUE_SCALE).alias(
                "avg_lifetime_value"
            ),
            "repeat_buyers",
            "loyal_buyers",
        )
        .orderBy(_loyalty_order())
    )


@dataclass(frozen=True)
class Report:
    """A report definition and its export name.

    ``key`` uniquely identifies a row and ``amount`` is the main monetary column. ``units`` names
    the transaction count column, and is set only for reports that cover every sale exactly once.
    """

    export_name: str
    build: Callable[[Star], DataFrame]
    order: Callable[[], list[Column]]
    key: tuple[str, ...]
    amount: str = "total_revenue"
    units: str | None = None

    @property
    def name(self) -> str:
        return self.build.__name__


# Export names are the file names that downstream consumers expect.
REPORTS = (
    Report(
        "obj1_avg_price_per_category",
        avg_price_per_category,
        _category_order,
        key=("year", "category"),
        units="num_transactions",
    ),
    Report("obj2_top20_articles", top_articles, _article_order, key=("article_id",)),
    Report(
        "obj3_monthly_trend",
        monthly_trend,
        _month_order,
        key=("year", "month"),
        units="num_transactions",
    ),
    Report(
        "obj4_customer_segments",
        customer_segments,
        _segment_order,
        key=SEGMENT_COLUMNS,
        units="num_purchases",
    ),
    Report(
        "obj5_online_vs_store",
        channel_by_department,
        _department_order,
        key=("department_name", "channel_name"),
        units="num_transactions",
    ),
    Report(
        "obj6_loyalty",
        customer_loyalty,
        _loyalty_order,
        key=SEGMENT_COLUMNS,
        amount="avg_lifetime_value",
    ),
)


def reconcile_reports(star: Star) -> DataFrame:
    """Reconcile each report that covers all sales against the fact table.

    Units must match exactly. Revenue is rounded per row, so the tolerance is half a cent per row.
    """
    star = star.settled()
    fact_totals_df = star.sales().agg(
        struct(F.count("*").alias("units"), F.sum("price").alias("revenue"))
    )
    report_totals = (
        report.build(star).agg(
            lit(report.name).alias("report"),
            F.count("*").alias("report_rows"),
            zero_if_null(F.sum(report.units)).alias("report_units"),
            zero_if_null(F.sum(col(report.amount).cast(TOTAL_DECIMAL_TYPE))).alias(
                "report_revenue"
            ),
        )
        for report in REPORTS
        if report.units
    )
    revenue_diff = col("report_revenue") - zero_if_null("facts.revenue")
    units_match = col("report_units") == col("facts.units")
    return (
        reduce(DataFrame.unionByName, report_totals)
        .withColumn("facts", fact_totals_df.scalar())
        .select(
            "report",
            "report_rows",
            "report_units",
            col("facts.units").alias("fact_units"),
            col("report_revenue").cast("double"),
            zero_if_null("facts.revenue").cast("double").alias("fact_revenue"),
            revenue_diff.cast("double").alias("rounding_gap"),
            (units_match & (F.abs(revenue_diff) <= expr("0.005 * report_rows"))).alias(
                "balanced"
            ),
        )
    )
