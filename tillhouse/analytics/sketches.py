"""Approximate aggregations that use mergeable, bounded-size sketches to avoid large shuffles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    format_string,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_get_quantile_bigint,
    lit,
    month,
    pmod,
    posexplode,
    quarter,
    spark_partition_id,
    when,
)

from tillhouse.functions.calendar import month_start
from tillhouse.operators.star import Star
from tillhouse.schemas import PRICE

# 2^14 registers give a standard error of 0.8%, so a 5% tolerance is six standard errors.
BUYER_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error below 0.1 percentage points at 99% confidence.
PRICE_SKETCH_SIZE = 4000
PERCENTILES = (10, 25, 50, 75, 90, 99)

_MERGE_TASKS = 64


def _aggregate_sketches(
    df: DataFrame, by: dict[str, Column], build: str, merge: str
) -> DataFrame:
    """Compute ``units`` and a ``sketch`` per group with the SQL aggregates ``build`` and ``merge``.

    Each task builds a partial sketch. These are merged in two stages, so that a single task does
    not receive all the partial sketches of a large group.
    """
    merge_task = pmod(spark_partition_id(), lit(_MERGE_TASKS))
    return (
        df.withColumns({**by, "merge_task": merge_task})
        .groupBy(*by, "merge_task")
        .agg(count("*").alias("units"), expr(build).alias("sketch"))
        .groupBy(*by)
        .agg(F.sum("units").alias("units"), expr(merge).alias("sketch"))
    )


def buyer_sketches(star: Star) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of buyers per month and category, at most 16 KB each."""
    return _aggregate_sketches(
        star.sales("index_group_name"),
        by={"month_start": month_start(), "category": col("index_group_name")},
        build=f"hll_sketch_agg(xxhash64(customer_id), {BUYER_SKETCH_BITS})",
        merge="hll_union_agg(sketch)",
    )


def unique_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, quarter, year and overall from ``buyer_sketches``."""
    year = F.year("month_start")
    periods = array(
        format_string("%04d-%02d", year, month("month_start")),
        format_string("%04d-Q%d", year, quarter("month_start")),
        format_string("%04d", year),
        lit("ALL"),
    )
    category = when(col("all_categories"), "ALL").otherwise(col("category"))
    return (
        sketches_df.withColumn("period", explode(periods))
        .withColumn("all_categories", explode(lit([False, True])))
        .groupBy("period", "all_categories", category.alias("category"))
        .agg(
            F.sum("units").alias("units"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_buyers"),
        )
    )


def price_quantiles(star: Star, percents: Sequence[int] = PERCENTILES) -> DataFrame:
    """Estimate price percentiles by year and category. Each is a price observed in its group."""
    scale_factor = 10**PRICE.scale
    sketches_df = _aggregate_sketches(
        star.sales("index_group_name"),
        by={"year": F.year("transaction_date"), "category": col("index_group_name")},
        build=f"kll_sketch_agg_bigint(bigint(price * {scale_factor}), {PRICE_SKETCH_SIZE})",
        merge="kll_merge_agg_bigint(sketch)",
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([p / 100 for p in percents])
    )
    return sketches_df.select(
        "*", posexplode(quantiles).alias("place", "ticks")
    ).select(
        "year",
        "category",
        get(lit(list(percents)), "place").alias("percent"),
        "units",
        (col("ticks").cast("decimal(10,0)") / scale_factor)
        .cast(PRICE)
        .alias("approx_price"),
    )


def best_sellers(star: Star, min_share: float = 0.002) -> DataFrame:
    """Find articles with at least ``min_share`` of quarterly units, and none below half that share.

    A frequent-items sketch with ``k`` counters has an error of at most 3.5 / k of total units. It
    is sized for an error of ``min_share / 4``, and the threshold is midway between the two bounds.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    num_candidates = math.ceil(2 / min_share)
    sketches_df = _aggregate_sketches(
        star.sales(),
        by={"year": F.year("transaction_date"), "quarter": quarter("transaction_date")},
        build=f"approx_top_k_accumulate(article_id, {num_counters})",
        merge=f"approx_top_k_combine(sketch, {num_counters})",
    )
    return sketches_df.selectExpr(
        "year",
        "quarter",
        f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS (article_id, approx_units)",
        "units AS quarter_units",
    ).where(col("approx_units") >= col("quarter_units") * (0.75 * min_share))
