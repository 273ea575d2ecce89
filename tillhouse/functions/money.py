"""Exact price arithmetic: compute in decimals, round once, then cast to double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

REVENUE_SCALE = 2
PRICE_SCALE = 4

# Enough precision for 10^12 sales at the maximum price. Spark increases precision with every sum
# and then reduces scale on division; with this type a quotient keeps a scale of 20.
TOTAL_DECIMAL_TYPE = "decimal(22,4)"


def units_and_revenue() -> list[Column]:
    """Return aggregates for the row count and exact revenue of individual sales."""
    return [count("*").alias("units"), F.sum("price").alias("revenue")]


def summed_units_and_revenue() -> list[Column]:
    """Return aggregates that roll up ``units`` and ``revenue`` to a coarser grain."""
    return [
        F.sum("units").alias("units"),
        F.sum("revenue").cast(TOTAL_DECIMAL_TYPE).alias("revenue"),
    ]


def round_half_up(amount: Column | str, scale: int = REVENUE_SCALE) -> Column:
    """Round a decimal with ties away from zero, then cast it to double."""
    return F.round(amount, scale).cast("double")


def rounded_mean(total_col: str, count_col: str, scale: int = PRICE_SCALE) -> Column:
    """Return ``total_col / count_col`` rounded once. Using Spark's ``avg`` would round twice."""
    return round_half_up(
        col(total_col).cast(TOTAL_DECIMAL_TYPE) / col(count_col).cast("decimal(19,0)"),
        scale,
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if the denominator is zero or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))
