"""Report measures aggregated by arbitrary columns of the enriched view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if

from tillhouse.functions.calendar import calendar_columns
from tillhouse.functions.money import round_half_up, rounded_mean, units_and_revenue
from tillhouse.operators.star import Star


def summarize(star: Star, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Aggregate sales by the ``by`` columns, reading only the required dimension tables.

    Supported ``measures`` are ``units``, ``refunds``, ``unique_customers``, ``revenue`` (exact),
    ``total_revenue`` and ``avg_price`` (both rounded as in the reports).
    """
    derived_cols = {
        **calendar_columns("transaction_date"),
        "channel_name": star.channel_name(),
    }
    dimension_cols = [
        name for name in by if name not in {*derived_cols, *star.purchases.columns}
    ]
    grouped_sales = star.sales(*dimension_cols).groupBy(
        *(
            derived_cols[name].alias(name) if name in derived_cols else name
            for name in by
        )
    )
    # The optimizer prunes aggregates that the final select does not use.
    totals_df = grouped_sales.agg(
        *units_and_revenue(),
        count_if(col("price") < 0).alias("refunds"),
        count_distinct("customer_id").alias("unique_customers"),
    )
    measure_cols = {
        "total_revenue": round_half_up("revenue"),
        "avg_price": rounded_mean("revenue", "units"),
        "revenue": col("revenue").cast("double"),
    }
    return totals_df.withColumns(measure_cols).select(*by, *measures)
