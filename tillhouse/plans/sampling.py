"""Stratified sampling of customers with their full purchase history.

Taking the first rows of a file would not give a representative sample.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tillhouse.functions.money import zero_if_null, units_and_revenue
from tillhouse.operators.ordering import running_totals
from tillhouse.operators.star import Star
from tillhouse.sources.warehouse import Warehouse

SAMPLE_CUSTOMERS_TABLE = "sample_customers"
SAMPLE_SALES_TABLE = "sample_sales"


def sample_customers_by_age(
    customers: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(group size / one_in_n)`` customers from each age group.

    Customers are ranked by a seeded hash of their id, so the result is independent of data layout.
    """
    ranked = running_totals(
        customers.withColumn("lot", xxhash64(lit(seed), "customer_id")),
        order=["lot", "customer_id"],
        amounts={"draw": lit(1)},
        within=["age_group"],
    )
    return ranked.where((col("draw") - 1) * one_in_n < col("draw_total")).select(
        customers.columns
    )


def write_customer_sample(
    warehouse: Warehouse, star: Star, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Write the sampled customers and all their sales; return units and revenue per customer."""
    change = warehouse.begin()
    sampled = change.replace(
        SAMPLE_CUSTOMERS_TABLE, sample_customers_by_age(star.customers, one_in_n, seed)
    )
    sales = change.replace(
        SAMPLE_SALES_TABLE, replace(star, customers=sampled, verified=False).sales()
    )
    change.commit()
    totals = sales.groupBy("customer_id").agg(*units_and_revenue())
    return sampled.join(totals, "customer_id", "left").select(
        "customer_id",
        "age_group",
        zero_if_null("units").alias("units"),
        zero_if_null("revenue").cast("double").alias("revenue"),
    )
