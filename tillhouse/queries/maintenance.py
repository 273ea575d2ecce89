"""Queries that apply incremental updates to an existing warehouse."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.analytics import customers
from tillhouse.operators.cleaning import clean_articles, clean_transactions
from tillhouse.operators.star import Star
from tillhouse.plans import monthly_report, quarantine
from tillhouse.plans.catalog import stored_star
from tillhouse.plans.customer_history import merge_profiles, init_history
from tillhouse.plans.delivered_files import load_deliveries
from tillhouse.plans.dimensions import upsert_dimension, merge_dimension_rows
from tillhouse.plans.incremental import load_batch
from tillhouse.plans.refresh import export_reports
from tillhouse.queries.workspace import (
    create_temp_locations,
    create_temp_warehouse,
    build_landed_dimension,
    build_landed_star,
    create_loaded_warehouse,
    create_warehouse_with_dimensions,
)
from tillhouse.schemas import ARTICLES, CUSTOMERS, DIMENSIONS, TRANSACTIONS, Source
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import (
    read_new_sources,
    read_raw_sources,
    read_new,
    read_raw,
    read_table,
)


def merge_new_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new articles and customers into the dimensions and return each input row's outcome."""
    warehouse = create_warehouse_with_dimensions(spark, data_dir, *DIMENSIONS)
    txn = warehouse.begin()

    def merge(source: Source, label_col: str) -> DataFrame:
        return merge_dimension_rows(
            txn, source, read_new(spark, data_dir, source)
        ).select(
            lit(source.name).alias("dimension"),
            "line_no",
            "id",
            "outcome",
            col("stored")[label_col].alias("stored_label"),
        )

    merges = partial(merge, ARTICLES, "prod_name"), partial(
        merge, CUSTOMERS, "club_member_status"
    )
    outcomes = run_concurrently(spark, *merges)
    txn.commit()
    return reduce(DataFrame.unionByName, outcomes)


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same batch twice to exercise idempotency and return the appended fact rows."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    batch = read_new_sources(spark, data_dir)
    sale_ids = load_batch(warehouse, "new-rows", batch)
    load_batch(warehouse, "new-rows", batch)
    return warehouse.read("fact_sales").where(col("sale_id") >= sale_ids.start)


def load_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branch files, re-export the reports, and return a log of what each file added."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    load_log_df = load_deliveries(
        warehouse, read_table(spark, data_dir, "source_files")
    )
    export_reports(
        stored_star(warehouse.snapshot()), create_temp_locations(spark).exports
    )
    return load_log_df


def incremental_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly report with two batches of new sales, replaying the second batch."""
    mart = create_temp_warehouse(spark)

    def load_new_sales() -> tuple[range, Star]:
        warehouse = create_warehouse_with_dimensions(spark, data_dir, *DIMENSIONS)
        sale_ids = load_batch(warehouse, "new-rows", read_new_sources(spark, data_dir))
        return sale_ids, stored_star(warehouse.snapshot())

    init_report = partial(
        monthly_report.start_report, mart, build_landed_star(spark, data_dir)
    )
    (sale_ids, new_sales), _ = run_concurrently(spark, load_new_sales, init_report)
    first_ids = sale_ids[: len(sale_ids) // 2]
    second_ids = sale_ids[len(sale_ids) // 2 :]
    for batch_id, ids in (
        ("first", first_ids),
        ("second", second_ids),
        ("second", second_ids),
    ):
        batch = new_sales.where(col("sale_id").between(ids.start, ids.stop - 1))
        monthly_report.add_batch(mart, batch_id, batch)
    return monthly_report.read_report(mart)


def recover_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned purchases with the date their missing article or customer arrived."""
    new_dims = [read_new(spark, data_dir, source) for source in DIMENSIONS]
    orphans_df = quarantine.recover_orphans(
        create_temp_warehouse(spark), read_raw_sources(spark, data_dir), *new_dims
    )
    return orphans_df.drop("sales_channel", "source_file")


def upsert_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into the article dimension and return it with each row's outcome."""
    warehouse = create_warehouse_with_dimensions(spark, data_dir, ARTICLES)
    return upsert_dimension(warehouse, ARTICLES, read_new(spark, data_dir, ARTICLES))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's age group and club status."""
    warehouse = create_temp_warehouse(spark)
    init_history(warehouse, build_landed_dimension(spark, data_dir, CUSTOMERS))
    return merge_profiles(warehouse, read_new(spark, data_dir, CUSTOMERS))


def segments_as_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group existing and new purchases by the customer's segment as of the sale date."""
    readers = (read_raw, read_new)
    purchase_dfs = (
        clean_transactions(read(spark, data_dir, TRANSACTIONS)) for read in readers
    )
    article_dfs = (clean_articles(read(spark, data_dir, ARTICLES)) for read in readers)
    return customers.segments_as_of_sale(
        reduce(DataFrame.unionByName, purchase_dfs),
        reduce(DataFrame.unionByName, article_dfs).select("article_id").distinct(),
        customer_history(spark, data_dir),
    )
