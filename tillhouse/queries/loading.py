"""Queries that run a full warehouse refresh or one of its stages."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.functions.calendar import month_start
from tillhouse.operators import cleaning
from tillhouse.operators.audit import profile_columns
from tillhouse.operators.constraints import ConstraintError
from tillhouse.operators.extension import EXTENDED_ORDER, extend_source
from tillhouse.plans import refresh
from tillhouse.plans.dimensions import insert_missing_dates, load_dimension
from tillhouse.plans.load import FullLoad, LoadOptions, reload_facts
from tillhouse.queries.workspace import (
    create_temp_locations,
    create_temp_warehouse,
    build_landed_star,
    create_locations_with_csv_sources,
    round_trip_csv,
)
from tillhouse.schemas import (
    ARTICLES,
    CUSTOMERS,
    ENRICHED_VIEW,
    SOURCES,
    STAR_TABLES,
    TRANSACTIONS,
    Source,
)
from tillhouse.sources.csv_source import read_sources
from tillhouse.sources.landing import (
    read_new_sources,
    read_raw_sources,
    read_new,
    read_raw,
)
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SAMPLE_OPTIONS = LoadOptions(sample=True)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and exports from CSV and return each output's control totals."""
    return refresh.refresh(
        spark, create_locations_with_csv_sources(spark, data_dir)
    ).control_totals()


def sample_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh on only the first 50,000 transactions."""
    locations = create_locations_with_csv_sources(spark, data_dir)
    return refresh.refresh(spark, locations, SAMPLE_OPTIONS).control_totals()


def _add_and_refresh(
    spark: SparkSession, data_dir: str, options: LoadOptions
) -> refresh.RefreshResult:
    new_sources = read_new_sources(spark, data_dir)
    current_sources = read_raw_sources(spark, data_dir)
    return refresh.add_and_refresh(
        new_sources, create_temp_locations(spark), options, current_sources
    )


def add_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the new rows to the CSV sources, refresh, and return each output's control totals."""
    return _add_and_refresh(spark, data_dir, LoadOptions()).control_totals()


def add_and_refresh_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the new rows, refresh in sample mode, and return the exported monthly report."""
    return (
        _add_and_refresh(spark, data_dir, SAMPLE_OPTIONS)
        .exports["obj3_monthly_trend"]
        .drop("row_no")
    )


def resume_stopped_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after writing half its facts, resume it, and return monthly totals."""
    warehouse = create_temp_warehouse(spark)
    sources = read_raw_sources(spark, data_dir)
    options = LoadOptions(load_id="nightly", fact_slices=2)
    interrupted_load = FullLoad(warehouse, sources, options)
    interrupted_load.prepare()
    interrupted_load.write_fact_slice()
    FullLoad(warehouse, sources, options).run()
    # The load is already published, so rerunning it is a no-op.
    FullLoad(warehouse, sources, options).run()
    return (
        warehouse.read("fact_sales")
        .groupBy(month_start())
        .agg(
            count("*").alias("units"),
            F.sum("price").cast("double").alias("revenue"),
            F.min("sale_id").alias("first_sale_id"),
            F.max("sale_id").alias("last_sale_id"),
        )
    )


def strict_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict refresh of a sample warehouse and report violations and state per table."""
    locations = create_locations_with_csv_sources(spark, data_dir)
    refresh.refresh(spark, locations, SAMPLE_OPTIONS)
    warehouse = Warehouse(spark, locations.warehouse)
    version_before = warehouse.snapshot().version
    violations = []
    try:
        refresh.refresh(spark, locations, LoadOptions(strict=True))
    except ConstraintError as error:
        log.error("the strict refresh was refused: %s", error)
        violations = error.violations

    snapshot = warehouse.snapshot()
    table_by_source = {source.name: source.table for source in SOURCES}

    def summarize_table(table: str) -> DataFrame:
        violation_count = sum(
            v.rows for v in violations if table_by_source[v.source_name] == table
        )
        return snapshot.read(table).agg(
            lit(table).alias("table_name"),
            lit(violation_count).cast("long").alias("violations"),
            lit(snapshot.version > version_before).alias("replaced"),
            count("*").alias("row_count"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, STAR_TABLES))


def extract_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three CSV sources from their two root directories and profile each column."""
    sources = read_sources(
        spark, create_locations_with_csv_sources(spark, data_dir).sources
    )
    profiles = (
        profile_columns(sources.of(s), s.fields).select(
            lit(s.name).alias("source_name"), "*"
        )
        for s in SOURCES
    )
    return reduce(DataFrame.unionByName, profiles)


def _write_extended_source(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    current_df = read_raw(spark, data_dir, source)
    new_df = read_new(spark, data_dir, source)
    return round_trip_csv(
        extend_source(current_df, new_df, source), source, EXTENDED_ORDER
    )


def add_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append articles with new ids to the article source and return the rewritten source."""
    return _write_extended_source(spark, data_dir, ARTICLES)


def add_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append customers with new ids to the customer source and return the rewritten source."""
    return _write_extended_source(spark, data_dir, CUSTOMERS)


def add_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend all new transactions to the transaction source and return the rewritten source."""
    return _write_extended_source(spark, data_dir, TRANSACTIONS)


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad article ids, cast numeric columns and fill missing labels, keeping all rows."""
    return cleaning.clean_articles(read_raw(spark, data_dir, ARTICLES))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric columns, fill missing labels and add an age group to every customer row."""
    return cleaning.clean_customers(read_raw(spark, data_dir, CUSTOMERS))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast transaction columns and keep rows with a valid date, customer, article and price."""
    return cleaning.clean_transactions(read_raw(spark, data_dir, TRANSACTIONS))


def load_dim_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the article dimension, deduplicated to the first row per id."""
    return load_dimension(
        create_temp_warehouse(spark), ARTICLES, read_raw(spark, data_dir, ARTICLES)
    )


def load_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension, deduplicated to the first row per id."""
    return load_dimension(
        create_temp_warehouse(spark), CUSTOMERS, read_raw(spark, data_dir, CUSTOMERS)
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension from the distinct dates of the cleaned transactions."""
    txn = create_temp_warehouse(spark).begin()
    dates_df = insert_missing_dates(txn, clean_transactions(spark, data_dir))
    txn.commit()
    return dates_df


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact table, assigning sequential ids from 1 in file order."""
    return reload_facts(
        create_temp_warehouse(spark), build_landed_star(spark, data_dir)
    )


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with dimension attributes and register the ``v_sales_enriched`` temp view."""
    enriched_df = build_landed_star(spark, data_dir).enriched()
    enriched_df.createOrReplaceTempView(ENRICHED_VIEW)
    return enriched_df
