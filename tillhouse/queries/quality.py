"""Queries for data quality checks and for ingesting files with schema drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import audit, constraints
from tillhouse.plans.quarantine import quarantine_rejects
from tillhouse.queries.workspace import create_temp_warehouse, create_loaded_warehouse
from tillhouse.schemas import DIMENSIONS, STAR_TABLES, TRANSACTIONS
from tillhouse.sources import deliveries
from tillhouse.sources.landing import read_raw_sources, read_raw, read_table


def _load_star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    snapshot = create_loaded_warehouse(spark, data_dir).snapshot()
    return {table: snapshot.read(table) for table in STAR_TABLES}


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source values that violate each warehouse key, length and range constraint."""
    return constraints.check_sources(read_raw_sources(spark, data_dir)).drop(
        "checked_rows"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched article, customer and date keys in the cleaned transactions and facts."""
    transactions_df = read_raw(spark, data_dir, TRANSACTIONS)
    return audit.foreign_key_report(transactions_df, _load_star_tables(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for each stage of a full load."""
    return audit.stage_counts(
        read_raw_sources(spark, data_dir), _load_star_tables(spark, data_dir)
    )


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the transactions a load rejects and return them with the rejection reason."""
    return quarantine_rejects(
        create_temp_warehouse(spark), read_raw_sources(spark, data_dir)
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the dimension sources and report whether their rows conflict."""
    conflicts = (
        audit.find_key_conflicts(read_raw(spark, data_dir, s), s) for s in DIMENSIONS
    )
    return reduce(DataFrame.unionByName, conflicts)


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered file's header with the expected header."""
    return deliveries.check_headers(read_table(spark, data_dir, "source_files"))


def ingest_article_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered article files and conform them to the article schema."""
    return deliveries.ingest_articles(read_table(spark, data_dir, "source_files"))


def ingest_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered customer files and conform them to the customer schema."""
    return deliveries.ingest_customers(read_table(spark, data_dir, "source_files"))


def ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean all delivered transaction files, tagging each row with its source file."""
    return deliveries.ingest_transactions(read_table(spark, data_dir, "source_files"))
