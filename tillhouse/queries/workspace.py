"""Shared helpers that set up inputs and temporary output locations for the built-in queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.ordering import number_stored_rows
from tillhouse.operators.star import Star, build_dimension
from tillhouse.plans.dimensions import insert_unknown_ids
from tillhouse.plans.load import FullLoad
from tillhouse.plans.refresh import Locations
from tillhouse.schemas import SOURCES, Source
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_source import read_source, write_sources
from tillhouse.sources.landing import read_raw_sources, read_raw
from tillhouse.sources.scratch import materialize, generate_scratch_path
from tillhouse.sources.warehouse import Warehouse


def build_landed_star(spark: SparkSession, data_dir: str) -> Star:
    return Star.from_sources(read_raw_sources(spark, data_dir))


def build_landed_dimension(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    return build_dimension(read_raw(spark, data_dir, source), source)


def create_temp_locations(spark: SparkSession) -> Locations:
    return Locations.under(generate_scratch_path(spark, "refresh"))


def create_locations_with_csv_sources(spark: SparkSession, data_dir: str) -> Locations:
    """Create temporary locations with the raw sources as gzipped CSV in the two source roots."""
    locations = create_temp_locations(spark)
    source_data = list(zip(SOURCES, read_raw_sources(spark, data_dir)))
    write_sources(locations.sources, source_data, compression="gzip")
    return locations


def round_trip_csv(
    df: DataFrame, source: Source, sort_keys: tuple[str, ...] = ("line_no",)
) -> DataFrame:
    """Write ``df`` as a CSV source and read it back, adding each row's position as ``row_no``."""
    roots = create_temp_locations(df.sparkSession).sources
    write_sources(roots, [(source, df)], sort_keys)
    csv_df = materialize(read_source(df.sparkSession, roots.of(source), source))
    return number_stored_rows(csv_df, "row_no").drop("line_no")


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, generate_scratch_path(spark, "warehouse"))


def create_warehouse_with_dimensions(
    spark: SparkSession, data_dir: str, *sources: Source
) -> Warehouse:
    """Create a temporary warehouse and load the dimensions for the given sources."""
    warehouse = create_temp_warehouse(spark)
    txn = warehouse.begin()
    source_data = [(source, read_raw(spark, data_dir, source)) for source in sources]
    run_concurrently(
        spark, *(partial(insert_unknown_ids, txn, *args) for args in source_data)
    )
    txn.commit()
    return warehouse


def create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse and run a full load of the raw sources."""
    warehouse = create_temp_warehouse(spark)
    FullLoad(warehouse, read_raw_sources(spark, data_dir)).run()
    return warehouse
