"""Shared fixtures: the Spark session and small retail landing tables with edge-case rows."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_rows import build_edge_case_rows
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # A time zone with daylight saving time exposes any time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.log.level": "ERROR",
    }
    # The tests run many short jobs, for which the JVM's optimising compiler never pays off.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options)
    session = build_session("local[*]", spark_conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(settings):
    """Disable automatic broadcast joins to simulate arbitrarily large dimension tables."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop(data_root, tmp_path_factory):
    """Return a directory with the smallest dataset plus edge-case rows, in reverse row order."""
    data_dir = tmp_path_factory.mktemp("shop")
    for name, rows in build_edge_case_rows().items():
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        combined = pa.Table.from_pylist([*table.to_pylist(), *rows][::-1], table.schema)
        pq.write_table(combined, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def chain(data_root):
    """Return the path of the medium dataset, with enough sales to validate estimates and models."""
    return str(data_root / "sf0.01")


def _create_database(data_dir: str):
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


@pytest.fixture(scope="session")
def shop_db(shop):
    return _create_database(shop)


@pytest.fixture(scope="session")
def chain_db(chain):
    return _create_database(chain)
