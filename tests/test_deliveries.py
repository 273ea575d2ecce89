"""Test ingestion of delivered files against Python's built-in CSV reader."""

import csv
import io
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, make_source_df, collect_tuples
from tillhouse.operators.cleaning import (
    clean_articles,
    clean_customers,
    clean_transactions,
)
from tillhouse.queries import quality, steps
from tillhouse.schemas import ARTICLES, CUSTOMERS, SOURCES, TRANSACTIONS
from tillhouse.sources import deliveries

# Synthetic test files, some intentionally malformed.
EDGE_CASE_FILES = [
    ("articles", None),
    ("articles", "\ufeff\r\n\n"),
    ("articles", "prod_name\nno id"),
    (
        "articles",
        '\ufeff\n"ARTICLE_ID", prod_name ,prod_name\r\n\r\n1,"a,""b""\r\nc",x,y\r\n2',
    ),
    ("articles", 'article_id,detail_desc\n""\n \n3,5" heel\\\n'),
    ("articles", 'article_id,detail_desc\n4,"' + 'long ""text"",\n' * 5000 + '"'),
    ("customers", "customer_id"),
    ("customers", "Age,customer_id,note\n17.9,NA,\n,c,\n"),
    (
        "transactions",
        "price,t_dat,article_id,customer_id\nx,2024-01-01,1,c\n1,2024-01-01,1,c\n",
    ),
    ("transactions", "t_dat,customer_id,article_id\n2024-01-01,c,1\n"),
    ("returns", "b,a,b\n1\n"),
]


@pytest.fixture(scope="module")
def files(chain):
    base_files = pq.read_table(f"{chain}/source_files.parquet")
    edge_case_files = [
        {
            "file_id": -index,
            "source_name": source,
            "file_name": "odd.csv",
            "csv_text": text,
        }
        for index, (source, text) in enumerate(EDGE_CASE_FILES, start=1)
    ]
    return pa.Table.from_pylist(
        base_files.to_pylist() + edge_case_files, base_files.schema
    )


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("deliveries")
    pq.write_table(files, data_dir / "source_files.parquet")
    return str(data_dir)


def parse_csv_files(files):
    for file in files.to_pylist():
        buffer = io.StringIO(
            (file["csv_text"] or "").removeprefix("\ufeff"), newline=""
        )
        raw_header, *records = [record for record in csv.reader(buffer) if record] or [
            []
        ]
        yield file, raw_header, [name.strip().lower() for name in raw_header], records


def expected_records(spark, files, source):
    """Return raw records from the source's files that have all required columns.

    Each record also lists the columns missing from its file.
    """
    rows = []
    for file, _, header, records in parse_csv_files(files):
        if file["source_name"] == source.name and set(source.required) <= set(header):
            missing_columns = " ".join(set(source.fields) - set(header))
            for record_no, record in enumerate(records, start=1):
                values = dict(reversed(list(zip(header, record))))
                metadata = (
                    str(file["file_id"]),
                    str(record_no),
                    file["file_name"],
                    missing_columns,
                )
                rows.append((*metadata, *map(values.get, source.fields)))
    raw_df = make_source_df(
        spark, [*deliveries.RECORD_KEY, "file_name", "absent", *source.fields], rows
    )
    return raw_df.withColumns(
        {name: col(name).cast("long") for name in deliveries.RECORD_KEY}
    )


def test_ingests_article_files(spark, files, folder):
    records_df = expected_records(spark, files, ARTICLES)
    expected = []
    for row in clean_articles(
        records_df, keep=["absent", *deliveries.RECORD_KEY]
    ).collect():
        values = row.asDict() | dict.fromkeys(row.absent.split())
        expected.append(tuple(values.values())[1:])
    assert_same_rows(
        collect_tuples(quality.ingest_article_files(spark, folder)), expected
    )


def test_ingests_customer_files(spark, files, folder):
    records_df = expected_records(spark, files, CUSTOMERS)
    expected_df = clean_customers(records_df, keep=deliveries.RECORD_KEY)
    assert_same_rows(
        collect_tuples(quality.ingest_customer_files(spark, folder)),
        collect_tuples(expected_df),
    )


def test_ingests_transaction_files_and_logs_missing_columns(
    spark, files, folder, caplog
):
    records_df = expected_records(spark, files, TRANSACTIONS)
    file_name = col("file_name")
    expected_df = clean_transactions(
        records_df, keep=deliveries.RECORD_KEY, source_file=file_name
    )
    assert_same_rows(
        collect_tuples(quality.ingest_transaction_files(spark, folder)),
        collect_tuples(expected_df),
    )
    logged = {
        (r.levelname, r.getMessage().partition("column ")[2]) for r in caplog.records
    }
    assert {
        ("ERROR", "price and are skipped"),
        ("WARNING", "sales_channel_rcd"),
    } <= logged


def test_headers_are_validated_against_source_schema(spark, files, folder):
    fields = {source.name: set(source.fields) for source in SOURCES}
    required = {source.name: set(source.required) for source in SOURCES}
    expected = []
    for file, _, header, records in parse_csv_files(files):
        source_name = file["source_name"]
        missing_columns = fields.get(source_name, set()) - set(header)
        unknown_columns = set(header) - fields.get(source_name, set())
        status_conditions = {
            "empty": not header,
            "rejected": missing_columns & required.get(source_name, set()),
            "drifted": missing_columns | unknown_columns,
        }
        status = next(
            (name for name, applies in status_conditions.items() if applies), "ok"
        )
        column_lists = (
            ",".join(sorted(names)) for names in (missing_columns, unknown_columns)
        )
        expected.append(
            (file["file_id"], source_name, status, *column_lists, len(records))
        )
    assert {row[2] for row in expected} == {"empty", "rejected", "drifted", "ok"}
    assert_same_rows(
        collect_tuples(quality.check_file_headers(spark, folder)), expected
    )


def test_header_variants_are_counted(spark, files, folder):
    counts = Counter(
        pair
        for _, raw_header, header, _ in parse_csv_files(files)
        for pair in zip(raw_header, header)
    )
    expected = [(*pair, count) for pair, count in counts.items()]
    assert_same_rows(collect_tuples(steps.normalize_headers(spark, folder)), expected)


def test_reads_deliveries_from_nested_directories(spark, tmp_path):
    (tmp_path / "north").mkdir()
    (tmp_path / "north" / "c.csv").write_text("customer_id,age\na,20\n")
    (tmp_path / "c.csv").write_text("AGE,customer_id\n60,b\n")
    delivered_files = deliveries.read_deliveries(spark, str(tmp_path), CUSTOMERS)
    customers_df = deliveries.ingest_customers(delivered_files)
    assert sorted(collect_tuples(customers_df, "customer_id", "age_group")) == [
        ("a", "18-24"),
        ("b", "55+"),
    ]
