"""Test that reading and writing CSV sources preserves text and row order."""

import csv
import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.awkward_rows import TEXTS
from tests.helpers import make_source_df, collect_tuples
from tillhouse.schemas import ARTICLES, CUSTOMERS
from tillhouse.sources.csv_source import (
    SourceError,
    SourceRoots,
    read_csv,
    read_source,
    write_csv,
    write_sources,
)


def collect_in_file_order(df):
    rows = sorted(collect_tuples(df), key=lambda row: row[0])
    assert len({row[0] for row in rows}) == len(rows)
    return [row[1:] for row in rows]


def test_text_round_trips_through_csv(spark, tmp_path):
    write_csv(
        make_source_df(spark, ["a", "b"], [(text, text) for text in TEXTS]),
        str(tmp_path / "s"),
    )
    expected = [
        (None, None) if text in ("None", "", None) else (text, text) for text in TEXTS
    ]
    assert collect_in_file_order(read_csv(spark, str(tmp_path / "s"))) == expected


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_files_are_read_with_normalized_headers(spark, tmp_path, end):
    lines = [
        '\ufeff"ID", FN ,id,',
        '007,"a ""q"", b\r\nc",second,x',
        "",
        "NA,NONE",
        "8,,,,surplus",
    ]
    (tmp_path / "f.csv").write_bytes(end.join(lines).encode())
    df = read_csv(spark, str(tmp_path / "f.csv"))
    assert df.columns == ["line_no", "id", "fn"]
    assert collect_in_file_order(df) == [
        ("007", 'a "q", b\r\nc'),
        (None, "NONE"),
        ("8", None),
    ]


def write_numbered_files(directory, row_counts):
    """Write CSV files with consecutively numbered rows and return the expected rows.

    File names in `row_counts` must be in natural sort order to match the read order.
    """
    offset = 0
    for name, row_count in row_counts.items():
        text = "n\n" + "".join(f"{n}\n" for n in range(offset, offset + row_count))
        data = gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        (directory / name).write_bytes(data)
        offset += row_count
    return [(str(n),) for n in range(offset)]


def test_row_order_is_preserved_across_files_of_any_size_and_name(spark, tmp_path):
    row_counts = {
        "a b+c%20é.csv": 2,
        "part-9.csv": 3,
        "part-10.csv.gz": 400,
        "part-11.csv": 0,
    }
    expected = write_numbered_files(tmp_path, row_counts | {"z.csv": 40})
    assert collect_in_file_order(read_csv(spark, str(tmp_path))) == expected


def test_large_file_is_split_into_partitions_and_preserves_order(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", 1000)
    expected = write_numbered_files(tmp_path, {"big.csv": 3000})
    df = read_csv(spark, str(tmp_path))
    assert df.select(spark_partition_id()).distinct().count() > 10
    assert collect_in_file_order(df) == expected
    assert (
        collect_in_file_order(read_csv(spark, str(tmp_path), limit=700))
        == expected[:700]
    )


@pytest.mark.parametrize("split_bytes", [16, 1 << 20])
@pytest.mark.parametrize("note", ["plain", 'x,""\r\n\n  \ny\r"",z'])
def test_parsing_is_independent_of_line_endings_and_split_size(
    spark, tmp_path, settings, split_bytes, note
):
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    (tmp_path / "1.csv").write_bytes(
        f'a,b\r\n1,"{note}"\n   \n2,12" tote\r\n3,5"x7"\n'.encode()
    )
    (tmp_path / "2.csv").write_bytes(
        f'\na,b\n4,9"\r\n\r\n"{note}","{note}"\r\n5,end'.encode()
    )
    note = note.replace('""', '"')
    assert collect_in_file_order(read_csv(spark, str(tmp_path))) == [
        ("1", note),
        ("2", '12" tote'),
        ("3", '5"x7"'),
        ("4", '9"'),
        (note, note),
        ("5", "end"),
    ]


@pytest.mark.parametrize("split_bytes", [4, 1 << 20])
@pytest.mark.parametrize("rest", ["2,b\n3,c\n", '2,b\n3,"c"\n'])
def test_unclosed_quote_spanning_records_raises(
    spark, tmp_path, settings, rest, split_bytes
):
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    # Intentionally malformed CSV.
    (tmp_path / "f.csv").write_text(f'n,name\n1,"a\n{rest}')
    with pytest.raises(SourceError, match="f.csv has a quote that is not closed"):
        read_csv(spark, str(tmp_path))


def test_quote_in_unquoted_field_does_not_prevent_splitting(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", 200)
    (tmp_path / "f.csv").write_text("name\n" + '12" tote\n' * 300)
    assert (
        read_csv(spark, str(tmp_path)).select(spark_partition_id()).distinct().count()
        > 10
    )


@pytest.mark.parametrize("value", ["short", "two\nlines" * 40])
def test_limit_reads_only_the_start_of_a_large_file(spark, tmp_path, value):
    # The trailing quote is intentionally unclosed, so any read that reaches it fails.
    records = "".join(f'{n},"{value}"\n' for n in range(5000))
    (tmp_path / "f.csv").write_text(f'n,value\n{records}"')
    expected = [(str(n), value) for n in range(50)]
    assert collect_in_file_order(read_csv(spark, str(tmp_path), limit=50)) == expected


def test_multiline_records_are_not_split(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", 100)
    (tmp_path / "f.csv").write_text(
        "n\n" + "".join(f'"{n}\n{n}"\n' for n in range(200))
    )
    df = read_csv(spark, str(tmp_path))
    assert collect_in_file_order(df) == [(f"{n}\n{n}",) for n in range(200)]


def test_random_quoted_fields_parse_with_small_split_size(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", 600)
    rng = random.Random(0)
    fields = [
        "".join(rng.choices('a",\n\n', k=rng.choice([1, 5, 200]))) for _ in range(300)
    ]
    records = list(zip(fields[::2], fields[1::2]))
    with open(tmp_path / "f.csv", "w", newline="") as file:
        csv.writer(file).writerows([("a", "b"), *records])
    assert collect_in_file_order(read_csv(spark, str(tmp_path))) == records


@pytest.mark.parametrize("limit, files_read", [(3, 1), (7, 8), (99, 10)])
def test_limit_skips_later_files(spark, tmp_path, limit, files_read):
    expected = write_numbered_files(tmp_path, {f"{n}.csv": 5 for n in range(10)})
    for file_index in range(files_read, 10):
        # Intentionally malformed, so reading this file would fail.
        (tmp_path / f"{file_index}.csv").write_text('n\n"open\n')
    assert (
        collect_in_file_order(read_csv(spark, str(tmp_path), limit=limit))
        == expected[:limit]
    )


def test_mismatched_headers_raise_instead_of_mixing_columns(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_error_identifies_missing_source_or_required_columns(spark, tmp_path):
    with pytest.raises(SourceError, match="articles source is absent"):
        read_source(spark, str(tmp_path), ARTICLES)
    (tmp_path / "articles.csv").write_text("sku\n1\n")
    with pytest.raises(SourceError, match="lacks the required columns article_id"):
        read_source(spark, str(tmp_path), ARTICLES)


def test_failed_write_leaves_all_sources_unchanged(spark, tmp_path):
    roots = SourceRoots(str(tmp_path), str(tmp_path))
    (tmp_path / "articles.csv").write_text("article_id\nold\n")
    articles_df = make_source_df(spark, ["article_id"], [("new",)])
    failing_df = spark.range(1).selectExpr(
        "id AS line_no", "string(raise_error('full')) customer_id"
    )

    with pytest.raises(Exception, match="full"):
        write_sources(roots, [(ARTICLES, articles_df), (CUSTOMERS, failing_df)])
    assert collect_in_file_order(read_source(spark, str(tmp_path), ARTICLES)) == [
        ("old",)
    ]

    write_sources(roots, [(ARTICLES, articles_df)])
    assert collect_in_file_order(read_source(spark, str(tmp_path), ARTICLES)) == [
        ("new",)
    ]
    assert (tmp_path / "articles.csv").read_text() == "article_id\nold\n"
