"""Ingest small CSV files delivered by branches, parsing each against its own header.

Spark's CSV reader applies one header to all files in a scan, but headers vary between branches.
Each delivery is therefore one row (``file_id``, ``source_name``, ``file_name``, ``csv_text``), and
column expressions map its records to its own header, with no shuffle and no loop over files.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    lower,
    nullif,
    nullifzero,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.parsing import quoted
from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_articles,
    clean_customers,
    clean_transactions,
)
from tillhouse.schemas import ARTICLES, CUSTOMERS, SOURCES, TRANSACTIONS, Source

log = logging.getLogger(__name__)

RECORD_KEY = ("file_id", "record_no")

# A field is an optional quoted part, then anything up to a comma or a line end. The possessive
# quantifiers keep Java's regex matcher from recursing on long inputs.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\A\x{{FEFF}}|\r?\n|\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def read_deliveries(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Recursively read the files in ``folder`` as deliveries of ``source``, one row per file."""
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        lit(source.name).alias("source_name"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("csv_text"),
    )


def _extract_records() -> Column:
    """Extract a delivery's records, header first, skipping empty lines and any byte order mark."""
    return regexp_extract_all(coalesce("csv_text", lit("")), lit(_RECORD_PATTERN))


def _fields(record_col: str) -> Column:
    """Split the CSV record in ``record_col`` into an array of unquoted fields."""

    def unquote(text: Column) -> Column:
        inner = text.substr(lit(2), length(text) - 2)
        return when(text.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(
            text
        )

    raw_fields = regexp_extract_all(
        concat(record_col, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    has_quotes = col(record_col).contains('"')
    return when(has_quotes, transform(raw_fields, unquote)).otherwise(
        split(record_col, ",")
    )


def add_header_columns(deliveries: DataFrame) -> DataFrame:
    """Add ``written_header`` (the raw column names) and ``header`` (lowercased and trimmed).

    Both are empty for a file without records.
    """
    header_record = nullif(regexp_extract("csv_text", _RECORD_PATTERN, 1), lit(""))
    normalized_header = transform(
        "written_header", lambda name: lower(btrim(name, lit(" \t\r\n")))
    )
    return (
        deliveries.withColumn("written_header", header_record)
        .withColumn("written_header", coalesce(_fields("written_header"), array()))
        .withColumn("header", normalized_header)
    )


def check_headers(
    deliveries: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Detect schema drift by comparing each delivery's header with its source's columns.

    ``status`` is ``empty`` if there is no header, ``rejected`` if a required column is missing,
    ``drifted`` if any other column is missing or unknown, and ``ok`` otherwise.
    """
    source_name = col("source_name")
    fields_by_source = (
        when(source_name == s.name, lit([*rules.fields(s)])) for s in SOURCES
    )
    expected = coalesce(*fields_by_source, array())
    required = coalesce(
        *(when(source_name == s.name, lit([*s.required])) for s in SOURCES)
    )
    header_diff_df = add_header_columns(deliveries).withColumns(
        {
            "absent": array_except(expected, "header"),
            "unknown": array_except("header", expected),
        }
    )
    status = (
        when(size("header") == 0, "empty")
        .when(arrays_overlap("absent", required), "rejected")
        .when(size("absent") + size("unknown") > 0, "drifted")
        .otherwise("ok")
    )
    return header_diff_df.select(
        "file_id",
        "source_name",
        status.alias("status"),
        array_join(sort_array("absent"), ",").alias("absent_columns"),
        array_join(sort_array("unknown"), ",").alias("unknown_columns"),
        greatest(size(_extract_records()) - 1, lit(0))
        .cast("long")
        .alias("record_count"),
    )


def log_missing_columns(
    deliveries: DataFrame, source: Source, rules: CleaningRules
) -> None:
    """Log how many files are missing each column: as an error if required, otherwise a warning."""
    missing_df = (
        add_header_columns(deliveries.where(col("source_name") == source.name))
        .select(
            explode(array_except(lit([*rules.fields(source)]), "header")), "file_name"
        )
        .groupBy("col")
        .agg(count("*"), F.min("file_name"))
    )
    for name, file_count, example_file in sorted(missing_df.collect()):
        message = f"{file_count} {source.name} files, such as {example_file}, lack the column {name}"
        if name in source.required:
            log.error("%s and are skipped", message)
        else:
            log.warning("%s", message)


def read_records(
    deliveries: DataFrame, source: Source, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse a source's deliveries into string columns named after the source's fields.

    Files missing a required column are skipped. ``record_no`` starts at 1 in each file. ``places``
    holds each field's position in the file's header, or null if the file lacks that field.
    """
    fields = rules.fields(source)
    source_deliveries = add_header_columns(
        deliveries.where(col("source_name") == source.name)
    )
    positions = transform(
        lit([*fields]), lambda name: nullifzero(array_position("header", name))
    )
    has_required_columns = size(array_except(lit([*source.required]), "header")) == 0
    records = (
        source_deliveries.withColumn("places", positions.cast("array<int>"))
        .select(
            "file_id",
            "file_name",
            "places",
            posexplode(when(has_required_columns, _extract_records())).alias(
                "record_no", "record"
            ),
        )
        .where("record_no > 0")
        .withColumn("cells", _fields("record"))
    )
    return records.selectExpr(
        "file_id",
        "CAST(record_no AS BIGINT) AS record_no",
        "file_name",
        "places",
        *(
            f"try_element_at(cells, places[{i}]) AS {quoted(name)}"
            for i, name in enumerate(fields)
        ),
    )


def ingest_articles(
    deliveries: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse and clean article files. A column missing from a file is null, not Unknown."""
    log_missing_columns(deliveries, ARTICLES, rules)
    records = read_records(deliveries, ARTICLES, rules)
    cleaned_df = clean_articles(records, rules, keep=[*RECORD_KEY, "places"])
    return cleaned_df.selectExpr(
        *RECORD_KEY,
        *(
            f"IF(places[{i}] IS NULL, NULL, {c}) AS {c}"
            for i, c in enumerate(ARTICLES.fields)
        ),
    )


def ingest_customers(
    deliveries: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse and clean customer files. A column that a file lacks is treated as missing values."""
    log_missing_columns(deliveries, CUSTOMERS, rules)
    return clean_customers(
        read_records(deliveries, CUSTOMERS, rules), rules, keep=RECORD_KEY
    )


def ingest_transactions(
    deliveries: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse and clean transaction files, tagging each row with its source file name."""
    log_missing_columns(deliveries, TRANSACTIONS, rules)
    records = read_records(deliveries, TRANSACTIONS, rules)
    return clean_transactions(
        records, rules, keep=RECORD_KEY, source_file=col("file_name")
    )
