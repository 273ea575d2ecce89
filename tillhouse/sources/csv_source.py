"""Read and write CSV sources with headers, preserving raw text and row order.

A source is ``<root>/<file name>``: a single file, or a folder of files with identical headers that
are read in file name order. Sources are never overwritten. Each rewrite adds a new version next
to the original (``articles.csv.v1``, ``.v2``, ...) and readers use the latest.
"""

from __future__ import annotations

import csv
import hashlib
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    from_csv,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.parsing import MISSING_TOKENS, null_if_missing, quoted
from tillhouse.operators.ordering import first_rows
from tillhouse.schemas import SOURCES, TEXT, TRANSACTIONS, Source, SourceRows
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_records import (
    cut_into_sections,
    has_inner_line_breaks,
    join_lines,
)
from tillhouse.sources.files import (
    FileEntry,
    FileSystemClient,
    join,
    generate_unique_name,
)
from tillhouse.sources.scratch import materialize, generate_scratch_path

log = logging.getLogger(__name__)

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Columns whose header in the source files differs from their lowercase name.
HEADER_SPELLINGS = {"fn": "FN", "active": "Active"}

# A line number packs the file split position into its high bits and a row index into these low bits.
_ROW_BITS = 33
_MAX_SPLIT_POSITIONS = 1 << 29

# Initial estimate of bytes per sampled row. More is read if this yields too few rows.
_SAMPLE_BYTES_PER_ROW = 128

# Hidden marker file that identifies the job that wrote a source version.
_TAG_FILE = "_written_by"


class SourceError(ValueError):
    """A source is absent or cannot be read by its header."""


@dataclass(frozen=True)
class SourceRoots:
    """Source root paths: one for articles and customers, another for transactions."""

    dimensions: str
    transactions: str

    def of(self, source: Source) -> str:
        return self.transactions if source is TRANSACTIONS else self.dimensions


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def read_csv(
    spark: SparkSession,
    path: str,
    null_tokens: Sequence[str] = MISSING_TOKENS,
    limit: int | None = None,
) -> DataFrame:
    """Read a CSV file or folder as string columns with lowercased, trimmed header names.

    Empty fields and ``null_tokens`` become null. For duplicate column names, the first is used.
    Records may end in LF or CRLF, and blank lines are skipped. With ``limit``, only that many
    leading rows are returned, and little extra data is scanned.

    Large files are split across tasks, even if quoted fields contain line breaks; the rows do not
    depend on file or cluster size. A malformed quote that would consume subsequent records raises
    ``SourceError``.

    The added ``line_no`` increases in file order, with gaps. The gaps depend on how Spark packs the
    files into tasks, so materialize the result before comparing line numbers across actions.
    """
    files = sorted(
        (f for f in FileSystemClient(spark).entries(path) if f.size),
        key=_natural_sort_key,
    )
    if not files:
        raise SourceError(f"no CSV data at {path}")
    header = _read_header(spark, files[0].path)
    if limit is None:
        return _scan(spark, files, [path], header, null_tokens)

    max_files = 1
    max_bytes = _SAMPLE_BYTES_PER_ROW * (limit + 2)
    while True:
        sample_files = _take_leading_bytes(spark, files[:max_files], max_bytes)
        is_truncated = sample_files[-1] not in files
        df = materialize(
            _scan(
                spark,
                sample_files,
                [f.path for f in sample_files],
                header,
                null_tokens,
                is_truncated,
            )
        )
        if sample_files == files or df.count() >= limit + is_truncated:
            return first_rows(df, limit)
        max_files = 8 * max_files
        max_bytes = 8 * max_bytes


def _take_leading_bytes(
    spark: SparkSession, files: Sequence[FileEntry], max_bytes: int
) -> list[FileEntry]:
    """Return the files covering the first ``max_bytes`` bytes. The last may be a truncated copy."""
    fs = FileSystemClient(spark)
    for i, (file, end_offset) in enumerate(
        zip(files, accumulate(file.size for file in files))
    ):
        if end_offset >= max_bytes:
            if end_offset > max_bytes and not fs.is_compressed(file.path):
                sample_path = join(generate_scratch_path(spark, "sample"), file.name)
                fs.copy_start(
                    file.path, sample_path, file.size - end_offset + max_bytes
                )
                (file,) = fs.entries(sample_path)
            return [*files[:i], file]
    return list(files)


def _scan(
    spark: SparkSession,
    files: Sequence[FileEntry],
    paths: list[str],
    header: Sequence[str],
    null_tokens: Sequence[str],
    is_truncated: bool = False,
) -> DataFrame:
    """Read all rows of ``files``. With ``is_truncated``, the last row may be incomplete."""
    names = [name.strip().lower() for name in header]
    keep_mask = [bool(name) and names.index(name) == i for i, name in enumerate(names)]
    schema_names = [
        name if keep_mask[i] else f"_ignored_{i}" for i, name in enumerate(header)
    ]
    schema = StructType([StructField(name, TEXT) for name in schema_names])
    lines = spark.read.text(paths, lineSep="\n")
    if has_inner_line_breaks(lines):
        records = join_lines(
            _split_into_sections(lines, files),
            files[-1].uri_name if is_truncated else "",
        )
        df = _parse_records(records, schema, names)
    else:
        # Without enforceSchema, Spark validates every file's header against the first file's.
        df = (
            spark.read.schema(schema)
            .options(**CSV_OPTIONS)
            .csv(paths, enforceSchema=not all(keep_mask))
        )
        df = _with_line_numbers(df, files)
    columns = [
        null_if_missing(schema_names[i], null_tokens).alias(name)
        for i, name in enumerate(names)
        if keep_mask[i]
    ]
    return df.select("line_no", *columns)


def _split_into_sections(lines: DataFrame, files: Sequence[FileEntry]) -> DataFrame:
    """Number the lines and split them into task-sized sections, unless every file fits one task."""
    numbered_df = _with_line_numbers(lines, files)
    max_partition_bytes = (
        lines.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if all(file.size <= max_partition_bytes for file in files):
        return numbered_df.withColumn("_section", lit(0))
    return cut_into_sections(numbered_df)


def _parse_records(
    records: DataFrame, schema: StructType, expected_header: list[str]
) -> DataFrame:
    """Validate headers and parse data records, materializing them so malformed files fail fast."""
    cells = from_csv("record", schema.toDDL(), CSV_OPTIONS)
    normalized_cells = (
        lower(trim(coalesce(cells[name], lit("")))) for name in schema.names
    )
    is_header_mismatch = col("is_header") & (
        array(*normalized_cells) != lit(expected_header)
    )
    error_message = concat(
        lit("CSV header does not conform to the first file's: "), "_file"
    )
    is_data = when(is_header_mismatch, raise_error(error_message)).otherwise(
        ~col("is_header")
    )
    try:
        parsed_df = materialize(
            records.where(is_data).select("line_no", cells.alias("cells"))
        )
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise SourceError(error.getMessageParameters()["errorMessage"]) from None
    return parsed_df.select("line_no", "cells.*")


def _natural_sort_key(file: FileEntry) -> list[int | str]:
    """Return a key that sorts digits numerically, so part-99999 precedes part-100000."""
    parts = re.split(r"([0-9]+)", file.name)
    return [int(part) if i % 2 else part for i, part in enumerate(parts)]


def _read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from a file's first non-blank line."""
    first_line = (
        spark.read.text(path, lineSep="\n").where(col("value").rlike(r"\S")).first()
    )
    if first_line is None:
        raise SourceError(f"{path} has no header")
    if "\r" in first_line.value[:-1]:
        raise SourceError(f"the lines of {path} must end in LF or CRLF")
    return next(csv.reader([first_line.value.removeprefix("\N{BYTE ORDER MARK}")]))


def _with_line_numbers(df: DataFrame, files: Sequence[FileEntry]) -> DataFrame:
    """Add ``line_no``, ordered by file, then by split within the file, then by row."""
    bytes_per_position = sum(file.size for file in files) // _MAX_SPLIT_POSITIONS + 1
    positions_per_file = [file.size // bytes_per_position + 1 for file in files]
    file_offsets = pa.table(
        {
            "_file": [file.uri_name for file in files],
            "_first_place": list(accumulate(positions_per_file[:-1], initial=0)),
        }
    )
    indexed_df = df.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        expr(f"_metadata.file_block_start DIV {bytes_per_position}").alias("_place"),
        row_index_in_partition().alias("_row"),
    )
    # Safe to broadcast: one short row per file is smaller than Spark's own file index for the scan.
    return indexed_df.join(
        broadcast(df.sparkSession.createDataFrame(file_offsets)), "_file"
    ).withColumn(
        "line_no", expr(f"shiftleft(_first_place + _place, {_ROW_BITS}) + _row")
    )


def write_csv(
    df: DataFrame,
    folder: str,
    order_by: Sequence[str] = ("line_no",),
    compression: str | None = None,
) -> None:
    """Write ``df`` to a new folder of CSV files sorted by ``order_by``, omitting those columns."""
    columns = [
        col(quoted(name)).alias(HEADER_SPELLINGS.get(name, name))
        for name in df.columns
        if name not in order_by
    ]
    writer = df.orderBy(*order_by).select(columns).write.options(**CSV_OPTIONS)
    writer.csv(folder, lineSep="\n", compression=compression)


def _list_versions(fs: FileSystemClient, root: str, source: Source) -> dict[int, str]:
    pattern = re.compile(re.escape(source.file_name) + r"(?:\.v([0-9]+))?")
    matches = (
        (pattern.fullmatch(entry.name), entry.path) for entry in fs.entries(root)
    )
    return {int(match[1] or 0): path for match, path in matches if match}


def find_latest_version(fs: FileSystemClient, root: str, source: Source) -> str:
    """Return the path of a source's latest version; raise ``SourceError`` if there is none."""
    versions = _list_versions(fs, root, source)
    if not versions:
        raise SourceError(
            f"the {source.name} source is absent: {join(root, source.file_name)}"
        )
    return versions[max(versions)]


def list_version_tags(fs: FileSystemClient, root: str, source: Source) -> list[str]:
    """Return the tags that ``write_sources`` recorded for a source's versions."""
    tag_files = (
        join(path, _TAG_FILE) for path in _list_versions(fs, root, source).values()
    )
    return [fs.read_text(path) for path in tag_files if fs.exists(path)]


def fingerprint(fs: FileSystemClient, paths: Sequence[str]) -> str:
    """Return a hash of the name, size and modification time of every file at ``paths``."""
    listing = sorted(entry for path in paths for entry in fs.entries(path))
    return hashlib.sha256(repr(listing).encode()).hexdigest()


def read_source(
    spark: SparkSession,
    root: str,
    source: Source,
    null_tokens: Sequence[str] = MISSING_TOKENS,
    limit: int | None = None,
) -> DataFrame:
    """Read the latest version of a source; raise ``SourceError`` if it is missing or invalid."""
    path = find_latest_version(FileSystemClient(spark), root, source)
    log.info("reading %s from %s", source.name, path)
    df = read_csv(spark, path, null_tokens, limit)
    missing_columns = [name for name in source.required if name not in df.columns]
    if missing_columns:
        raise SourceError(
            f"{path} lacks the required columns {', '.join(missing_columns)}"
        )
    return df


def read_sources(
    spark: SparkSession,
    roots: SourceRoots,
    null_tokens: Sequence[str] = MISSING_TOKENS,
    transaction_limit: int | None = None,
) -> SourceRows:
    """Read all three sources. Articles and customers are always read in full."""

    def read(source: Source) -> DataFrame:
        limit = transaction_limit if source is TRANSACTIONS else None
        return read_source(spark, roots.of(source), source, null_tokens, limit)

    return SourceRows(
        *run_concurrently(spark, *(partial(read, source) for source in SOURCES))
    )


def write_sources(
    roots: SourceRoots,
    datasets: Sequence[tuple[Source, DataFrame]],
    order_by: Sequence[str] = ("line_no",),
    tag: str | None = None,
    compression: str | None = None,
) -> None:
    """Write a new version of each given source, optionally marked with ``tag``.

    All are written to hidden staging folders first and only then renamed, in the order given, so a
    failed write leaves every source unchanged. ``compression`` names a codec, such as gzip.
    """
    spark = datasets[0][1].sparkSession
    fs = FileSystemClient(spark)

    def write_to_staging(source: Source, df: DataFrame) -> str:
        staging_path = join(roots.of(source), generate_unique_name("_pending"))
        write_csv(df, staging_path, order_by, compression)
        if tag:
            fs.write_text(join(staging_path, _TAG_FILE), tag)
        return staging_path

    staging_paths = run_concurrently(
        spark, *(partial(write_to_staging, *dataset) for dataset in datasets)
    )
    for (source, _), staging_path in zip(datasets, staging_paths):
        versions = _list_versions(fs, roots.of(source), source)
        suffix = f".v{max(versions) + 1}" if versions else ""
        fs.move(staging_path, join(roots.of(source), source.file_name + suffix))
