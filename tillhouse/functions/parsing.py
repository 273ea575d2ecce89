"""Parse strings into typed values. Malformed input becomes null without raising, even in ANSI mode.

Each function takes the name of a string column. The rules are written as SQL strings because wide
tables apply them dozens of times, and sending one string to the JVM is much cheaper than building
a tree of ``Column`` calls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, trim, try_to_timestamp

from tillhouse.functions.labels import UNKNOWN
from tillhouse.schemas import PRICE

# Null markers written by spreadsheets and DataFrame libraries. Matching is case-sensitive.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
ARTICLE_ID_WIDTH = 10

# Spark's casts are more lenient than these patterns: they accept 0.02d, Infinity or a bare year.
_MANTISSA_PATTERN = r"\A *[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"
_PLAIN_NUMBER_PATTERN = _MANTISSA_PATTERN + r" *\z"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?[0-9]+)? *\z"
_ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _is_missing_sql(name: str, null_tokens: Iterable[str]) -> str:
    escaped = (
        token.replace("\\", "\\\\").replace("'", "\\'") for token in ("", *null_tokens)
    )
    in_list = ", ".join(f"'{token}'" for token in escaped)
    return f"{quoted(name)} IN ({in_list})"


def _parse_decimal_sql(name: str, decimal_type: str) -> str:
    col_sql = quoted(name)
    magnitude = f"abs(try_cast({col_sql} AS DOUBLE))"
    # Check extreme exponents as doubles first: a decimal cast would expand 1e-999999999.
    return f"""CASE
        WHEN {col_sql} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN try_cast({col_sql} AS {decimal_type})
        WHEN {col_sql} RLIKE r'{_NUMBER_PATTERN}' THEN CASE
            WHEN {magnitude} < 1e-30 THEN CAST(0 AS {decimal_type})
            WHEN {magnitude} < 1e30 THEN try_cast({col_sql} AS {decimal_type})
        END
    END"""


def null_if_missing(name: str, null_tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Return the string unchanged, or null if it is empty or in ``null_tokens``."""
    return expr(
        f"CASE WHEN NOT {_is_missing_sql(name, null_tokens)} THEN {quoted(name)} END"
    )


def label(name: str, null_tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Return the string unchanged, or ``Unknown`` if it is missing."""
    return expr(
        f"IF(NOT {_is_missing_sql(name, null_tokens)}, {quoted(name)}, '{UNKNOWN}')"
    )


def zero_pad_id(
    name: str,
    width: int = ARTICLE_ID_WIDTH,
    null_tokens: Iterable[str] = MISSING_TOKENS,
) -> Column:
    """Left-pad an ID with zeros to ``width``, after any sign. Longer IDs are never truncated."""
    col_sql = quoted(name)
    return expr(f"""CASE
        WHEN {_is_missing_sql(name, null_tokens)} THEN NULL
        WHEN length({col_sql}) >= {width} THEN {col_sql}
        WHEN left({col_sql}, 1) IN ('+', '-')
            THEN left({col_sql}, 1) || lpad(substring({col_sql}, 2), {width - 1}, '0')
        ELSE lpad({col_sql}, {width}, '0')
    END""")


def parse_double(name: str) -> Column:
    """Parse a finite double. NaN becomes null, since Spark would sort it above every number."""
    col_sql = quoted(name)
    cast_sql = f"try_cast({col_sql} AS DOUBLE)"
    return expr(
        f"CASE WHEN {col_sql} RLIKE r'{_NUMBER_PATTERN}' AND abs({cast_sql}) < double('inf') THEN {cast_sql} END"
    )


def rounded_int(name: str) -> Column:
    """Parse a number and round it to the nearest 32-bit integer, with ties away from zero."""
    return expr(f"try_cast({_parse_decimal_sql(name, 'DECIMAL(10,0)')} AS INT)")


def truncated_int(name: str) -> Column:
    """Parse a number and truncate it to a 32-bit integer, with a fast path for single digits."""
    col_sql = quoted(name)
    return expr(f"""CASE
        WHEN octet_length({col_sql}) = 1 AND {col_sql} BETWEEN '0' AND '9' THEN CAST({col_sql} AS INT)
        ELSE try_cast({_parse_decimal_sql(name, "DECIMAL(38,28)")} DIV 1 AS INT)
    END""")


def price(name: str) -> Column:
    """Parse a price as a decimal rounded to four places, without converting through double."""
    return expr(_parse_decimal_sql(name, PRICE.simpleString()))


def parse_date(name: str, pattern: str | None = None) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` or a Spark datetime ``pattern``, dropping any time."""
    col_sql = quoted(name)
    if pattern:
        return try_to_timestamp(trim(col_sql), lit(pattern)).cast("date")
    return expr(
        f"CASE WHEN {col_sql} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({col_sql} AS DATE) END"
    )
