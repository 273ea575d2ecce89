"""Clean the three sources, converting raw strings to typed warehouse columns.

Cleaning functions resolve columns by name. They ignore unknown columns, tolerate missing
optional columns, and pass through the columns listed in ``keep``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, stack, struct
from pyspark.sql.types import StructField, StructType

from tillhouse.functions import parsing
from tillhouse.functions.labels import AGE_BANDS, CHANNEL_NAMES, age_group
from tillhouse.functions.parsing import quoted
from tillhouse.schemas import (
    ARTICLES,
    CUSTOMERS,
    DIM_ARTICLES,
    DIM_CUSTOMERS,
    INT,
    PURCHASE_COLUMNS,
    TRANSACTIONS,
    Source,
)

log = logging.getLogger(__name__)

FILE_ORDER = ("line_no",)
ARRIVAL_ORDER = ("received_at", "line_no")


@dataclass(frozen=True)
class CleaningRules:
    """Retailer-specific settings for parsing and cleaning source files."""

    missing_tokens: Sequence[str] = parsing.MISSING_TOKENS
    article_id_width: int = parsing.ARTICLE_ID_WIDTH
    age_bands: Sequence[tuple[str, float]] = AGE_BANDS
    channel_column: str = "sales_channel_rcd"
    channel_names: Mapping[int, str] = field(default_factory=lambda: CHANNEL_NAMES)
    day_pattern: str | None = None

    def fields(self, source: Source) -> tuple[str, ...]:
        """Return this retailer's field names for ``source``."""
        return (
            (*source.required, self.channel_column)
            if source is TRANSACTIONS
            else source.fields
        )

    def text(self, name: str) -> Column:
        return parsing.null_if_missing(name, self.missing_tokens)

    def label(self, name: str) -> Column:
        return parsing.label(name, self.missing_tokens)

    def key(self, name: str) -> Column:
        """Return an id in warehouse format: zero-padded for articles, unchanged for customers."""
        if name == ARTICLES.key:
            return parsing.zero_pad_id(name, self.article_id_width, self.missing_tokens)
        return self.text(name)


DEFAULT_RULES = CleaningRules()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case and trim the column names. Values are untouched."""
    names = [name.strip().lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def add_missing_fields(
    df: DataFrame, fields: Sequence[str], default: str | None = None
) -> DataFrame:
    """Add any ``fields`` missing from ``df`` as string columns set to ``default``."""
    missing = [name for name in fields if name not in df.columns]
    return (
        df.withColumns(dict.fromkeys(missing, lit(default).cast("string")))
        if missing
        else df
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast ``df`` to ``schema``, dropping extra columns. Missing columns and NaN become null."""
    dtypes = dict(df.dtypes)

    def column_expr(name: str) -> str:
        if dtypes.get(name) in ("float", "double"):
            return f"nanvl({quoted(name)}, NULL)"
        return quoted(name) if name in dtypes else "NULL"

    casts = (
        f"CAST({column_expr(c.name)} AS {c.dataType.simpleString()}) AS {c.name}"
        for c in schema
    )
    return df.selectExpr(*keep, *casts)


def clean_articles(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    keep: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Zero-pad ids, cast numeric columns and default missing labels to ``Unknown``.

    No rows are dropped. A column that is absent from the source is null, not ``Unknown``.
    """
    raw = normalize_headers(raw)
    source_columns = set(raw.columns)

    def clean_column(column: StructField) -> Column:
        if column.name == ARTICLES.key:
            return rules.key(column.name)
        if column.name not in source_columns:
            return lit(None).cast(column.dataType.simpleString())
        if column.dataType == INT:
            return parsing.rounded_int(column.name)
        return rules.label(column.name)

    typed_df = raw.withColumns(
        {column.name: clean_column(column) for column in DIM_ARTICLES}
    )
    return typed_df.selectExpr(*keep, *DIM_ARTICLES.names)


def clean_customers(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    keep: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Cast numeric columns, fill missing labels and add the age group. No rows are dropped."""
    typed_df = add_missing_fields(
        normalize_headers(raw), CUSTOMERS.optional
    ).withColumns(
        {
            "customer_id": rules.key("customer_id"),
            "fn": parsing.parse_double("fn"),
            "active": parsing.parse_double("active"),
            "club_member_status": rules.label("club_member_status"),
            "fashion_news_frequency": rules.label("fashion_news_frequency"),
            "age": parsing.parse_double("age"),
            "postal_code": rules.text("postal_code"),
        }
    )
    with_age_group = typed_df.withColumn(
        "age_group", age_group(col("age"), rules.age_bands)
    )
    return with_age_group.selectExpr(*keep, *DIM_CUSTOMERS.names)


def clean_dimension(
    raw: DataFrame,
    source: Source,
    rules: CleaningRules = DEFAULT_RULES,
    keep: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Clean the rows of either dimension source."""
    cleaners = {ARTICLES.name: clean_articles, CUSTOMERS.name: clean_customers}
    return cleaners[source.name](raw, rules, keep)


def cast_transactions(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    keep: Sequence[str] = FILE_ORDER,
    source_file: Column | str = TRANSACTIONS.file_name,
) -> DataFrame:
    """Cast transaction fields, nulling invalid values and keeping originals in a ``raw`` struct."""
    raw = normalize_headers(raw)
    if rules.channel_column not in raw.columns:
        log.warning(
            "transactions have no column %s; channels are unknown", rules.channel_column
        )
        raw = add_missing_fields(raw, [rules.channel_column])
    required_columns = {
        "customer_id": rules.key("customer_id"),
        "article_id": rules.key("article_id"),
        "transaction_date": parsing.parse_date("t_dat", rules.day_pattern),
        "price": parsing.price("price"),
    }
    raw_channel = col(quoted(rules.channel_column)).alias("sales_channel_rcd")
    return raw.select(
        *keep,
        # Use a one-row generator to block predicate pushdown. Spark would inline a plain
        # projection into each downstream filter and parse every field several times.
        stack(lit(1), *required_columns.values()).alias(*required_columns),
        parsing.truncated_int(rules.channel_column).alias("sales_channel"),
        lit(source_file).alias("source_file"),
        struct(*TRANSACTIONS.required, raw_channel).alias("raw"),
    )


def clean_transaction_ids(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return only the cleaned article and customer ids. Much cheaper than cleaning every field."""
    id_columns = [rules.key(key).alias(key) for key in (ARTICLES.key, CUSTOMERS.key)]
    return normalize_headers(raw).select(id_columns)


def is_complete() -> Column:
    """Check that a typed transaction has a date, both ids and a price. The channel may be null."""
    return expr(
        "transaction_date IS NOT NULL AND customer_id IS NOT NULL"
        " AND article_id IS NOT NULL AND price IS NOT NULL"
    )


def clean_transactions(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    keep: Sequence[str] = FILE_ORDER,
    source_file: Column | str = TRANSACTIONS.file_name,
) -> DataFrame:
    """Cast transactions and drop incomplete rows. Refunds, zero prices and duplicates are kept."""
    typed_df = cast_transactions(raw, rules, keep, source_file)
    return typed_df.where(is_complete()).select(*keep, *PURCHASE_COLUMNS)
