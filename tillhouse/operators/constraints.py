"""Key, length and range constraints, checked at load time because Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, length

from tillhouse.functions import parsing
from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    normalize_headers,
    add_missing_fields,
)
from tillhouse.schemas import INT, SOURCES, TRANSACTIONS, Source, SourceRows

# Maps each foreign key of the fact table to the dimension table and primary key it references.
FOREIGN_KEYS = {
    "article_id": ("dim_articles", "article_id"),
    "customer_id": ("dim_customers", "customer_id"),
    "transaction_date": ("dim_date", "date_id"),
}


class Violation(NamedTuple):
    source_name: str
    column_name: str
    rule: str
    rows: int

    @classmethod
    def of(cls, result: Row) -> Violation:
        """Build a violation from a ``check_source`` result row."""
        return cls(
            result.source_name, result.column_name, result.rule, result.violations
        )

    @property
    def is_blocking(self) -> bool:
        """Whether this violation fails the load. Duplicate ids do not, as the first row is kept."""
        return self.rule != "unique"

    def __str__(self) -> str:
        return f"{self.source_name}.{self.column_name} breaks {self.rule} in {self.rows} rows"


class ConstraintError(ValueError):
    """Raised to abort a load before it changes any data. ``violations`` lists the failed checks."""

    def __init__(self, violations: Iterable[Violation]):
        self.violations = list(violations)
        super().__init__("; ".join(map(str, self.violations)))


def _violation_counts(
    source: Source, rules: CleaningRules
) -> dict[tuple[str, str], Column]:
    """Build aggregates that count violations in raw rows, keyed by column and rule."""
    counts = {}
    if source.key:
        key = rules.key(source.key)
        counts[source.key, "not_null"] = count_if(key.isNull())
        counts[source.key, "unique"] = F.count(key) - count_distinct(key)
    for name, max_length in source.max_lengths.items():
        counts[name, "length"] = count_if(length(rules.text(name)) > max_length)
    if source is TRANSACTIONS:
        parsers = {"price": parsing.price, rules.channel_column: parsing.truncated_int}
    else:
        parsers = {
            c.name: parsing.rounded_int for c in source.schema if c.dataType == INT
        }
    for name, parse in parsers.items():
        counts[name, "range"] = count_if(
            parse(name).isNull() & parsing.parse_double(name).isNotNull()
        )
    return counts


def check_source(
    raw: DataFrame, source: Source, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count ``violations`` and ``checked_rows`` in one scan, with one row per column and rule."""
    counts = _violation_counts(source, rules)
    raw = add_missing_fields(normalize_headers(raw), [name for name, _ in counts])
    totals = raw.agg(
        F.count("*").alias("checked_rows"),
        *(count.alias(f"{name}_{rule}") for (name, rule), count in counts.items()),
    )
    stack_args = ", ".join(
        f"'{name}', '{rule}', {parsing.quoted(f'{name}_{rule}')}"
        for name, rule in counts
    )
    return totals.selectExpr(
        f"'{source.name}' AS source_name",
        f"stack({len(counts)}, {stack_args}) AS (column_name, rule, violations)",
        "checked_rows",
    )


def check_sources(
    sources: SourceRows, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Run ``check_source`` on all three sources and union the results."""
    checks = (check_source(sources.of(source), source, rules) for source in SOURCES)
    return reduce(DataFrame.unionByName, checks)


def require_primary_key(df: DataFrame, table: str, key: str) -> int:
    """Return the row count, or raise ``ConstraintError`` if any key is null or duplicated."""
    row_count, distinct_keys = df.agg(F.count("*"), count_distinct(key)).first()
    if row_count != distinct_keys:
        raise ConstraintError(
            [Violation(table, key, "primary_key", row_count - distinct_keys)]
        )
    return row_count


def aggregate_by_foreign_key(purchases: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per foreign key (``column_name``) and ``value`` in one scan."""
    stack_args = ", ".join(f"'{name}', CAST({name} AS STRING)" for name in FOREIGN_KEYS)
    unpivoted = purchases.selectExpr(
        "*", f"stack({len(FOREIGN_KEYS)}, {stack_args}) AS (column_name, value)"
    )
    # The grouping keys match the join keys in ``mark_orphans``, which avoids a second shuffle.
    return unpivoted.groupBy("column_name", "value").agg(*aggregates)


def mark_orphans(
    key_totals: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an ``is_orphan`` flag to the output of ``aggregate_by_foreign_key``.

    ``dimensions`` holds the three dimension tables, keyed by table name.
    """
    dimension_keys = (
        dimensions[table].selectExpr(
            f"'{name}' AS column_name",
            f"CAST({key} AS STRING) AS value",
            "false AS is_orphan",
        )
        for name, (table, key) in FOREIGN_KEYS.items()
    )
    valid_keys = reduce(DataFrame.unionByName, dimension_keys)
    return key_totals.join(valid_keys, ["column_name", "value"], "left").fillna(
        True, "is_orphan"
    )


def require_foreign_keys(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
    """Raise ``ConstraintError`` if a fact row references a missing article, customer or date."""
    key_totals = mark_orphans(
        aggregate_by_foreign_key(facts, F.count("*").alias("units")), dimensions
    )
    orphans = (
        key_totals.where("is_orphan").groupBy("column_name").sum("units").collect()
    )
    if orphans:
        raise ConstraintError(
            Violation("fact_sales", name, "foreign_key", n) for name, n in orphans
        )
