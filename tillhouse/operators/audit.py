"""Ingestion audits: column profiles, row counts per stage, duplicate keys and orphan keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from tillhouse.functions.money import zero_if_null, units_and_revenue
from tillhouse.functions.parsing import quoted
from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_dimension,
    clean_transactions,
    is_complete,
)
from tillhouse.operators.constraints import (
    FOREIGN_KEYS,
    aggregate_by_foreign_key,
    mark_orphans,
)
from tillhouse.operators.triage import validate_source_transactions
from tillhouse.schemas import DIMENSIONS, STAR_TABLES, Source, SourceRows


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the occurrences of each string ``value`` in each of ``fields``, as ``row_count``."""
    unpivoted = df.unpivot(
        [], [quoted(name) for name in fields], "column_name", "value"
    )
    return unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def _pad_missing_columns(totals: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Add a placeholder row per ``column_name`` so that columns with no data are still reported."""
    single_row = totals.sparkSession.range(1, numPartitions=1)
    placeholders = single_row.select(
        explode(lit(list(column_names))).alias("column_name")
    )
    return totals.unionByName(placeholders, allowMissingColumns=True)


def profile_columns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute row, null and exact distinct counts and lengths per string field in one scan."""
    count = col("row_count")
    length = F.length("value")
    return (
        _pad_missing_columns(value_counts(df, fields), fields)
        .groupBy("column_name")
        .agg(
            zero_if_null(F.sum(count)).alias("row_count"),
            zero_if_null(F.sum(when(col("value").isNull(), count))).alias(
                "missing_count"
            ),
            F.count("value").alias("distinct_count"),
            zero_if_null(F.max(length)).alias("max_length"),
            zero_if_null(F.sum(length * count)).alias("total_length"),
        )
    )


def find_key_conflicts(
    raw: DataFrame, source: Source, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Report each duplicate key's row count, retained line and number of distinct ``variants``."""
    keyed_rows = clean_dimension(raw, source, rules).where(col(source.key).isNotNull())
    variants = keyed_rows.groupBy(source.schema.names).agg(
        F.count("*").alias("copies"), F.min("line_no").alias("line_no")
    )
    return (
        variants.groupBy(col(source.key).alias("id"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.min("line_no").alias("kept_line_no"),
            F.count("*").alias("variants"),
        )
        .where("row_count > 1")
        .select(lit(source.name).alias("dimension"), "*")
    )


def transaction_counts() -> list[Column]:
    """Return aggregates for triaged rows: counts per stage and the line range of valid sales."""
    valid_line_no = when(col("reason").isNull(), col("line_no"))
    return [
        F.count("*").alias("read"),
        count_if(is_complete()).alias("cleaned"),
        F.count(valid_line_no).alias("valid"),
        F.min(valid_line_no).alias("first_line"),
        F.max(valid_line_no).alias("last_line"),
    ]


def stage_counts(
    sources: SourceRows,
    tables: Mapping[str, DataFrame],
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the rows at each stage of a full load, including those ``loaded`` into ``tables``.

    Earlier stages are recomputed from the sources alone, so lost rows show up as a count mismatch.
    """
    stages = [
        sources.of(source)
        .agg(F.count("*").alias("read"))
        .selectExpr(f"'{source.table}'", "stack(2, 'read', read, 'cleaned', read)")
        for source in DIMENSIONS
    ]
    stages.append(
        validate_source_transactions(sources, rules)
        .agg(*transaction_counts())
        .selectExpr(
            "'fact_sales'", "stack(3, 'read', read, 'cleaned', cleaned, 'valid', valid)"
        )
    )
    stages += [
        tables[name].agg(lit(name), lit("loaded"), F.count("*")) for name in STAR_TABLES
    ]
    return reduce(DataFrame.union, stages).toDF("table_name", "stage", "row_count")


def foreign_key_report(
    transactions: DataFrame,
    tables: Mapping[str, DataFrame],
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Report orphan rows, distinct orphan keys and orphan revenue for each foreign key.

    Stage ``clean`` checks all cleaned ``transactions`` against the stored dimensions, and stage
    ``fact`` checks the stored fact table.
    """

    def sum_orphans(measure: str) -> Column:
        return zero_if_null(F.sum(when(col("is_orphan"), col(measure))))

    def check_stage(stage: str, purchases: DataFrame) -> DataFrame:
        key_totals = mark_orphans(
            aggregate_by_foreign_key(purchases, *units_and_revenue()), tables
        )
        return (
            _pad_missing_columns(key_totals, FOREIGN_KEYS)
            .groupBy(lit(stage).alias("stage"), "column_name")
            .agg(
                zero_if_null(F.sum("units")).alias("checked_rows"),
                sum_orphans("units").alias("orphan_rows"),
                count_if("is_orphan").alias("orphan_keys"),
                sum_orphans("revenue").cast("double").alias("orphan_revenue"),
            )
        )

    clean_report = check_stage("clean", clean_transactions(transactions, rules))
    return clean_report.union(check_stage("fact", tables["fact_sales"]))
