"""Transaction validation: each row is accepted as a sale or given a rejection reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    FILE_ORDER,
    CleaningRules,
    is_complete,
    clean_transaction_ids,
    cast_transactions,
)
from tillhouse.operators.lookup import UnmatchedKeys, lookup, prune_to_batch_keys
from tillhouse.operators.star import build_dimension, hot_ids
from tillhouse.schemas import DIMENSIONS, PURCHASE_COLUMNS, SourceRows


def validate_transactions(
    raw: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    keep: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Cast raw transactions and add ``has_article``, ``has_customer`` and ``reason``.

    ``reason`` is the first failed check that excludes the row from the fact table, or null for a
    sale. ``unread`` holds only the raw numeric values that failed to cast, which is enough to check
    constraints without storing all the raw text or reparsing the source.
    """
    price = expr("IF(price IS NULL, raw.price, NULL)")
    channel = expr("IF(sales_channel IS NULL, raw.sales_channel_rcd, NULL)")
    unparsed = struct(price.alias("price"), channel.alias(rules.channel_column))
    rows = cast_transactions(raw, rules, keep).withColumn("unread", unparsed)

    ids = clean_transaction_ids(raw, rules)
    dimension_keys = {
        key: prune_to_batch_keys(dimension.select(key), ids, [key])
        for key, dimension in (("article_id", articles), ("customer_id", customers))
    }
    hot_keys = hot_ids(ids)
    unmatched_keys = UnmatchedKeys(ids, dimension_keys)
    for key, flag in (("article_id", "has_article"), ("customer_id", "has_customer")):
        if (unmatched := unmatched_keys.of(key, dimension_keys[key])) is not None:
            joined = rows.join(unmatched.withColumn(flag, lit(False)), key, "left")
            rows = joined.withColumn(flag, coalesce(flag, col(key).isNotNull()))
        else:
            table = dimension_keys[key].withColumn(flag, lit(True))
            rows = lookup(
                rows, table, [key], "left", spread_by=["line_no"], hot=hot_keys
            )
    reason = expr("""CASE
        WHEN transaction_date IS NULL THEN 'bad_date'
        WHEN customer_id IS NULL THEN 'no_customer_id'
        WHEN article_id IS NULL THEN 'no_article_id'
        WHEN price IS NULL THEN 'bad_price'
        WHEN NOT has_article THEN 'unknown_article'
        WHEN NOT has_customer THEN 'unknown_customer'
    END""")
    return rows.fillna(False, ["has_article", "has_customer"]).withColumn(
        "reason", reason
    )


def validate_source_transactions(
    sources: SourceRows, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Validate transactions against the articles and customers from the same ``sources``."""
    dimensions = [
        build_dimension(sources.of(source), source, rules) for source in DIMENSIONS
    ]
    return validate_transactions(sources.transactions, *dimensions, rules)


def select_accepted(validated: DataFrame) -> DataFrame:
    """Return the cleaned transactions that passed validation."""
    return validated.where(col("reason").isNull()).select("line_no", *PURCHASE_COLUMNS)


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values and rejection ``reason``."""
    return validated.where(col("reason").isNotNull()).select(
        "line_no", "raw.*", "reason"
    )


def select_orphans(validated: DataFrame) -> DataFrame:
    """Return otherwise valid transactions that have an unmatched foreign key.

    ``lacked`` names the unmatched dimension: article, customer or both.
    """
    missing_dimension = (
        when(col("has_article"), "customer")
        .when(col("has_customer"), "article")
        .otherwise("both")
    )
    unmatched = validated.where(is_complete() & col("reason").isNotNull())
    return unmatched.select(
        "line_no", *PURCHASE_COLUMNS, missing_dimension.alias("lacked")
    )
