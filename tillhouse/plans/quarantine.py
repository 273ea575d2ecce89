"""Quarantine rejected transactions and release orphans once their dimension rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import (
    ARRIVAL_ORDER,
    DEFAULT_RULES,
    CleaningRules,
    clean_dimension,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.star import hot_ids
from tillhouse.operators.triage import (
    select_orphans,
    select_rejected,
    validate_source_transactions,
)
from tillhouse.schemas import ARTICLES, CUSTOMERS, SourceRows
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

QUARANTINE_TABLE = "rejected_transactions"
RELEASED_TABLE = "released_transactions"
WAITING_TABLE = "waiting_transactions"


def quarantine_rejects(
    warehouse: Warehouse, sources: SourceRows, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Store every rejected transaction with its raw values and rejection reason."""
    change = warehouse.begin()
    quarantined = change.replace(
        QUARANTINE_TABLE, select_rejected(validate_source_transactions(sources, rules))
    )
    change.commit()
    return quarantined


def recover_orphans(
    warehouse: Warehouse,
    sources: SourceRows,
    new_articles: DataFrame,
    new_customers: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Split orphan transactions into released and waiting tables and return their union.

    ``recovered_on`` is the earliest date by which all of a row's missing keys had arrived.
    """
    orphans = enriched = materialize(
        select_orphans(validate_source_transactions(sources, rules))
    )
    hot_keys = hot_ids(orphans)
    for source, incoming in ((ARTICLES, new_articles), (CUSTOMERS, new_customers)):
        arrival_dates = (
            clean_dimension(incoming, source, rules, ARRIVAL_ORDER)
            .groupBy(source.key)
            .agg(F.min("received_at").cast("date").alias(f"{source.key}_arrived"))
        )
        enriched = lookup(
            enriched,
            arrival_dates,
            [source.key],
            "left",
            spread_by=["line_no"],
            hot=hot_keys,
        )
    with_recovery_date = enriched.selectExpr(
        *orphans.columns,
        """CASE
            WHEN lacked = 'article' THEN article_id_arrived
            WHEN lacked = 'customer' THEN customer_id_arrived
            WHEN article_id_arrived IS NOT NULL AND customer_id_arrived IS NOT NULL
                THEN greatest(article_id_arrived, customer_id_arrived)
        END AS recovered_on""",
    )
    change = warehouse.begin()
    released, waiting = run_concurrently(
        warehouse.spark,
        lambda: change.replace(
            RELEASED_TABLE, with_recovery_date.where("recovered_on IS NOT NULL")
        ),
        lambda: change.replace(
            WAITING_TABLE, with_recovery_date.where("recovered_on IS NULL")
        ),
    )
    change.commit()
    return released.unionByName(waiting)
