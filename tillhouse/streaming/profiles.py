"""Streaming jobs that consume customer profiles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.cleaning import (
    ARRIVAL_ORDER,
    DEFAULT_RULES,
    CleaningRules,
    clean_customers,
)
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.lookup import HotKeys, lookup, prune_to_batch_keys
from tillhouse.plans.dimensions import insert_unknown_ids
from tillhouse.schemas import CUSTOMERS
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.feed import clean_messages
from tillhouse.streaming.inputs import profile_stream
from tillhouse.streaming.sink import start_stream

PROFILE_ARRIVALS_TABLE = "profile_arrivals"
WAITING_MESSAGES_TABLE = "waiting_messages"
MESSAGE_OUTCOMES_TABLE = "message_outcomes"

PROFILE_WAIT_TIMEOUT = timedelta(hours=72)

_CUSTOMER_KEY = ["customer_id"]


def start_customer_inserts(
    warehouse: Warehouse, inbox: str, rules: CleaningRules = DEFAULT_RULES
) -> StreamingQuery:
    """Insert each new customer from their first profile. Existing customers are never updated."""

    def insert_new_customers(txn: Transaction, batch_df: DataFrame) -> None:
        insert_unknown_ids(txn, CUSTOMERS, batch_df, rules)

    profiles = profile_stream(warehouse.spark, inbox)
    return start_stream(profiles, warehouse, "customer_inserts", insert_new_customers)


def start_profile_matching(
    warehouse: Warehouse,
    feed_inbox: str,
    profile_inbox: str,
    patience: timedelta = PROFILE_WAIT_TIMEOUT,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Join live purchases to their customer's first profile, buffering them if it is late.

    Every valid message gets one row in ``message_outcomes``: ``known`` if the profile was already
    available, ``waited`` if it arrived within the ``patience`` timeout, otherwise ``unmatched``.
    The warehouse must contain the initial customers, and profiles must arrive in ``received_at``
    order.

    The latest profile's ``received_at`` is the watermark for timing out messages, so the two
    streams may advance at different rates. Pending messages are stored in a table rather than in
    per-customer state, where a hot key such as a reseller would overload a single group.
    """
    spark = warehouse.spark
    messages = clean_messages(spark, feed_inbox, rules).select(
        "message_id", "customer_id", "received_at"
    )
    profiles = clean_customers(
        profile_stream(spark, profile_inbox), rules, ARRIVAL_ORDER
    ).select("customer_id", "age_group", *ARRIVAL_ORDER)

    def match_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_profiles = batch_df.where("message_id IS NULL").select(profiles.columns)
        first_profiles = first_per_key(
            batch_profiles.dropna(subset="customer_id"), _CUSTOMER_KEY, ARRIVAL_ORDER
        )
        max_received_at, _ = run_concurrently(
            spark,
            lambda: batch_profiles.agg(F.max("received_at").cast("string")).first()[0],
            lambda: txn.append(PROFILE_ARRIVALS_TABLE, first_profiles),
        )
        txn.notes["profile_clock"] = max_received_at or txn.notes.get("profile_clock")
        pending_messages = batch_df.where("message_id IS NOT NULL").select(
            messages.columns
        )
        if WAITING_MESSAGES_TABLE in txn:
            pending_messages = pending_messages.unionByName(
                txn.read(WAITING_MESSAGES_TABLE)
            )
        watermark = lit(txn.notes["profile_clock"]).cast("timestamp_ntz")
        _resolve_due_messages(
            txn, pending_messages, patience, is_due=col("decided_at") < watermark
        )

    events = messages.unionByName(profiles, allowMissingColumns=True)
    return start_stream(
        events, warehouse, "profile_matching", match_batch, cache_batch=True
    )


def finalize_profile_matching(
    warehouse: Warehouse, patience: timedelta = PROFILE_WAIT_TIMEOUT
) -> None:
    """Resolve all pending messages against the available profiles after both streams have ended."""
    txn = warehouse.begin()
    if WAITING_MESSAGES_TABLE in txn:
        _resolve_due_messages(
            txn, txn.read(WAITING_MESSAGES_TABLE), patience, is_due=lit(True)
        )
        txn.commit()


def _resolve_due_messages(
    txn: Transaction, messages: DataFrame, patience: timedelta, is_due: Column
) -> None:
    """Write outcomes for the messages that are due and keep the rest pending.

    ``is_due`` may reference ``decided_at``: the time after which no profile can change an outcome.
    """
    existing_customers = txn.read("dim_customers").selectExpr(
        "customer_id", "age_group AS stored_group"
    )
    arrivals = prune_to_batch_keys(
        txn.read(PROFILE_ARRIVALS_TABLE), messages, _CUSTOMER_KEY
    )
    first_profiles = first_per_key(arrivals, _CUSTOMER_KEY, ARRIVAL_ORDER).selectExpr(
        "customer_id", "age_group AS arrived_group", "received_at AS arrived_at"
    )
    joined_df = messages
    hot_keys = HotKeys(messages, _CUSTOMER_KEY)
    for profiles in (
        prune_to_batch_keys(existing_customers, messages, _CUSTOMER_KEY),
        first_profiles,
    ):
        joined_df = lookup(
            joined_df,
            profiles,
            _CUSTOMER_KEY,
            "left",
            spread_by=["message_id"],
            hot=hot_keys,
        )

    received_at = col("received_at")
    arrived_at = col("arrived_at")
    is_existing_customer = col("stored_group").isNotNull()
    is_known = is_existing_customer | (arrived_at <= received_at)
    is_within_timeout = arrived_at <= received_at + lit(patience)
    classified_df = joined_df.withColumn(
        "decided_at", least(arrived_at, received_at + lit(patience))
    )
    classified_df = classified_df.select(
        *messages.columns,
        when(is_known, "known")
        .when(is_within_timeout, "waited")
        .otherwise("unmatched")
        .alias("status"),
        coalesce("stored_group", when(is_within_timeout, col("arrived_group"))).alias(
            "age_group"
        ),
        when(is_known, 0)
        .when(is_within_timeout, (arrived_at - received_at).cast("long"))
        .alias("wait_seconds"),
        coalesce(is_existing_customer | is_due, lit(False)).alias("is_settled"),
    )
    outcomes = classified_df.where("is_settled").drop("received_at", "is_settled")
    run_concurrently(
        txn.warehouse.spark,
        lambda: txn.append(MESSAGE_OUTCOMES_TABLE, outcomes),
        lambda: txn.replace(
            WAITING_MESSAGES_TABLE,
            classified_df.where("NOT is_settled").select(messages.columns),
        ),
    )
