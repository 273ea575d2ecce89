"""Tests for streaming jobs: crash recovery, duplicate messages and lagging streams."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import make_source_df, make_source_table, collect_tuples
from tillhouse.operators.cleaning import CleaningRules
from tillhouse.plans.dimensions import load_dimension
from tillhouse.plans.quarantine import QUARANTINE_TABLE
from tillhouse.schemas import ARTICLES, CUSTOMERS, TRANSACTIONS
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming import profiles, sales

NOON = datetime(2025, 3, 1, 12)
MESSAGE_COLUMNS = ["message_id", "received_at", *TRANSACTIONS.fields]
PROFILE_COLUMNS = ["line_no", "received_at", "customer_id", "age"]


class Inbox:
    def __init__(self, folder, columns):
        folder.mkdir()
        self.folder, self.columns = folder, columns

    def receive(self, *rows):
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        # Write to a hidden file, then rename, so a running stream never reads a partial file.
        pq.write_table(make_source_table(self.columns, rows), self.folder / f"_{name}")
        (self.folder / f"_{name}").rename(self.folder / name)


def run_stream_until_idle(start_query, warehouse, *inboxes, **options):
    """Start a streaming query, process all available input, then stop it."""
    query = start_query(warehouse, *(str(inbox.folder) for inbox in inboxes), **options)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def make_message(message_id, article="1", customer="ann", hours=0):
    return (
        message_id,
        NOON + timedelta(hours=hours),
        "2025-03-01",
        customer,
        article,
        "0.5",
        "1",
    )


@pytest.fixture
def stocked(spark, warehouse):
    articles = make_source_df(spark, ["article_id", "prod_name"], [("1", "Cap")])
    load_dimension(warehouse, ARTICLES, articles)
    load_dimension(
        warehouse,
        CUSTOMERS,
        make_source_df(spark, ["customer_id", "age"], [("ann", "30")]),
    )
    return warehouse


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_applied_exactly_once_on_crash_before_or_after_commit(
    stocked, tmp_path, monkeypatch, committed
):
    inbox = Inbox(tmp_path / "in", TRANSACTIONS.fields)
    run_stream_until_idle(sales.start_customer_loyalty, stocked, inbox)
    inbox.receive(*[("2025-03-02", "ann", "1", "0.004")] * 5)
    original_commit = Transaction.commit

    def simulate_crash(txn):
        if committed:
            original_commit(txn)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Transaction, "commit", simulate_crash)
        run_stream_until_idle(sales.start_customer_loyalty, stocked, inbox)
    inbox.receive(("2025-01-01", "ann", "1", "0.005"))
    run_stream_until_idle(sales.start_customer_loyalty, stocked, inbox)

    expected = ("ann", 6, 0.03, date(2025, 1, 1), date(2025, 3, 2), "loyal")
    assert collect_tuples(stocked.read(sales.CUSTOMER_LOYALTY_TABLE)) == [expected]
    assert len(stocked.snapshot().folders(sales.CUSTOMER_LOYALTY_TABLE)) == 2


def test_fact_stream_loads_or_quarantines_every_row(stocked, tmp_path):
    inbox = Inbox(tmp_path / "in", ["line_no", *TRANSACTIONS.fields])
    inbox.receive((1, "2025-03-01", "ann", "1", "1"), (2, "2025-03-02", "bo", "1", "1"))
    run_stream_until_idle(sales.start_fact_load, stocked, inbox)
    inbox.receive(
        (3, "2025-03-01", "ann", "1", "1"), (4, "2025-03-03", "ann", "1", "free")
    )
    run_stream_until_idle(sales.start_fact_load, stocked, inbox)

    assert sorted(
        collect_tuples(stocked.read(sales.STREAMED_SALES_TABLE), "line_no")
    ) == [(1,), (3,)]
    rejects = sorted(
        collect_tuples(stocked.read(QUARANTINE_TABLE), "line_no", "price", "reason")
    )
    assert rejects == [(2, "1", "unknown_customer"), (4, "free", "bad_price")]
    dates = sorted(collect_tuples(stocked.read("dim_date"), "date_id"))
    assert dates == [(date(2025, 3, 1),), (date(2025, 3, 2),)]


def test_messages_are_buffered_until_profile_stream_catches_up(stocked, tmp_path):
    sales_inbox = Inbox(tmp_path / "feed", MESSAGE_COLUMNS)
    profile_inbox = Inbox(tmp_path / "profiles", PROFILE_COLUMNS)

    def read_outcomes():
        return sorted(collect_tuples(stocked.read(profiles.MESSAGE_OUTCOMES_TABLE)))

    sales_inbox.receive(
        make_message(1), make_message(2, customer="bo"), make_message(3, customer="cy")
    )
    sales_inbox.receive(make_message(4, customer="di", hours=70))
    profile_inbox.receive((9, NOON + timedelta(hours=72), "bo", "20"))
    run_stream_until_idle(
        profiles.start_profile_matching, stocked, sales_inbox, profile_inbox
    )
    assert read_outcomes() == [(1, "ann", "known", "25-34", 0)]

    sales_inbox.receive(make_message(1))
    profile_inbox.receive((8, NOON + timedelta(hours=72), "bo", "60"))
    profile_inbox.receive((10, NOON + timedelta(hours=72, microseconds=1), "cy", "20"))
    run_stream_until_idle(
        profiles.start_profile_matching, stocked, sales_inbox, profile_inbox
    )
    assert read_outcomes()[1:] == [
        (2, "bo", "waited", "55+", 259_200),
        (3, "cy", "unmatched", None, None),
    ]

    for _ in range(2):
        profiles.finalize_profile_matching(stocked)
    assert read_outcomes()[3:] == [(4, "di", "unmatched", None, None)]
