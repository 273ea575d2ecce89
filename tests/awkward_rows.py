"""Edge-case source rows. All of them, including the corrupt ones, are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import count, cycle

TEXTS = [
    "a\rb",
    "a\r\nb",
    "a\nb",
    " x ",
    '"',
    '""',
    'a"b',
    "\\",
    'a\\"b',
    "#x",
    "\ufeffa",
    "a,b",
    " ",
    "\t",
    "'a'",
    "\U0001f600",
    "\uffee",
    "ALL",
    "Unknown",
    "NONE",
    "None",
    "",
    None,
    "x" * 300,
    "é",
    "e\u0301",
]
NUMBERS = [
    "1e400",
    "1e-400",
    "12.",
    ".5",
    "+3",
    "1E3",
    " 7 ",
    "\t7",
    "7\n",
    "\u0663",
    "1_0",
    "0x10",
    "Infinity",
    "NaN",
    "2147483647.4",
    "2147483647.5",
    "-2147483648.5",
    "999999.99994",
    "999999.99995",
    "0.00005",
    "-0.00005",
    "1e",
    ".",
    "+",
    "1.5f",
    "2.5",
    "-2.5",
    "0",
    None,
]
DAYS = [
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "2024-1-1",
    "2024-01-01x",
    "2024-01-01\n",
    "2024-01-01T",
    "  2024-12-31 a\nb",
    "\t2024-01-01",
    "+2024-01-01",
    "2024",
    "2022-10-31",
    None,
]

# Three days before a local time that falls in the DST gap of the test session's time zone.
START = datetime(2025, 3, 6, 2, 30)
LATE_ARRIVAL_THRESHOLD = timedelta(hours=72)
ONE_MICROSECOND = timedelta(microseconds=1)


def _add_line_numbers(rows: list[dict]) -> list[dict]:
    """Assign widely spaced positive and negative line numbers outside the normal range."""
    line_numbers = (sign * (step << 44) for step, sign in zip(count(1), cycle((1, -1))))
    return [{"line_no": line_no, **row} for line_no, row in zip(line_numbers, rows)]


def _make_transaction(**overrides: object) -> dict:
    defaults = {
        "t_dat": "2024-05-06",
        "customer_id": "c0",
        "article_id": "7",
        "price": "0.02",
    }
    return {**defaults, "sales_channel_rcd": "1", **overrides}


def _make_profile(customer_id: str | None, received_at: datetime, age: str) -> dict:
    return {"customer_id": customer_id, "received_at": received_at, "age": age}


def build_edge_case_rows() -> dict[str, list[dict]]:
    """Return edge-case rows for each landing table. Omitted fields are null."""
    articles = [
        {"article_id": str(i), "section_no": number, "department_no": number}
        | dict.fromkeys(
            ("prod_name", "department_name", "index_group_name", "section_name"), text
        )
        for i, (number, text) in enumerate(zip(NUMBERS, cycle(TEXTS)))
    ]
    articles += [
        {"article_id": text, "prod_name": "again"} for text in ("007", "-7", "+", None)
    ]
    customers = [
        {
            "customer_id": f"c{i}",
            "age": number,
            "fn": number,
            "club_member_status": text,
        }
        for i, (number, text) in enumerate(zip(NUMBERS, cycle(TEXTS)))
    ]
    customers += [
        {"customer_id": text, "age": "30"} for text in ("c0", "c0", "C0", *TEXTS)
    ]
    transactions = [
        *(_make_transaction(t_dat=day) for day in DAYS),
        *(_make_transaction(price=number) for number in NUMBERS),
        *(_make_transaction(sales_channel_rcd=number) for number in NUMBERS),
        *(_make_transaction(customer_id=text) for text in TEXTS),
        *(
            _make_transaction(customer_id=f"c{n}", article_id=f"0{n}")
            for n in range(len(NUMBERS))
        ),
        *(
            _make_transaction(article_id="-07", price=price)
            for price in ("0.5", "-0.5")
        ),
        _make_transaction(t_dat="2025-06-01", customer_id="late", article_id="404"),
        _make_transaction(customer_id="late", article_id="405"),
        {},
    ]
    profiles = [
        _make_profile("late", START + LATE_ARRIVAL_THRESHOLD, "20"),
        _make_profile("late", START + LATE_ARRIVAL_THRESHOLD, "40"),
        _make_profile("late", START + 2 * LATE_ARRIVAL_THRESHOLD, "20"),
        _make_profile("c0", START, "60"),
        _make_profile("c0", START + LATE_ARRIVAL_THRESHOLD, "61"),
        _make_profile(None, START, "20"),
    ]
    timestamps = (
        START - ONE_MICROSECOND,
        START,
        START + ONE_MICROSECOND,
        START + LATE_ARRIVAL_THRESHOLD,
        START + 20 * LATE_ARRIVAL_THRESHOLD,
    )
    messages = [
        _make_transaction(
            message_id=-i, received_at=timestamp, customer_id="late", t_dat="2025-03-02"
        )
        for i, timestamp in enumerate(timestamps, start=1)
    ]
    corrections = [
        {"article_id": article_id, "received_at": timestamp, "prod_name": name}
        for article_id, timestamp, name in (
            ("404", START + LATE_ARRIVAL_THRESHOLD, "last"),
            ("0404", START, "first"),
            ("7", START, "tied"),
            ("07", START, None),
            ("NA", START, "without an id"),
        )
    ]
    return {
        "raw_articles": _add_line_numbers(articles),
        "raw_customers": _add_line_numbers(customers),
        "raw_transactions": _add_line_numbers(transactions * 2),
        "new_articles": _add_line_numbers(corrections),
        "new_customers": _add_line_numbers(profiles),
        "new_transactions": _add_line_numbers(
            [{"received_at": START, **row} for row in transactions]
        ),
        "transaction_feed": messages * 3,
        "source_files": [],
    }
