"""Tests for the parsing, calendar, label and money column expressions."""

import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.helpers import make_df, make_source_df, collect_tuples
from tillhouse.functions import calendar, labels, money, parsing


def evaluate(spark, expression, inputs):
    df = make_source_df(spark, ["text"], [(text,) for text in inputs])
    return dict(collect_tuples(df.select("text", expression)))


def check(spark, expression, cases):
    assert evaluate(spark, expression, cases) == cases


def test_null_if_missing_matches_only_exact_tokens(spark):
    unchanged = {text: text for text in ("NONE", " NA", "na", " ", "0")}
    missing = dict.fromkeys([*parsing.MISSING_TOKENS, "", None])
    check(spark, parsing.null_if_missing("text"), unchanged | missing)


def test_custom_missing_tokens_support_quotes_and_backslashes(spark):
    cases = {"\\N": None, "n'a": None, "NA": "NA"}
    check(spark, parsing.null_if_missing("text", ["\\N", "n'a"]), cases)


def test_zero_pad_id_pads_after_sign_and_never_truncates(spark):
    inputs = ["123", "12345678901", "-12", "+", " 12", "\U0001f600", "0123456789"]
    cases = {text: text.zfill(10) for text in inputs} | dict.fromkeys(["nan", "", None])
    check(spark, parsing.zero_pad_id("text"), cases)


def test_parse_double_accepts_only_finite_well_formed_numbers(spark):
    valid = {"12.": 12.0, ".5": 0.5, " -1e-2 ": -0.01, "+5E3": 5000.0, "1e-400": 0.0}
    invalid = [
        "0.02d",
        "1e400",
        "Infinity",
        "NaN",
        "0,5",
        "\t1",
        "1\n",
        "\u0663",
        ".",
        "1e",
        "",
        None,
    ]
    check(spark, parsing.parse_double("text"), valid | dict.fromkeys(invalid))


def test_integer_parsers_round_or_truncate(spark):
    rounded = {
        "612.0": 612,
        "612.5": 613,
        "-2.5": -3,
        "2147483647.4": 2**31 - 1,
        "1e2": 100,
    }
    check(
        spark,
        parsing.rounded_int("text"),
        rounded | dict.fromkeys(["2147483647.5", "tbd"]),
    )
    truncated = {
        "1": 1,
        "1.9": 1,
        "-1.9": -1,
        "2147483647.9": 2**31 - 1,
        "1.99999999999999999999": 1,
    }
    check(
        spark,
        parsing.truncated_int("text"),
        truncated | dict.fromkeys(["2147483648", "w", None]),
    )


def test_prices_are_rounded_without_floating_point_error(spark):
    cases = {
        "0.03125": Decimal("0.0313"),
        "0.00015": Decimal("0.0002"),
        "-0.00005": Decimal("-0.0001"),
        "0.000149999999999999999999": Decimal("0.0001"),
        "999999.99994": Decimal("999999.9999"),
        "1e-999999999": Decimal(0),
        "0e400": Decimal(0),
        "999999.99995": None,
        "1e999999999": None,
    }
    check(spark, parsing.price("text"), cases)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0159.+-e ", max_size=6), min_size=100, max_size=200))
def test_prices_match_decimal_arithmetic(spark, inputs):
    def parse_reference_price(text):
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            if abs(Decimal(text)) < Decimal("999999.99995"):
                return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return None

    check(
        spark,
        parsing.price("text"),
        {text: parse_reference_price(text) for text in inputs},
    )


def test_parse_date_accepts_only_valid_complete_dates(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "  2024-02-29 x\ny", "2024-02-29T"], date(2024, 2, 29)
    )
    valid |= {
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date.max,
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024",
        "2024-2-9",
        "2024-02-29x",
        "2024-02-29\n",
        None,
    ]
    check(spark, parsing.parse_date("text"), valid | dict.fromkeys(invalid))


def test_parse_date_supports_custom_format(spark):
    cases = {"31/10/2024": date(2024, 10, 31), "30/02/2024": None, "2024-10-31": None}
    check(spark, parsing.parse_date("text", "dd/MM/yyyy"), cases)


def test_calendar_columns_match_standard_library_over_forty_years(spark):
    dates = [date(1990, 1, 1) + timedelta(offset) for offset in range(14610)]
    df = make_df(spark, "day", [(day,) for day in dates])
    expected = [
        (day, day.year, (day.month + 2) // 3, day.month, f"{day:%B}", int(f"{day:%W}"))
        + (day.weekday(), f"{day:%A}", day.isoweekday() > 5)
        for day in dates
    ]
    assert collect_tuples(df.withColumns(calendar.calendar_columns("day"))) == expected


def test_weeks_start_on_monday_across_year_boundaries(spark):
    cases = {"2025-01-05": date(2024, 12, 30), "2025-01-06": date(2025, 1, 6)}
    check(spark, calendar.week_start(parsing.parse_date("text")), cases)


def test_age_group_lower_bounds_are_inclusive(spark):
    age_groups = {
        "-1": "Under 18",
        "17.9": "Under 18",
        "18": "18-24",
        "24.9": "18-24",
        "25": "25-34",
    }
    age_groups |= {"35": "35-44", "45": "45-54", "55": "55+", "230": "55+"}
    unknown = dict.fromkeys(["abc", "NaN", None], "Unknown")
    check(spark, labels.age_group(parsing.parse_double("text")), age_groups | unknown)


def test_channel_name_supports_custom_mapping(spark):
    codes_df = make_df(spark, "sales_channel", [(1,), (2,), (3,), (None,)])
    names_df = codes_df.select(
        labels.channel_name(), labels.channel_name(names={3: "Phone"})
    )
    assert collect_tuples(names_df) == [
        ("Online", "Unknown"),
        ("In-Store", "Unknown"),
        ("Unknown", "Phone"),
        ("Unknown", "Unknown"),
    ]


@pytest.mark.parametrize(
    "total, count, mean",
    [
        ("4.9999", 100_000, 0.0),
        ("5.0000", 100_000, 0.0001),
        ("-0.0001", 2, -0.0001),
        ("49999999.9999", 10**12, 0.0),
    ],
)
def test_rounded_mean_avoids_double_rounding(spark, total, count, mean):
    df = make_df(spark, "total count", [(Decimal(total), count)])
    assert df.select(money.rounded_mean("total", "count")).first()[0] == mean


def test_safe_divide_returns_null_for_zero_or_null_divisor(spark):
    df = make_df(spark, "divisor", [(0,), (None,), (4,)])
    ratios_df = df.select(money.safe_divide(lit(1), col("divisor")))
    assert collect_tuples(ratios_df) == [(None,), (None,), (0.25,)]
