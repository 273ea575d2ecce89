"""Calendar attributes of a date, independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    dayofyear,
    element_at,
    floor,
    lit,
    month,
    quarter,
    trunc,
    year,
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def month_name(date_col: Column | str) -> Column:
    return element_at(lit(list(MONTH_NAMES)), month(date_col))


def month_start(date_col: Column | str = "transaction_date") -> Column:
    return trunc(date_col, "month").alias("month_start")


def week_start(date_col: Column | str = "transaction_date") -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date_col, F.weekday(date_col)).alias("week_start")


def month_number(date_col: Column | str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return year(date_col) * 12 + month(date_col)


def monday_week(date_col: Column | str) -> Column:
    """Return the non-ISO week number (0-53), where week 1 starts on the year's first Monday."""
    return floor((dayofyear(date_col) + 6 - F.weekday(date_col)) / 7).cast("int")


def calendar_columns(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name. Monday is day 0."""
    weekday = F.weekday(date_col)
    return {
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "month_name": month_name(date_col),
        "week": monday_week(date_col),
        "day_of_week": weekday,
        "day_name": element_at(lit(list(DAY_NAMES)), weekday + 1),
        "is_weekend": weekday >= DAY_NAMES.index("Saturday"),
    }
