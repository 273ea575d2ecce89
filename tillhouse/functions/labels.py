"""Business labels for ages and sales channels."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

UNKNOWN = "Unknown"

# Age bands as (label, exclusive upper bound) pairs.
AGE_BANDS = (
    ("Under 18", 18),
    ("18-24", 25),
    ("25-34", 35),
    ("35-44", 45),
    ("45-54", 55),
    ("55+", math.inf),
)

# Display names for the channel codes in the transaction source.
ONLINE = "Online"
IN_STORE = "In-Store"
CHANNEL_NAMES = {1: ONLINE, 2: IN_STORE}


def age_group(age: Column, bands: Sequence[tuple[str, float]] = AGE_BANDS) -> Column:
    """Return the first band whose upper bound exceeds ``age``, or ``Unknown`` for a null age."""
    return coalesce(
        *(when(age < upper_bound, label) for label, upper_bound in bands), lit(UNKNOWN)
    )


def channel_name(
    code_col: str = "sales_channel", names: Mapping[int, str] = CHANNEL_NAMES
) -> Column:
    """Map a channel code to its name, or to ``Unknown`` if it is null or unmapped."""
    cases = (when(col(code_col) == code, name) for code, name in names.items())
    return coalesce(*cases, lit(UNKNOWN)).alias("channel_name")
