"""Encode article ids as 32-bit integers for cheaper shuffles and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lpad,
    monotonically_increasing_id,
    when,
)

from tillhouse.operators.lookup import keys_fit_broadcast
from tillhouse.sources.scratch import materialize

# An id with this many digits fits in a 32-bit integer if it starts with 0 or 1.
_ID_DIGITS = 10


def _parse_numeric_id(name: str) -> Column:
    fits_int = col(name).rlike(rf"\A[01][0-9]{{{_ID_DIGITS - 1}}}\z")
    return when(fits_int, col(name).try_cast("int"))


class IdEncoder:
    """Reversibly encode a column of string ``ids`` as unique integers.

    Zero-padded numeric ids are cast directly, which avoids a shuffle. All other ids get negative
    codes from a broadcast lookup table. If that table is too large to broadcast, all ids remain
    strings. The encoding is not guaranteed to preserve sort order.
    """

    def __init__(self, ids: DataFrame):
        unparsed_ids = materialize(
            ids.toDF("id").where(_parse_numeric_id("id").isNull()).distinct()
        )
        self._listed = None
        if keys_fit_broadcast(unparsed_ids):
            code = (-1 - monotonically_increasing_id()).cast("int")
            self._listed = materialize(
                unparsed_ids.coalesce(1).withColumn("number", code)
            )

    def encode(self, rows: DataFrame, name: str) -> DataFrame:
        """Encode column ``name`` as integers. Every value must be among the encoder's ``ids``."""
        if self._listed is None:
            return rows
        return _replace(
            rows, name, self._listed.select("id", "number"), _parse_numeric_id(name)
        )

    def decode(self, rows: DataFrame, *names: str) -> DataFrame:
        """Decode the columns in ``names`` back to their original ids."""
        if self._listed is None:
            return rows
        for name in names:
            padded_id = lpad(col(name).cast("string"), _ID_DIGITS, "0")
            rows = _replace(rows, name, self._listed.select("number", "id"), padded_id)
        return rows


def _replace(
    rows: DataFrame, name: str, mapping: DataFrame, fallback: Column
) -> DataFrame:
    joined = rows.join(broadcast(mapping.toDF(name, "_listed")), name, "left")
    return joined.withColumn(name, coalesce("_listed", fallback)).select(rows.columns)
