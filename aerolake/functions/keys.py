"""Sensor ids from message keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed integer with an optional fractional part, padded by
# white space; the fraction is dropped.
_ID_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def sensor_id_from_text(text: Column) -> Column:
    """Sensor id from its decimal text: INT, or null when it is not one.

    ``" 4021"`` and ``"12.0"`` give 4021 and 12; ``"abc"``, ``""`` and
    values outside the INT range give null.
    """
    digits = F.regexp_extract(text, _ID_TEXT, 1)
    return F.when(text.rlike(_ID_TEXT), digits.try_cast("int"))


def sensor_id_from_key(key: Column) -> Column:
    """Sensor id from a binary message key holding UTF-8 decimal text."""
    return sensor_id_from_text(key.cast("string"))
