"""Value rules: numeric text to numbers, finiteness and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or exponent notation, optionally signed, as the older archiver
# wrote values (7.7197986, 7.700e+00); NaN, infinity and other words excluded.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def to_float(text: Column) -> Column:
    """A JSON number, or decimal or exponent text, as a 32-bit float; null otherwise."""
    return F.when(text.rlike(_DECIMAL_TEXT) & finite(text.try_cast("float")), text.try_cast("float"))


def to_double(text: Column) -> Column:
    """A JSON number, or decimal or exponent text, as a double; null otherwise."""
    return F.when(text.rlike(_DECIMAL_TEXT) & finite(text.try_cast("double")), text.try_cast("double"))


def number(x: Column) -> Column:
    """``x`` where it is finite; null for NaN and infinity."""
    return F.when(finite(x), x)


def finite(x: Column) -> Column:
    """True when ``x`` is a non-null, finite number."""
    # NaN counts as greater than infinity.  One comparison works out x once, however costly it is.
    return F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))


def round_value(x: Column, scale: int = 2) -> Column:
    """Round half to even at ``scale`` decimals, from the widened value."""
    return F.bround(x.cast("double"), scale)
