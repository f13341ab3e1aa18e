"""Spacecraft clock text.

Product files carry the clock as text: integers, decimals, exponent form,
padded with white space, or missing.  The clock is the join key between
sensors, so it is read as a 64-bit double (single precision would merge
neighbouring ticks near 6.7e8 seconds).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent number, optionally signed.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trimmed(text: Column) -> Column:
    """Text without leading or trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_number_text(text: Column) -> Column:
    """True when the trimmed text is a decimal or exponent number; null for null."""
    return trimmed(text).rlike(NUMBER_PATTERN)


def parse_clock(text: Column) -> Column:
    """The clock as a double; null when the text is null or not a number."""
    t = trimmed(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_bad_clock(text: Column) -> Column:
    """True for a non-null clock text that is not a number."""
    return text.isNotNull() & ~F.coalesce(is_number_text(text), F.lit(False))
