"""Unit conversions and numeric helpers, all in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roverwx.defaults import KELVIN_OFFSET, MISSING_SENTINEL


def as_double(c: Column | str) -> Column:
    """A measurement as double with NaN read as missing."""
    col = F.col(c) if isinstance(c, str) else c
    d = col.cast("double")
    return F.when(~F.isnan(d), d)


def kelvin_to_celsius(c: Column | str) -> Column:
    return as_double(c) - F.lit(KELVIN_OFFSET)


def clear_sentinel(c: Column | str, sentinel: float = MISSING_SENTINEL) -> Column:
    """Null where the value equals the missing-value sentinel."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (col != F.lit(sentinel)), col)


def below_in_type(c: Column | str, bound: float, type_name: str = "float") -> Column:
    """``c < bound`` with the bound cast to the column's own type first."""
    col = F.col(c) if isinstance(c, str) else c
    return col < F.lit(bound).cast(type_name)


def above_in_type(c: Column | str, bound: float, type_name: str = "float") -> Column:
    """``c > bound`` with the bound cast to the column's own type first.

    A single-precision 0.1 is larger than the double 0.1, so comparing in
    double would keep readings equal to the floor.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col > F.lit(bound).cast(type_name)
