"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space; ``bytes.split()`` cuts at the same six characters.
GAP = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order, as an array; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP, -1), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` in one struct."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def with_results(df: DataFrame, row: str, names: list[str]) -> DataFrame:
    """Unpack the struct column ``row`` and add the result columns ``names``.

    Operators carry whole input rows in one struct, so no input column can
    clash with theirs; a result replaces an input column of its name.
    """
    kept = [f for f in df.schema[row].dataType.names if f.lower() not in {n.lower() for n in names}]
    return df.select(*[F.col(row)[f].alias(f) for f in kept], *names)
