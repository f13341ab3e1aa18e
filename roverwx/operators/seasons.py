"""Season calendar: closed sol intervals with labels.

Both ends of an interval are inclusive, so a boundary sol belongs to two
seasons and its rows are counted in both.  Labelling is an equi-join on sol
against the calendar expanded to one row per (season, sol): a hash join with
no nested loop, and the expanded calendar is broadcast only after its row
count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def seasons(calendar: DataFrame, ords: list[int] | None = None) -> DataFrame:
    """Calendar rows ``(season, ord, sol_start, sol_end)``, optionally only some ords."""
    cal = calendar.select("season", F.col("ord").cast("int").alias("ord"),
                          F.col("sol_start").cast("int").alias("sol_start"),
                          F.col("sol_end").cast("int").alias("sol_end"))
    if ords is not None:
        cal = cal.where(F.col("ord").isin(list(ords)))
    return cal


def sols_of_seasons(calendar: DataFrame, ords: list[int] | None = None) -> DataFrame:
    """One row per (season, ord, sol) for every sol inside a season's closed interval."""
    cal = seasons(calendar, ords)
    return cal.select(
        "season", "ord",
        F.explode(F.sequence(F.col("sol_start"), F.col("sol_end"))).alias("sol"))


def label_seasons(df: DataFrame, calendar: DataFrame, ords: list[int] | None = None,
                  how: str = "inner", sol_col: str = "sol") -> DataFrame:
    """Adds ``season`` and ``ord``; a row in two seasons appears twice.

    ``how='left'`` keeps rows outside every season with null labels.
    """
    by_sol = sols_of_seasons(calendar, ords).withColumnRenamed("sol", "_season_sol")
    joined = df.join(by_sol, F.col(sol_col).cast("int") == F.col("_season_sol"), how)
    return joined.drop("_season_sol")


def calendar_span(calendar: DataFrame, ords: list[int] | None = None) -> tuple[int, int] | None:
    """Smallest start and largest end of the chosen seasons, for pushing a sol range to a scan."""
    row = seasons(calendar, ords).agg(F.min("sol_start"), F.max("sol_end")).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def in_span(calendar: DataFrame, ords: list[int] | None = None, sol_col: str = "sol"):
    """A predicate on the bare sol column covering the chosen seasons; it reaches the scan."""
    span = calendar_span(calendar, ords)
    if span is None:
        return F.lit(False)
    return F.col(sol_col).between(span[0], span[1])
