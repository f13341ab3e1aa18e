"""One clean row per clock tick from both stored tables, and a record of what was removed.

Equal rows are counted before ticks are formed, so a tick that was stored very
often is a few rows when its best row is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roverwx import defaults as D

TICK = ["sol", "SCLK"]


def _present(df: DataFrame) -> DataFrame:
    """``df`` with NaN as null in every number column but the clock."""
    numbers = {c: F.when(~F.isnan(c), F.col(c)) for c, kind in df.dtypes if kind in ("float", "double") and c != "SCLK"}
    return df.withColumns(numbers)


def _plausible(df: DataFrame, limit: float) -> Column:
    return (F.col("PRESSURE") > 0) & (F.col("PRESSURE") < limit)


def ranked_rows(df: DataFrame, limit: float = D.PRESSURE_READING_LIMIT) -> DataFrame:
    """Distinct cleaned rows of ``df`` with their number ``_n``, and their ``_rank`` and number of rows ``_all`` at the tick.

    First comes the row with the most measurements; ties go to the greatest,
    column by column.
    """
    clean = _present(df.where(F.col("SCLK").isNotNull() & ~F.isnan("SCLK")))
    if "PRESSURE" in df.columns:
        clean = clean.withColumn("PRESSURE", F.when(_plausible(clean, limit), F.col("PRESSURE")))
    measured = sum((F.col(c).isNotNull().cast("int") for c, kind in df.dtypes if kind == "float"), F.lit(0))
    copies = clean.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    tick = Window.partitionBy(*TICK)
    # One struct of all columns to order by would be a second copy of each row in the shuffle.
    best = F.row_number().over(tick.orderBy(F.desc(measured), *[F.desc(c) for c in df.columns if c not in TICK]))
    return copies.withColumns({"_rank": best, "_all": F.sum("_n").over(tick)})


def clean_observations(derived: DataFrame, calibrated: DataFrame) -> DataFrame:
    """One row per tick that either of two ``ranked_rows`` tables holds, with the number of rows each had there."""
    def chosen(ranked: DataFrame, count: str) -> DataFrame:
        return ranked.where("_rank = 1").withColumnRenamed("_all", count).drop("_n", "_rank")

    joined = chosen(derived, "n_derived").join(chosen(calibrated, "n_calibrated"), TICK, "full")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_derived", "n_calibrated")]
    return joined.select(*TICK, *counts, *[c for c in joined.columns if c not in (*TICK, "n_derived", "n_calibrated")])


def quarantined(name: str, df: DataFrame, ranked: DataFrame, limit: float = D.PRESSURE_READING_LIMIT) -> DataFrame:
    """What cleaning removes from the table ``name``: ``reason``, the ``row`` as JSON and how many times ``n``.

    Rows go for ``no_clock`` or as ``repeated_tick``; of rows with an
    ``implausible_pressure`` only that value goes.
    """
    timed = F.col("SCLK").isNotNull() & ~F.isnan("SCLK")
    reason = F.when(~timed, F.lit("no_clock"))
    if "PRESSURE" in df.columns:
        reason = reason.when(~F.isnan("PRESSURE") & ~_plausible(df, limit), F.lit("implausible_pressure"))
    spare = F.col("_n") - (F.col("_rank") == 1).cast("int")

    def record(rows: DataFrame, n: Column) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), *TICK, "reason", F.to_json(F.struct(*df.columns)).alias("row"), n.cast("long").alias("n"))

    gone = record(df.withColumn("reason", reason).where("reason IS NOT NULL"), F.lit(1))
    return gone.union(record(ranked.where(spare > 0).withColumn("reason", F.lit("repeated_tick")), spare))
