"""Streaming versions of the daily pressure cycle and per-sol coverage.

Both keep per-sol sums and counts in streaming state; the published result is
derived from the current per-sol values, so a sol can enter or leave the
pressure cycle as later rows move its mean across the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roverwx import defaults as D
from roverwx.functions.units import as_double
from roverwx.operators.reshape import unpivot_counts
from roverwx.operators.seasons import label_seasons
from roverwx.streaming.rollup import run_rollup


def pressure_cycle(derived_stream: DataFrame, calendar: DataFrame, state_dir: str,
                   limit: float = D.PRESSURE_DAILY_MEAN_LIMIT) -> DataFrame:
    """The daily pressure cycle after all derived rows that have arrived so far."""
    p = as_double("PRESSURE")
    current = run_rollup(derived_stream, [F.col("sol").cast("int").alias("sol")], [F.sum(p).alias("total"), F.count(p).alias("n")], state_dir)
    means = current.where(F.col("n") > 0).select("sol", (F.col("total") / F.col("n")).alias("mean_pressure"), "n")
    return label_seasons(means.where(F.col("mean_pressure") < limit), calendar, how="left").select("sol", "season", "mean_pressure", "n")


def coverage(derived_stream: DataFrame, state_dir: str, columns: list[str] = D.DERIVED_MEASUREMENTS) -> DataFrame:
    """Per-sol sensor coverage after all derived rows that have arrived so far."""
    current = run_rollup(derived_stream, [F.col("sol").cast("int").alias("sol")],
                         [F.count(F.lit(1)).alias("n_rows"), *[F.count(as_double(c)).alias(c) for c in columns]], state_dir)
    long = unpivot_counts(current, ["sol", "n_rows"], columns)
    return long.select("sol", "column_name", "n_rows", "n_present", (F.lit(100.0) * F.col("n_present") / F.col("n_rows")).alias("pct"))
