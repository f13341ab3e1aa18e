"""Joins on the clock in which many rows have no clock.

Missing clocks match each other, so all such rows of a sol would meet in one
task.  They are spread over lanes instead: each left row goes into one lane,
and each right row into every lane, where it meets all left rows just once.
Rows with a clock stay in lane 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 32
LEFT, RIGHT = "_lane", "_lane_too"


def in_one_lane(df: DataFrame, clock: str) -> DataFrame:
    """The left side: rows without a clock in a lane that their values choose; equal rows share one."""
    lane = F.when(F.col(clock).isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(LANES))).otherwise(F.lit(0))
    return df.withColumn(LEFT, lane.cast("int"))


def in_every_lane(df: DataFrame, clock: str, awaited: Column | None = None) -> DataFrame:
    """The right side: rows without a clock in every lane.

    Outer joins that keep unmatched right rows say with ``awaited`` whether the
    left side has a row without a clock for this one.  If not, it stays in one
    lane; if so, ``is_spare`` tells its copies in lanes without left rows.
    """
    spread = F.col(clock).isNull() if awaited is None else F.col(clock).isNull() & awaited
    lanes = F.when(spread, F.sequence(F.lit(0), F.lit(LANES - 1))).otherwise(F.array(F.lit(0)))
    return df.withColumn(RIGHT, F.explode(lanes))


def same_lane() -> Column:
    return F.col(LEFT) == F.col(RIGHT)


def is_spare(clock: str, awaited: Column) -> Column:
    """After a full join: true for copies of a right row that met no left row in their lane but did in another."""
    return F.col(LEFT).isNull() & F.col(clock).isNull() & F.coalesce(awaited, F.lit(False))
