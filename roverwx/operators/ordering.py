"""Global positions and consecutive differences without a single-task window.

A window with no partition (or one partitioned by a hot key such as a campaign
sol) sends every row through one task.  These operators keep the work spread:

* ``with_positions`` sorts with range partitioning, counts rows per sorted
  partition (a table with one row per partition), turns the counts into
  offsets, and numbers rows as offset plus index inside the partition.
* ``consecutive_gaps`` buckets each group's values by a fixed width, pairs
  neighbours inside each (group, bucket) with a window, and stitches bucket
  boundaries with a second, much smaller window over per-bucket extremes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roverwx.session import require_checkpoint_dir


def with_positions(df: DataFrame, order_by: list[Column], name: str = "pos") -> DataFrame:
    """Adds a 1-based position in ``order_by`` order; ties are numbered in any order.

    The sorted rows are checkpointed to the shared checkpoint folder so the
    per-partition counts and the numbered rows come from the same layout, even
    if an executor is lost between the two passes.
    """
    require_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + local + 1).cast("long")).drop("_pid", "_mid", "_off")


def consecutive_gaps(df: DataFrame, keys: list[str], value: str, min_gap: float,
                     bucket_width: float = 3600.0) -> DataFrame:
    """``(keys, gap_start, gap_end, gap_seconds)`` for neighbouring distinct values more
    than ``min_gap`` apart inside each group."""
    v = F.col(value)
    distinct = df.where(v.isNotNull()).select(*keys, v.alias("_v")).distinct()
    distinct = distinct.withColumn("_b", F.floor(F.col("_v") / bucket_width).cast("long"))
    inner_w = Window.partitionBy(*keys, "_b").orderBy("_v")
    inner = distinct.select(*keys, F.lag("_v").over(inner_w).alias("gap_start"), F.col("_v").alias("gap_end"))
    inner = inner.where(F.col("gap_start").isNotNull())

    ends = distinct.groupBy(*keys, "_b").agg(F.min("_v").alias("_first"), F.max("_v").alias("_last"))
    across_w = Window.partitionBy(*keys).orderBy("_b")
    across = ends.select(*keys, F.lag("_last").over(across_w).alias("gap_start"), F.col("_first").alias("gap_end"))
    across = across.where(F.col("gap_start").isNotNull())

    pairs = inner.unionByName(across)
    gaps = pairs.withColumn("gap_seconds", F.col("gap_end") - F.col("gap_start"))
    return gaps.where(F.col("gap_seconds") > min_gap)
