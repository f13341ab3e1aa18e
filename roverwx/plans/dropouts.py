"""Where readings are lost between the archive and the consolidated derived table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roverwx import defaults as D
from roverwx.functions.clock import parse_clock
from roverwx.functions.units import as_double, clear_sentinel
from roverwx.plans.archive import discover_files
from roverwx.plans.consolidate import DERIVED_FIELDS, derived_files, match_companions


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def dropout_files(product_files: DataFrame, raw: dict[str, DataFrame], derived: DataFrame) -> DataFrame:
    """Per sol and companion sensor, how far its files get: listed, chosen, usable, with readings.

    ``status`` names the first step that none of them passes.
    """
    by = ["sol", "sensor"]
    listed = discover_files(product_files).where((F.col("level") == "DER") & F.col("sensor").isin(D.DERIVED_COMPANIONS))
    matched = match_companions(product_files).where(F.col("sensor").isin(D.DERIVED_COMPANIONS))
    chosen = matched.where(F.col("companion_path").isNotNull()).select(*by, F.col("companion_path").alias("path")).distinct()
    _, checked, _ = derived_files(product_files, raw)
    bad = checked.where(F.col("reason").isNotNull()).select("path", F.lit(True).alias("bad")).distinct()

    def readings(sensor: str) -> DataFrame:
        values = [as_double(clear_sentinel(c)) if sensor == "WS" else as_double(c) for c in DERIVED_FIELDS[sensor]]
        return raw[sensor].groupBy("path").agg(F.count(F.coalesce(*values)).alias("readings"))

    files = chosen.join(bad, "path", "left").join(_union([readings(s) for s in D.DERIVED_COMPANIONS]), "path", "left")
    usable = F.col("bad").isNull()
    counts = files.groupBy(*by).agg(
        F.count("*").alias("n_chosen"), F.count_if(usable).alias("n_usable"), F.sum(F.when(usable, F.col("readings"))).alias("n_readings"))
    sols = derived.select(F.col("sol").cast("int").alias("sol")).union(matched.select("sol")).where("sol >= 0").distinct()
    grid = sols.select("sol", F.explode(F.array(*[F.lit(s) for s in D.DERIVED_COMPANIONS])).alias("sensor"))
    joined = grid.join(listed.groupBy(*by).agg(F.count("*").alias("n_listed")), by, "left").join(counts, by, "left")
    steps = {"n_listed": "never_delivered", "n_chosen": "no_anchor", "n_usable": "rejected", "n_readings": "no_readings"}
    status = F.coalesce(*[F.when(F.col(c) == 0, F.lit(name)) for c, name in steps.items()], F.lit("usable"))
    return joined.fillna(0, list(steps)).select(*by, *steps, status.alias("status"))


def lost_readings(product_files: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """Per companion file used in consolidation, its readings without an anchor tick and the ticks without a reading.

    Clocks are counted on both sides and the counts added up by clock, so
    repeated clocks and long files never multiply rows.
    """
    _, checked, kept = derived_files(product_files, raw)
    used = checked.where(F.col("reason").isNull() & F.col("sensor").isin(D.DERIVED_COMPANIONS)).join(
        kept.select("anchor_path"), "anchor_path", "left_semi").select("anchor_path", "sensor", F.col("path").alias("companion_path"))

    def clocks(sensor: str) -> DataFrame:
        return raw[sensor].groupBy("path", parse_clock(F.col("SCLK")).alias("clock")).agg(F.count("*").alias("n"))

    companions = _union([clocks(s) for s in D.DERIVED_COMPANIONS]).join(used, F.col("path") == F.col("companion_path")).select(
        "anchor_path", "sensor", "clock", F.col("n").alias("readings"), F.lit(0).alias("ticks"))
    anchors = clocks("ANCILLARY").join(used, F.col("path") == F.col("anchor_path")).select(
        "anchor_path", "sensor", "clock", F.lit(0).alias("readings"), F.col("n").alias("ticks"))
    by = ["anchor_path", "sensor"]
    counts = companions.union(anchors).groupBy(*by, "clock").agg(F.sum("readings").alias("readings"), F.sum("ticks").alias("ticks")).groupBy(*by).agg(
        F.sum("readings").alias("n_readings"), F.sum(F.when(F.col("ticks") == 0, F.col("readings")).otherwise(0)).alias("n_lost"),
        F.sum("ticks").alias("n_ticks"), F.sum(F.when(F.col("readings") == 0, F.col("ticks")).otherwise(0)).alias("n_ticks_empty"))
    return used.join(counts, by, "left").fillna(0, ["n_readings", "n_lost", "n_ticks", "n_ticks_empty"]).select(
        *by, "companion_path", "n_readings", "n_lost", (100 * F.col("n_lost") / F.nullif("n_readings", F.lit(0))).alias("pct_lost"), "n_ticks", "n_ticks_empty")
