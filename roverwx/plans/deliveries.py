"""What newer deliveries changed: in the readings of a file, in the consolidated tables, and in the files behind each sol."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roverwx import defaults as D
from roverwx.functions.clock import parse_clock
from roverwx.functions.units import as_double
from roverwx.plans import consolidate as cons
from roverwx.plans.archive import ANCHOR_OF_LEVEL, COMPANIONS_OF_LEVEL, discover_files
from roverwx.plans.optimize import stored_sol


def version_changes(product_files: DataFrame, raw: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Every outdated file against the newest one of its folder, sol and sensor, by clock and column.

    ``raw`` holds the raw rows of each level by sensor.  Where a file repeats a
    clock, its greatest value there counts.
    """
    files = discover_files(product_files, keep=("file_name",))
    newest = files.groupBy("dir", "sol", "level", "sensor").agg(F.max(F.struct("file_name", "path")).alias("newest"))
    pairs = files.join(newest, ["dir", "sol", "level", "sensor"]).where("path != newest.path").select(
        "level", "sensor", F.col("path").alias("old_path"), F.col("newest.path").alias("new_path"))
    parts = []
    for level, tables in raw.items():
        for sensor, rows in tables.items():
            own = pairs.where((F.col("level") == level) & (F.col("sensor") == sensor)).select("old_path", "new_path")
            columns = [c for c, kind in rows.dtypes if kind == "double"]
            value = lambda c: F.when(as_double(c) < D.MISSING_SENTINEL, F.col(c))
            read = lambda side: rows.join(own.select("old_path", F.col(f"{side}_path").alias("path")), "path").select(
                "old_path", parse_clock(F.col("SCLK")).alias("clock"), *[value(c).alias(f"{side}_{c}") for c in columns])
            both = read("old").unionByName(read("new"), allowMissingColumns=True).where("clock is not null")
            ticks = both.groupBy("old_path", "clock").agg(*[F.max(c).alias(c) for c in both.columns if c not in ("old_path", "clock")])

            def compared(c: str) -> Column:
                old, new = F.col(f"old_{c}"), F.col(f"new_{c}")
                apart = F.abs(new - old)
                return F.struct(
                    F.count(apart).alias("n_both"), F.count_if(old.isNotNull() & new.isNull()).alias("n_old_only"),
                    F.count_if(new.isNotNull() & old.isNull()).alias("n_new_only"), F.count_if(apart > 0).alias("n_changed"),
                    F.avg(apart).alias("mean_abs_change"), F.max(apart).alias("max_abs_change")).alias(c)

            found = own.join(ticks.groupBy("old_path").agg(*[compared(c) for c in columns]), "old_path", "left")
            parts.append(found.select("old_path", "new_path", F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("found")) for c in columns]))))
    counts = [F.coalesce(F.col(f"found.{c}"), F.lit(0)).alias(c) for c in ("n_both", "n_old_only", "n_new_only", "n_changed")]
    return reduce(DataFrame.union, parts).select("old_path", "column_name", "new_path", *counts, "found.mean_abs_change", "found.max_abs_change")


def delivery_impact(product_files: DataFrame, typed_rows: Callable[[DataFrame], DataFrame], since: str) -> DataFrame:
    """Sols of a consolidated table whose rows the files delivered from ``since`` on changed.

    ``typed_rows`` gives the table's rows, with their folder ``dir``, that a
    listing leads to.  Only folders with such a delivery are consolidated a
    second time, without it; all others have the same rows before and after.
    """
    late = F.col("modified_at") >= F.lit(since).cast("timestamp_ntz")
    touched = product_files.where(late).select("dir").distinct()
    after = typed_rows(product_files).join(touched.withColumn("_late", F.lit(1)), "dir", "left").withColumns(
        {"_after": F.lit(1), "_before": F.when(F.col("_late").isNull(), 1).otherwise(0)}).drop("_late")
    before = typed_rows(product_files.where(~late).join(touched, "dir", "left_semi")).withColumns({"_after": F.lit(0), "_before": F.lit(1)})
    rows = after.unionByName(before).drop("dir")
    numbers = {c: F.when(~F.isnan(c), F.col(c)) for c, kind in rows.dtypes if kind in ("float", "double")}
    each = rows.withColumns(numbers).groupBy(*[c for c in rows.columns if c not in ("_after", "_before")]).agg(
        F.sum("_before").alias("before"), F.sum("_after").alias("after"))
    more = F.col("after") - F.col("before")
    sols = each.groupBy(F.col("sol").cast("int").alias("sol")).agg(
        F.sum("before").alias("n_before"), F.sum("after").alias("n_after"),
        F.sum(F.greatest(more, F.lit(0))).alias("n_added"), F.sum(F.greatest(-more, F.lit(0))).alias("n_removed"))
    status = F.when(F.col("n_before") == 0, "new").when(F.col("n_after") == 0, "gone").otherwise("changed")
    return sols.where("n_added + n_removed > 0").select("sol", status.alias("status"), "n_before", "n_after", "n_added", "n_removed")


def chosen_files(product_files: DataFrame, level: str) -> DataFrame:
    """Per anchor the files that consolidation reads for it: ``(anchor_path, sol, paths, fingerprint)``.

    The fingerprint changes when another companion is chosen, or when the
    listing shows a new size, time or header for one of the files.
    """
    anchors = cons.find_anchors(product_files, level, ANCHOR_OF_LEVEL[level])
    companions = cons.choose_companions(product_files, anchors, level, COMPANIONS_OF_LEVEL[level])
    files = anchors.select("anchor_path", "sol_text", F.col("anchor_path").alias("path")).union(
        companions.where("companion_path is not null").select("anchor_path", "sol_text", "companion_path"))
    state = product_files.select("path", F.xxhash64("path", "bytes", "modified_at", "header").alias("_state"))
    return files.join(state, "path").groupBy("anchor_path", stored_sol("sol_text").alias("sol")).agg(
        F.collect_set("path").alias("paths"), F.xxhash64(F.sort_array(F.collect_list("_state"))).alias("fingerprint"))


def files_to_merge(chosen: DataFrame, merged: DataFrame | None) -> DataFrame:
    """The files ``(path)`` of all sols whose anchors differ from those ``merged`` before (None: all files).

    A merge replaces whole sols, so an anchor that did not change is read
    again when another one of its sol did.
    """
    if merged is not None:
        before = merged.select("anchor_path", F.col("sol").alias("_sol"), F.col("fingerprint").alias("_before"))
        sols = chosen.join(before, "anchor_path", "full").where(~F.col("fingerprint").eqNullSafe(F.col("_before"))).select(
            F.coalesce("sol", "_sol").alias("sol")).distinct()
        chosen = chosen.join(sols, "sol", "left_semi")
    return chosen.select(F.explode("paths").alias("path")).distinct()
