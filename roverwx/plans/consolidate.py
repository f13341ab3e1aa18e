"""Consolidation: join each sol's product files into one wide table per level.

Derived level: every ANCILLARY anchor file is left-joined on the clock to the
pressure (PS), humidity (RHS), thermal (TIRS) and wind (WS) files of its
folder and sol.  Calibrated level: every air-temperature (ATS) anchor is
full-outer-joined on the clock to the radiation (RDS) file of its folder and
sol.

How it runs on Spark:

1. The file listing picks anchors by name and, per anchor and sensor, the
   greatest-named companion in the same folder (an equi-join on folder over
   the listing, then a max per anchor and sensor).
2. Each chosen file is checked once: a null header is ``empty``, a header
   without ``SCLK`` is ``no_clock``, a missing required measurement is
   ``missing_column`` and any unreadable clock text is ``bad_clock``.  Bad
   clocks come from one aggregate per file over the raw rows.  Failed files
   form the rejects table.
3. Raw rows are tagged with their anchor by a join on path, and the anchor
   rows are joined to each companion on ``(anchor, clock)``; all joins share
   that key, so the anchor side is shuffled once.  Missing clocks match each
   other, and repeated companion ticks multiply rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roverwx import defaults as D
from roverwx.functions.clock import is_bad_clock, parse_clock
from roverwx.functions.names import header_names, manifest_columns, matches_product, sol_token
from roverwx.functions.names import PRODUCT_PATTERN
from roverwx.functions.units import clear_sentinel
from roverwx.operators.clockless import RIGHT, in_every_lane, in_one_lane, is_spare, same_lane
from roverwx.session import stored

# Measurement columns each derived product contributes.
DERIVED_FIELDS = {
    "PS": ["PRESSURE"],
    "RHS": ["LOCAL_RELATIVE_HUMIDITY", "HUMIDITY_LOCAL_TEMP"],
    "TIRS": D.TIRS_MEASUREMENTS,
    "WS": ["HORIZONTAL_WIND_SPEED", "WIND_DIRECTION"],
}
# Measurements whose absence rejects a derived file (TIRS needs any one of its three).
DERIVED_REQUIRED = {
    "ANCILLARY": ["SOLAR_ZENITHAL_ANGLE", "LTST"],
    "PS": ["PRESSURE"],
    "RHS": ["LOCAL_RELATIVE_HUMIDITY", "HUMIDITY_LOCAL_TEMP"],
    "WS": ["HORIZONTAL_WIND_SPEED", "WIND_DIRECTION"],
}
# A bad companion file drops its anchor; a bad TIRS file only loses its own columns.
ANCHOR_BREAKING = ["PS", "RHS", "WS"]

DERIVED_COLUMNS = ["SCLK", "LTST", "SOLAR_ZENITHAL_ANGLE"] + [c for s in ("PS", "RHS", "TIRS", "WS")
                                                              for c in DERIVED_FIELDS[s]] + ["sol"]
ATS_FIELDS = D.ATS_TEMPS + ["ATS_DIAG"]
RDS_FIELDS = D.RDS_CHANNELS + ["RDS_DIAG"]
CALIBRATED_COLUMNS = (["SCLK", "LMST_ats", "LTST_ats"] + ATS_FIELDS + ["LMST_rds", "LTST_rds"] + RDS_FIELDS
                      + ["sol"])

REJECT_COLUMNS = ["path", "sol", "sensor", "reason"]


@dataclass
class Consolidation:
    """Consolidated rows, rejected files, and the anchors that were found."""

    rows: DataFrame
    rejects: DataFrame
    anchors: DataFrame


def find_anchors(product_files: DataFrame, level: str, sensor: str, strict: bool = False) -> DataFrame:
    """Anchor files ``(anchor_path, dir, anchor_name, sol_text, header)``.

    By default any name matching ``*<level>_<sensor>*P*.CSV`` is an anchor;
    ``strict`` also requires the product-name form ``WE__<digits>...``.
    """
    name = F.col("file_name")
    if strict:
        cols = manifest_columns(name)
        cond = name.rlike(PRODUCT_PATTERN) & (cols["level"] == level) & (cols["sensor"] == sensor)
    else:
        cond = name.rlike(f"^.*{level}_{sensor}.*P.*\\.CSV$")
    return product_files.where(cond).select(
        F.col("path").alias("anchor_path"), "dir", F.col("file_name").alias("anchor_name"),
        sol_token(name).alias("sol_text"), "header")


def choose_companions(product_files: DataFrame, anchors: DataFrame, level: str,
                      sensors: list[str]) -> DataFrame:
    """Per anchor and sensor, the greatest-named candidate in the anchor's folder.

    A candidate's name starts with ``WE__<sol token>``, contains
    ``<level>_<sensor>``, then a ``P``, and ends in ``.CSV``.  Returns
    ``(anchor_path, dir, sol_text, sensor, companion_path, companion_name,
    companion_header, n_candidates)``; the companion is null when there is none.
    """
    a = anchors.select("anchor_path", "dir", "sol_text")
    # File names may go on after the sol token, so each file is offered under its first characters, as many as
    # the anchors' tokens have; a folder with files of many sols then joins sol by sol.
    lengths = sorted(r[0] for r in a.where(F.col("sol_text").isNotNull()).select(F.length("sol_text")).distinct().collect())
    cells = F.array(*[F.struct(F.lit(s).alias("sensor"), matches_product(F.col("file_name"), level, s).alias("_ok"))
                      for s in sensors])
    files = product_files.where(F.col("file_name").startswith("WE__")).select("dir", "path", "file_name", "header", F.inline(cells)).where("_ok")
    tokens = F.array_distinct(F.array(*[F.substring("file_name", 5, n) for n in lengths]).cast("array<string>"))
    cand = files.withColumn("sol_text", F.explode(tokens)).join(a, ["dir", "sol_text"])
    chosen = cand.groupBy("anchor_path", "sensor").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.max(F.struct("file_name", "path", "header")).alias("_c"))
    grid = a.select("anchor_path", "dir", "sol_text", F.explode(F.array(*[F.lit(s) for s in sensors])).alias("sensor"))
    out = grid.join(chosen, ["anchor_path", "sensor"], "left")
    return out.select("anchor_path", "dir", "sol_text", "sensor",
                      F.col("_c.path").alias("companion_path"), F.col("_c.file_name").alias("companion_name"),
                      F.col("_c.header").alias("companion_header"),
                      F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"))


def bad_clock_files(raw: dict[str, DataFrame]) -> DataFrame:
    """``(path, _bad_clock, _clockless)`` for every raw file: has it an unreadable clock text, and a row without a clock?"""
    union = None
    for df in raw.values():
        part = df.select("path", "SCLK")
        union = part if union is None else union.unionByName(part)
    return union.groupBy("path").agg((F.count_if(is_bad_clock(F.col("SCLK"))) > 0).alias("_bad_clock"),
                                    (F.count_if(parse_clock(F.col("SCLK")).isNull()) > 0).alias("_clockless"))


def reject_reason(header: Column, required: list[str] | None, any_of: list[str] | None,
                  bad_clock: Column) -> Column:
    """First failing check of a chosen file, or null when the file is usable."""
    names = header_names(header)
    reason = F.when(header.isNull(), F.lit("empty")).when(~F.array_contains(names, "SCLK"), F.lit("no_clock"))
    if required:
        missing = F.lit(False)
        for c in required:
            missing = missing | ~F.array_contains(names, c)
        reason = reason.when(missing, F.lit("missing_column"))
    if any_of:
        none = F.lit(True)
        for c in any_of:
            none = none & ~F.array_contains(names, c)
        reason = reason.when(none, F.lit("missing_column"))
    return reason.when(F.coalesce(bad_clock, F.lit(False)), F.lit("bad_clock"))


def _checked_files(anchors: DataFrame, chosen: DataFrame, bad: DataFrame, anchor_sensor: str,
                   required: dict[str, list[str]], any_of: dict[str, list[str]]) -> DataFrame:
    """Every chosen file ``(anchor_path, sensor, path, file_name, header, clockless, reason)``."""
    files = anchors.select("anchor_path", F.lit(anchor_sensor).alias("sensor"),
                           F.col("anchor_path").alias("path"), F.col("anchor_name").alias("file_name"),
                           "header")
    comp = chosen.where(F.col("companion_path").isNotNull()).select(
        "anchor_path", "sensor", F.col("companion_path").alias("path"),
        F.col("companion_name").alias("file_name"), F.col("companion_header").alias("header"))
    files = files.unionByName(comp).join(bad, "path", "left")
    reason = reject_reason(F.col("header"), None, None, F.col("_bad_clock"))
    for sensor in sorted({anchor_sensor, *required, *any_of}):
        r = reject_reason(F.col("header"), required.get(sensor), any_of.get(sensor), F.col("_bad_clock"))
        reason = F.when(F.col("sensor") == sensor, r).otherwise(reason)
    # One row per chosen file, read by both the rows and the rejects: written
    # out so the clock check over every raw row runs once.
    return stored(files.select("anchor_path", "sensor", "path", "file_name", "header", F.coalesce("_clockless", F.lit(False)).alias("clockless"),
                               reason.alias("reason")), "checked-files")


def _rejects(checked: DataFrame) -> DataFrame:
    bad = checked.where(F.col("reason").isNotNull())
    return bad.select("path", sol_token(F.col("file_name")).alias("sol"), "sensor", "reason").distinct()


def _masked(col: str, header: Column) -> Column:
    """The column only when the file's header names it."""
    return F.when(F.array_contains(header_names(header), col), F.col(col))


def derived_files(product_files: DataFrame, raw: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The derived anchors, every chosen file with its reject reason, and the anchors that consolidation keeps."""
    anchors = find_anchors(product_files, "DER", "ANCILLARY")
    chosen = choose_companions(product_files, anchors, "DER", D.DERIVED_COMPANIONS)
    checked = _checked_files(anchors, chosen, bad_clock_files(raw), "ANCILLARY", DERIVED_REQUIRED, {"TIRS": D.TIRS_MEASUREMENTS})
    broken = checked.where(F.col("reason").isNotNull() &
                           F.col("sensor").isin("ANCILLARY", *ANCHOR_BREAKING)).select("anchor_path")
    return anchors, checked, anchors.join(broken, "anchor_path", "left_anti")


def consolidate_derived(product_files: DataFrame, raw: dict[str, DataFrame]) -> Consolidation:
    """Derived consolidation: one wide row per anchor tick (plus repeats from companion ticks)."""
    anchors, checked, good_anchors = derived_files(product_files, raw)
    usable = checked.where(F.col("reason").isNull())

    anchor_rows = raw["ANCILLARY"].join(
        good_anchors.select(F.col("anchor_path").alias("path"), "anchor_path", "dir", "sol_text"), "path")
    rows = anchor_rows.select("anchor_path", "dir", "sol_text", parse_clock(F.col("SCLK")).alias("_clk"),
                              "LTST", F.col("SOLAR_ZENITHAL_ANGLE").cast("double").alias("SOLAR_ZENITHAL_ANGLE"))
    rows = in_one_lane(rows, "_clk")
    for sensor in D.DERIVED_COMPANIONS:
        files = usable.where(F.col("sensor") == sensor).select("anchor_path", "path", "header")
        fields = DERIVED_FIELDS[sensor]
        values = [_masked(c, F.col("header")).cast("double").alias(c) for c in fields]
        comp = raw[sensor].join(files, "path").select(
            F.col("anchor_path").alias("_a"), parse_clock(F.col("SCLK")).alias("_c"), *values)
        if sensor == "WS":
            comp = comp.select("_a", "_c", *[clear_sentinel(c).alias(c) for c in fields])
        cond = (F.col("anchor_path") == F.col("_a")) & F.col("_clk").eqNullSafe(F.col("_c")) & same_lane()
        rows = rows.join(in_every_lane(comp, "_c"), cond, "left").drop("_a", "_c", RIGHT)
    out = rows.select(F.col("_clk").alias("SCLK"), "LTST", "SOLAR_ZENITHAL_ANGLE",
                      *[c for s in ("PS", "RHS", "TIRS", "WS") for c in DERIVED_FIELDS[s]],
                      F.col("sol_text").alias("sol"), "dir", "anchor_path")
    return Consolidation(out, _rejects(checked), anchors)


def consolidate_calibrated(product_files: DataFrame, raw: dict[str, DataFrame]) -> Consolidation:
    """Calibrated consolidation: the union of ATS and RDS ticks of each anchor.

    Every column of the raw rows passes through.  A name that both sensors
    carry gets a suffix naming its side, also when a sol has no radiation
    file, so the table has one schema.
    """
    anchors = find_anchors(product_files, "CAL", "ATS")
    chosen = choose_companions(product_files, anchors, "CAL", D.CALIBRATED_COMPANIONS)
    bad = bad_clock_files(raw)
    checked = _checked_files(anchors, chosen, bad, "ATS", {}, {})
    usable = checked.where(F.col("reason").isNull())
    broken = checked.where(F.col("reason").isNotNull()).select("anchor_path")
    good_anchors = anchors.join(broken, "anchor_path", "left_anti").select("anchor_path", "dir", "sol_text")

    def fields(sensor: str, other: str, suffix: str) -> list[Column]:
        own = [c for c in raw[sensor].columns if c not in ("path", "SCLK")]
        return [F.col(c).alias(f"{c}_{suffix}" if c in raw[other].columns else c) for c in own]

    ats = raw["ATS"].withColumnRenamed("path", "anchor_path").join(good_anchors.select("anchor_path"), "anchor_path", "left_semi").select(
        "anchor_path", parse_clock(F.col("SCLK")).alias("_clk"), *fields("ATS", "RDS", "ats"))
    files = usable.where(F.col("sensor") == "RDS").select("anchor_path", "path").join(good_anchors.select("anchor_path"), "anchor_path", "left_semi")
    awaiting = usable.where((F.col("sensor") == "ATS") & F.col("clockless")).select("anchor_path", F.lit(True).alias("_awaited")).distinct()
    rds = raw["RDS"].join(files.join(awaiting, "anchor_path", "left"), "path").select(
        F.col("anchor_path").alias("_a"), parse_clock(F.col("SCLK")).alias("_c"), "_awaited", *fields("RDS", "ATS", "rds"))
    cond = (F.col("anchor_path") == F.col("_a")) & F.col("_clk").eqNullSafe(F.col("_c")) & same_lane()
    j = in_one_lane(ats, "_clk").join(in_every_lane(rds, "_c", F.col("_awaited")), cond, "full").where(~is_spare("_c", F.col("_awaited")))
    values = [c for c in ats.columns + rds.columns if c not in ("anchor_path", "_clk", "_a", "_c", "_awaited")]
    out = j.select(F.coalesce("_clk", "_c").alias("SCLK"), *values, F.coalesce("anchor_path", "_a").alias("anchor_path")).join(
        good_anchors.withColumnRenamed("sol_text", "sol"), "anchor_path")
    first = [c for c in CALIBRATED_COLUMNS if c in out.columns]
    return Consolidation(out.select(*first, *[c for c in values if c not in first], "dir", "anchor_path"), _rejects(checked), anchors)


def file_counts(product_files: DataFrame) -> DataFrame:
    """Anchor (ATS) and radiation (RDS) files found in the listing."""
    name = F.col("file_name")
    return product_files.agg(
        F.count_if(name.rlike(r"^.*CAL_ATS.*P.*\.CSV$")).alias("n_anchor_files"),
        F.count_if(name.rlike(r"^.*CAL_RDS.*P.*\.CSV$")).alias("n_radiation_files"))


def match_companions(product_files: DataFrame) -> DataFrame:
    """For every anchor of either level, the companion chosen for each sensor."""
    parts = []
    for level, anchor, sensors in (("DER", "ANCILLARY", D.DERIVED_COMPANIONS),
                                   ("CAL", "ATS", D.CALIBRATED_COMPANIONS)):
        anchors = find_anchors(product_files, level, anchor, strict=True)
        chosen = choose_companions(product_files, anchors, level, sensors)
        parts.append(chosen.select("anchor_path", F.col("sol_text").try_cast("double").try_cast("int").alias("sol"),
                                   "sensor", "companion_path", "n_candidates"))
    return parts[0].unionByName(parts[1])
