"""Data-quality and inspection jobs over the stored tables.

They answer "what is in the tables": schema and completeness profiles, column
extremes, coverage per sol, repeated clock ticks, clock gaps, sols present in
only one table, row counts per season, and the merged observation table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roverwx import defaults as D
from roverwx.functions.units import as_double, kelvin_to_celsius
from roverwx.operators.ordering import consecutive_gaps
from roverwx.operators.reshape import unpivot_channels, unpivot_counts
from roverwx.operators.clockless import in_every_lane, in_one_lane, is_spare, same_lane
from roverwx.operators.sampling import sample_rows
from roverwx.operators.seasons import label_seasons, seasons

NUMERIC = (T.DoubleType, T.FloatType, T.ShortType, T.IntegerType, T.LongType, T.ByteType, T.DecimalType)


def profile_table(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, n_rows, n_non_null)`` for every column, in one pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                               F.lit(f.dataType.simpleString()).alias("data_type"),
                               F.col(f"_c{i}").alias("n_non_null")) for i, f in enumerate(fields)])
    out = counts.select(F.col("_rows").alias("n_rows"), F.inline(cells))
    return out.select("position", "column_name", "data_type", "n_rows", "n_non_null")


def column_extremes(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, n_non_null, min_value, max_value)`` for every numeric column."""
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
        agg = df.agg(*[F.struct(F.count(c).alias("n"), F.min(c).cast("double").alias("lo"),
                                F.max(c).cast("double").alias("hi")).alias(f"_s{i}")
                       for i, c in enumerate(cols)])
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_s{i}.n").alias("n_non_null"),
                                   F.col(f"_s{i}.lo").alias("min_value"), F.col(f"_s{i}.hi").alias("max_value"))
                          for i, c in enumerate(cols)])
        parts.append(agg.select(F.lit(name).alias("table_name"), F.inline(cells)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def coverage_by_sol(df: DataFrame, columns: list[str] = D.DERIVED_MEASUREMENTS) -> DataFrame:
    """``(sol, column_name, n_rows, n_present, pct)``: percent of each sol's rows carrying a column."""
    counts = df.groupBy(F.col("sol").cast("int").alias("sol")).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(as_double(c)).alias(c) for c in columns])
    long = unpivot_counts(counts, ["sol", "n_rows"], columns)
    return long.select("sol", "column_name", "n_rows", "n_present",
                       (F.lit(100.0) * F.col("n_present") / F.col("n_rows")).alias("pct"))


# Measurement columns each companion sensor fills in the derived table.
COMPANION_COLUMNS = {
    "PS": ["PRESSURE"],
    "RHS": ["LOCAL_RELATIVE_HUMIDITY", "HUMIDITY_LOCAL_TEMP"],
    "TIRS": D.TIRS_MEASUREMENTS,
    "WS": ["HORIZONTAL_WIND_SPEED", "WIND_DIRECTION"],
}


def sensor_dropouts(derived: DataFrame, sensors: dict[str, list[str]] = COMPANION_COLUMNS) -> DataFrame:
    """``(sol, sensor, n_ticks, n_missing, pct_missing, status)`` per sol and companion sensor.

    A tick misses a sensor when none of the sensor's columns holds a reading
    (NaN counts as missing).  ``status`` is ``absent`` when every tick of the
    sol misses it (no usable file was delivered, or the sensor was off all
    sol), ``partial`` when only some do (gaps inside a delivered file) and
    ``complete`` otherwise.  One aggregate per sol, so a sol holding a large
    share of the rows is reduced by map-side partial aggregation.
    """
    missing = {}
    for sensor, cols in sensors.items():
        none = F.lit(True)
        for c in cols:
            none = none & as_double(c).isNull()
        missing[sensor] = none
    counts = derived.groupBy(F.col("sol").cast("int").alias("sol")).agg(
        F.count(F.lit(1)).alias("n_ticks"), *[F.count_if(m).alias(s) for s, m in missing.items()])
    long = counts.unpivot(["sol", "n_ticks"], list(sensors), "sensor", "n_missing")
    n, m = F.col("n_ticks"), F.col("n_missing")
    status = F.when(m == n, F.lit("absent")).when(m > 0, F.lit("partial")).otherwise(F.lit("complete"))
    return long.select("sol", "sensor", "n_ticks", m.cast("long").alias("n_missing"),
                       (F.lit(100.0) * m / n).alias("pct_missing"), status.alias("status"))


def duplicate_ticks(df: DataFrame) -> DataFrame:
    """Clock ticks repeated within a sol: copies counted, distinct whole rows counted.

    Whole rows are compared by grouping on every column, so missing values
    are equal to each other; copies are pre-aggregated before the shuffle.
    """
    copies = df.where(F.col("SCLK").isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_m"))
    ticks = copies.groupBy(F.col("sol").cast("int").alias("sol"), "SCLK").agg(
        F.sum("_m").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    dup = ticks.where(F.col("n_rows") > 1)
    return dup.select("sol", "SCLK", "n_rows", "n_distinct", (F.col("n_distinct") == 1).alias("identical"))


def sols_in_one_table(derived: DataFrame, calibrated: DataFrame) -> DataFrame:
    """Sols with rows in exactly one of the two tables, with that table's row count."""
    d = derived.groupBy(F.col("sol").cast("int").alias("sol")).agg(F.count(F.lit(1)).alias("_d"))
    c = calibrated.groupBy(F.col("sol").cast("int").alias("sol")).agg(F.count(F.lit(1)).alias("_c"))
    j = d.join(c, "sol", "full").where(F.col("_d").isNull() | F.col("_c").isNull())
    return j.select("sol", F.when(F.col("_d").isNotNull(), "derived").otherwise("calibrated").alias("present_in"),
                    F.coalesce("_d", "_c").alias("n_rows"))


def season_row_counts(tables: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Rows and distinct sols of each table per season; empty seasons give zeros.

    Rows are first counted per sol, so the season join works on one row per sol.
    """
    parts = []
    for name, df in tables.items():
        per_sol = df.groupBy(F.col("sol").cast("int").alias("sol")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_sol.withColumn("table_name", F.lit(name)))
    per_sol = parts[0]
    for p in parts[1:]:
        per_sol = per_sol.unionByName(p)
    counted = label_seasons(per_sol, calendar).groupBy("table_name", "season", "ord").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_sols"))
    grid = seasons(calendar).select("season", "ord", F.explode(F.array(*[F.lit(n) for n in tables])).alias(
        "table_name"))
    out = grid.join(counted, ["table_name", "season", "ord"], "left")
    return out.select("table_name", "season", "ord",
                      F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                      F.coalesce("n_sols", F.lit(0)).cast("long").alias("n_sols"))


DERIVED_FUSED = D.DERIVED_MEASUREMENTS + ["LTST_datetime"]
CALIBRATED_FUSED = D.ATS_TEMPS + D.RDS_CHANNELS + ["LMST_ats_datetime", "LTST_ats_datetime", "LMST_rds",
                                                   "LTST_rds"]


def fused_observations(derived: DataFrame, calibrated: DataFrame) -> DataFrame:
    """Full outer join of the two tables on (clock, sol), missing clocks equal.

    Repeated keys multiply rows; the clock and sol come from whichever side has them.
    """
    # One row per sol, of which a smallint has at most 65,536.
    awaiting = derived.where(F.col("SCLK").isNull()).select(F.col("sol").alias("_asol"), F.lit(True).alias("_awaited")).distinct()
    d = derived.select(F.col("SCLK").alias("_dclk"), F.col("sol").alias("_dsol"), *DERIVED_FUSED)
    c = calibrated.select(F.col("SCLK").alias("_cclk"), F.col("sol").alias("_csol"), *CALIBRATED_FUSED)
    c = c.join(F.broadcast(awaiting), F.col("_csol").eqNullSafe(F.col("_asol")), "left")
    cond = F.col("_dclk").eqNullSafe(F.col("_cclk")) & F.col("_dsol").eqNullSafe(F.col("_csol")) & same_lane()
    j = in_one_lane(d, "_dclk").join(in_every_lane(c, "_cclk", F.col("_awaited")), cond, "full").where(~is_spare("_cclk", F.col("_awaited")))
    return j.select(F.coalesce("_dclk", "_cclk").alias("SCLK"), F.coalesce("_dsol", "_csol").alias("sol"),
                    *DERIVED_FUSED, *CALIBRATED_FUSED)


def rds_long(calibrated: DataFrame) -> DataFrame:
    """Radiation channels as one row per non-null reading, tagged by channel and orientation."""
    long = unpivot_channels(calibrated.select("sol", "SCLK", *D.RDS_CHANNELS))
    return long.select(F.col("sol").cast("int").alias("sol"), "SCLK", "channel", "orientation",
                       F.col("irradiance").cast("double").alias("irradiance"))


def daily_means_derived(derived: DataFrame, columns: list[str] = D.DERIVED_MEASUREMENTS) -> DataFrame:
    """Per sol mean (double) and non-null count of every measurement, and the sol's rows."""
    aggs = []
    for c in columns:
        aggs += [F.avg(as_double(c)).alias(f"mean_{c}"), F.count(as_double(c)).alias(f"n_{c}")]
    return derived.groupBy(F.col("sol").cast("int").alias("sol")).agg(F.count(F.lit(1)).alias("n_rows"), *aggs)


def _pooled(columns: list[str]) -> tuple:
    vals = [as_double(c) for c in columns]
    total = sum((F.coalesce(v, F.lit(0.0)) for v in vals), F.lit(0.0))
    count = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in vals), F.lit(0))
    return total, count


def daily_means_calibrated(calibrated: DataFrame) -> DataFrame:
    """Per sol mean air temperature (Celsius) and pooled mean sky and horizon irradiance."""
    sky_sum, sky_n = _pooled(D.RDS_TOP)
    hor_sum, hor_n = _pooled(D.RDS_LAT)
    t = kelvin_to_celsius("ATS_LOCAL_TEMP1")
    agg = calibrated.groupBy(F.col("sol").cast("int").alias("sol")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(t).alias("mean_temp_c"), F.count(t).alias("n_temp"),
        F.sum(sky_sum).alias("_ss"), F.sum(sky_n).cast("long").alias("n_sky"),
        F.sum(hor_sum).alias("_hs"), F.sum(hor_n).cast("long").alias("n_horizon"))
    return agg.select("sol", "n_rows", "mean_temp_c", "n_temp",
                      F.when(F.col("n_sky") > 0, F.col("_ss") / F.col("n_sky")).alias("mean_sky"), "n_sky",
                      F.when(F.col("n_horizon") > 0, F.col("_hs") / F.col("n_horizon")).alias("mean_horizon"),
                      "n_horizon")


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows by sol, clock (missing last), then every other column (missing first)."""
    rest = [c for c in df.columns if c not in ("sol", "SCLK")]
    order = [F.asc("sol"), F.asc_nulls_last("SCLK")] + [F.asc_nulls_first(c) for c in rest]
    return df.orderBy(*order).limit(n)


def distinct_ticks_approx(tables: dict[str, DataFrame], rsd: float = 0.02) -> DataFrame:
    """Exact rows and approximate distinct clock ticks per (table, sol), in bounded memory."""
    out = None
    for name, df in tables.items():
        part = df.groupBy(F.lit(name).alias("table_name"), F.col("sol").cast("int").alias("sol")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("SCLK", rsd).alias("n_ticks_approx"))
        out = part if out is None else out.unionByName(part)
    return out


def sampling_gaps(derived: DataFrame, min_gap: float = 60.0) -> DataFrame:
    """Gaps longer than ``min_gap`` seconds between consecutive distinct ticks of each sol."""
    d = derived.select(F.col("sol").cast("int").alias("sol"), "SCLK")
    return consecutive_gaps(d, ["sol"], "SCLK", min_gap).select("sol", "gap_start", "gap_end", "gap_seconds")


def sample_derived_rows(derived: DataFrame, n: int = D.DERIVED_SAMPLE_ROWS, seed: int = D.SEED) -> DataFrame:
    """A seeded uniform sample of ``n`` rows without replacement, all columns unchanged."""
    return sample_rows(derived, n, seed)
