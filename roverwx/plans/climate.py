"""Climate summaries over the stored tables: seasonal statistics, daily ranges,
diurnal cycles, year-over-year comparisons and pressure glitches.

Season statistics pre-aggregate per sol (or per sol and value) before the
season join, so the join and the shuffle after it carry one row per sol
rather than one per reading, and a campaign sol with many readings is
reduced map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roverwx import defaults as D
from roverwx.functions.units import as_double, below_in_type, kelvin_to_celsius
from roverwx.operators import distributions as dist
from roverwx.operators.seasons import label_seasons, seasons

SUMMARY_VARIABLES = ["pressure", "temp_c", "humidity", "wind_speed"]


def _sol(df: DataFrame) -> DataFrame:
    return df.withColumn("sol", F.col("sol").cast("int"))


def _plausible_pressure(limit: float = D.PRESSURE_READING_LIMIT):
    p = as_double("PRESSURE")
    return F.when(below_in_type("PRESSURE", limit), p)


def season_box_summary(derived: DataFrame, calendar: DataFrame,
                       limit: float = D.PRESSURE_READING_LIMIT) -> DataFrame:
    """Box statistics of four variables per season over all rows (pressure below the limit)."""
    cells = F.array(
        F.struct(F.lit("PRESSURE").alias("variable"), _plausible_pressure(limit).alias("value")),
        *[F.struct(F.lit(c).alias("variable"), as_double(c).alias("value"))
          for c in ("LOCAL_RELATIVE_HUMIDITY", "SURFACE_TEMPERATURE", "HORIZONTAL_WIND_SPEED")])
    long = label_seasons(_sol(derived).select("sol", F.inline(cells)).where(F.col("value").isNotNull()), calendar)
    return dist.box_stats(long, ["season", "variable"], "value", bounded_groups=True)


def variable_histograms(derived: DataFrame, columns: list[str] = D.DERIVED_MEASUREMENTS,
                        bins: int = D.HISTOGRAM_BINS) -> DataFrame:
    """100-bin histogram of every measurement column over the whole table."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), as_double(c).alias("value")) for c in columns])
    long = derived.select(F.inline(cells)).where(F.col("value").isNotNull())
    return dist.histogram(long, ["column_name"], "value", bins, bounded_groups=True)


def _season_stats(per_sol: DataFrame, calendar: DataFrame, keys: list[str]) -> DataFrame:
    labelled = label_seasons(per_sol, calendar)
    return labelled.groupBy("season", "ord", *keys).agg(
        F.sum("_n").alias("n"), F.sum("_s").alias("_s"),
        F.min("_lo").alias("min_value"), F.max("_hi").alias("max_value"))


def _per_sol(df: DataFrame, variables: dict[str, Column]) -> DataFrame:
    """Count, sum and extremes of each variable per sol, from one pass over ``df``."""
    stats = {"_n": F.count, "_s": F.sum, "_lo": F.min, "_hi": F.max}
    per_sol = _sol(df).groupBy("sol").agg(*[
        F.struct(*[f(value).alias(name) for name, f in stats.items()]).alias(variable) for variable, value in variables.items()])
    return per_sol.select("sol", F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), *[F.col(v)[name].alias(name) for name in stats]) for v in variables])))


def seasonal_climate_summary(derived: DataFrame, calibrated: DataFrame, calendar: DataFrame,
                             limit: float = D.PRESSURE_READING_LIMIT) -> DataFrame:
    """Per season and variable: n, mean, min and max; pairs without values give n = 0."""
    per_sol = _per_sol(derived, {
        "pressure": _plausible_pressure(limit), "humidity": as_double("LOCAL_RELATIVE_HUMIDITY"),
        "wind_speed": as_double("HORIZONTAL_WIND_SPEED"),
    }).unionByName(_per_sol(calibrated, {"temp_c": kelvin_to_celsius("ATS_LOCAL_TEMP1")}))
    stats = _season_stats(per_sol, calendar, ["variable"])
    grid = seasons(calendar).select("season", "ord", F.explode(F.array(*[F.lit(v) for v in SUMMARY_VARIABLES]))
                                    .alias("variable"))
    out = grid.join(stats, ["season", "ord", "variable"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select("season", "ord", "variable", n.alias("n"),
                      F.when(n > 0, F.col("_s") / n).alias("mean"), "min_value", "max_value")


def diurnal_cycle(derived: DataFrame, calendar: DataFrame, limit: float = D.PRESSURE_READING_LIMIT) -> DataFrame:
    """Mean pressure, surface temperature and wind speed per season and solar hour."""
    d = _sol(derived).where(F.col("LTST_datetime").isNotNull())
    p, t, w = _plausible_pressure(limit), as_double("SURFACE_TEMPERATURE"), as_double("HORIZONTAL_WIND_SPEED")
    per_sol = d.groupBy("sol", F.hour("LTST_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(p).alias("_ps"), F.count(p).alias("_pn"),
        F.sum(t).alias("_ts"), F.count(t).alias("_tn"),
        F.sum(w).alias("_ws"), F.count(w).alias("_wn"))
    by_season = label_seasons(per_sol, calendar).groupBy("season", "hour").agg(
        F.sum("_rows").alias("n_rows"), *[F.sum(c).alias(c) for c in ("_ps", "_pn", "_ts", "_tn", "_ws", "_wn")])

    def mean(s, n):
        return F.when(F.col(n) > 0, F.col(s) / F.col(n))

    return by_season.select("season", F.col("hour").cast("int").alias("hour"), F.col("n_rows").cast("long"),
                            mean("_ps", "_pn").alias("mean_pressure"),
                            mean("_ts", "_tn").alias("mean_surface_temp"),
                            mean("_ws", "_wn").alias("mean_wind"))


def year_over_year_seasons(derived: DataFrame, calibrated: DataFrame, calendar: DataFrame,
                           limit: float = D.PRESSURE_READING_LIMIT) -> DataFrame:
    """Each season's mean pressure and air temperature in year 1 and year 2, and their difference."""
    per_sol = _per_sol(derived, {"pressure": _plausible_pressure(limit)}).unionByName(
        _per_sol(calibrated, {"temp_c": kelvin_to_celsius("ATS_LOCAL_TEMP1")}))
    pattern = r"^(.*) Year ([0-9]+)$"
    cal = seasons(calendar).withColumn("season_name", F.regexp_extract("season", pattern, 1)).withColumn(
        "year", F.regexp_extract("season", pattern, 2).try_cast("int"))
    years = cal.where(F.col("year").isin(1, 2))
    stats = _season_stats(per_sol, years.select("season", "ord", "sol_start", "sol_end"), ["variable"])
    stats = stats.join(F.broadcast(years.select("season", "season_name", "year")), "season")
    means = stats.groupBy("season_name").agg(*[
        F.max(F.when((F.col("variable") == var) & (F.col("year") == y) & (F.col("n") > 0),
                     F.col("_s") / F.col("n"))).alias(f"{name}_y{y}")
        for var, name in (("pressure", "pressure"), ("temp_c", "temp")) for y in (1, 2)])
    both = years.groupBy("season_name").agg(F.countDistinct("year").alias("_years")).where(F.col("_years") == 2)
    out = both.join(means, "season_name", "left")
    return out.select("season_name", "pressure_y1", "pressure_y2",
                      (F.col("pressure_y2") - F.col("pressure_y1")).alias("pressure_diff"),
                      "temp_y1", "temp_y2", (F.col("temp_y2") - F.col("temp_y1")).alias("temp_diff"))


def daily_temperature_range(calibrated: DataFrame) -> DataFrame:
    """Per sol min, max and range of air temperature in Celsius."""
    t = kelvin_to_celsius("ATS_LOCAL_TEMP1")
    agg = _sol(calibrated).groupBy("sol").agg(F.count(t).alias("n"), F.min(t).alias("min_temp_c"),
                                              F.max(t).alias("max_temp_c"))
    return agg.where(F.col("n") > 0).withColumn("range_c", F.col("max_temp_c") - F.col("min_temp_c"))


def daily_pressure_amplitude(derived: DataFrame, limit: float = D.PRESSURE_READING_LIMIT) -> DataFrame:
    """Per sol min, max and amplitude of pressures strictly between 0 and the limit."""
    p = as_double("PRESSURE")
    ok = F.when((p > 0) & below_in_type("PRESSURE", limit), p)
    agg = _sol(derived).groupBy("sol").agg(F.count(ok).alias("n"), F.min(ok).alias("min_pressure"),
                                           F.max(ok).alias("max_pressure"))
    return agg.where(F.col("n") > 0).withColumn("amplitude", F.col("max_pressure") - F.col("min_pressure"))


def daily_pressure_quantiles(derived: DataFrame, limit: float = D.PRESSURE_READING_LIMIT) -> DataFrame:
    """Per sol quartiles of pressures strictly between 0 and the limit."""
    p = as_double("PRESSURE")
    vals = _sol(derived).select("sol", F.when((p > 0) & below_in_type("PRESSURE", limit), p).alias("value"))
    return dist.quantiles(vals, ["sol"], "value")


def pressure_glitches(derived: DataFrame, limit: float = D.PRESSURE_READING_LIMIT) -> DataFrame:
    """Per sol counts of sentinel (at or above the limit), zero and missing pressures."""
    p = as_double("PRESSURE")
    agg = _sol(derived).groupBy("sol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(p >= limit).alias("n_sentinel"),
        F.count_if(p == 0).alias("n_zero"),
        F.count_if(p.isNull()).alias("n_null"))
    return agg.where(F.col("n_sentinel") + F.col("n_zero") > 0)


def season_temperature_percentiles(calibrated: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per season 1st, 50th and 99th percentiles of air temperature in Celsius."""
    t = _sol(calibrated).select("sol", kelvin_to_celsius("ATS_LOCAL_TEMP1").alias("value"))
    labelled = label_seasons(t.where(F.col("value").isNotNull()), calendar)
    return dist.quantiles(labelled, ["season"], "value", (0.01, 0.5, 0.99), ("p01", "p50", "p99"), bounded_groups=True)


def radiation_energy_balance(derived: DataFrame, calibrated: DataFrame) -> DataFrame:
    """Per sol mean net longwave (down - up) and mean sky irradiance over clock-matched pairs.

    Both sides are reduced to one row per (sol, clock) first; the pair
    counts and sums follow from the per-key counts, so repeated ticks never
    multiply rows.
    """
    up, down = as_double("UPWARD_LW_IRRADIANCE"), as_double("DOWNWARD_LW_IRRADIANCE")
    net = F.when(up.isNotNull() & down.isNotNull(), down - up)
    d = _sol(derived).where(F.col("SCLK").isNotNull()).groupBy("sol", "SCLK").agg(
        F.count(F.lit(1)).alias("_a"), F.sum(net).alias("_net_s"), F.count(net).alias("_net_n"))
    sky = as_double("RDS_TOP_1")
    c = _sol(calibrated).where(F.col("SCLK").isNotNull()).groupBy("sol", "SCLK").agg(
        F.count(F.lit(1)).alias("_b"), F.sum(sky).alias("_sky_s"), F.count(sky).alias("_sky_n"))
    j = d.join(c, ["sol", "SCLK"])
    agg = j.groupBy("sol").agg(
        F.sum(F.col("_a") * F.col("_b")).alias("n_pairs"),
        F.sum(F.col("_b") * F.col("_net_s")).alias("_ns"), F.sum(F.col("_b") * F.col("_net_n")).alias("_nn"),
        F.sum(F.col("_a") * F.col("_sky_s")).alias("_ss"), F.sum(F.col("_a") * F.col("_sky_n")).alias("_sn"))
    return agg.select("sol", F.col("n_pairs").cast("long"),
                      F.when(F.col("_nn") > 0, F.col("_ns") / F.col("_nn")).alias("mean_net_lw"),
                      F.when(F.col("_sn") > 0, F.col("_ss") / F.col("_sn")).alias("mean_sky"))
