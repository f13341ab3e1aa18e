"""The analysis reports over the stored derived and calibrated tables.

Each report returns the table of numbers its chart draws.  Reports that sample
keep the order of steps that defines their result: some filter and then sample,
others sample first and then filter.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roverwx import defaults as D
from roverwx.functions.units import above_in_type, as_double, below_in_type, kelvin_to_celsius
from roverwx.operators import distributions as dist
from roverwx.operators.ordering import with_positions
from roverwx.operators.reshape import unpivot_channels
from roverwx.operators.sampling import sample_rows
from roverwx.operators.seasons import in_span, label_seasons
from roverwx.session import stored

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- pressure cycle

def daily_mean(df: DataFrame, value: str, group: str = "sol") -> DataFrame:
    """``(group, mean, n)``: mean and count of the non-null values of each group, in double."""
    v = as_double(value)
    return df.groupBy(F.col(group).cast("int").alias(group)).agg(
        F.avg(v).alias("mean"), F.count(v).alias("n"))


def pressure_cycle(derived: DataFrame, calendar: DataFrame,
                   limit: float = D.PRESSURE_DAILY_MEAN_LIMIT) -> DataFrame:
    """Daily mean pressure, sols with implausible means removed, labelled by season.

    One sentinel reading lifts its sol's mean above the limit and removes the
    sol.  A sol in two seasons has two rows; a sol in none has a null season.
    """
    daily = daily_mean(derived.select("sol", "PRESSURE"), "PRESSURE")
    kept = daily.where(F.col("mean") < limit)
    labelled = label_seasons(kept, calendar, how="left")
    return labelled.select("sol", "season", F.col("mean").alias("mean_pressure"), "n")


# ---------------------------------------------------------- pressure distribution

def pressure_readings(derived: DataFrame, limit: float = D.PRESSURE_READING_LIMIT) -> DataFrame:
    """All plausible pressure readings as double (``value``)."""
    kept = derived.where(F.col("PRESSURE").isNotNull() & below_in_type("PRESSURE", limit))
    return kept.select(as_double("PRESSURE").alias("value")).where(F.col("value").isNotNull())


def pressure_distribution_histogram(derived: DataFrame, limit: float = D.PRESSURE_READING_LIMIT,
                                    bins: int = D.HISTOGRAM_BINS) -> DataFrame:
    return dist.single_group(dist.histogram)(pressure_readings(derived, limit), "value", bins, bounded_groups=True)


def pressure_distribution_density(derived: DataFrame, limit: float = D.PRESSURE_READING_LIMIT,
                                  bins: int = D.HISTOGRAM_BINS,
                                  points: int = D.HISTOGRAM_DENSITY_POINTS) -> DataFrame:
    """Density on ``points`` points over [min, max], scaled to histogram counts."""
    dens = dist.single_group(dist.kde)(pressure_readings(derived, limit), "value", points, grid_from="range", bounded_groups=True)
    width = (F.col("_max") - F.col("_min")) / bins
    return dens.select("i", "x", (F.col("_n") * width * F.col("density")).alias("count_density"))


# --------------------------------------------------------- temperature by season

def _season_sample(df: DataFrame, calendar: DataFrame, ords: list[int], cap: int, seed: int,
                   columns: list[str]) -> DataFrame:
    labelled = label_seasons(df.select(*[c for c in columns if c not in ("season", "ord")]),
                             calendar, ords)
    return sample_rows(labelled, cap, seed, strata=["season", "ord"], columns=columns)


def temperature_season_sample(calibrated: DataFrame, calendar: DataFrame,
                              ords: list[int] = list(range(1, 9)),
                              cap: int = D.TEMPERATURE_SEASON_CAP, seed: int = D.SEED) -> DataFrame:
    """Per-season samples (missing temperatures included), then Celsius values."""
    s = _season_sample(calibrated, calendar, ords, cap, seed,
                       ["season", "ord", "sol", "SCLK", "ATS_LOCAL_TEMP1"])
    # The sample is read several times and has a fixed bound, so it is drawn once.
    return stored(s.select("season", "ord", F.col("sol").cast("int").alias("sol"), "SCLK",
                           kelvin_to_celsius("ATS_LOCAL_TEMP1").alias("temp_c")), "season-sample")


def temperature_by_season_box(calibrated: DataFrame, calendar: DataFrame,
                              ords: list[int] = list(range(1, 9)),
                              cap: int = D.TEMPERATURE_SEASON_CAP, seed: int = D.SEED) -> DataFrame:
    temps = temperature_season_sample(calibrated, calendar, ords, cap, seed)
    return dist.box_stats(temps, ["season", "ord"], "temp_c", bounded_groups=True)


def temperature_by_season_outliers(calibrated: DataFrame, calendar: DataFrame,
                                   ords: list[int] = list(range(1, 9)),
                                   cap: int = D.TEMPERATURE_SEASON_CAP, seed: int = D.SEED) -> DataFrame:
    temps = temperature_season_sample(calibrated, calendar, ords, cap, seed)
    box = dist.box_stats(temps, ["season", "ord"], "temp_c", bounded_groups=True)
    out = dist.box_outliers(temps, ["season", "ord"], "temp_c", box, bounded_groups=True)
    return out.select("season", "sol", "SCLK", "temp_c")


def sample_per_season(calibrated: DataFrame, calendar: DataFrame, cap: int = D.TEMPERATURE_SEASON_CAP,
                      seed: int = D.SEED, ords: list[int] | None = None) -> DataFrame:
    """Up to ``cap`` seeded random rows per season (sol, clock and air temperature)."""
    labelled = label_seasons(calibrated.select("sol", "SCLK", "ATS_LOCAL_TEMP1"), calendar, ords)
    return sample_rows(labelled, cap, seed, strata=["season", "ord"],
                       columns=["season", "ord", "sol", "SCLK", "ATS_LOCAL_TEMP1"])


# ------------------------------------------------------ second-winter profile

def _winter_temps(calibrated: DataFrame, sols: tuple[int, int]) -> DataFrame:
    rows = calibrated.where(F.col("sol").between(sols[0], sols[1]))
    return rows.select(kelvin_to_celsius("ATS_LOCAL_TEMP1").alias("temp_c")).where(
        F.col("temp_c").isNotNull())


def temperature_profile_density(calibrated: DataFrame, sols: tuple[int, int] = D.SECOND_WINTER,
                                points: int = D.DENSITY_POINTS) -> DataFrame:
    temps = _winter_temps(calibrated, sols)
    dens = dist.single_group(dist.kde)(temps, "temp_c", points, bounded_groups=True)
    return dens.select("i", "x", "density")


def temperature_profile_quartiles(calibrated: DataFrame,
                                  sols: tuple[int, int] = D.SECOND_WINTER) -> DataFrame:
    """Exact quartiles; one row with n = 0 and null quartiles when there are no values."""
    return dist.overall_quantiles(_winter_temps(calibrated, sols), "temp_c")


def temperature_profile_sample(calibrated: DataFrame, sols: tuple[int, int] = D.SECOND_WINTER,
                               cap: int = D.PROFILE_SAMPLE_CAP, seed: int = D.SEED) -> DataFrame:
    rows = calibrated.where(F.col("sol").between(sols[0], sols[1])).select("sol", "SCLK", "ATS_LOCAL_TEMP1")
    s = sample_rows(rows, cap, seed)
    return s.select(F.col("sol").cast("int").alias("sol"), "SCLK",
                    kelvin_to_celsius("ATS_LOCAL_TEMP1").alias("temp_c"))


# ------------------------------------------------------------ humidity by season

def humidity_season_values(derived: DataFrame, calendar: DataFrame, ords: list[int] = [1, 2, 3, 4],
                           floor: float = D.POSITIVE_FLOOR) -> DataFrame:
    """``(season, ord, value)``: humidity above the floor in single precision, from the sols of the seasons."""
    h = F.col("LOCAL_RELATIVE_HUMIDITY")
    rows = derived.where(in_span(calendar, ords) & h.isNotNull() & above_in_type(h, floor)).select("sol", as_double(h).alias("value"))
    return label_seasons(rows, calendar, ords).select("season", "ord", "value")


def humidity_by_season_density(derived: DataFrame, calendar: DataFrame, ords: list[int] = [1, 2, 3, 4],
                               floor: float = D.POSITIVE_FLOOR, points: int = D.DENSITY_POINTS) -> DataFrame:
    dens = dist.kde(humidity_season_values(derived, calendar, ords, floor), ["season"], "value", points, bounded_groups=True)
    return dens.select("season", "i", "x", "density")


def humidity_by_season_box(derived: DataFrame, calendar: DataFrame, ords: list[int] = [1, 2, 3, 4],
                           floor: float = D.POSITIVE_FLOOR, cap: int = D.HUMIDITY_SEASON_CAP,
                           seed: int = D.SEED) -> DataFrame:
    """Box statistics per season from at most ``cap`` sampled values each."""
    values = humidity_season_values(derived, calendar, ords, floor)
    sample = stored(sample_rows(values, cap, seed, strata=["season", "ord"]), "season-sample")
    return dist.box_stats(sample, ["season", "ord"], "value", bounded_groups=True)


# ---------------------------------------------------- radiation by orientation

def radiation_readings(calibrated: DataFrame, sols: tuple[int, int] = D.FIRST_SUMMER,
                       cap: int | None = None, seed: int = D.SEED,
                       floor: float = D.POSITIVE_FLOOR) -> DataFrame:
    """One row per channel reading above the floor, from all rows of the sols or ``cap`` sampled ones."""
    rows = calibrated.where(F.col("sol").between(sols[0], sols[1])).select(*D.RDS_CHANNELS)
    long = unpivot_channels(rows if cap is None else sample_rows(rows, cap, seed), value_name="reading")
    kept = long.where(above_in_type("reading", floor))
    return kept.select("orientation", as_double("reading").alias("value"))


def radiation_by_orientation_density(calibrated: DataFrame, sols: tuple[int, int] = D.FIRST_SUMMER,
                                     floor: float = D.POSITIVE_FLOOR,
                                     points: int = D.DENSITY_POINTS) -> DataFrame:
    dens = dist.kde(radiation_readings(calibrated, sols, floor=floor), ["orientation"], "value", points, bounded_groups=True)
    return dens.select("orientation", "i", "x", "density")


def radiation_by_orientation_quartiles(calibrated: DataFrame, sols: tuple[int, int] = D.FIRST_SUMMER,
                                       cap: int = D.RADIATION_SAMPLE_CAP, seed: int = D.SEED,
                                       floor: float = D.POSITIVE_FLOOR) -> DataFrame:
    readings = stored(radiation_readings(calibrated, sols, cap, seed, floor), "radiation-sample")
    return dist.quantiles(readings, ["orientation"], "value", bounded_groups=True)


# ------------------------------------------------------------------- wind rose

def wind_readings(derived: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return derived.select(*(extra or []), as_double("HORIZONTAL_WIND_SPEED").alias("speed"),
                          as_double("WIND_DIRECTION").alias("direction"))


def wind_distribution(derived: DataFrame, sectors: int = D.WIND_SECTORS,
                      classes: int = D.WIND_SPEED_CLASSES) -> DataFrame:
    """Percent of all wind readings per direction sector and speed class (96 cells)."""
    rose = dist.single_group(dist.wind_rose)(wind_readings(derived), "speed", "direction",
                                             sectors, classes, bounded_groups=True)
    return rose


def wind_rose_by_season(derived: DataFrame, calendar: DataFrame, sectors: int = D.WIND_SECTORS,
                        classes: int = D.WIND_SPEED_CLASSES) -> DataFrame:
    readings = wind_readings(derived, ["sol"])
    readings = readings.where(F.col("speed").isNotNull() & F.col("direction").isNotNull())
    labelled = label_seasons(readings, calendar).drop("ord")
    return dist.wind_rose(labelled, ["season"], "speed", "direction", sectors, classes, bounded_groups=True)


def wind_gusts(derived: DataFrame, sectors: int = D.WIND_SECTORS) -> DataFrame:
    """``(sol, n_readings, max_speed, direction, sector, SCLK)``: each sol's strongest wind.

    Readings need both speed and direction.  Among readings at the top speed
    the earliest clock wins, then the smallest direction; a missing clock
    comes last.  The sector uses the wind rose's rule.  One aggregate per
    sol (a minimum over a struct key), partially aggregated before the shuffle.
    """
    w = wind_readings(derived, ["sol", "SCLK"]).where(F.col("speed").isNotNull() & F.col("direction").isNotNull())
    clock = F.col("SCLK").cast("double")
    key = F.struct((-F.col("speed")).alias("_neg_speed"),
                   F.coalesce(clock, F.lit(float("inf"))).alias("_clock_key"),
                   F.col("direction").alias("direction"), clock.alias("SCLK"), F.col("speed").alias("speed"))
    best = w.groupBy(F.col("sol").cast("int").alias("sol")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.min(key).alias("_g"))
    width = 360.0 / sectors
    sector = F.pmod(F.floor((F.col("_g.direction") + width / 2) / width), F.lit(sectors)).cast("int")
    return best.select("sol", "n_readings", F.col("_g.speed").alias("max_speed"),
                       F.col("_g.direction").alias("direction"), sector.alias("sector"),
                       F.col("_g.SCLK").alias("SCLK"))


# ----------------------------------------------------------------- one sol

PROFILE_SCHEMA = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("SCLK", T.DoubleType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("LOCAL_RELATIVE_HUMIDITY", T.DoubleType()),
    T.StructField("HORIZONTAL_WIND_SPEED", T.DoubleType()),
    T.StructField("DOWNWARD_LW_IRRADIANCE", T.DoubleType()),
    T.StructField("LMST_ats_datetime", T.TimestampNTZType()),
])

PROFILE_DERIVED = ["LOCAL_RELATIVE_HUMIDITY", "HORIZONTAL_WIND_SPEED", "DOWNWARD_LW_IRRADIANCE"]


def _merge_sols(derived: DataFrame, calibrated: DataFrame) -> DataFrame:
    """Full outer join on (sol, clock), missing clocks equal; clock and sol from either side."""
    d = derived.select(F.col("sol").cast("int").alias("_dsol"), F.col("SCLK").alias("_dclk"),
                       *[as_double(c).alias(c) for c in PROFILE_DERIVED])
    c = calibrated.select(F.col("sol").cast("int").alias("_csol"), F.col("SCLK").alias("_cclk"),
                          kelvin_to_celsius("ATS_LOCAL_TEMP1").alias("temp_c"), "LMST_ats_datetime")
    cond = (F.col("_dsol") == F.col("_csol")) & F.col("_dclk").eqNullSafe(F.col("_cclk"))
    j = d.join(c, cond, "full")
    return j.select(F.coalesce("_dsol", "_csol").alias("sol"), F.coalesce("_dclk", "_cclk").alias("SCLK"),
                    "temp_c", *PROFILE_DERIVED, "LMST_ats_datetime")


def sol_profile(derived: DataFrame, calibrated: DataFrame, sol: int = D.PROFILE_SOL) -> DataFrame:
    """One sol's temperature, humidity, wind and downward irradiance in clock order.

    Empty, with a logged report naming the table that lacks the sol, unless
    both tables have rows for it.
    """
    d = derived.where(F.col("sol") == sol)
    c = calibrated.where(F.col("sol") == sol)
    missing = [name for name, t in (("derived", d), ("calibrated", c)) if not t.limit(1).count()]
    spark = derived.sparkSession
    if missing:
        log.warning("sol %s has no rows in the %s table", sol, " and ".join(missing))
        return spark.createDataFrame([], PROFILE_SCHEMA)
    merged = _merge_sols(d, c)
    ranked = with_positions(merged, [F.asc_nulls_last("SCLK")])
    return ranked.select("pos", "SCLK", "temp_c", *PROFILE_DERIVED, "LMST_ats_datetime")


def sensor_coverage(derived: DataFrame, calibrated: DataFrame,
                    candidates: list[int] = D.COVERAGE_CANDIDATES) -> DataFrame:
    """Percent of merged rows carrying each of four variables, per candidate sol, in order."""
    spark = derived.sparkSession
    cand = spark.createDataFrame([(s, i + 1) for i, s in enumerate(candidates)], "sol int, ord int")
    d = derived.where(F.col("sol").isin(candidates))
    c = calibrated.where(F.col("sol").isin(candidates))
    d_sols = d.groupBy(F.col("sol").cast("int").alias("sol")).agg(F.lit(True).alias("_d"))
    c_sols = c.groupBy(F.col("sol").cast("int").alias("sol")).agg(F.lit(True).alias("_c"))
    merged = _merge_sols(d, c)
    variables = ["temp_c"] + PROFILE_DERIVED
    counts = merged.groupBy("sol").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(v).alias(v) for v in variables])
    long = counts.select("sol", "n_rows", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("n_present")) for v in variables])).alias("_v"))
    long = long.select("sol", "n_rows", "_v.variable", "_v.n_present")
    grid = cand.select("sol", "ord", F.explode(F.array(*[F.lit(v) for v in variables])).alias("variable"))
    out = (grid.join(F.broadcast(d_sols), "sol", "left").join(F.broadcast(c_sols), "sol", "left")
               .join(long, ["sol", "variable"], "left"))
    has_d, has_c = F.col("_d").isNotNull(), F.col("_c").isNotNull()
    status = (F.when(has_d & has_c, "ok").when(has_c, "no_derived").when(has_d, "no_calibrated")
               .otherwise("no_data"))
    ok = status == "ok"
    return out.select(
        "sol", "ord", "variable",
        F.when(ok, F.col("n_rows")).cast("long").alias("n_rows"),
        F.when(ok, F.col("n_present")).cast("long").alias("n_present"),
        F.when(ok, F.bround(F.lit(100.0) * F.col("n_present") / F.col("n_rows"), 1)).alias("pct"),
        status.alias("status"))
