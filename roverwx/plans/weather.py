"""Weather analyses that bring readings of different times together.

The clock orders both stored tables, but no window here runs over all of it:
rows are cut into hours of clock time, and what an hour needs from its
neighbours comes either with copies of their nearest rows or from a table of
one row per hour.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roverwx import defaults as D
from roverwx.functions.units import as_double, below_in_type, kelvin_to_celsius
from roverwx.operators.seasons import label_seasons
from roverwx.plans.reports import daily_mean

HOUR = 3600.0
# Of a pascal: single-precision readings from 0.01 pascal on are whole numbers of them.
PARTS = 2.0**30


def _below(name: str, limit: float) -> Column:
    return F.when(below_in_type(name, limit), as_double(name))


def diurnal_humidity(derived: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(season, hour, n_rows, n, mean_humidity)`` by hour of local true solar time."""
    humidity = as_double("LOCAL_RELATIVE_HUMIDITY")
    timed = derived.where(F.col("LTST_datetime").isNotNull())
    per_sol = timed.groupBy(F.col("sol").cast("int").alias("sol"), F.hour("LTST_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(humidity).alias("n"), F.sum(humidity).alias("total"))
    return label_seasons(per_sol, calendar).groupBy("season", "hour").agg(
        F.sum("rows").alias("n_rows"), F.sum("n").alias("n"), (F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("mean_humidity"))


def wind_energy_by_hour(derived: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(season, hour, n_rows, n, mean_speed_cubed)`` by hour of local true solar time.

    The power in the wind grows with the cube of its speed, so the mean of the
    cubes is taken, to which single gusts add much.
    """
    speed = as_double("HORIZONTAL_WIND_SPEED")
    timed = derived.where(F.col("LTST_datetime").isNotNull())
    per_sol = timed.groupBy(F.col("sol").cast("int").alias("sol"), F.hour("LTST_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(speed).alias("n"), F.sum(speed * speed * speed).alias("total"))
    return label_seasons(per_sol, calendar).groupBy("season", "hour").agg(
        F.sum("rows").alias("n_rows"), F.sum("n").alias("n"), (F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("mean_speed_cubed"))


def ice_saturation(kelvin: Column) -> Column:
    """Pressure of water vapour saturated over ice, in pascal (Murphy and Koop, 2005), above 110 K."""
    return F.exp(9.550426 - 5723.265 / kelvin + 3.53068 * F.log(kelvin) - 0.00728332 * kelvin)


def daily_water_vapour(derived: DataFrame, coldest: float = 110.0, limit: float = D.PRESSURE_READING_LIMIT) -> DataFrame:
    """Per sol, mean vapour pressure and share of water in the air, and the greatest humidity at the ground's temperature.

    A ``max_ground_humidity`` of 100 or more means frost.
    """
    temp, pressure, ground = as_double("HUMIDITY_LOCAL_TEMP"), as_double("PRESSURE"), as_double("SURFACE_TEMPERATURE")
    readings = derived.select(F.col("sol").cast("int").alias("sol"), as_double("LOCAL_RELATIVE_HUMIDITY").alias("humidity"), temp.alias("temp"),
                              pressure.alias("pressure"), F.when(ground > coldest, ground).alias("ground"))
    readings = readings.where(F.col("humidity").isNotNull() & (F.col("temp") > coldest) & (F.col("pressure") > 0) & (F.col("pressure") < limit))
    vapour = readings.withColumn("vapour", F.col("humidity") / 100 * ice_saturation(F.col("temp")))
    return vapour.groupBy("sol").agg(
        F.count(F.lit(1)).alias("n"), F.avg("vapour").alias("mean_vapour_pressure"), F.avg(1e6 * F.col("vapour") / F.col("pressure")).alias("mean_ppm"),
        F.count("ground").alias("n_surface"), F.max(100 * F.col("vapour") / ice_saturation(F.col("ground"))).alias("max_ground_humidity"))


def downsampled_weather(derived: DataFrame, calibrated: DataFrame, seconds: int = 600,
                        pressure_limit: float = D.PRESSURE_READING_LIMIT) -> DataFrame:
    """Mean weather of both tables per sol and interval of ``seconds`` clock seconds.

    Each table is reduced to intervals before the two are joined, so no
    reading counts more often than its table holds it.
    """
    start = (F.lit(seconds) * F.floor(as_double("SCLK") / seconds)).cast("long")

    def intervals(df: DataFrame, *measures: Column) -> DataFrame:
        return df.where(as_double("SCLK").isNotNull()).groupBy(
            F.col("sol").cast("int").alias("sol"), start.alias("interval_start")).agg(*measures)

    def pooled(channels: list[str]) -> Column:
        total = sum((F.coalesce(F.sum(as_double(c)), F.lit(0.0)) for c in channels), F.lit(0.0))
        return total / F.nullif(sum((F.count(as_double(c)) for c in channels), F.lit(0)), F.lit(0))

    speed, angle = as_double("HORIZONTAL_WIND_SPEED"), F.radians(as_double("WIND_DIRECTION"))
    d = intervals(derived, F.count(F.lit(1)).alias("n_derived"), F.avg(_below("PRESSURE", pressure_limit)).alias("mean_pressure"),
                  F.avg(as_double("LOCAL_RELATIVE_HUMIDITY")).alias("mean_humidity"), F.avg(as_double("SURFACE_TEMPERATURE")).alias("mean_surface_temp"),
                  F.avg(speed).alias("mean_wind_speed"), F.avg(speed * F.sin(angle)).alias("mean_wind_x"), F.avg(speed * F.cos(angle)).alias("mean_wind_y"))
    c = intervals(calibrated, F.count(F.lit(1)).alias("n_calibrated"), F.avg(kelvin_to_celsius("ATS_LOCAL_TEMP1")).alias("mean_temp_c"),
                  pooled(D.RDS_TOP).alias("mean_sky"), pooled(D.RDS_LAT).alias("mean_horizon"))
    return d.join(c, ["sol", "interval_start"], "full").select(
        "sol", "interval_start", F.coalesce("n_derived", F.lit(0)).alias("n_derived"), F.coalesce("n_calibrated", F.lit(0)).alias("n_calibrated"),
        "mean_pressure", "mean_humidity", "mean_surface_temp", "mean_wind_speed", "mean_wind_x", "mean_wind_y", "mean_temp_c", "mean_sky", "mean_horizon")


def pressure_year_fit(derived: DataFrame, year: int = 668, limit: float = D.PRESSURE_DAILY_MEAN_LIMIT) -> DataFrame:
    """Each sol's mean pressure against the yearly curve fitted to all of them.

    The curve has a mean and two harmonics of a year of ``year`` sols.  Sols at
    the same point of the year share one row of the least-squares problem, so
    it has at most ``year`` rows however long the record is.  Without five
    different points the curve is not determined and the fit is null.
    """
    daily = daily_mean(derived.where(F.col("sol") >= 0), "PRESSURE").where(F.col("mean") < limit)
    points = daily.groupBy(F.pmod("sol", F.lit(year)).alias("at")).agg(F.count("*").alias("n"), F.avg("mean").alias("mean")).orderBy("at").collect()
    turn = 2 * math.pi / year
    fitted = F.lit(None).cast("double")
    if len(points) >= 5:
        at, n, mean = (np.array([p[i] for p in points], float) for i in range(3))
        waves = np.stack([np.ones(len(at)), *(f(k * turn * at) for k in (1, 2) for f in (np.cos, np.sin))], axis=1)
        a, b, c, d, e = np.linalg.lstsq(waves * np.sqrt(n)[:, None], mean * np.sqrt(n), rcond=None)[0].tolist()
        phase = F.pmod("sol", F.lit(year)) * turn
        fitted = a + b * F.cos(phase) + c * F.sin(phase) + d * F.cos(2 * phase) + e * F.sin(2 * phase)
    return daily.select("sol", "n", F.col("mean").alias("mean_pressure"), fitted.alias("fitted")).withColumn("residual", F.col("mean_pressure") - F.col("fitted"))


def pressure_drops(derived: DataFrame, depth: float = 5.0, around: int = 300, step: int = 60,
                   limit: float = D.PRESSURE_READING_LIMIT) -> DataFrame:
    """Runs of ticks whose pressure lies over ``depth`` below the mean of the ``around`` seconds on both sides."""
    pressure = _below("PRESSURE", limit)
    ticks = derived.where(as_double("SCLK").isNotNull() & (pressure > 0)).groupBy(
        F.col("sol").cast("int").alias("sol"), F.col("SCLK").alias("clock")).agg(F.avg(pressure).alias("pressure"))
    # A tick also joins the next hour's rows where it can matter there: to a tick's surroundings or those of the tick before.
    hour, into, reach = F.floor(F.col("clock") / HOUR), F.col("clock") - HOUR * F.floor(F.col("clock") / HOUR), around + step
    copies = F.array(hour, F.when(into <= reach, hour - 1), F.when(into >= HOUR - reach, hour + 1))
    in_hour = Window.partitionBy("sol", "hour").orderBy("clock")

    def surrounding(total: Column) -> Column:
        within = lambda start, end: F.coalesce(total.over(in_hour.rangeBetween(start, end)), F.lit(0))
        return within(Window.unboundedPreceding, around) - within(Window.unboundedPreceding, -around) + within(-around, -around)

    # Spark works a sliding frame out anew for every tick, so surroundings are differences of totals that only grow.
    # Totals of whole parts of a pascal have no rounding that ticks further back could leave in a difference.
    # The parts are made after the shuffle, which needs not carry them.
    seen = ticks.withColumn("hour", F.explode(copies)).where("hour IS NOT NULL").repartition("sol", "hour").withColumn("parts", F.rint(F.col("pressure") * PARTS).cast("long"))
    seen = seen.withColumn("below", surrounding(F.sum("parts")) / surrounding(F.count("parts")) / PARTS - F.col("pressure"))
    low = F.col("below") > depth
    follows = F.lag(low).over(in_hour) & (F.col("clock") - F.lag("clock").over(in_hour) <= step)
    lows = seen.withColumn("opens", ~F.coalesce(follows, F.lit(False))).where(low & (F.col("hour") == hour))
    run = F.sum(F.col("opens").cast("int")).over(Window.partitionBy("sol").orderBy("clock"))
    return lows.withColumn("run", run).groupBy("sol", "run").agg(
        F.min("clock").alias("drop_start"), F.max("clock").alias("drop_end"), F.count("*").alias("n_ticks"),
        F.max("below").alias("depth"), F.min("pressure").alias("min_pressure")).drop("run")


def nearest_air_temperature(derived: DataFrame, calibrated: DataFrame) -> DataFrame:
    """Every derived row with the air temperature read closest to it in time, whatever its sol.

    Only distinct clocks are compared.  The last reading before and the first
    after a clock come from its hour, or else from the nearest hour with readings.
    """
    def reading(clock: Column, temp: Column) -> Column:
        return F.when(clock.isNotNull(), F.struct(clock.alias("clock"), temp.alias("temp")))

    clocks = derived.select(as_double("SCLK").alias("clock"), F.lit(None).cast("double").alias("temp"), F.lit(True).alias("asked"))
    readings = calibrated.select(as_double("SCLK").alias("clock"), kelvin_to_celsius("ATS_LOCAL_TEMP1").alias("temp"), F.lit(False).alias("asked"))
    line = clocks.union(readings.where(F.col("temp").isNotNull())).where(F.col("clock").isNotNull()).groupBy("clock").agg(
        F.min("temp").alias("temp"), F.max("asked").alias("asked")).withColumn("hour", F.floor(F.col("clock") / HOUR))
    temp, read_at = F.col("temp"), F.when(F.col("temp").isNotNull(), F.col("clock"))
    # lead takes one pass over the rows; a frame up to the end would be worked out anew for every row.
    near = line.withColumn("read", reading(read_at, temp)).withColumns({
        "before": F.last("read", ignorenulls=True).over(Window.partitionBy("hour").orderBy("clock").rowsBetween(Window.unboundedPreceding, 0)),
        "after": F.expr("lead(read) IGNORE NULLS OVER (PARTITION BY hour ORDER BY clock)")})
    # With "asked" and a left join, hours read the same columns and rows of the line as its windows, so it is shuffled once for both.
    hours = line.groupBy("hour").agg(reading(F.min(read_at), F.min_by(temp, read_at)).alias("first"),
                                     reading(F.max(read_at), F.max_by(temp, read_at)).alias("last"), F.max("asked").alias("wanted"))
    hours = hours.select("hour", "wanted", F.expr("lag(last) IGNORE NULLS OVER (ORDER BY hour)").alias("earlier"),
                         F.expr("lead(first) IGNORE NULLS OVER (ORDER BY hour)").alias("later")).where("wanted")
    before, after = F.coalesce("before", "earlier"), F.coalesce("after", "later")
    nearer = F.when(before.isNull() | (after["clock"] - F.col("clock") < F.col("clock") - before["clock"]), after).otherwise(before)
    found = near.where("asked").join(hours, "hour", "left").select(F.col("clock").alias("_clock"), nearer.alias("_near"))
    joined = derived.join(found, as_double("SCLK") == F.col("_clock"), "left")
    return joined.select(*derived.columns, F.col("_near.temp").alias("temp_c"), F.col("_near.clock").alias("temp_sclk"),
                         F.abs(F.col("_near.clock") - F.col("_clock")).alias("seconds_apart"))
