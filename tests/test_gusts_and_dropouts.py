"""Hand-built cases for the strongest-wind and sensor-dropout reports."""

from __future__ import annotations

import math

from pyspark.sql import types as T

from roverwx.plans import quality, reports

SCHEMA = T.StructType([
    T.StructField("SCLK", T.DoubleType()),
    T.StructField("PRESSURE", T.FloatType()),
    T.StructField("LOCAL_RELATIVE_HUMIDITY", T.FloatType()),
    T.StructField("HUMIDITY_LOCAL_TEMP", T.FloatType()),
    T.StructField("SURFACE_TEMPERATURE", T.FloatType()),
    T.StructField("UPWARD_LW_IRRADIANCE", T.FloatType()),
    T.StructField("DOWNWARD_LW_IRRADIANCE", T.FloatType()),
    T.StructField("HORIZONTAL_WIND_SPEED", T.FloatType()),
    T.StructField("WIND_DIRECTION", T.FloatType()),
    T.StructField("sol", T.ShortType()),
])
NAN = float("nan")


def _rows():
    # sol 1: a tie at the top speed (later clock with smaller direction loses to the earlier
    # clock), a NaN speed, a reading without direction; sol 2: tie with a missing clock,
    # direction 360; sol 3: no wind at all; sol -1: unknown sol.
    return [
        (10.0, 700.0, 20.0, 200.0, 210.0, 5.0, 6.0, 4.0, 90.0, 1),
        (11.0, None, None, None, None, None, None, 9.5, 200.0, 1),
        (12.0, NAN, None, 201.0, None, None, 7.0, 9.5, 10.0, 1),
        (13.0, 701.0, None, None, 211.0, None, None, NAN, 50.0, 1),
        (14.0, 702.0, None, None, None, None, None, 30.0, None, 1),
        (None, 703.0, None, None, None, None, None, 3.0, 100.0, 2),
        (20.0, 704.0, None, None, None, None, None, 3.0, 360.0, 2),
        (30.0, 705.0, 1.0, 2.0, 3.0, 4.0, 5.0, None, None, 3),
        (31.0, 706.0, 1.0, 2.0, 3.0, 4.0, 5.0, None, None, 3),
        (40.0, 707.0, None, None, None, None, None, 1.0, 1.0, -1),
    ]


def test_wind_gusts_by_hand(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    got = {r["sol"]: r for r in reports.wind_gusts(df).collect()}
    assert set(got) == {1, 2, -1}
    g = got[1]
    assert (g["n_readings"], g["max_speed"], g["direction"], g["sector"], g["SCLK"]) == (3, 9.5, 200.0, 9, 11.0)
    g = got[2]
    assert (g["n_readings"], g["max_speed"], g["direction"], g["sector"], g["SCLK"]) == (2, 3.0, 360.0, 0, 20.0)
    assert got[-1]["sector"] == 0 and got[-1]["n_readings"] == 1


def test_wind_gusts_missing_clock_loses_ties_only(spark):
    rows = [(None, None, None, None, None, None, None, 8.0, 45.0, 5),
            (1.0, None, None, None, None, None, None, 7.0, 45.0, 5)]
    got = reports.wind_gusts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["max_speed"], r["SCLK"], r["sector"]) for r in got] == [(8.0, None, 2)]


def test_sensor_dropouts_by_hand(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    got = {(r["sol"], r["sensor"]): (r["n_ticks"], r["n_missing"], r["status"])
           for r in quality.sensor_dropouts(df).collect()}
    assert got[(1, "PS")] == (5, 2, "partial")      # a null and a NaN pressure
    assert got[(1, "RHS")] == (5, 3, "partial")
    assert got[(1, "TIRS")] == (5, 2, "partial")
    assert got[(1, "WS")] == (5, 0, "complete")     # a NaN speed still has its direction
    assert got[(2, "RHS")] == (2, 2, "absent")
    assert got[(3, "WS")] == (2, 2, "absent")
    assert got[(3, "PS")] == (2, 0, "complete")
    assert got[(-1, "PS")] == (1, 0, "complete")
    assert len(got) == 4 * 4
    pct = {k: r["pct_missing"] for r in quality.sensor_dropouts(df).collect() for k in [(r["sol"], r["sensor"])]}
    assert math.isclose(pct[(1, "PS")], 40.0)
