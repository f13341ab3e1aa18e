"""Weather analyses, quantiles and dropout checks on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from roverwx.operators import distributions as dist
from roverwx.plans import dropouts, weather
from roverwx.plans.consolidate import choose_companions, find_anchors
from tests.test_consolidate import Archive, anc

NAN = float("nan")


def test_quantiles_of_every_size_of_group(spark):
    rng = random.Random(1)
    groups = {"one": [-3.5], "two": [1.0, 2.0], "flat": [7.0] * 9, "outlier": [rng.gauss(0, 1) for _ in range(60)] + [1.0e9, 0.0, 0.0],
              "many": [round(rng.uniform(-80, 5), 1) for _ in range(3000)]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]], "g string, v double")
    got = {r.g: r for r in dist.quantiles(df, ["g"], "v").collect()}
    for g, values in groups.items():
        assert got[g].n == len(values)
        assert np.allclose([got[g].q1, got[g].median, got[g].q3], np.quantile(values, [0.25, 0.5, 0.75]), rtol=1e-12, atol=1e-12)
    assert tuple(dist.overall_quantiles(df.where("g = 'none'"), "v").first()) == (0, None, None, None)


def test_pressure_drops(spark):
    rng = random.Random(2)
    rows = []
    for sol, start in ((1, 3500.0), (2, 7100.0), (-1, 0.0)):
        clock = start
        for _ in range(260):
            clock += rng.choice([1, 2, 5, 61])
            rows.append((sol, clock, 700 - 20 * (rng.random() < 0.1) + rng.random()))
    rows += rows[:40] + [(1, None, 700.0), (1, 3600.0, NAN), (1, 3601.0, 1.0e9), (1, 3602.0, 0.0)]
    ticks = defaultdict(list)
    for sol, clock, p in set(rows):
        if clock is not None and 0 < p < 2000:
            ticks[sol].append((clock, float(np.float32(p))))
    want = set()
    for sol, series in ticks.items():
        series.sort()
        run = []
        for i, (clock, p) in enumerate(series):
            below = np.mean([q for c, q in series if abs(c - clock) <= 300]) - p
            if run and (below <= 5 or clock - run[-1] > 60):
                want.add((sol, run[0], run[-1], len(run)))
                run = []
            if below > 5:
                run.append(clock)
        if run:
            want.add((sol, run[0], run[-1], len(run)))
    got = weather.pressure_drops(spark.createDataFrame(rows, "sol smallint, SCLK double, PRESSURE float")).collect()
    assert {(r.sol, r.drop_start, r.drop_end, r.n_ticks) for r in got} == want and len(want) > 20


def test_pressure_drops_total_their_surroundings_exactly(spark):
    # The third of a pascal at clock 0 must not reach the ticks at 1000, one of which lies exactly 5 below their mean.
    rows = [(1, 0.0, 700.0), (1, 0.0, 701.0), (1, 0.0, 701.0), (1, 1000.0, 700.0), (1, 1300.0, 710.0), (1, 2000.0, 700.0), (1, 2300.0, 710.5), (1, 2301.0, 900.0)]
    found = weather.pressure_drops(spark.createDataFrame(rows, "sol smallint, SCLK double, PRESSURE float"))
    assert [(r.drop_start, r.depth) for r in found.collect() if r.drop_start < 2300] == [(2000.0, 5.25)]
    # Spark works a frame that slides along with the ticks out anew for each of them.
    assert "RangeFrame, -300.0, 300.0" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_nearest_air_temperature(spark):
    rng = random.Random(3)
    clocks = [float(rng.randrange(0, 40_000)) for _ in range(120)] + [None, NAN, 500_000.0]
    readings = [(float(rng.randrange(0, 40_000, 2)), 200 + rng.random()) for _ in range(25)] + [(90_000.0, 210.0), (90_000.0, 205.0), (None, 1.0), (7.0, NAN), (8.0, None)]
    derived = spark.createDataFrame([(c, 1) for c in clocks + clocks[:5]], "SCLK double, sol int")
    calibrated = spark.createDataFrame(readings, "SCLK double, ATS_LOCAL_TEMP1 double")
    good = [(c, t - 273.15) for c, t in readings if c is not None and t is not None and not math.isnan(t)]
    got = weather.nearest_air_temperature(derived, calibrated).collect()
    assert len(got) == len(clocks) + 5
    for r in got:
        if r.SCLK is None or math.isnan(r.SCLK):
            assert r.temp_c is None and r.seconds_apart is None
        else:
            near = min(good, key=lambda g: (abs(g[0] - r.SCLK), g))
            assert (r.temp_sclk, round(r.temp_c, 9), r.seconds_apart) == (near[0], round(near[1], 9), abs(near[0] - r.SCLK))
    assert {r.temp_c for r in weather.nearest_air_temperature(derived, calibrated.limit(0)).collect()} == {None}


def test_nearest_air_temperature_takes_one_pass_over_the_hours(spark):
    derived = spark.createDataFrame([(3600.0 * h, h) for h in (0, 1, 2, 7, 9)] + [(3600.0 * 7, 7)], "SCLK double, sol int")
    calibrated = spark.createDataFrame([(3600.0 * 2 + 5, 210.0), (3600.0 * 8 - 5, 220.0), (3600.0 * 8, None)], "SCLK double, ATS_LOCAL_TEMP1 double")
    found = weather.nearest_air_temperature(derived, calibrated)
    assert sorted((r.sol, r.seconds_apart) for r in found.collect()) == [(0, 7205.0), (1, 3605.0), (2, 5.0), (7, 3595.0), (7, 3595.0), (9, 3605.0)]
    plan, run = found._jdf.queryExecution().optimizedPlan().toString(), found._jdf.queryExecution().executedPlan().toString()
    # Spark works a frame that ends with the partition out anew for each row.
    assert "unboundedfollowing" not in plan.lower()
    # Clocks and readings are brought together without a join, once for the rows and the hours around them.
    assert plan.count("Join ") == 2 and "ReusedExchange" in run


def test_year_fit(spark):
    wave = lambda s: 750 + 30 * math.cos(2 * math.pi * s / 668) - 12 * math.sin(4 * math.pi * s / 668)
    rows = [(s, wave(s) + (9 if s == 800 else 0)) for s in range(0, 1500, 40)] + [(-1, 5.0), (3, 9000.0), (40, None), (40, NAN)]
    got = {r.sol: r for r in weather.pressure_year_fit(spark.createDataFrame(rows, "sol int, PRESSURE double")).collect()}
    assert len(got) == 38 and got[40].n == 1 and abs(sum(r.residual for r in got.values())) < 1e-6
    assert max(got.values(), key=lambda r: r.residual).sol == 800
    few = spark.createDataFrame([(s, 700.0) for s in (1, 2, 3, 4, 669)], "sol int, PRESSURE double")
    assert [r.fitted for r in weather.pressure_year_fit(few).collect()] == [None] * 5


def test_grid_and_humidity_by_hour(spark):
    names = ["PRESSURE", "LOCAL_RELATIVE_HUMIDITY", "SURFACE_TEMPERATURE", "HORIZONTAL_WIND_SPEED", "WIND_DIRECTION"]
    noon = dt.datetime(1900, 1, 1, 12)
    derived = spark.createDataFrame(
        [(1, 600.0, noon, 700.0, 1.0, NAN, 2.0, 90.0), (1, 1199.0, noon, 1.0e9, NAN, None, 4.0, None), (1, None, None, 5.0, 5.0, 5.0, 5.0, 5.0)],
        "sol smallint, SCLK double, LTST_datetime timestamp_ntz, " + ", ".join(f"{n} double" for n in names))
    channels = [f"RDS_{side}_{i}" for side in ("TOP", "LAT") for i in range(1, 9)]
    calibrated = spark.createDataFrame([(1, 700.0, 273.15, *[float(i) for i in range(8)], *[None] * 8)] * 2 + [(1, 1200.0, None, *[None] * 16)],
                                       "sol smallint, SCLK double, ATS_LOCAL_TEMP1 double, " + ", ".join(f"{c} double" for c in channels))
    got = {r.interval_start: r for r in weather.downsampled_weather(derived, calibrated).collect()}
    first = got[600]
    assert set(got) == {600, 1200} and (first.n_derived, first.n_calibrated, got[1200].n_derived) == (2, 2, 0)
    assert (first.mean_pressure, first.mean_humidity, first.mean_surface_temp, first.mean_wind_speed) == (700.0, 1.0, None, 3.0)
    assert abs(first.mean_wind_x - 2) < 1e-9 and (first.mean_temp_c, first.mean_sky, first.mean_horizon) == (0.0, 3.5, None)
    calendar = spark.createDataFrame([("Spring", 1, 0, 1), ("Summer", 2, 1, 5)], "season string, ord int, sol_start int, sol_end int")
    assert sorted(map(tuple, weather.diurnal_humidity(derived, calendar).collect())) == [("Spring", 12, 2, 1, 1.0), ("Summer", 12, 2, 1, 1.0)]


def test_dropouts_and_lost_readings(spark):
    a = Archive()
    anchor = a.add("DER", 1, "ANCILLARY", [anc("100", 1), anc("101", 1), anc("101", 1)])
    pressure = a.add("DER", 1, "PS", [(" 100.0", None, 700.0), ("100.5", None, 701.0), ("100.5", None, NAN)])
    a.add("DER", 1, "TIRS", [("100", 1.0, 1.0, 1.0)], header="TIME_TICK,SURFACE_TEMPERATURE")
    a.add("DER", 1, "WS", [("100", 999999999.0, 999999999.0)])
    a.add("DER", 2, "PS", [("100", None, 700.0)])
    files, raw = a.frames(spark)
    derived = spark.createDataFrame([(1,), (2,), (-1,)], "sol smallint")
    got = {(r.sol, r.sensor): (r.n_listed, r.n_chosen, r.n_usable, r.n_readings, r.status) for r in dropouts.dropout_files(files, raw, derived).collect()}
    assert got[1, "PS"] == (1, 1, 1, 2, "usable") and got[1, "RHS"] == (0, 0, 0, 0, "never_delivered")
    assert got[1, "TIRS"] == (1, 1, 0, 0, "rejected") and got[1, "WS"] == (1, 1, 1, 0, "no_readings")
    assert got[2, "PS"] == (1, 0, 0, 0, "no_anchor") and len(got) == 8
    lost = {r.sensor: tuple(r) for r in dropouts.lost_readings(files, raw).collect()}
    assert set(lost) == {"PS", "WS"}
    assert lost["PS"][:5] == (anchor, "PS", pressure, 3, 2) and abs(lost["PS"][5] - 200 / 3) < 1e-9 and lost["PS"][6:] == (3, 2)


def test_companions_in_one_flat_folder(spark):
    """All sols in one folder give the matches of a folder per sol, joined sol by sol."""
    flat, deep = Archive(), Archive()
    for sol in range(1, 30):
        for sensor in ("ANCILLARY", "PS", "RHS"):
            flat.add("DER", sol, sensor, [], folder="all")
            deep.add("DER", sol, sensor, [])
    found = []
    for a in (flat, deep):
        files, _ = a.frames(spark)
        chosen = choose_companions(files, find_anchors(files, "DER", "ANCILLARY"), "DER", ["PS", "RHS", "WS"])
        found.append(sorted((r.sol_text, r.sensor, r.companion_name or "", r.n_candidates) for r in chosen.collect()))
        assert "sol_text" in chosen._jdf.queryExecution().executedPlan().toString()
    assert found[0] == found[1] and sum(n for *_, n in found[0]) == 58
