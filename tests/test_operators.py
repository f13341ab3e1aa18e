"""Hand-computed cases and properties of the column functions and operators."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from roverwx.functions.clock import is_bad_clock, parse_clock
from roverwx.functions.solartime import lmst_valid, ltst_valid, parse_lmst, parse_ltst
from roverwx.functions.units import above_in_type, kelvin_to_celsius
from roverwx.operators import distributions as dist
from roverwx.operators.ordering import consecutive_gaps, with_positions
from roverwx.operators.seasons import label_seasons

CALENDAR = [("Spring Year 1", 1, 0, 194), ("Summer Year 1", 2, 194, 372), ("Autumn Year 1", 3, 372, 515),
            ("Winter Year 1", 4, 515, 668), ("Spring Year 2", 5, 668, 862), ("Summer Year 2", 6, 862, 1040),
            ("Autumn Year 2", 7, 1040, 1183), ("Winter Year 2", 8, 1183, 1336), ("Spring Year 3", 9, 1336, 1530)]


@pytest.fixture()
def calendar(spark):
    return spark.createDataFrame(CALENDAR, "season string, ord int, sol_start int, sol_end int")


def values(spark, xs, name="v", group=None):
    if group is None:
        return spark.createDataFrame([(float(x) if x is not None else None,) for x in xs], f"{name} double")
    return spark.createDataFrame([(g, float(x)) for g, x in zip(group, xs)], f"g string, {name} double")


def test_clock_text(spark):
    texts = ["673628361", " 673651931.500 ", "6.7365E8", None, "UNK", "", "1e", "+5", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(parse_clock(F.col("s")).alias("v"), is_bad_clock(F.col("s")).alias("bad")).collect()
    assert [r.v for r in got] == [673628361.0, 673651931.5, 673650000.0, None, None, None, None, 5.0, 0.5]
    assert [r.bad for r in got] == [False, False, False, False, True, True, True, False, False]


def test_solar_times(spark):
    df = spark.createDataFrame([("0075 13:05:09",), ("0075 24:00:00",), ("bad",), ("0075 13:61:09",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_ltst(F.col("s"))).collect()]
    assert got == [dt.datetime(1900, 1, 1, 13, 5, 9), None, None, None, None]
    lm = spark.createDataFrame([("00075M13:05:09.250",), ("00075M13:05:09",), ("00075 13:05:09.250",), ("",)], "s string")
    got = [r[0] for r in lm.select(parse_lmst(F.col("s"))).collect()]
    assert got == [dt.datetime(1900, 1, 1, 13, 5, 9, 250000), None, None, None]
    ok = lm.select(lmst_valid(F.col("s")).alias("a"), ltst_valid(F.col("s")).alias("b")).collect()
    assert [r.a for r in ok] == [True, False, False, False]


def test_kelvin_and_float_floor(spark):
    assert abs(values(spark, [200]).select(kelvin_to_celsius("v")).first()[0] + 73.15) < 1e-9
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "v float")
    assert [round(r.v, 3) for r in df.where(above_in_type("v", 0.1)).collect()] == [0.2]


def test_quartiles_box_and_outliers(spark):
    df = values(spark, [1, 2, 3, 4, 5, 100]).withColumn("g", F.lit("a"))
    box = dist.box_stats(df, ["g"], "v").first()
    assert (box.q1, box.median, box.q3) == (2.25, 3.5, 4.75)
    assert (box.whisker_lo, box.whisker_hi, box.n_outliers, box.n) == (1.0, 5.0, 1, 6)
    out = dist.box_outliers(df, ["g"], "v", dist.box_stats(df, ["g"], "v")).collect()
    assert [r.v for r in out] == [100.0]


def test_box_whiskers_are_clamped(spark):
    df = values(spark, [0, 0, 0, 100]).withColumn("g", F.lit("a"))
    box = dist.box_stats(df, ["g"], "v").first()
    assert box.q3 == 25.0 and box.whisker_hi == 25.0 and box.n_outliers == 1


def test_histogram_bins(spark):
    h = dist.single_group(dist.histogram)(values(spark, [0, 1, 1, 4]), "v", 4).orderBy("bin").collect()
    assert [r.n for r in h] == [1, 2, 0, 1]
    assert [r.lo for r in h] == [0.0, 1.0, 2.0, 3.0]
    const = dist.single_group(dist.histogram)(values(spark, [7, 7]), "v", 2).orderBy("bin").collect()
    assert [(r.lo, r.hi, r.n) for r in const] == [(6.5, 7.0, 0), (7.0, 7.5, 2)]


def test_histogram_counts_sum_to_n(spark):
    xs = [math.sin(i) * 100 + (i % 7) for i in range(500)] + [None]
    h = dist.single_group(dist.histogram)(values(spark, xs), "v", 100).collect()
    assert len(h) == 100 and sum(r.n for r in h) == 500


def test_kde_hand_case(spark):
    dens = dist.single_group(dist.kde)(values(spark, [-1, 0, 1]), "v", 101).collect()
    h = 1.0 * 3 ** -0.2
    assert abs(dens[0]._n - 3) == 0
    mid = [r for r in dens if r.i == 50][0]
    assert abs(mid.x) < 1e-12
    assert abs(h - 0.802742) < 1e-6
    assert abs(mid.density - 0.318157) < 1e-6


def test_kde_integrates_to_one(spark):
    xs = [(i * 37 % 101) / 10.0 for i in range(300)]
    dens = sorted(dist.single_group(dist.kde)(values(spark, xs), "v", 400, cut=6.0).collect(), key=lambda r: r.i)
    step = dens[1].x - dens[0].x
    assert abs(sum(r.density for r in dens) * step - 1.0) < 1e-3


def test_kde_equals_the_direct_sum_over_all_values(spark):
    rnd = random.Random(3)
    groups = {"even": [rnd.gauss(700, 20) for _ in range(2000)], "far": [rnd.gauss(0, 1) for _ in range(500)] + [4000.0, -90.0],
              "two": [1.0, 2.0], "ties": [5.0] * 300 + [6.0]}
    df = values(spark, [x for xs in groups.values() for x in xs], group=[g for g, xs in groups.items() for _ in xs])
    for grid in ("extended", "range"):
        curves = dist.kde(df, ["g"], "v", 60, grid_from=grid).collect()
        assert len(curves) == 60 * len(groups)
        for g, xs in groups.items():
            h = statistics.stdev(xs) * len(xs) ** -0.2
            pairs = [(r.density, sum(math.exp(-0.5 * ((r.x - v) / h) ** 2) for v in xs) / (len(xs) * h * math.sqrt(2 * math.pi)))
                     for r in curves if r.g == g]
            assert all(math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-300) for got, want in pairs)


def test_kde_shuffles_by_cell_and_not_by_value(spark):
    plan = dist.kde(values(spark, [1, 2, 4], group="aab"), ["g"], "v", bounded_groups=True)._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert any("_cell#" in keys for keys in shuffles) and not any(re.search(r"\bv#", keys) for keys in shuffles)


def test_kde_needs_spread(spark):
    assert dist.single_group(dist.kde)(values(spark, [3, 3, 3]), "v").count() == 0
    assert dist.single_group(dist.kde)(values(spark, [3]), "v").count() == 0


def test_wind_rose_sectors_and_classes(spark):
    rows = [(0.0, 0.0), (1.9, 11.24), (2.0, 11.25), (9.9, 348.75), (10.0, 360.0)]
    df = spark.createDataFrame(rows, "speed double, direction double")
    rose = dist.single_group(dist.wind_rose)(df, "speed", "direction").where("n > 0").collect()
    got = {(r.sector, r.speed_class): r.n for r in rose}
    assert got == {(0, 0): 2, (1, 1): 1, (0, 4): 1, (0, 5): 1}
    full = dist.single_group(dist.wind_rose)(df, "speed", "direction").collect()
    assert len(full) == 96 and abs(sum(r.pct for r in full) - 100.0) < 1e-9
    assert all(r.speed_hi is None for r in full if r.speed_class == 5)


def test_seasons_boundaries(spark, calendar):
    df = spark.createDataFrame([(-1,), (193,), (194,), (1531,)], "sol int")
    got = label_seasons(df, calendar).groupBy("sol").count().collect()
    assert {r.sol: r["count"] for r in got} == {193: 1, 194: 2}
    left = label_seasons(df, calendar, how="left").groupBy("sol").count().collect()
    assert {r.sol: r["count"] for r in left} == {-1: 1, 193: 1, 194: 2, 1531: 1}


def test_positions_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(float(i % 50) if i % 9 else None,) for i in range(400)], "SCLK double")
    got = with_positions(df.repartition(7), [F.asc_nulls_last("SCLK")]).collect()
    assert sorted(r.pos for r in got) == list(range(1, 401))
    ordered = [r.SCLK for r in sorted(got, key=lambda r: r.pos)]
    non_null = [x for x in ordered if x is not None]
    assert non_null == sorted(non_null) and all(x is None for x in ordered[len(non_null):])


def test_gaps_across_buckets_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(s, float(rnd.randrange(0, 20000))) for s in (1, 2) for _ in range(300)] + [(3, None)]
    df = spark.createDataFrame(rows, "sol int, SCLK double")
    got = sorted(tuple(r) for r in consecutive_gaps(df, ["sol"], "SCLK", 60.0, bucket_width=500.0)
                 .select("sol", "gap_start", "gap_end").collect())
    expected = []
    for s in (1, 2):
        ticks = sorted({v for sol, v in rows if sol == s and v is not None})
        expected += [(s, a, b) for a, b in zip(ticks, ticks[1:]) if b - a > 60]
    assert got == sorted(expected)
