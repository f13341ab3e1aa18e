"""Clock joins with many rows that have no clock: same pairs as by comparing all rows, spread over tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roverwx.operators.clockless import LANES, LEFT, in_every_lane, in_one_lane, is_spare, same_lane
from roverwx.plans.consolidate import consolidate_calibrated, consolidate_derived
from tests.test_consolidate import Archive

# (sol, clock, value): sol 1 misses clocks on both sides, 2 on the left, 3 on the right, 4 nowhere.
LEFT_ROWS = [(1, None, i) for i in range(60)] + [(1, None, 0), (1, 5.0, 1), (1, 6.0, 2), (2, None, 3), (2, None, 4), (3, 7.0, 5), (4, 8.0, 6)]
RIGHT_ROWS = [(1, None, 1), (1, None, 1), (1, None, 2), (1, 5.0, 3), (2, 9.0, 4), (3, None, 5), (3, None, 5), (4, 8.0, 6), (4, 8.0, 7)]


def pairs_of_all_rows(how):
    meets = lambda a, b: a[:2] == b[:2]
    out = Counter((a[2], b[2]) for a in LEFT_ROWS for b in RIGHT_ROWS if meets(a, b))
    out += Counter((a[2], None) for a in LEFT_ROWS if not any(meets(a, b) for b in RIGHT_ROWS))
    if how == "full":
        out += Counter((None, b[2]) for b in RIGHT_ROWS if not any(meets(a, b) for a in LEFT_ROWS))
    return out


@pytest.mark.parametrize("how", ["left", "full"])
def test_pairs_equal_those_of_all_rows(spark, how):
    left = spark.createDataFrame(LEFT_ROWS, "sol int, clock double, a int")
    right = spark.createDataFrame(RIGHT_ROWS, "other int, tick double, b int")
    awaited = F.col("other").isin(1, 2) if how == "full" else None
    cond = (F.col("sol") == F.col("other")) & F.col("clock").eqNullSafe(F.col("tick")) & same_lane()
    got = in_one_lane(left, "clock").join(in_every_lane(right, "tick", awaited), cond, how)
    if how == "full":
        got = got.where(~is_spare("tick", awaited))
    assert Counter(tuple(r) for r in got.select("a", "b").collect()) == pairs_of_all_rows(how)


def test_rows_without_a_clock_use_many_lanes(spark):
    left = spark.range(2000).select(F.lit(None).cast("double").alias("clock"), "id")
    sizes = [r["count"] for r in in_one_lane(left, "clock").groupBy(LEFT).count().collect()]
    assert len(sizes) == LANES and max(sizes) < 2 * 2000 / LANES


def test_consolidation_pairs_all_rows_without_a_clock(spark):
    a = Archive()
    for sol, n_left, n_right in ((1, 40, 3), (2, 5, 0), (3, 0, 4)):
        a.add("DER", sol, "ANCILLARY", [(None, f"{sol:04d} 13:05:{i:02d}", None, float(i)) for i in range(n_left)] + [("100", None, None, 1.0)])
        a.add("DER", sol, "PS", [(None, None, float(i)) for i in range(n_right)] + [("100", None, 9.0)])
        a.add("CAL", sol, "ATS", [(None, None, None, float(i), None, None, None) for i in range(n_left)] + [("100", None, None, 1.0, None, None, None)])
        a.add("CAL", sol, "RDS", [(None, None, None, *[float(i)] * 17) for i in range(n_right)] + [("200", None, None, *[1.0] * 17)])
    files, raw = a.frames(spark)

    def sizes(rows):
        return {(r.sol, r.clock): r["count"] for r in rows.groupBy("sol", F.col("SCLK").alias("clock")).count().collect()}

    derived = sizes(consolidate_derived(files, raw).rows)
    assert derived == {("0001", None): 120, ("0002", None): 5, ("0001", 100.0): 1, ("0002", 100.0): 1, ("0003", 100.0): 1}
    calibrated = sizes(consolidate_calibrated(files, {s: raw[s] for s in ("ATS", "RDS")}).rows)
    assert calibrated == {("0001", None): 120, ("0002", None): 5, ("0003", None): 4} | {(f"000{s}", c): 1 for s in (1, 2, 3) for c in (100.0, 200.0)}
