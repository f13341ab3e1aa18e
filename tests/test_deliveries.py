"""Effects of later deliveries on an invented archive, and cleaning of invented rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from roverwx import jobs
from roverwx.plans import cleaning
from roverwx.plans import consolidate as cons
from roverwx.plans.deliveries import version_changes
from roverwx.sources import tables as tb
from tests.test_consolidate import Archive, anc


def test_newer_versions_are_compared_by_clock(spark):
    a = Archive()
    old = a.add("DER", 1, "PS", [("100", None, 700.0), (" 100 ", None, 710.0), ("101", None, 701.0), ("102", None, 999999999.0), ("x", None, 5.0), (None, None, 6.0)])
    new = a.add("DER", 1, "PS", [("100.0", None, 712.0), ("101", None, 701.0), ("102", None, 3.0), ("103", None, float("nan")), ("104", None, 4.0)], version=2)
    a.add("DER", 2, "PS", [("100", None, 1.0)])
    empty = a.add("DER", 3, "RHS", [], header="")
    newer = a.add("DER", 3, "RHS", [("1", 2.0, 3.0)], version=2)
    files, raw = a.frames(spark)
    got = sorted(tuple(r) for r in version_changes(files, {"DER": {s: raw[s] for s in ("PS", "RHS")}}).collect())
    assert got == sorted([(old, "PRESSURE", new, 2, 0, 2, 1, 1.0, 2.0), (empty, "LOCAL_RELATIVE_HUMIDITY", newer, 0, 0, 1, 0, None, None),
                          (empty, "HUMIDITY_LOCAL_TEMP", newer, 0, 0, 1, 0, None, None)])


def test_sols_that_a_delivery_changed(spark, scratch):
    a = Archive()
    late = set()
    for sol in (1, 2, 3, 4):
        a.add("DER", sol, "ANCILLARY", [anc(str(100 * sol), sol), anc(str(100 * sol + 1), sol)])
        a.add("DER", sol, "PS", [(str(100 * sol), None, 700.0)])
    late.add(a.add("DER", 2, "PS", [("200", None, 800.0)], version=2))
    late.add(a.add("DER", 3, "PS", [], version=2, header=""))
    late.add(a.add("DER", 5, "ANCILLARY", [anc("500", 5)]))
    late.add(a.add("DER", 4, "PS", [("400", None, 700.0)], version=2))
    files, raw = a.frames(spark)
    files = files.withColumn("modified_at", F.when(F.col("path").isin(list(late)), F.lit(dt.datetime(2026, 1, 1))).otherwise(F.lit(dt.datetime(2025, 12, 31))).cast("timestamp_ntz"))
    files.write.parquet(f"{scratch}/product_files.parquet")
    for name, sensor in [*tb.RAW_DERIVED.items(), *tb.RAW_CALIBRATED.items()]:
        raw[name].write.parquet(f"{scratch}/{sensor}.parquet")
    got = {tuple(r) for r in jobs.delivery_impact(spark, scratch).collect()}
    assert got == {("derived", 2, "changed", 2, 2, 1, 1), ("derived", 3, "gone", 2, 0, 0, 2), ("derived", 5, "new", 0, 1, 1, 0)}


def test_a_merge_reads_only_the_sols_with_other_files(spark, scratch, monkeypatch):
    a = Archive()
    for sol in (1, 2, 3):
        a.add("DER", sol, "ANCILLARY", [anc(str(100 * sol), sol), anc(str(100 * sol + 1), sol)])
        a.add("DER", sol, "PS", [(str(100 * sol), None, 700.0)])
    late = [a.add("DER", 2, "PS", [("200", None, 800.0)], version=2), a.add("DER", 4, "ANCILLARY", [anc("400", 4)])]
    files, raw = a.frames(spark)
    for folder, listing in (("growing", files.where(~F.col("path").isin(late))), ("whole", files)):
        listing.write.parquet(f"{scratch}/{folder}/product_files.parquet")
        for sensor, name in [*tb.RAW_DERIVED.items(), *tb.RAW_CALIBRATED.items()]:
            raw[sensor].write.parquet(f"{scratch}/{folder}/{name}.parquet")
        old = spark.createDataFrame([(9, 900.0, 650.0), (2, 1.0, 1.0)], "sol smallint, SCLK double, PRESSURE float")
        old.write.parquet(f"{scratch}/{folder}/derived_env.parquet")

    read = []
    consolidate = cons.consolidate_derived

    def watched(listing, raw):
        read.append({(r.path, s) for s, df in raw.items() for r in df.select("path").distinct().collect()})
        return consolidate(listing, raw)

    monkeypatch.setattr(cons, "consolidate_derived", watched)
    bag = lambda folder: Counter(tuple(r) for r in jobs.upsert_derived_sols(spark, f"{scratch}/{folder}").collect())
    first = bag("growing")
    assert bag("growing") == first and len(read) == 1 and len(read[0]) == 6
    files.where(F.col("path").isin(late)).write.mode("append").parquet(f"{scratch}/growing/product_files.parquet")
    second = bag("growing")
    assert {path.split("WE__")[1][:4] for path, _ in read[1]} == {"0002", "0004"} and len(read[1]) == 3
    assert second != first and second == bag("whole")


def test_removed_rows_and_values_are_kept_aside(spark):
    rows = [(1, 5.0, 700.0, 1.0), (1, 5.0, 700.0, None), (1, 5.0, 700.0, 1.0), (1, None, 1.0, 1.0), (1, 6.0, 9e9, 2.0), (1, 7.0, None, float("nan"))]
    df = spark.createDataFrame(rows, "sol smallint, SCLK double, PRESSURE float, HORIZONTAL_WIND_SPEED float")
    ranked = cleaning.ranked_rows(df)
    kept = {tuple(r) for r in ranked.where("_rank = 1").select("SCLK", "PRESSURE", "HORIZONTAL_WIND_SPEED", "_all").collect()}
    assert kept == {(5.0, 700.0, 1.0, 3), (6.0, None, 2.0, 1), (7.0, None, None, 1)}
    # Rows are ordered by their columns, without a copy of themselves to order by.
    assert "struct(" not in ranked._jdf.queryExecution().optimizedPlan().toString()
    gone = {(r.reason, r.n, json.loads(r.row).get("HORIZONTAL_WIND_SPEED")) for r in cleaning.quarantined("derived", df, ranked).collect()}
    assert gone == {("implausible_pressure", 1, 2.0), ("no_clock", 1, 1.0), ("repeated_tick", 1, 1.0), ("repeated_tick", 1, None)}


def test_removed_rows_are_read_once(spark, scratch):
    # Rows without a clock keep that reason whatever their pressure, and repeated ones are recorded one by one.
    rows = [(1, None, 9e9), (1, None, 9e9), (1, float("nan"), None), (2, 5.0, float("nan")), (2, 6.0, None), (2, 7.0, 0.0), (2, 7.0, 0.0)]
    spark.createDataFrame(rows, "sol smallint, SCLK double, PRESSURE float").write.parquet(f"{scratch}/rows")
    spark.createDataFrame(rows[:0], "sol smallint, SCLK double, PRESSURE float, _n bigint, _rank int").write.parquet(f"{scratch}/ranked")
    gone = cleaning.quarantined("derived", spark.read.parquet(f"{scratch}/rows"), spark.read.parquet(f"{scratch}/ranked"))
    assert Counter((r.reason, r.n) for r in gone.collect()) == {("no_clock", 1): 3, ("implausible_pressure", 1): 2}
    assert gone._jdf.queryExecution().optimizedPlan().toString().count("Relation ") == 2


RUN = """
import sys
from roverwx import jobs
from roverwx.session import build_session
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": sys.argv[1]})
print("rows", sum(r.n_rows for r in jobs.coverage_stream(spark, sys.argv[2]).where("column_name = 'PRESSURE'").collect()))
"""


def test_streams_resume_in_the_next_application(spark, sf0001, scratch):
    """Rows are added between two applications; then the whole table is written anew elsewhere in its folder."""
    derived, path = tb.derived_env(spark, sf0001), f"{scratch}/tables/derived_env.parquet"
    total = derived.count()

    def counted() -> int:
        env = os.environ | {"PYTHONPATH": str(Path(jobs.__file__).parents[1])}
        said = subprocess.run([sys.executable, "-c", RUN, f"{scratch}/shared", f"{scratch}/tables"], env=env, capture_output=True, text=True, timeout=300)
        return int(said.stdout.split("rows ")[1])

    derived.where("sol % 2 = 0").write.parquet(path)
    first = counted()
    derived.where("sol % 2 <> 0").write.mode("append").parquet(path)
    assert (first < total) and counted() == total
    assert os.listdir(f"{scratch}/shared/roverwx/coverage_stream") and len(os.listdir(f"{scratch}/shared/roverwx/coverage_stream")) == 1
    derived.write.mode("overwrite").parquet(path)
    assert counted() == total
