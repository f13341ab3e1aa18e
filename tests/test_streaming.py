"""Streaming jobs: incremental folder ingest with restarts, and running daily aggregates.

The archive below is invented for the test.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from roverwx import jobs
from roverwx.plans import consolidate as cons
from roverwx.plans import optimize as opt
from roverwx.sources import tables as tb
from roverwx.streaming import daily
from roverwx.streaming.ingest import LISTING_COLUMNS, FolderIngest, run_ingest
from tests.test_consolidate import Archive, anc

LISTING_SCHEMA = ("file_id long, path string, dir string, file_name string, bytes long, "
                  "modified_at timestamp_ntz, header string")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_survives_restarts_and_late_files(spark, scratch):
    a = Archive()
    a.add("DER", 1, "PS", [("100", None, 700.0), ("101", None, 701.0)])
    a.add("DER", 1, "RHS", [("100", 1.5, 190.0)])
    a.add("DER", 2, "ANCILLARY", [anc("200", 2)])
    a.add("DER", 1, "ANCILLARY", [anc("100", 1), anc("101", 1)])
    a.add("DER", 1, "PS", [("100", None, 800.0)], version=2)
    a.add("DER", 2, "WS", [("200", 5.0, 999999999.0)])
    pf, raw = a.frames(spark)
    expected = opt.clean_derived(cons.consolidate_derived(pf, raw).rows)

    landing, state = f"{scratch}/landing", f"{scratch}/state"
    listing = pf.orderBy("file_id")
    batches = [(1, 2), (3, 4), (5, 6)]
    for i, (lo, hi) in enumerate(batches):
        listing.where(F.col("file_id").between(lo, hi)).select(*LISTING_COLUMNS) \
            .write.mode("overwrite").parquet(f"{landing}/delivery={i}")
        ingest = FolderIngest(spark, raw, state, "DER")
        stream = spark.readStream.schema(LISTING_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        run_ingest(stream, ingest)
        if i == 0:
            assert ingest.table().count() == 0
    final = FolderIngest(spark, raw, state, "DER").table()
    assert _bag(final) == _bag(expected)
    assert [r.PRESSURE for r in final.where("sol = 1").orderBy("SCLK").collect()] == [800.0, None]


def test_streaming_daily_aggregates_match_batch(spark, scratch):
    rows = [(s, float(p) if p is not None else None, 1.0 if i % 2 else None)
            for i, (s, p) in enumerate([(1, 700), (1, 720), (1, None), (2, None), (3, 700), (3, 999999999),
                                        (4, 1500), (5, 650)])]
    schema = "sol smallint, PRESSURE float, LOCAL_RELATIVE_HUMIDITY float"
    src = f"{scratch}/rows"
    for i in range(0, len(rows), 3):
        spark.createDataFrame(rows[i:i + 3], schema).write.mode("overwrite").parquet(f"{src}/part={i}")
    cal = spark.createDataFrame([("Spring Year 1", 1, 0, 3), ("Summer Year 1", 2, 3, 10)],
                                "season string, ord int, sol_start int, sol_end int")
    state = f"{scratch}/cycle"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    got = {(r.sol, r.season): (r.mean_pressure, r.n) for r in daily.pressure_cycle(stream, cal, state).collect()}
    assert got == {(1, "Spring Year 1"): (710.0, 2), (5, "Summer Year 1"): (650.0, 1)}

    cov_state = f"{scratch}/coverage"
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
    cov = {(r.sol, r.column_name): (r.n_rows, r.n_present) for r in
           daily.coverage(stream, cov_state, columns=["PRESSURE", "LOCAL_RELATIVE_HUMIDITY"]).collect()}
    assert cov[(1, "PRESSURE")] == (3, 2) and cov[(3, "LOCAL_RELATIVE_HUMIDITY")] == (2, 1)


def test_stored_rows_are_those_of_the_files(spark, sf0001):
    from roverwx.sources import tables as tb
    from roverwx.streaming.ingest import stored_rows

    listing = tb.product_files(spark, sf0001).where(F.col("file_name").contains("DER_")).orderBy("path").limit(3).cache()
    paths = [r.path for r in listing.collect()]
    raw = tb.raw_products(spark, sf0001, "DER")
    for sensor, rows in stored_rows(raw)(listing).items():
        assert _bag(rows) == _bag(raw[sensor].where(F.col("path").isin(paths))), sensor


def test_registered_streams_resume_on_tables_of_several_files(spark, sf0001, scratch):
    """Part of each table arrives first; the rest is added before the job runs again with the same state."""
    folder = f"{scratch}/tables"
    for name in ("season_calendar", "der_ancillary", "der_ps", "der_rhs", "der_tirs", "der_ws"):
        tb.load(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    derived, files = tb.derived_env(spark, sf0001), tb.product_files(spark, sf0001)
    late = F.col("file_id") % 3 == 0
    for number, (some, listed) in enumerate([(F.col("sol") % 2 == 0, ~late), (F.col("sol") % 2 != 0, late)]):
        derived.where(some).repartition(3).write.mode("append").parquet(f"{folder}/derived_env.parquet")
        files.where(listed).repartition(2).write.mode("append").parquet(f"{folder}/product_files.parquet")
        cycle = jobs.pressure_cycle_stream(spark, folder, f"{scratch}/cycle")
        coverage = jobs.coverage_stream(spark, folder, f"{scratch}/coverage")
        table = jobs.ingest_derived_stream(spark, folder, f"{scratch}/ingest")
        rounded = lambda df: Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())
        assert rounded(cycle) == rounded(jobs.pressure_cycle(spark, folder)), number
        assert rounded(coverage) == rounded(jobs.coverage_all_sols(spark, folder)), number
        assert _bag(table.fillna(-99)) == _bag(jobs.optimize_derived(spark, folder).fillna(-99)), number


def test_files_delivered_anew_replace_what_they_brought(spark, scratch):
    """The second delivery rewrites one companion under its old name and gives another a header without its readings."""
    def deliver(number: int, pressure: float, humidity_header: str | None) -> str:
        a, folder = Archive(), f"{scratch}/delivery-{number}"
        a.add("DER", 1, "ANCILLARY", [anc("100", 1), anc("101", 1)])
        a.add("DER", 1, "PS", [("100", None, pressure)])
        a.add("DER", 2, "ANCILLARY", [anc("200", 2)])
        a.add("DER", 2, "RHS", [("200", 1.5, 190.0)])
        files, raw = a.frames(spark)
        header = F.when(F.col("file_name").contains("RHS"), F.coalesce(F.lit(humidity_header), "header")).otherwise(F.col("header"))
        changed = F.col("file_name").contains("_PS_") & F.lit(number > 0)
        files = files.withColumns({"header": header, "bytes": F.when(changed, F.col("bytes") + 1).otherwise(F.col("bytes"))})
        for name, df in {"product_files": files, **{table: raw[sensor] for sensor, table in tb.RAW_DERIVED.items()}}.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        return folder

    state = f"{scratch}/state"
    for number, (pressure, header) in enumerate([(700.0, None), (800.0, "SCLK,OTHER")]):
        folder = deliver(number, pressure, header)
        table = jobs.ingest_derived_stream(spark, folder, state)
        assert _bag(table) == _bag(jobs.optimize_derived(spark, folder)), number
        assert [r.PRESSURE for r in table.where("SCLK = 100").collect()] == [pressure]
    arrived = spark.read.parquet(f"{state}/arrived")
    assert Counter(r["count"] for r in arrived.groupBy("path").count().collect()) == {1: 2, 2: 2}
