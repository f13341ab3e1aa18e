"""Jobs whose result SQL cannot state exactly: merges, samples, sketches, positions and plans."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roverwx import jobs
from roverwx.plans import optimize as opt
from roverwx.plans import reports
from roverwx.sources import tables as tb
from tests.compare import duckdb_result

SCHEMA = "SCLK double, PRESSURE float, sol smallint"


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_upsert_replaces_whole_sols_and_is_idempotent(spark, scratch):
    # invented rows: sols 1, 2, 40 and unknown in the table; the deliveries cover 2, 3 and unknown
    target = spark.createDataFrame([(1.0, 1.0, 1), (2.0, 2.0, 2), (2.5, 2.5, 2), (4.0, 4.0, 40), (9.0, 9.0, -1)], SCHEMA)
    rows = [(20.0, 20.0, 2, "a"), (30.0, 30.0, 3, "a"), (90.0, 90.0, -1, "a"), (90.0, 90.0, -1, "a")]
    new = lambda more: spark.createDataFrame(rows + more, SCHEMA + ", _source string")
    path = f"{scratch}/table"
    opt.store_by_sol(target, path)
    kept = [(1.0, 1.0, 1), (4.0, 4.0, 40), (9.0, 9.0, -1)]
    # the same delivery again, then a larger one that holds it
    for more in ([], [], [(95.0, 95.0, -1, "b")]):
        opt.upsert_sols(new(more), path)
        assert _bag(opt.read_by_sol(spark, path).select("SCLK", "PRESSURE", "sol")) == Counter(kept + [r[:3] for r in rows + more])


def test_a_table_is_not_stored_over_another(spark, scratch):
    target = spark.createDataFrame([(1.0, 1.0, 1)], SCHEMA)
    opt.store_by_sol(target, f"{scratch}/table")
    with pytest.raises(ValueError):
        opt.store_by_sol(target, f"{scratch}/table")


def test_a_merge_that_stops_half_way_changes_nothing_and_can_run_again(spark, scratch, monkeypatch):
    target = spark.createDataFrame([(1.0, 1.0, 1), (2.0, 2.0, 2), (40.0, 4.0, 40)], SCHEMA)
    new = spark.createDataFrame([(20.0, 20.0, 2, "a")], SCHEMA + ", _source string")
    path, write = f"{scratch}/table", opt.write_clustered

    def stopped(*args, **options):
        write(*args, **options)
        raise KeyboardInterrupt

    bag = lambda: _bag(opt.read_by_sol(spark, path).select("SCLK"))
    for step, before in ((lambda: opt.store_by_sol(target, path), None), (lambda: opt.upsert_sols(new, path), Counter([(1.0,), (2.0,), (40.0,)]))):
        with monkeypatch.context() as patched:
            patched.setattr(opt, "write_clustered", stopped)
            with pytest.raises(KeyboardInterrupt):
                step()
        assert opt.last_version(spark, path) is None if before is None else bag() == before
        step()
    assert bag() == Counter([(1.0,), (20.0,), (40.0,)])


def test_whole_numbers_are_narrowed_by_both_ends(spark):
    rows = spark.createDataFrame([(-40000.0, 7.0, 0.5, 3e9), (7.0, None, 1.0, 0.0)], "a double, b double, c double, d double")
    assert [kind for _, kind in opt.narrow_numbers(rows, rows.columns).dtypes] == ["int", "smallint", "float", "float"]


def test_season_boxes_without_a_cap_use_all_rows(spark, sf0001):
    calibrated, calendar = tb.calibrated_env(spark, sf0001), tb.season_calendar(spark, sf0001)
    assert _bag(reports.temperature_by_season_box(calibrated, calendar, cap=None)) == _bag(reports.temperature_by_season_box(calibrated, calendar))


def test_sols_beyond_the_small_integers_are_unknown(spark):
    sols = spark.createDataFrame([("0075",), ("40000",), (None,), ("x",)], "sol string").select(opt.stored_sol().alias("s")).collect()
    assert [r.s for r in sols] == [75, -1, -1, -1]


def test_upsert_job_keeps_untouched_sols(spark, sf0001):
    merged = jobs.upsert_derived_sols(spark, sf0001)
    new_sols = {r.sol for r in jobs.optimize_derived(spark, sf0001).select("sol").distinct().collect()}
    target = tb.derived_env(spark, sf0001)
    kept = target.where(~F.col("sol").isin(list(new_sols)) | (F.col("sol") == -1))
    assert merged.count() == kept.count() + jobs.optimize_derived(spark, sf0001).count()


def _exact_bounds(folder, values_sql, p, slack, group=None):
    g = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    sql = (f"SELECT {g}quantile_cont(x, {max(p - slack, 0)}) AS lo, quantile_cont(x, {min(p + slack, 1)}) AS hi "
           f"FROM ({values_sql}) {by}")
    return duckdb_result(folder, sql)


def test_daily_pressure_quantiles_approx_within_bounds(spark, sf001):
    got = {r.sol: r for r in jobs.daily_pressure_quantiles_approx(spark, sf001).collect()}
    values = "SELECT CAST(sol AS INTEGER) AS sol, CAST(PRESSURE AS DOUBLE) AS x FROM derived_env " \
             "WHERE PRESSURE > 0 AND PRESSURE < 2000"
    counts = duckdb_result(sf001, f"SELECT sol, COUNT(*) AS n FROM ({values}) GROUP BY 1")
    assert {int(s): int(n) for s, n in zip(counts.sol, counts.n)} == {s: r.n for s, r in got.items()}
    for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        b = _exact_bounds(sf001, values, p, 0.01, "sol")
        for sol, lo, hi in zip(b.sol, b.lo, b.hi):
            assert lo - 1e-9 <= got[int(sol)][name] <= hi + 1e-9


def test_season_percentiles_approx_within_bounds(spark, sf001):
    got = {r.season: r for r in jobs.season_temperature_percentiles_approx(spark, sf001).collect()}
    values = ("SELECT c.season, CAST(e.ATS_LOCAL_TEMP1 AS DOUBLE) - 273.15 AS x FROM calibrated_env e "
              "JOIN season_calendar c ON e.sol BETWEEN c.sol_start AND c.sol_end WHERE e.ATS_LOCAL_TEMP1 IS NOT NULL")
    for p, name in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
        b = _exact_bounds(sf001, values, p, 0.005, "season")
        for season, lo, hi in zip(b.season, b.lo, b.hi):
            assert lo - 1e-9 <= got[season][name] <= hi + 1e-9


def test_profile_quartiles_approx_and_exact_agree(spark, sf001):
    exact = jobs.temperature_profile_quartiles(spark, sf001).first()
    approx = jobs.temperature_profile_quartiles_approx(spark, sf001).first()
    assert exact.n == approx.n
    values = ("SELECT CAST(ATS_LOCAL_TEMP1 AS DOUBLE) - 273.15 AS x FROM calibrated_env "
              "WHERE sol BETWEEN 1183 AND 1336 AND ATS_LOCAL_TEMP1 IS NOT NULL")
    for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        b = _exact_bounds(sf001, values, p, 0.01)
        assert b.lo[0] - 1e-9 <= approx[name] <= b.hi[0] + 1e-9


def test_distinct_ticks_within_five_percent(spark, sf001):
    got = {(r.table_name, r.sol): r for r in jobs.distinct_ticks_approx(spark, sf001).collect()}
    exact = duckdb_result(sf001, "SELECT 'derived_env' AS t, CAST(sol AS INTEGER) AS sol, COUNT(*) AS n, "
                                 "COUNT(DISTINCT SCLK) AS d FROM derived_env GROUP BY 2 UNION ALL "
                                 "SELECT 'calibrated_env', CAST(sol AS INTEGER), COUNT(*), COUNT(DISTINCT SCLK) "
                                 "FROM calibrated_env GROUP BY 2")
    assert len(got) == len(exact)
    for t, sol, n, d in exact.itertuples(index=False):
        r = got[(t, int(sol))]
        assert r.n_rows == n and abs(r.n_ticks_approx - d) <= 0.05 * d


def test_samples_under_the_cap_are_whole(spark, sf001):
    derived = tb.derived_env(spark, sf001)
    assert _bag(jobs.sample_derived_rows(spark, sf001)) == _bag(derived)
    per_season = jobs.sample_per_season(spark, sf001).groupBy("season").count().collect()
    exact = duckdb_result(sf001, "SELECT c.season, COUNT(*) AS n FROM calibrated_env e JOIN season_calendar c "
                                 "ON e.sol BETWEEN c.sol_start AND c.sol_end GROUP BY 1")
    assert {r.season: r["count"] for r in per_season} == dict(zip(exact.season, exact.n))


def test_profile_sample_draws_input_rows(spark, sf001):
    got = jobs.temperature_profile_sample(spark, sf001)
    src = tb.calibrated_env(spark, sf001).where("sol BETWEEN 1183 AND 1336").select(
        F.col("sol").cast("int"), "SCLK", (F.col("ATS_LOCAL_TEMP1").cast("double") - 273.15).alias("temp_c"))
    g, s = _bag(got), _bag(src)
    assert sum(g.values()) == min(5000, sum(s.values()))
    assert all(g[k] <= s[k] for k in g)


def test_sol_profile_positions(spark, sf001):
    got = jobs.sol_profile(spark, sf001).collect()
    expected = duckdb_result(sf001, "SELECT COUNT(*) AS n FROM (SELECT * FROM derived_env WHERE sol = 75) d "
                                    "FULL OUTER JOIN (SELECT * FROM calibrated_env WHERE sol = 75) c "
                                    "ON d.SCLK IS NOT DISTINCT FROM c.SCLK")
    assert len(got) == int(expected.n[0]) > 0
    ordered = [r.SCLK for r in sorted(got, key=lambda r: r.pos)]
    assert sorted(r.pos for r in got) == list(range(1, len(got) + 1))
    clocks = [c for c in ordered if c is not None]
    assert clocks == sorted(clocks)


def test_sol_profile_is_empty_when_a_table_lacks_the_sol(spark, sf001):
    one_sided = jobs.sols_in_one_table(spark, sf001).where("sol >= 0").first().sol
    derived, calibrated = tb.derived_env(spark, sf001), tb.calibrated_env(spark, sf001)
    assert reports.sol_profile(derived, calibrated, sol=one_sided).count() == 0


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_plans_push_sol_filters_and_avoid_python_and_cartesian(spark, sf001, capsys):
    plan = _plan(jobs.temperature_profile_quartiles(spark, sf001), capsys)
    assert "PushedFilters" in plan and "sol" in plan.split("PushedFilters")[1][:200]
    for name in ("pressure_cycle", "season_box_summary", "wind_rose_by_season", "temperature_by_season_box",
                 "humidity_by_season_density", "fused_observations", "radiation_energy_balance"):
        text = _plan(getattr(jobs, name)(spark, sf001), capsys)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_storage_report_counts_the_rows_it_wrote(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = {(r.table_name, r.format): r.n_rows for r in jobs.storage_report(spark, path).collect()}
    rows = {"derived": jobs.consolidate_derived(spark, path).count(), "calibrated": jobs.consolidate_calibrated(spark, path).count()}
    assert got == {(name, stored_as): n for name, n in rows.items() for stored_as in ("csv", "parquet")}
