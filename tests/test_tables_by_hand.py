"""Archive checks and table summaries on a few rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from roverwx import defaults as D
from roverwx.plans import archive, climate, quality, reports
from roverwx.plans.consolidate import consolidate_calibrated, match_companions
from tests.test_consolidate import Archive, anc

NAN = float("nan")
DERIVED = ["SCLK double", *[f"{c} float" for c in D.DERIVED_MEASUREMENTS], "sol smallint", "LTST_datetime timestamp_ntz"]
CALIBRATED = ["SCLK double", *[f"{c} float" for c in D.ATS_TEMPS + D.RDS_CHANNELS], "sol smallint",
              "LMST_ats_datetime timestamp_ntz", "LTST_ats_datetime timestamp_ntz", "LMST_rds string", "LTST_rds string"]


def table(spark, fields, rows):
    """Rows given as dicts; columns left out are null."""
    names = [f.split()[0] for f in fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ", ".join(fields))


@pytest.fixture()
def derived(spark):
    noon = dt.datetime(1900, 1, 1, 12)
    return table(spark, DERIVED, [
        {"sol": 1, "SCLK": 10.0, "PRESSURE": 700.0, "UPWARD_LW_IRRADIANCE": 5.0, "DOWNWARD_LW_IRRADIANCE": 8.0, "LTST_datetime": noon},
        {"sol": 1, "SCLK": 10.0, "PRESSURE": 700.0, "UPWARD_LW_IRRADIANCE": 5.0, "DOWNWARD_LW_IRRADIANCE": 8.0, "LTST_datetime": noon},
        {"sol": 1, "SCLK": 11.0, "PRESSURE": NAN, "HORIZONTAL_WIND_SPEED": 3.0},
        {"sol": 1, "SCLK": None, "PRESSURE": 1.0e9},
        {"sol": 2, "SCLK": 20.0, "PRESSURE": 0.0}, {"sol": 2, "SCLK": 20.0, "PRESSURE": 710.0},
        {"sol": 3, "SCLK": 30.0, "PRESSURE": NAN}])


@pytest.fixture()
def calibrated(spark):
    return table(spark, CALIBRATED, [
        {"sol": 1, "SCLK": 10.0, "ATS_LOCAL_TEMP1": 200.0, "RDS_TOP_1": 40.0, "LMST_rds": "", "LTST_rds": ""},
        {"sol": 1, "SCLK": 12.0, "ATS_LOCAL_TEMP1": 210.0, "LMST_rds": "", "LTST_rds": ""},
        {"sol": 9, "SCLK": 90.0, "ATS_LOCAL_TEMP1": NAN, "LMST_rds": "", "LTST_rds": ""}])


@pytest.fixture()
def calendar(spark):
    return spark.createDataFrame([("Spring Year 1", 1, 0, 1), ("Spring Year 2", 2, 2, 9)], "season string, ord int, sol_start int, sol_end int")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_pressure_checks_read_nan_as_missing(derived):
    assert rows(climate.pressure_glitches(derived)) == [(1, 4, 1, 0, 1), (2, 2, 0, 1, 0)]
    pressure = {r.sol: (r.n_rows, r.n_present) for r in quality.coverage_by_sol(derived).where("column_name = 'PRESSURE'").collect()}
    assert pressure == {1: (4, 3), 2: (2, 2), 3: (1, 0)}
    means = {r.sol: (r.n_rows, r.n_PRESSURE) for r in quality.daily_means_derived(derived).collect()}
    assert means == pressure
    assert rows(climate.daily_pressure_amplitude(derived)) == [(1, 2, 700.0, 700.0, 0.0), (2, 1, 710.0, 710.0, 0.0)]


def test_duplicates_and_preview(derived):
    assert rows(quality.duplicate_ticks(derived)) == [(1, 10.0, 2, 1, True), (2, 20.0, 2, 2, False)]
    assert [(r.sol, r.SCLK) for r in quality.preview(derived, 5).collect()] == [(1, 10.0), (1, 10.0), (1, 11.0), (1, None), (2, 20.0)]


def test_two_tables_together(derived, calibrated, calendar):
    assert rows(quality.sols_in_one_table(derived, calibrated)) == [(2, "derived", 2), (3, "derived", 1), (9, "calibrated", 1)]
    assert rows(climate.radiation_energy_balance(derived, calibrated)) == [(1, 2, 3.0, 40.0)]
    fused = quality.fused_observations(derived, calibrated)
    assert fused.count() == 9 and fused.where("SCLK = 10").count() == 2 and fused.where("SCLK = 12 and PRESSURE is null").count() == 1
    counts = {(r.table_name, r.ord): (r.n_rows, r.n_sols) for r in quality.season_row_counts({"d": derived, "c": calibrated}, calendar).collect()}
    assert counts == {("d", 1): (4, 1), ("d", 2): (3, 2), ("c", 1): (2, 1), ("c", 2): (1, 1)}


def test_seasons_side_by_side(derived, calibrated, calendar):
    summary = {(r.ord, r.variable): (r.n, r.mean, r.min_value, r.max_value) for r in climate.seasonal_climate_summary(derived, calibrated, calendar).collect()}
    assert summary[1, "pressure"] == (2, 700.0, 700.0, 700.0) and summary[2, "pressure"] == (2, 355.0, 0.0, 710.0)
    assert summary[1, "wind_speed"] == (1, 3.0, 3.0, 3.0) and summary[2, "temp_c"] == (0, None, None, None)
    [year] = climate.year_over_year_seasons(derived, calibrated, calendar).collect()
    assert (year.season_name, year.pressure_diff, year.temp_y2, year.temp_diff) == ("Spring", -345.0, None, None)
    assert abs(year.temp_y1 + 68.15) < 1e-6
    [hour] = climate.diurnal_cycle(derived, calendar).collect()
    assert tuple(hour) == ("Spring Year 1", 12, 2, 700.0, None, None)
    assert [(r.sol, r.n, round(r.range_c, 6)) for r in climate.daily_temperature_range(calibrated).collect()] == [(1, 2, 10.0)]


def test_coverage_of_candidate_sols(derived, calibrated):
    got = {(r.ord, r.variable): (r.n_rows, r.n_present, r.pct, r.status) for r in reports.sensor_coverage(derived, calibrated, [1, 2, 9, 50]).collect()}
    assert got[1, "temp_c"] == (5, 3, 60.0, "ok") and got[1, "HORIZONTAL_WIND_SPEED"] == (5, 1, 20.0, "ok")
    assert [got[i, "temp_c"] for i in (2, 3, 4)] == [(None, None, None, s) for s in ("no_calibrated", "no_derived", "no_data")]


def test_archive_checks(spark):
    a = Archive()
    anchor = a.add("DER", 1, "ANCILLARY", [anc("100", 1), (" 1.5e2", "0001 24:00:00", "00001M10:00:00.5", 1.0), ("x", "UNK", None, 1.0), (None, None, "00001M10:00:00", 1.0)])
    first = a.add("DER", 1, "PS", [])
    second = a.add("DER", 1, "PS", [], version=2, header="")
    orphan = a.add("DER", 5, "WS", [], folder="sol_0005_b")
    a.add("DER", 1, "PS", [], suffix=".csv")
    late = list(a.files[2])
    late[5] += dt.timedelta(days=40)
    a.files[2] = tuple(late)
    files, raw = a.frames(spark)
    assert archive.discover_files(files).count() == 4
    sizes = {(r.level, r.sensor): (r.n_files, r.bytes) for r in archive.archive_size_report(files).collect()}
    assert sizes == {("DER", "ANCILLARY"): (1, 100), ("DER", "PS"): (2, 100), ("DER", "WS"): (1, 100), ("other", "other"): (1, 100)}
    assert rows(archive.clock_parse_failures(raw)) == [(anchor, 4, 1, 1, 0, 100.0, 150.0)]
    assert rows(archive.solar_time_parse_summary([raw["ANCILLARY"]]))[0][:2] == (anchor, 4)
    [conflict] = archive.file_version_conflicts(files).collect()
    assert tuple(conflict)[1:] == (1, "DER", "PS", 2, "1,2", second, 0, True)
    assert [r.path for r in archive.orphan_companions(files).collect()] == [orphan]
    assert [(r.path, r.days_late) for r in archive.late_deliveries(files).collect()] == [(second, 40.0)]
    matched = {r.sensor: (r.companion_path, r.n_candidates) for r in match_companions(files).collect()}
    assert matched == {"PS": (second, 2), "RHS": (None, 0), "TIRS": (None, 0), "WS": (None, 0)} and first < second


def test_calibrated_rejects(spark):
    a = Archive()
    a.add("CAL", 1, "ATS", [("1", None, None, 200.0, None, None, None)])
    bad = a.add("CAL", 1, "RDS", [("one", None, None, *[1.0] * 17)])
    a.add("CAL", 2, "ATS", [("1", None, None, 200.0, None, None, None)])
    files, raw = a.frames(spark)
    result = consolidate_calibrated(files, raw)
    assert rows(result.rejects) == [(bad, "0001", "RDS", "bad_clock")] and [r.sol for r in result.rows.collect()] == ["0002"]


def test_profiles_and_extremes(derived, calibrated):
    profile = {r.column_name: tuple(r) for r in quality.profile_table(derived).collect()}
    assert profile["SCLK"] == (1, "SCLK", "double", 7, 6) and profile["sol"] == (11, "sol", "smallint", 7, 7) and len(profile) == 12
    extremes = {(r.table_name, r.column_name): tuple(r)[2:] for r in quality.column_extremes({"derived_env": derived, "calibrated_env": calibrated}).collect()}
    assert extremes["derived_env", "SCLK"] == (6, 10.0, 30.0) and extremes["calibrated_env", "RDS_TOP_1"] == (1, 40.0, 40.0)
    assert extremes["derived_env", "WIND_DIRECTION"] == (0, None, None)
