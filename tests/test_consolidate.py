"""Consolidation over a small invented archive with the faults real deliveries show.

Every file listing entry and reading below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from roverwx.plans import consolidate as cons
from roverwx.plans import optimize as opt

HEADERS = {
    "ANCILLARY": "SCLK,LTST,LMST,SOLAR_ZENITHAL_ANGLE",
    "PS": "SCLK,LMST,PRESSURE",
    "RHS": "SCLK,LOCAL_RELATIVE_HUMIDITY,HUMIDITY_LOCAL_TEMP",
    "TIRS": "SCLK,SURFACE_TEMPERATURE,UPWARD_LW_IRRADIANCE,DOWNWARD_LW_IRRADIANCE",
    "WS": "SCLK,HORIZONTAL_WIND_SPEED,WIND_DIRECTION",
    "ATS": "SCLK,LMST,LTST,ATS_LOCAL_TEMP1,ATS_LOCAL_TEMP2,ATS_LOCAL_TEMP3,ATS_DIAG",
    "RDS": "SCLK,LMST,LTST," + ",".join([f"RDS_TOP_{i}" for i in range(1, 9)] + [f"RDS_LAT_{i}" for i in range(1, 9)])
           + ",RDS_DIAG",
}
T0 = dt.datetime(2024, 1, 1)


class Archive:
    """Builds an invented listing and raw product rows."""

    def __init__(self):
        self.files = []
        self.rows = {k: [] for k in ("ANCILLARY", "PS", "RHS", "TIRS", "WS", "ATS", "RDS")}

    def add(self, level, sol, sensor, rows, version=1, header=None, folder=None, suffix=".CSV"):
        root = "data_derived_env" if level == "DER" else "data_calibrated_env"
        d = f"{root}/vol_000/{folder or f'sol_{sol:04d}'}"
        name = f"WE__{sol:04d}___________{level}_{sensor}__________________P{version:02d}{suffix}"
        path = f"{d}/{name}"
        hdr = HEADERS[sensor] if header is None else header
        self.files.append((len(self.files) + 1, path, d, name, 0 if hdr == "" else 100, T0, hdr or None))
        for r in rows:
            self.rows[sensor].append((path, *r))
        return path

    def frames(self, spark):
        pf = spark.createDataFrame(self.files, "file_id long, path string, dir string, file_name string, bytes long, "
                                               "modified_at timestamp_ntz, header string")
        schemas = {
            "ANCILLARY": "path string, SCLK string, LTST string, LMST string, SOLAR_ZENITHAL_ANGLE double",
            "PS": "path string, SCLK string, LMST string, PRESSURE double",
            "RHS": "path string, SCLK string, LOCAL_RELATIVE_HUMIDITY double, HUMIDITY_LOCAL_TEMP double",
            "TIRS": "path string, SCLK string, SURFACE_TEMPERATURE double, UPWARD_LW_IRRADIANCE double, "
                    "DOWNWARD_LW_IRRADIANCE double",
            "WS": "path string, SCLK string, HORIZONTAL_WIND_SPEED double, WIND_DIRECTION double",
            "ATS": "path string, SCLK string, LMST string, LTST string, ATS_LOCAL_TEMP1 double, ATS_LOCAL_TEMP2 double, "
                   "ATS_LOCAL_TEMP3 double, ATS_DIAG double",
            "RDS": "path string, SCLK string, LMST string, LTST string, "
                   + ", ".join(f"RDS_TOP_{i} double" for i in range(1, 9)) + ", "
                   + ", ".join(f"RDS_LAT_{i} double" for i in range(1, 9)) + ", RDS_DIAG double",
        }
        raw = {k: spark.createDataFrame(v, schemas[k]) for k, v in self.rows.items()}
        return pf, raw


def anc(clock, sol):
    return (clock, f"{sol:04d} 13:05:0{int(float(clock)) % 10}", f"{sol:05d}M13:00:00.250", 40.0)


@pytest.fixture(scope="module")
def derived(spark):
    a = Archive()
    a.add("DER", 1, "ANCILLARY", [anc("100", 1), anc("101", 1)])
    a.add("DER", 1, "PS", [("100", None, 700.0), ("101", None, 701.0), ("102", None, 702.0)])
    a.add("DER", 1, "RHS", [("100", 1.5, 190.0)])
    a.add("DER", 1, "TIRS", [("101", 210.0, 100.0, 12.0)])
    a.add("DER", 1, "WS", [("100", 999999999.0, 90.0), ("101", 3.0, 999999999.0)])
    a.add("DER", 2, "ANCILLARY", [anc("200", 2), anc("201.0", 2)])
    a.add("DER", 3, "ANCILLARY", [anc("300", 3)])
    a.add("DER", 3, "RHS", [("300", 2.5, 191.0)], header="SCLK,HUMIDITY_LOCAL_TEMP,LOCAL_RELATIVE_HUMIDITY")
    a.add("DER", 3, "TIRS", [("300", 211.0, None, None)], header="SCLK,SURFACE_TEMPERATURE")
    a.add("DER", 4, "ANCILLARY", [anc("400", 4)])
    a.add("DER", 4, "TIRS", [(None, 212.0, 1.0, 2.0)],
          header="TIME_TICK,SURFACE_TEMPERATURE,UPWARD_LW_IRRADIANCE,DOWNWARD_LW_IRRADIANCE")
    a.add("DER", 5, "ANCILLARY", [anc("500", 5)])
    bad_ps = a.add("DER", 5, "PS", [("500", None, None)], header="SCLK,LMST,PRESSURE_QUALITY")
    a.add("DER", 6, "PS", [("600", None, 600.0)])
    a.add("DER", 7, "ANCILLARY", [anc("700", 7)])
    a.add("DER", 7, "PS", [("700", None, 1.0)], version=1)
    a.add("DER", 7, "PS", [("700", None, 2.0)], version=2)
    a.add("DER", 8, "ANCILLARY", [anc("800", 8)], version=1)
    a.add("DER", 8, "ANCILLARY", [anc("800", 8)], version=2)
    a.add("DER", 9, "ANCILLARY", [anc("900", 9)])
    bad_rhs = a.add("DER", 9, "RHS", [("900", 1.0, 2.0), ("9x9", 1.0, 2.0)])
    a.add("DER", 10, "ANCILLARY", [anc(" 1000 ", 10), (None, "1010 01:00:00", None, 1.0)])
    a.add("DER", 10, "PS", [("1000.000", None, 10.0), (None, None, 11.0), ("1e3", None, 12.0)])
    a.add("DER", 11, "PS", [("1100", None, 1.0)], suffix=".csv")
    pf, raw = a.frames(spark)
    result = cons.consolidate_derived(pf, raw)
    return result, bad_ps, bad_rhs


def by_sol(rows, sol):
    return [r for r in rows if r.sol == f"{sol:04d}"]


def test_derived_rows(derived):
    result, _, _ = derived
    rows = result.rows.collect()
    s1 = sorted(by_sol(rows, 1), key=lambda r: r.SCLK)
    assert [r.SCLK for r in s1] == [100.0, 101.0]
    assert [r.PRESSURE for r in s1] == [700.0, 701.0]
    assert [r.LOCAL_RELATIVE_HUMIDITY for r in s1] == [1.5, None]
    assert [r.SURFACE_TEMPERATURE for r in s1] == [None, 210.0]
    assert [r.HORIZONTAL_WIND_SPEED for r in s1] == [None, 3.0]
    assert [r.WIND_DIRECTION for r in s1] == [90.0, None]
    assert sorted(r.SCLK for r in by_sol(rows, 2)) == [200.0, 201.0]
    assert all(r.PRESSURE is None for r in by_sol(rows, 2))
    s3 = by_sol(rows, 3)[0]
    assert (s3.LOCAL_RELATIVE_HUMIDITY, s3.HUMIDITY_LOCAL_TEMP) == (2.5, 191.0)
    assert (s3.SURFACE_TEMPERATURE, s3.UPWARD_LW_IRRADIANCE) == (211.0, None)
    s4 = by_sol(rows, 4)
    assert len(s4) == 1 and s4[0].SURFACE_TEMPERATURE is None
    assert by_sol(rows, 5) == [] and by_sol(rows, 6) == [] and by_sol(rows, 9) == [] and by_sol(rows, 11) == []
    assert [r.PRESSURE for r in by_sol(rows, 7)] == [2.0]
    assert [r.SCLK for r in by_sol(rows, 8)] == [800.0, 800.0]
    s10 = sorted(by_sol(rows, 10), key=lambda r: (r.SCLK is None, r.SCLK or 0, r.PRESSURE))
    assert [(r.SCLK, r.PRESSURE) for r in s10] == [(1000.0, 10.0), (1000.0, 12.0), (None, 11.0)]


def test_derived_rejects(derived):
    result, bad_ps, bad_rhs = derived
    got = {(r.path, r.sensor, r.reason) for r in result.rejects.collect()}
    tirs = [p for p, s, _ in got if s == "TIRS"]
    assert (bad_ps, "PS", "missing_column") in got
    assert (bad_rhs, "RHS", "bad_clock") in got
    assert len(tirs) == 1 and ("sol_0004" in tirs[0])
    assert len(got) == 3


def test_typing(derived, spark):
    result, _, _ = derived
    typed = opt.clean_derived(result.rows)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == \
        ["double"] + ["float"] * 9 + ["smallint", "timestamp_ntz"]
    s1 = typed.where("sol = 1 AND SCLK = 100").first()
    assert s1.LTST_datetime == dt.datetime(1900, 1, 1, 13, 5, 0)


def test_listing_without_anchor_has_no_anchors(spark):
    a = Archive()
    a.add("DER", 6, "PS", [("600", None, 600.0)])
    pf, raw = a.frames(spark)
    assert cons.consolidate_derived(pf, raw).anchors.count() == 0


def test_calibrated_outer_join(spark):
    a = Archive()
    def rds(clk):
        return (clk, "00009M10:00:00.500", "0009 10:00:00", *[1.0] * 16, 0.0)

    a.add("CAL", 9, "ATS", [("900", "00009M10:00:00.100", "00009M10:00:01.200", 200.0, 201.0, 202.0, 1.0),
                           ("901", "00009M10:00:01.100", "0009 10:00:01", 200.0, 201.0, 202.0, 1.0)])
    a.add("CAL", 9, "RDS", [rds("901"), rds("902")])
    a.add("CAL", 10, "ATS", [("1000", "00010M11:00:00.100", "0010 11:00:00", 210.0, None, None, None)])
    a.add("CAL", 11, "RDS", [rds("1100")])
    pf, raw = a.frames(spark)
    result = cons.consolidate_calibrated(pf, raw)
    rows = sorted(result.rows.collect(), key=lambda r: r.SCLK)
    assert [r.SCLK for r in rows] == [900.0, 901.0, 902.0, 1000.0]
    assert [r.ATS_LOCAL_TEMP1 is None for r in rows] == [False, False, True, False]
    assert [r.RDS_TOP_1 is None for r in rows] == [True, False, False, True]
    typed = {r.SCLK: r for r in opt.clean_calibrated(result.rows).collect()}
    assert typed[900.0].LTST_ats_datetime == dt.datetime(1900, 1, 1, 10, 0, 1, 200000)
    assert typed[901.0].LTST_ats_datetime == dt.datetime(1900, 1, 1, 10, 0, 1)
    assert typed[1000.0].LMST_rds == "" and typed[902.0].LMST_ats_datetime is None
    assert result.rejects.count() == 0
