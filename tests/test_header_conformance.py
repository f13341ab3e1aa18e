"""Header checks against a plain-Python reading of every listed product file."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from roverwx import defaults as D
from roverwx import jobs
from roverwx.functions.names import PRODUCT_PATTERN


def _expected(folder: str) -> Counter:
    pattern = re.compile(PRODUCT_PATTERN)
    three = D.TIRS_MEASUREMENTS
    out = Counter()
    for f in pq.read_table(os.path.join(folder, "product_files.parquet")).to_pylist():
        m = pattern.match(f["file_name"])
        if not m or m.group(3) not in D.REQUIRED_COLUMNS:
            continue
        sensor = m.group(3)
        exp = D.REQUIRED_COLUMNS[sensor]
        if f["header"] is None:
            out[(f["path"], sensor, ",".join(sorted(exp)), "", False)] += 1
            continue
        names = [n.strip() for n in f["header"].split(",")]
        if sensor == "TIRS":
            missing = ([] if "SCLK" in names else ["SCLK"]) + ([] if any(t in names for t in three) else three)
            present = [c for c in exp if c in names]
            complete = "SCLK" in names and any(t in names for t in three)
        else:
            missing = [c for c in exp if c not in names]
            present = exp
            complete = not missing
        where = [names.index(c) for c in present if c in names]
        in_order = all(a < b for a, b in zip(where, where[1:]))
        extra = sorted(n for n in names if n not in exp)
        out[(f["path"], sensor, ",".join(sorted(missing)), ",".join(extra), complete and not in_order)] += 1
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_header_conformance_matches_plain_reading(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = Counter(tuple(r) for r in jobs.header_conformance(spark, folder).collect())
    want = _expected(folder)
    assert got == want
    assert any(r[4] for r in want) or any(r[2] for r in want)
