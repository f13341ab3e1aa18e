"""Every job that has reference SQL returns the same rows as DuckDB on the sf0.01 tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from roverwx import jobs
from tests.compare import assert_same, duckdb_result

SQL = sorted((Path(jobs.__file__).parent / "plans").glob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL, ids=[p.stem for p in SQL])
def test_job_matches_reference_sql(spark, sf001, sql_file):
    expected = duckdb_result(sf001, sql_file.read_text())
    got = getattr(jobs, sql_file.stem)(spark, sf001)
    assert_same(got, expected)


@pytest.mark.parametrize("sql_file", SQL, ids=[p.stem for p in SQL])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, sql_file):
    """The same comparison on the small tables full of nulls, repeated rows and repeated keys."""
    expected = duckdb_result(odd, sql_file.read_text())
    got = getattr(jobs, sql_file.stem)(spark, odd)
    assert_same(got, expected)
