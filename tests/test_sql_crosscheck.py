"""Every job that has cross-check SQL returns the same rows as DuckDB does."""

import pytest

from rxflow.plans import blocks, jobs, sql
from rxflow.testing import diff_rows, duckdb_rows

NAMES = sql.names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_crosscheck_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    job = getattr(jobs, name, None) or getattr(blocks, name)
    result = job(spark, data_dir)
    actual = [tuple(r) for r in result.collect()]
    expected = duckdb_rows(data_dir, sql.load(name))
    problems = diff_rows(actual, expected)
    assert not problems, f"{name} on {which}: {problems}"
