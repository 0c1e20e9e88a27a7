"""Each job that has a DuckDB statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from contrail import jobs
from contrail.plans.sql import oracle_statements
from tests.helpers import duckdb_rows, normalized

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, sf_medium, name):
    df = getattr(jobs, name)(spark, sf_medium)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(sf_medium, STATEMENTS[name])
    assert df.columns == cols
    assert len(got) == len(want)
    assert normalized(got) == normalized(want)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement_on_irregular_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    got = [tuple(r) for r in df.collect()]
    _, want = duckdb_rows(odd_dir, STATEMENTS[name])
    assert normalized(got) == normalized(want)
