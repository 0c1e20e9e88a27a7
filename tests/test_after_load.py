"""Analytics over a warehouse after a load: the stored legs plus the newly loaded ones."""

from __future__ import annotations

import pytest

from contrail import jobs
from contrail.plans.pipeline import run_pipeline
from contrail.plans.sql import oracle_statements
from contrail.session import scratch_dir
from contrail.sources.warehouse import Warehouse, compact
from tests.helpers import duckdb_rows, normalized

CHECKED = [
    "carrier_performance", "delay_by_month", "delay_type_breakdown", "route_summary", "airport_stats",
    "busiest_routes", "cascade_worst_days", "weather_by_condition", "flight_summary", "find_orphans",
]


@pytest.fixture(scope="module")
def loaded(spark, sf_small):
    run = run_pipeline(Warehouse(spark, sf_small), scratch_dir(spark, "run"))
    root = scratch_dir(spark, "compacted")
    compact(run.warehouse, root)
    return root[len("file:"):] if root.startswith("file:") else root


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_statement_after_a_load(spark, loaded, name):
    df = getattr(jobs, name)(spark, loaded)
    _, want = duckdb_rows(loaded, oracle_statements()[name])
    assert normalized([tuple(r) for r in df.collect()]) == normalized(want)


def test_loaded_legs_are_in_the_warehouse(spark, sf_small, loaded):
    before = Warehouse(spark, sf_small).read("flight_legs").count()
    after = Warehouse(spark, loaded).read("flight_legs")
    assert after.count() > before
    assert after.where("flight_date >= date'2025-10-01'").count() > 0
