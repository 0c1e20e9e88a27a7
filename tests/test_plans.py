"""Physical plan shapes: what a job reads, joins and shuffles."""

from __future__ import annotations

import re

import pytest

from contrail import jobs
from contrail.plans import flights as fl
from contrail.sources.warehouse import Warehouse


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def count(plan: str, op: str) -> int:
    return len(re.findall(rf"\b{op}\b", plan))


ANALYTICS = [
    "carrier_performance", "carrier_delay_breakdown", "carrier_monthly_trend", "delay_by_day_of_week",
    "delay_by_month", "delay_type_breakdown", "route_summary", "route_carriers", "busiest_routes",
    "airport_stats", "airport_top_carriers", "airport_search", "weather_by_condition", "weather_impact",
    "weather_origin_vs_dest", "cascade_airports", "cascade_hourly_weather", "check_constraints", "quality_gate",
]


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_python_runs_on_the_data(spark, sf_small, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf_small))
    for op in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
               "BroadcastNestedLoopJoin"]:
        assert count(plan, op) == 0, op


def test_delay_type_breakdown_scans_once(spark, sf_small):
    assert count(executed_plan(jobs.delay_type_breakdown(spark, sf_small)), "FileScan") == 1


@pytest.mark.parametrize("name", ["delay_patterns", "carrier_details"])
def test_bundled_answers_scan_the_legs_once(spark, sf_small, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf_small)).split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "flight_legs" in line for line in plan.splitlines()) == 1


def test_weather_impact_reads_legs_and_weather_once(spark, sf_small):
    assert count(executed_plan(jobs.weather_impact(spark, sf_small)), "FileScan") == 2


@pytest.mark.parametrize("name", ["weather_by_condition", "weather_impact", "weather_origin_vs_dest"])
def test_legs_meet_the_weather_before_any_shuffle(spark, sf_small, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf_small)).split("== Initial Plan ==")[0]
    assert count(plan, "SortMergeJoin") == 0
    # The first operator above the scan of the legs that moves or joins rows is the join.
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "scheduled_dep" in line)
    above = next(line for line in reversed(lines[:scan]) if "Exchange" in line or "Join" in line)
    assert "BroadcastHashJoin" in above


def test_dimension_join_is_broadcast_after_aggregation(spark, sf_small):
    plan = executed_plan(jobs.carrier_performance(spark, sf_small))
    assert count(plan, "BroadcastHashJoin") == 1
    assert count(plan, "SortMergeJoin") == 0


def test_filters_and_columns_reach_the_parquet_scan(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        legs = Warehouse(spark, sf_small).read("flight_legs")
        plan = executed_plan(fl.delay_by_month(legs, carrier="vq", origin="xga"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "EqualTo(carrier_code,VQ)" in scan and "EqualTo(origin_airport,XGA)" in scan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert set(re.findall(r"(\w+):", read_schema)) == {"flight_date", "carrier_code", "origin_airport", "arr_delay", "arr_delay_15"}


def test_insert_check_reads_only_the_batch_days(spark, sf_small):
    import datetime as dt

    from pyspark.sql import functions as F

    from contrail.plans import load as ld
    from contrail.session import scratch_dir

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        base = Warehouse(spark, sf_small)
        run = ld.run_full_flight_load(
            base.on_top(scratch_dir(spark, "layer")), base.read("flight_rows"), base.read("airport_rows"),
            base.read("carrier_names"), ld.run_timestamp(), scratch_dir(spark, "staged"), scratch_dir(spark, "layer"),
        )
        run.files.collect()
        legs = run.warehouse.read("flight_legs")
        # A made-up one-day batch: the stored legs of one November day under a new file name.
        day = dt.date(2025, 11, 3)
        batch = legs.where(F.col("flight_date") == day).select(
            F.lit("new.csv").alias("file_name"), F.lit(0).alias("row_number"), *ld.LEG_COLUMNS
        )
        plan = executed_plan(ld.legs_to_insert(batch, legs))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    key_scans = [l for l in plan.splitlines() if "FileScan" in l and "scheduled_dep" in l and "source_file" not in l]
    assert any("2025-11" in l.split("PartitionFilters:")[1].split("]")[0] for l in key_scans if "PartitionFilters:" in l)
    assert any("EqualTo(flight_date,2025-11-03)" in l for l in key_scans)


def test_weather_load_renews_only_the_months_it_changes(spark, sf_small):
    import datetime as dt

    from pyspark.sql import functions as F

    from contrail.plans import load as ld
    from contrail.plans.weather import build_weather_hourly
    from contrail.session import scratch_dir
    from tests.helpers import normalized

    base = Warehouse(spark, sf_small)
    w = base.on_top(scratch_dir(spark, "layer"))
    obs = base.read("weather_obs")
    w.append("weather_obs", obs.limit(0))
    w.write("weather_hourly", build_weather_hourly(obs))
    # A made-up observation in a month that has others.
    extra = obs.where("observation_date >= date'2025-05-01'").orderBy("observation_time").limit(1)
    extra = extra.withColumns({"observation_id": F.lit(-1).cast("long"), "observation_time": F.col("observation_time") + F.expr("interval 1 second")})
    later = w.on_top(scratch_dir(spark, "layer"))
    later.append("weather_obs", extra)
    ld.renew_weather_hourly(later, extra)
    written = spark.read.parquet(later.path("weather_hourly"))
    assert {r[0] for r in written.select("observation_month").distinct().collect()} == {"2025-05"}
    whole = build_weather_hourly(later.read("weather_obs"))
    assert normalized(map(tuple, later.read("weather_hourly").collect())) == normalized(map(tuple, whole.collect()))

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        month = ld.in_months(later.read("weather_obs"), "observation_date", "observation_month", [dt.date(2025, 5, 1)])
        scans = [line for line in executed_plan(month).splitlines() if "FileScan" in line]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert scans and all("observation_date,2025-05-01" in line or "2025-05-01" in line for line in scans)
    assert any("2025-05" in line.split("PartitionFilters: ")[1].split("]")[0] for line in scans)


def test_ids_follow_a_mark_and_not_the_stored_rows(spark, sf_small):
    from contrail.plans import load as ld
    from contrail.session import scratch_dir

    base = Warehouse(spark, sf_small)
    w = base.on_top(scratch_dir(spark, "layer"))
    largest = base.read("flight_legs").agg({"flight_id": "max"}).first()[0]
    assert ld.reserve_ids(w, "flight_legs", "flight_id", 10) == largest
    # Without the column the stored legs cannot be asked.
    assert ld.reserve_ids(w, "flight_legs", "no_such_column", 5) == largest + 10
    assert ld.reserve_ids(w, "flight_legs", "no_such_column", 0) == largest + 15
