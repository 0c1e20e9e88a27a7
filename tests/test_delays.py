"""Tracing late aircraft, correcting stored legs and estimating late arrivals."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import load as ld
from contrail.plans.forecast import predict_late_arrivals
from contrail.plans.revisions import REVISED_COLUMNS, apply_flight_revisions
from contrail.plans.ripples import trace_late_aircraft
from contrail.plans.weather import build_weather_hourly
from contrail.session import scratch_dir
from contrail.sources.warehouse import Warehouse

LEG = "flight_id long, tail_number string, flight_date string, scheduled_dep string, cancelled boolean, late_aircraft_delay double"


def traces(rows):
    """What tracing gives, leg by leg."""

    def number(text):
        return None if text in (None, "soon") else float(text)

    def inbound(leg):
        if leg[1] is None or number(leg[3]) is None:
            return None
        before = [
            r for r in rows
            if r[1:3] == leg[1:3] and not r[4] and number(r[3]) is not None and number(r[3]) < number(leg[3])
        ]
        return max(before, key=lambda r: (number(r[3]), -r[0]), default=None)

    def late(leg):
        return leg[5] is not None and leg[5] > 0

    for leg in filter(late, rows):
        first, at, hops = inbound(leg), leg, 0
        while late(at) and inbound(at):
            at, hops = inbound(at), hops + 1
        yield leg[0], first and first[0], at[0], hops


def test_traces_equal_following_each_leg_back(spark):
    pick = random.Random(5).choice
    rows = [
        (i, pick(["N1", "N2", None]), pick(["2025-03-01", "2025-03-02"]), pick(["0005", "600", "0600", "0910", "1015", "1200", "2400", None, "soon"]),
         pick([False, False, True]), pick([None, 0.0, 12.0, 30.0, float("nan")]))
        for i in range(120)
    ]
    rows = [r[:5] + (None if r[5] != r[5] else r[5],) for r in rows]
    rows += [(1000 + i, "N3", "2025-03-01", str(i), False, 5.0) for i in range(300)]
    got = trace_late_aircraft(spark.createDataFrame(rows, LEG).repartition(3))
    want = sorted(traces(rows), key=lambda r: r[0])
    assert sorted(tuple(r) for r in got.collect()) == want
    assert max(r[3] for r in want) == 299


def test_nan_is_no_delay_and_no_legs_give_no_traces(spark):
    rows = [(1, "N1", "2025-03-01", "0600", False, float("nan"))]
    assert trace_late_aircraft(spark.createDataFrame(rows, LEG)).count() == 0
    assert trace_late_aircraft(spark.createDataFrame([], LEG)).count() == 0


def delivered(legs, file_name, **changes):
    """Rows as judging raw flight rows gives them, which deliver ``legs`` again."""
    rows = legs.select(*ld.LEG_COLUMNS).withColumns({k: F.lit(v) for k, v in changes.items()})
    return rows.select(
        F.lit(file_name).alias("file_name"), F.lit(3).alias("row_number"), "*", F.lit(None).cast("string").alias("rejection_reason")
    )


@pytest.fixture()
def stored(spark, sf_small):
    return Warehouse(spark, sf_small)


def test_revisions_replace_the_legs_of_their_months_only(spark, stored):
    legs = stored.read("flight_legs")
    march = legs.where("flight_date between '2025-03-01' and '2025-03-31'").where(
        " AND ".join(f"{c} IS NOT NULL" for c in ld.FLIGHT_KEY)
    )
    some = march.orderBy("flight_id").limit(5)
    first, last = delivered(some, "a.csv", arr_delay=1.0), delivered(some, "b.csv", arr_delay=777.0, cancellation_code="B")
    rejected = delivered(some, "c.csv", arr_delay=5.0).withColumn("rejection_reason", F.lit("Unknown carrier: XX"))
    flagged = last.unionByName(first).unionByName(rejected)
    w = stored.on_top(scratch_dir(spark, "layer"))
    got = apply_flight_revisions(w, flagged, scratch_dir(spark, "staged"))
    assert {(r.file_name, r.arr_delay, r.cancellation_code) for r in got.collect()} == {("b.csv", 777.0, "B")}

    ids = [r.flight_id for r in got.collect()]
    after = w.read("flight_legs").select(*legs.columns)
    assert after.count() == legs.count()
    assert after.where(~F.col("flight_id").isin(ids)).exceptAll(legs).count() == 0
    assert after.where(F.col("flight_id").isin(ids) & (F.col("arr_delay") == 777)).count() == len(ids)
    written = spark.read.parquet(f"{w.root}/flight_legs_corrected.parquet")
    assert [r[0] for r in written.select("flight_month").distinct().collect()] == ["2025-03"]

    again = w.on_top(scratch_dir(spark, "layer"))
    repeated = apply_flight_revisions(again, flagged, scratch_dir(spark, "staged"))
    assert sorted(repeated.collect()) == sorted(got.collect())
    assert again.location(f"{again.root}/flight_legs_corrected.parquet") is None

    # Legs appended later to a corrected month are read besides it.
    again.append("flight_legs", some.withColumn("flight_id", F.col("flight_id") + 10**9))
    assert again.read("flight_legs").count() == legs.count() + len(ids)


def test_the_revision_job_takes_what_the_files_deliver_again(spark, sf_medium):
    w = Warehouse(spark, sf_medium)
    got = jobs.apply_flight_revisions(spark, sf_medium)
    again = ld.revised_flights(w.read("flight_rows"), w.read("flight_legs"))
    assert got.count() > 0
    rejected = jobs.quarantine_flights(spark, sf_medium)
    changed = again.join(rejected, ld.FILE_ORDER, "left_anti").select("flight_id").distinct()
    assert changed.join(got, "flight_id", "left_anti").count() == 0
    assert "flight_id" not in REVISED_COLUMNS


@pytest.mark.parametrize("decides", ["carrier_code < 'A'", "dayofweek(flight_date) = 3", "substr(scheduled_dep, 1, 2) < '09'"])
def test_one_deciding_feature_is_learned(spark, sf_medium, decides):
    w = Warehouse(spark, sf_medium)
    legs = w.read("flight_legs").withColumn("arr_delay_15", F.coalesce(F.expr(decides), F.lit(False)))
    hourly = build_weather_hourly(w.read("weather_obs"))
    got = predict_late_arrivals(legs, hourly, scratch_dir(spark, "forecast"))
    known = got.where("arrived_late IS NOT NULL")
    wrong = known.where("arrived_late != (late_probability > 0.5)").count()
    assert known.where("arrived_late").count() > 0
    assert wrong <= known.count() * 0.01

    # What is known only after departure changes nothing in the newest month.
    newest = F.col("flight_date") >= F.lit("2025-09-01")
    hidden = legs.withColumns({c: F.when(~newest, F.col(c)) for c in ("arr_delay", "dep_delay", "actual_dep", "air_time")})
    blind = predict_late_arrivals(hidden, hourly, scratch_dir(spark, "forecast"))
    assert blind.select("flight_id", "late_probability").exceptAll(got.select("flight_id", "late_probability")).count() == 0
    assert blind.where("arrived_late IS NOT NULL").count() == 0


def test_estimates_are_no_worse_than_the_late_share(spark, sf_medium):
    got = jobs.predict_late_arrivals(spark, sf_medium)
    share = Warehouse(spark, sf_medium).read("flight_legs").where("flight_date < '2025-09-01' AND NOT isnan(arr_delay)")
    share = share.agg(F.avg(F.col("arr_delay_15").cast("int"))).first()[0]
    y = F.col("arrived_late").cast("double")
    mine, plain = got.agg(F.avg((y - F.col("late_probability")) ** 2), F.avg((y - share) ** 2)).first()
    assert mine <= 1.05 * plain


def test_without_earlier_months_there_is_no_estimate(spark, stored):
    legs = stored.read("flight_legs").where("flight_date >= '2025-09-01'")
    hourly = build_weather_hourly(stored.read("weather_obs"))
    got = predict_late_arrivals(legs, hourly, scratch_dir(spark, "forecast"))
    assert got.count() == legs.count() > 0
    assert got.where("late_probability IS NOT NULL").count() == 0
    assert predict_late_arrivals(legs.limit(0), hourly, scratch_dir(spark, "forecast")).count() == 0
