"""Load invariants on the smallest tables: counts add up, reruns and retries add nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.plans import load as ld
from contrail.session import scratch_dir
from contrail.sources.warehouse import Warehouse


def full_load(spark, w: Warehouse, base: Warehouse):
    return ld.run_full_flight_load(
        w,
        base.read("flight_rows"),
        base.read("airport_rows"),
        base.read("carrier_names"),
        ld.run_timestamp(),
        scratch_dir(spark, "staged"),
        scratch_dir(spark, "layer"),
    )


def test_flight_load_counts_add_up_and_rerun_changes_nothing(spark, sf_small):
    base = Warehouse(spark, sf_small)
    result = full_load(spark, base.on_top(scratch_dir(spark, "layer")), base)
    files = result.files.collect()
    assert files, "some landed file is new"
    for f in files:
        assert f.rows_processed == f.rows_loaded + f.rows_rejected
        assert 0 <= f.rows_inserted <= f.rows_loaded
    raw = base.read("flight_rows")
    landed = raw.join(ld.new_files(raw, base.read("load_runs")), "file_name", "left_semi").count()
    assert sum(f.rows_processed for f in files) == landed

    after = result.warehouse
    legs = after.read("flight_legs")
    assert legs.count() == base.read("flight_legs").count() + sum(f.rows_inserted for f in files)
    assert legs.select("flight_id").distinct().count() == legs.count()
    keyed = legs.where(F.col("flight_number").isNotNull() & F.col("scheduled_dep").isNotNull())
    assert keyed.select(*ld.FLIGHT_KEY).distinct().count() == keyed.count()
    rejects = after.read("rejected_records")
    assert rejects.count() == sum(f.rows_rejected for f in files)
    done = after.read("load_runs").where("source = 'flights' AND status = 'completed'")
    assert {f.file_name for f in files} <= {r.file_name for r in done.collect()}

    rerun = ld.run_flight_load(
        after.on_top(scratch_dir(spark, "layer")), raw, ld.run_timestamp(), scratch_dir(spark, "staged")
    )
    assert rerun.files.count() == 0
    assert rerun.warehouse.read("flight_legs").count() == legs.count()


def test_retry_after_crash_before_ledger_adds_no_duplicates(spark, sf_small):
    base = Warehouse(spark, sf_small)
    first = full_load(spark, base.on_top(scratch_dir(spark, "layer")), base)
    inserted = {f.file_name: f.rows_inserted for f in first.files.collect()}
    # A crash after the legs and rejects were written but before the ledger: copy only
    # those facts, with the dimensions the run wrote, over the untouched ledger.
    crashed_root = scratch_dir(spark, "crashed")
    crashed = Warehouse(spark, crashed_root)
    done = first.warehouse
    done.spark.read.parquet(done.path("flight_legs")).write.parquet(crashed.path("flight_legs"))
    done.spark.read.parquet(done.path("rejected_records")).write.parquet(crashed.path("rejected_records"))
    for name in ["airport_dim", "carrier_dim"]:
        done.read(name).write.parquet(crashed.path(name))
    retry_w = Warehouse(spark, [scratch_dir(spark, "layer"), crashed_root, sf_small])
    retry = ld.run_flight_load(retry_w, base.read("flight_rows"), ld.run_timestamp(), scratch_dir(spark, "staged"))
    files = {f.file_name: f for f in retry.files.collect()}
    assert set(files) == set(inserted)
    assert all(f.rows_inserted == 0 for f in files.values())
    legs = retry.warehouse.read("flight_legs")
    assert legs.count() == base.read("flight_legs").count() + sum(inserted.values())
    rejects = retry.warehouse.read("rejected_records")
    assert rejects.count() == rejects.select("file_name", "row_number").distinct().count()


def test_airport_load_keeps_stored_airports_and_adds_new_codes(spark, sf_small):
    base = Warehouse(spark, sf_small)
    w = base.on_top(scratch_dir(spark, "layer"))
    ld.run_airport_load(w, base.read("airport_rows"), ld.run_timestamp())
    merged = w.read("airport_dim")
    stored = base.read("airport_dim")
    assert merged.select("airport_code").distinct().count() == merged.count()
    cols = ld.AIRPORT_COLUMNS
    assert stored.select(*cols).exceptAll(merged.select(*cols)).count() == 0
    assert merged.where(F.length("airport_code") != 3).count() == 0
    ledger = w.read("load_runs").where("file_name = 'airports.dat' AND source = 'airports'").collect()
    assert len(ledger) == 1 and ledger[0].rows_rejected == 0


def test_carrier_dim_names_new_codes_and_keeps_stored(spark, sf_small):
    base = Warehouse(spark, sf_small)
    merged = ld.merge_carriers(base.read("flight_rows"), base.read("carrier_names"), base.read("carrier_dim"))
    rows = {r.carrier_code: r for r in merged.collect()}
    stored = {r.carrier_code: r for r in base.read("carrier_dim").collect()}
    for code, r in stored.items():
        assert rows[code].carrier_name == r.carrier_name and rows[code].dot_id == r.dot_id
    names = {r.carrier_code: r.carrier_name for r in base.read("carrier_names").collect()}
    for code, r in rows.items():
        if code not in stored:
            assert r.carrier_name == names.get(code, f"Carrier {code}")


def test_quarantine_lists_every_reason_in_order(spark):
    # Made-up raw rows: one valid, one with every key unknown, one with a blank origin.
    raw = spark.createDataFrame(
        [
            ("f.csv", 0, "2025-10-01", "AA", "ORD", "JFK"),
            ("f.csv", 1, "10/1/2025", "QQ", "XXX", "YYY"),
            ("f.csv", 2, "2025-10-01", " AA ", "", "JFK"),
        ],
        "file_name string, row_number int, FlightDate string, Reporting_Airline string, Origin string, Dest string",
    )
    airports = spark.createDataFrame([("ORD",), ("JFK",)], "airport_code string")
    carriers = spark.createDataFrame([("AA",)], "carrier_code string")
    out = {r.row_number: r for r in ld.quarantine_flights(raw, airports, carriers).collect()}
    assert set(out) == {1, 2}
    assert out[1].rejection_reason == (
        "Unknown origin airport: XXX; Unknown dest airport: YYY; Unknown carrier: QQ; Unknown date: 10/1/2025"
    )
    assert out[1].raw_data == "10/1/2025,QQ,XXX,YYY"
    assert out[2].rejection_reason == "Unknown origin airport: nan"
    assert out[2].raw_data == "2025-10-01,AA,nan,JFK"


def test_rejection_reasons_count_kinds_whatever_the_values_hold(spark):
    # Made-up raw rows; one origin looks like a list of reasons.
    raw = spark.createDataFrame(
        [("f.csv", 0, "2025-10-01", "AA", "A; B: C", "JFK"), ("f.csv", 1, "x", "AA", "QQQ", "JFK")],
        "file_name string, row_number int, FlightDate string, Reporting_Airline string, Origin string, Dest string",
    )
    airports = spark.createDataFrame([("JFK",)], "airport_code string")
    carriers = spark.createDataFrame([("AA",)], "carrier_code string")
    out = ld.rejection_reasons(ld.flag_flight_rows(raw, airports, carriers)).collect()
    assert [(r.reason, r.rejected_rows) for r in out] == [("Unknown origin airport", 2), ("Unknown date", 1)]


def test_revised_flights_list_changed_measures(spark, sf_small):
    legs = Warehouse(spark, sf_small).read("flight_legs")
    leg = legs.where("arr_delay IS NOT NULL AND NOT cancelled AND flight_number IS NOT NULL AND scheduled_dep IS NOT NULL")
    leg = leg.orderBy("flight_id").first()
    # A made-up delivery of a stored leg with another arrival delay, as text.
    fields = {raw: None if leg[name] is None else str(leg[name]) for raw, name, kind in ld.LEG_FIELDS if kind != "flag"}
    fields |= {"ArrDelay": str(leg.arr_delay + 5), "Cancelled": "0"}
    schema = ", ".join(["file_name string", "row_number int", *[f"{name} string" for name in fields]])
    raw = spark.createDataFrame([("f.csv", 0, *fields.values())] * 2, schema)
    (row,) = ld.revised_flights(raw, legs.where(F.col("flight_id") == leg.flight_id)).collect()
    assert tuple(row) == (leg.flight_id, "f.csv", 0, "arr_delay", leg.arr_delay, leg.arr_delay + 5)


def test_pipeline_runs_every_step_and_a_rerun_adds_nothing(spark, sf_small):
    from contrail.plans.pipeline import run_pipeline

    base = Warehouse(spark, sf_small)
    first = run_pipeline(base, scratch_dir(spark, "run"))
    files = first.files.collect()
    assert files and all(f.rows_processed == f.rows_loaded + f.rows_rejected for f in files)
    assert [r.check_no for r in first.gate.orderBy("check_no").collect()] == list(range(1, 11))
    after = first.warehouse
    legs, obs = after.read("flight_legs").count(), after.read("weather_obs").count()
    assert after.has("weather_hourly") and after.has("date_dim")
    second = run_pipeline(after, scratch_dir(spark, "run"))
    assert second.files.count() == 0
    assert second.weather.count() == 0
    assert second.warehouse.read("flight_legs").count() == legs
    assert second.warehouse.read("weather_obs").count() == obs


def test_compacted_warehouse_holds_the_same_tables(spark, sf_small):
    from contrail.plans.pipeline import run_pipeline
    from contrail.sources.warehouse import compact

    run = run_pipeline(Warehouse(spark, sf_small), scratch_dir(spark, "run"))
    stacked = run.warehouse
    flat = compact(stacked, scratch_dir(spark, "compacted"))
    assert len(flat.roots) == 1
    for name in ["flight_legs", "weather_obs", "rejected_records", "carrier_dim", "airport_dim", "date_dim", "load_runs"]:
        # The month partition column is derived, and rows stored before partitioning lack it.
        cols = [c for c in stacked.read(name).columns if not c.endswith("_month")]
        a, b = stacked.read(name).select(*cols), flat.read(name).select(*cols)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0
