"""The streaming flight load equals the batch load and survives a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.plans import load as ld
from contrail.plans.readmit import of_new_carriers
from contrail.session import scratch_dir
from contrail.sources.warehouse import Warehouse
from contrail.streaming.flight_stream import LayerLog, committed_warehouse, stream_load_flights


def land(spark, rows, landing):
    for name in sorted(r.file_name for r in rows.select("file_name").distinct().collect()):
        rows.where(rows.file_name == name).coalesce(1).write.parquet(f"{landing}/{name}")


def test_stream_equals_batch_and_restart_repeats_nothing(spark, sf_small):
    base = Warehouse(spark, sf_small)
    raw = base.read("flight_rows")
    landing = scratch_dir(spark, "landing")
    land(spark, raw, landing)
    out_root, checkpoint = scratch_dir(spark, "stream"), scratch_dir(spark, "stream-ckpt")

    def run():
        return stream_load_flights(
            spark, landing, raw.schema, base, out_root, checkpoint,
            base.read("airport_rows"), base.read("carrier_names"),
        )

    streamed = sorted(tuple(r) for r in run().collect())
    batch = ld.run_full_flight_load(
        base.on_top(scratch_dir(spark, "layer")), raw, base.read("airport_rows"), base.read("carrier_names"),
        ld.run_timestamp(), scratch_dir(spark, "staged"), scratch_dir(spark, "layer"),
    )
    assert streamed == sorted(tuple(r) for r in batch.files.collect())

    legs_after_first = committed_warehouse(spark, base, out_root).read("flight_legs").count()
    again = sorted(tuple(r) for r in run().collect())
    assert again == streamed
    after = committed_warehouse(spark, base, out_root)
    assert after.read("flight_legs").count() == legs_after_first
    assert after.read("flight_legs").count() == batch.warehouse.read("flight_legs").count()
    assert after.read("rejected_records").count() == batch.warehouse.read("rejected_records").count()


def test_csv_landing_stream_equals_batch(spark, sf_small):
    import csv
    import os
    import tempfile

    from contrail.sources.raw_files import FLIGHT_CSV_FIELDS, scan_flight_csv
    from contrail.streaming.flight_stream import stream_load_flight_csv

    base = Warehouse(spark, sf_small)
    raw = base.read("flight_rows").toPandas()
    landing = tempfile.mkdtemp(prefix="landing-csv-", dir="/tmp")
    for i, (name, part) in enumerate(sorted(raw.groupby("file_name"), key=lambda kv: kv[0])):
        fields = FLIGHT_CSV_FIELDS if i % 2 == 0 else FLIGHT_CSV_FIELDS[::-1]
        part.sort_values("row_number")[fields].to_csv(os.path.join(landing, name), index=False, quoting=csv.QUOTE_ALL)
    streamed = stream_load_flight_csv(
        spark, landing, base, scratch_dir(spark, "stream"), scratch_dir(spark, "ckpt"),
        base.read("airport_rows"), base.read("carrier_names"),
    )
    batch = ld.run_full_flight_load(
        base.on_top(scratch_dir(spark, "layer")), scan_flight_csv(spark, landing), base.read("airport_rows"),
        base.read("carrier_names"), ld.run_timestamp(), scratch_dir(spark, "staged"), scratch_dir(spark, "layer"),
    )
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batch.files.collect())


def test_file_landed_in_parts_loads_whole(spark, sf_small):
    base = Warehouse(spark, sf_small)
    new = ld.new_files(base.read("flight_rows"), base.read("load_runs"))
    raw = base.read("flight_rows").join(new, "file_name", "left_semi").select(*base.read("flight_rows").columns)
    landing, out_root = scratch_dir(spark, "landing"), scratch_dir(spark, "stream")
    raw.repartition(2, "row_number").write.parquet(landing)
    streamed = stream_load_flights(
        spark, landing, raw.schema, base, out_root, scratch_dir(spark, "stream-ckpt"),
        base.read("airport_rows"), base.read("carrier_names"),
    ).collect()
    landed = {r["file_name"]: r["count"] for r in raw.groupBy("file_name").count().collect()}
    assert landed and {r.file_name: r.rows_processed for r in streamed} == landed
    ledger = committed_warehouse(spark, base, out_root).read("load_runs").where("source = 'flights'").collect()
    assert {r.file_name: r.rows_loaded for r in ledger if r.file_name in landed} == {
        r.file_name: r.rows_loaded for r in streamed
    }
    assert all(r.rows_loaded + r.rows_rejected == r.rows_processed for r in streamed)


def test_backlog_of_files_loads_in_one_batch(spark, sf_small):
    base = Warehouse(spark, sf_small)
    # Made-up file names: the rows of the stored files dealt out to six new ones.
    name = F.concat(F.lit("made_up_"), F.col("row_number") % 6, F.lit(".csv"))
    raw = base.read("flight_rows").where("row_number < 60").withColumn("file_name", name).dropDuplicates(["file_name", "row_number"])
    raw = raw.localCheckpoint()
    landing, out_root = scratch_dir(spark, "landing"), scratch_dir(spark, "stream")
    land(spark, raw, landing)
    streamed = stream_load_flights(
        spark, landing, raw.schema, base, out_root, scratch_dir(spark, "ckpt"),
        base.read("airport_rows"), base.read("carrier_names"), files_per_batch=None,
    )
    assert {r.file_name: r.rows_processed for r in streamed.collect()} == {f"made_up_{i}.csv": 10 for i in range(6)}
    assert LayerLog(spark, out_root).newest()[0] == 0


def test_counts_of_file_parts_add_up(spark):
    counts = "file_name string, rows_processed long, rows_rejected long, rows_loaded long"
    now = spark.createDataFrame([("new", 5, 1, 4), ("old", 3, 0, 3), ("first", 2, 0, 2)], counts)
    earlier = spark.createDataFrame([("new", 7, 2, 5), ("old", 1, 1, 0), ("other", 9, 9, 0)], counts)
    runs = spark.createDataFrame(
        [("new", "flights", 7), ("old", "flights", None), ("other", "flights", 9)],
        "file_name string, source string, rows_processed int",
    )
    done = runs.where("file_name = 'old'")
    ledger, total = ld.with_earlier_parts(runs, now, done, earlier)
    assert {tuple(r) for r in total.collect()} == {("new", 12, 3, 9), ("old", 4, 1, 3), ("first", 2, 0, 2)}
    assert {(r.file_name, r.rows_processed) for r in ledger.collect()} == {("new", 12), ("old", None), ("other", 9)}


def test_carrier_that_a_later_file_brings(spark, sf_small):
    base = Warehouse(spark, sf_small)
    leg = base.read("flight_legs").where("NOT cancelled AND flight_number IS NOT NULL AND scheduled_dep IS NOT NULL").first()
    fields = {raw: None if leg[name] is None else str(leg[name]) for raw, name, kind in ld.LEG_FIELDS if kind != "flag"}

    def row(file, number, carrier, flight, **other):
        return (file, number, *(fields | {"Reporting_Airline": carrier, "Flight_Number_Reporting_Airline": flight} | other).values())

    # Made-up rows: a carrier spelled with a space until the third file brings its clean code.
    rows = [
        row("a.csv", 0, "Q1 ", "1", Tail_Number="first"),
        row("a.csv", 1, "Q1 ", "2", Origin="?"),
        row("a.csv", 2, "Q1 ", "3"),
        row("a.csv", 3, "Q1 ", "3"),
        row("b.csv", 0, leg.carrier_code, "9001"),
        row("b.csv", 1, "Q2 ", "1"),
        row("c.csv", 0, "Q1", "1", Tail_Number="later"),
        row("c.csv", 1, "Q1", "4"),
        row("d.csv", 0, "Q1 ", "4"),
    ]
    schema = ", ".join(["file_name string", "row_number int", *[f"{name} string" for name in fields]])
    raw = spark.createDataFrame(rows, schema)
    landing, out_root = scratch_dir(spark, "landing"), scratch_dir(spark, "stream")
    land(spark, raw, landing)
    streamed = stream_load_flights(
        spark, landing, raw.schema, base, out_root, scratch_dir(spark, "ckpt"), base.read("airport_rows"), base.read("carrier_names")
    )
    batch = ld.run_full_flight_load(
        base.on_top(scratch_dir(spark, "layer")), raw, base.read("airport_rows"), base.read("carrier_names"),
        ld.run_timestamp(), scratch_dir(spark, "staged"), scratch_dir(spark, "layer"),
    )
    counts = {tuple(r) for r in streamed.collect()}
    assert counts == {tuple(r) for r in batch.files.collect()}
    assert ("a.csv", 4, 1, 3, 2) in counts and ("c.csv", 2, 0, 2, 1) in counts
    after = committed_warehouse(spark, base, out_root)
    for table, columns in {
        "flight_legs": [*ld.LEG_COLUMNS, "source_file", "source_row"],
        "rejected_records": ["file_name", "row_number", "raw_data", "rejection_reason"],
        "load_runs": ["file_name", "source", "rows_processed", "rows_loaded", "rows_rejected", "status"],
        "carrier_dim": ["carrier_code", "carrier_name", "dot_id"],
        "date_dim": ["date_id"],
    }.items():
        one, two = after.read(table).select(*columns), batch.warehouse.read(table).select(*columns)
        assert one.exceptAll(two).collect() == [] and two.exceptAll(one).collect() == [], table
    ids = after.read("flight_legs").select("flight_id")
    assert ids.distinct().count() == ids.count()


def test_reasons_without_the_late_carrier(spark):
    # Made-up reasons.
    rows = [
        ("Q1", ["Unknown carrier"], "Unknown carrier: Q1"),
        ("Q1", ["Unknown dest airport", "Unknown carrier", "Unknown date"], "Unknown dest airport: X; Unknown carrier: Q1; Unknown date: nan"),
        ("Q1", ["Unknown carrier", "Unknown date"], "Unknown carrier: Q1; Unknown date: nan"),
        ("Q2", ["Unknown carrier"], "Unknown carrier: Q2"),
    ]
    flagged = spark.createDataFrame(rows, "carrier_code string, failures array<string>, rejection_reason string")
    found = [r["rejection_reason"] for r in of_new_carriers(flagged, ["Q1"]).collect()]
    assert found == [None, "Unknown dest airport: X; Unknown date: nan", "Unknown date: nan"]
