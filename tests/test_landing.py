"""Loading a landing folder of files in one run; the files hold the raw rows of the test tables."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from contrail.plans.pipeline import load_landed_files
from contrail.session import scratch_dir
from contrail.sources.raw_files import AIRPORT_FILE_FIELDS, FLIGHT_CSV_FIELDS
from contrail.sources.warehouse import Warehouse


def make_landing(base: Warehouse) -> str:
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for folder in ("flights", "weather"):
        os.mkdir(os.path.join(landing, folder))
    for name, rows in base.read("flight_rows").toPandas().groupby("file_name"):
        rows.insert(0, "Unused", "x")
        rows = rows.sort_values("row_number")[["Unused", *FLIGHT_CSV_FIELDS[::-1]]]
        rows.to_csv(os.path.join(landing, "flights", name), index=False, quoting=csv.QUOTE_ALL)
    airports = base.read("airport_rows").select(*AIRPORT_FILE_FIELDS).toPandas()
    airports.to_csv(os.path.join(landing, "airports.dat"), index=False, header=False, quoting=csv.QUOTE_ALL)
    base.read("weather_reports").toPandas().to_csv(os.path.join(landing, "weather", "reports.csv"), index=False)
    return landing


def test_landed_files_load_once(spark, sf_small):
    base = Warehouse(spark, sf_small)
    landing = make_landing(base)
    first = load_landed_files(base, landing, scratch_dir(spark, "run"))
    after = first.warehouse
    report = {r.table_name: (r.rows_added, r.row_count) for r in after.read("load_report").collect()}
    files = first.files.collect()
    assert report["flights"] == (sum(f.rows_inserted for f in files), after.read("flight_legs").count())
    assert report["rejected_records"] == (sum(f.rows_rejected for f in files),) * 2
    assert all(added > 0 for added, _ in report.values()) and len(report) == 7
    sources = {r.source for r in after.read("load_runs").where("status = 'completed' and rows_loaded > 0").collect()}
    assert sources == {"airports", "flights", "weather"}
    assert after.read("quality_report").count() == 10
    for name in ("flight_validation", "airport_validation", "weather_validation"):
        assert after.read(name).count() > 0
    again = load_landed_files(after, landing, scratch_dir(spark, "run")).warehouse.read("load_report")
    assert {r.table_name: (r.rows_added, r.row_count) for r in again.collect()} == {
        name: (0, rows) for name, (_, rows) in report.items()
    }


def test_a_folder_without_tables_is_no_warehouse(spark, sf_small):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        Warehouse(spark, [f"{sf_small}-mistyped", sf_small]).require_tables()
    assert Warehouse(spark, sf_small).require_tables()
