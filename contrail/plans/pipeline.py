"""The whole load run, in order: airports, carriers, calendar, flights, weather,
hourly weather, then the quality gate.

Each step writes into a warehouse layer of its own under ``output_root`` (steps
that rewrite the same table, such as the ledger, never share a layer), stacked on
the warehouse it read. The run returns the stack, so the next run, or any query,
reads the warehouse as this run left it:

    python -m contrail.plans.pipeline --warehouse /data/wh --out /data/runs/2025-12-01

The raw rows come from the warehouse's own tables, or from the files of a landing folder:

    python -m contrail.plans.pipeline --warehouse /data/wh --landing /data/landing --out ...

Rerunning over the same inputs loads no flight file twice and inserts no stored
weather report again.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.plans import checks as qc
from contrail.plans import load as ld
from contrail.plans.weather import build_weather_hourly
from contrail.session import build_session, ensure_checkpoint_dir
from contrail.sources.raw_files import scan_airports_dat, scan_flight_csv
from contrail.sources.warehouse import Warehouse
from contrail.sources.weather_feed import land_reports, scan_weather_csv


@dataclass
class RawInputs:
    """What a load run reads besides the warehouse, every field text."""

    flight_rows: DataFrame
    airport_rows: DataFrame
    weather_reports: DataFrame

    @staticmethod
    def stored(w: Warehouse) -> RawInputs:
        """The raw rows kept as tables of the warehouse."""
        return RawInputs(w.read("flight_rows"), w.read("airport_rows"), w.read("weather_reports"))

    @staticmethod
    def landed(w: Warehouse, landing: str, staging: str) -> RawInputs:
        """The files of a landing folder: ``airports.dat``, ``flights/*.csv`` and ``weather/*.csv``.

        Several steps read the flight rows and reports, so their text is read once and kept
        under ``staging``.
        """
        root = landing.rstrip("/")
        flights = land_reports(scan_flight_csv(w.spark, f"{root}/flights"), f"{staging}/flight-rows")
        weather = scan_weather_csv(w.spark, f"{root}/weather", w.read("station_map"))
        return RawInputs(
            flights, scan_airports_dat(w.spark, f"{root}/airports.dat"), land_reports(weather, f"{staging}/weather-reports")
        )


@dataclass
class PipelineRun:
    warehouse: Warehouse
    files: DataFrame
    weather: DataFrame
    gate: DataFrame


def run_pipeline(
    base: Warehouse, output_root: str, run_ts: Column | None = None, raw: RawInputs | None = None
) -> PipelineRun:
    """Run every load step over ``base`` into layers under ``output_root``.

    The gate's report is returned unenforced; ``contrail.plans.checks.enforce_quality_gate``
    fails the run on it after it has been looked at.
    """
    run_ts = run_ts if run_ts is not None else ld.run_timestamp()
    raw = raw or RawInputs.stored(base)
    root = output_root.rstrip("/")
    staging = f"{root}/_staging"
    dims = base.on_top(f"{root}/dimensions")
    flights = ld.run_full_flight_load(
        dims,
        raw.flight_rows,
        raw.airport_rows,
        base.read("carrier_names"),
        run_ts,
        f"{staging}/flights",
        f"{root}/flights",
    )
    w = flights.warehouse.on_top(f"{root}/weather")
    weather = ld.run_weather_load(w, raw.weather_reports, base.read("station_map"), run_ts, f"{staging}/weather")
    gate = qc.quality_gate(
        w.read("airport_dim"), w.read("carrier_dim"), w.read("flight_legs"), w.read("weather_obs"), w.read("load_runs")
    )
    w.write("quality_report", gate)
    return PipelineRun(w, flights.files, weather, w.read("quality_report"))


# Names of the loaded tables in reports, and where they are stored.
LOADED_TABLES = {
    "airports": "airport_dim",
    "carriers": "carrier_dim",
    "date_dim": "date_dim",
    "flights": "flight_legs",
    "rejected_records": "rejected_records",
    "weather_observations": "weather_obs",
    "weather_hourly": "weather_hourly",
}


def loaded_rows(w: Warehouse) -> DataFrame:
    """``(table_name, row_count)`` of the tables a load writes.

    A calendar or hourly table that no load has written yet counts as what it would hold
    for the stored legs and observations.
    """
    derived = {"date_dim": ld.known_dates, "weather_hourly": lambda w: build_weather_hourly(w.read("weather_obs"))}
    counts = None
    for name, table in LOADED_TABLES.items():
        if w.has(table):
            rows = w.read(table)
        elif table in derived:
            rows = derived[table](w)
        else:
            rows = w.spark.range(0)
        count = rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        counts = count if counts is None else counts.unionByName(count)
    return counts


def load_landed_files(base: Warehouse, landing: str, output_root: str, run_ts: Column | None = None) -> PipelineRun:
    """Load the files of a landing folder in one run over ``base`` (see ``RawInputs.landed``).

    The run's table ``load_report`` says how many rows each table has now and how many were
    added. A second run over the same files adds none.
    """
    raw = RawInputs.landed(base, landing, f"{output_root.rstrip('/')}/_staging")
    run = run_pipeline(base, output_root, run_ts, raw)
    before = loaded_rows(base).withColumnRenamed("row_count", "_before")
    report = loaded_rows(run.warehouse).join(before, "table_name")
    run.warehouse.write(
        "load_report", report.select("table_name", (F.col("row_count") - F.col("_before")).alias("rows_added"), "row_count")
    )
    return run


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contrail.plans.pipeline", description="Run one whole load.")
    parser.add_argument("--warehouse", action="append", required=True,
                        help="warehouse root; repeat for a stack, oldest first")
    parser.add_argument("--out", required=True, help="folder for this run's layers")
    parser.add_argument("--landing", help="folder with airports.dat, flights/*.csv and weather/*.csv to load")
    args = parser.parse_args(argv)
    spark = build_session("contrail-pipeline")
    ensure_checkpoint_dir(spark)
    base = Warehouse(spark, list(reversed(args.warehouse))).require_tables()
    if args.landing:
        run = load_landed_files(base, args.landing, args.out)
        run.warehouse.read("load_report").show(truncate=False)
    else:
        run = run_pipeline(base, args.out)
    run.files.show(truncate=False)
    try:
        qc.enforce_quality_gate(run.gate)
    except qc.QualityGateFailed as failure:
        run.gate.orderBy("check_no").show(10, truncate=False)
        print(failure, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
