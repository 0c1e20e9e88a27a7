"""Ready-to-run jobs, one per question or load step.

Each function takes a SparkSession and the folder of a warehouse (tables stored as
``<folder>/<name>.parquet``) and returns the job's result as a DataFrame, leaving
the action to the caller. Jobs that write tables write them under a fresh folder in
the session's shared checkpoint location and never into the warehouse they read.

Parameters are fixed to the values an unparameterized call uses (no carrier or origin
filter, no search text); the functions in ``contrail.plans`` take the parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from pyspark.sql import functions as F

from contrail.plans import answers as ans
from contrail.plans import checks as qc
from contrail.plans import flights as fl
from contrail.plans import forecast
from contrail.plans import load as ld
from contrail.plans import revisions, ripples
from contrail.plans import weather as wx
from contrail.session import scratch_dir
from contrail.sources.warehouse import Warehouse

# Page parameters of the paging job.
PAGE_SIZE = 1000
PAGE_OFFSET = 5000

# What the revision job shows of each corrected leg.
REVISION_SAMPLE = [
    "flight_id",
    "file_name",
    "row_number",
    "dest_airport",
    "dep_delay",
    "arr_delay",
    "arr_delay_15",
    "cancelled",
    "cancellation_code",
    "late_aircraft_delay",
]


def _tables(spark: SparkSession, warehouse: str) -> Warehouse:
    return Warehouse(spark, warehouse)


def _legs(w: Warehouse) -> DataFrame:
    return w.read("flight_legs")


def _hourly(w: Warehouse) -> DataFrame:
    """The stored hourly weather when a load has written it, else derived from the reports."""
    if w.has("weather_hourly"):
        return w.read("weather_hourly")
    return wx.build_weather_hourly(w.read("weather_obs"))


# ---------------------------------------------------------------- carriers


def carrier_performance(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return fl.carrier_performance(_legs(w), w.read("carrier_dim"))


def carrier_lookup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lookups of the largest carrier and of an unknown code, stacked."""
    w = _tables(spark, warehouse)
    carriers = w.read("carrier_dim")
    return fl.carrier_lookup(carriers, fl.largest_carrier(_legs(w))).unionByName(fl.carrier_lookup(carriers, "ZZ"))


def carrier_delay_breakdown(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return fl.carrier_delay_breakdown(_legs(w), w.read("carrier_dim"))


def carrier_monthly_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return fl.carrier_monthly_trend(_legs(w), w.read("carrier_dim"))


def carrier_details(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return ans.carrier_details(_legs(w), w.read("carrier_dim"))


def carrier_reports_json(spark: SparkSession, warehouse: str) -> DataFrame:
    """Builds every carrier's report, writes them as JSON lines, and returns them."""
    w = _tables(spark, warehouse)
    reports = ans.carrier_reports(_legs(w), w.read("carrier_dim"))
    written = ans.write_reports(reports, scratch_dir(spark, "carrier-reports"))
    return written.select(F.get_json_object("report", "$.carrier.carrier_code").alias("carrier_code"), "report")


def cancellation_causes(spark: SparkSession, warehouse: str) -> DataFrame:
    return fl.cancellation_causes(_legs(_tables(spark, warehouse)))


# ---------------------------------------------------------------- delays


def delay_by_day_of_week(spark: SparkSession, warehouse: str) -> DataFrame:
    return fl.delay_by_day_of_week(_legs(_tables(spark, warehouse)))


def delay_by_month(spark: SparkSession, warehouse: str) -> DataFrame:
    return fl.delay_by_month(_legs(_tables(spark, warehouse)))


def delay_type_breakdown(spark: SparkSession, warehouse: str) -> DataFrame:
    return fl.delay_type_breakdown(_legs(_tables(spark, warehouse)))


def delay_by_dep_hour(spark: SparkSession, warehouse: str) -> DataFrame:
    return fl.delay_by_dep_hour(_legs(_tables(spark, warehouse)))


def delay_patterns(spark: SparkSession, warehouse: str) -> DataFrame:
    return ans.delay_patterns(_legs(_tables(spark, warehouse)))


# ---------------------------------------------------------------- routes


def route_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    return fl.route_summary(_legs(_tables(spark, warehouse)))


def route_carriers(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return fl.route_carriers(_legs(w), w.read("carrier_dim"))


def busiest_routes(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return fl.busiest_routes(_legs(w), w.read("airport_dim"))


def route_info(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return ans.route_info(_legs(w), w.read("carrier_dim"), w.read("airport_dim"))


# ---------------------------------------------------------------- airports


def airport_lookup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lookups of the hub (the busiest origin), of its lower-case code and of an unknown code."""
    w = _tables(spark, warehouse)
    airports = w.read("airport_dim")
    hub = fl.busiest_origin(_legs(w))
    return (
        fl.airport_lookup(airports, hub)
        .unionByName(fl.airport_lookup(airports, F.lower(hub)))
        .unionByName(fl.airport_lookup(airports, "ZZZ"))
    )


def airport_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    return fl.airport_stats(_legs(_tables(spark, warehouse)))


def airport_top_carriers(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return fl.airport_top_carriers(_legs(w), w.read("carrier_dim"))


def airport_search(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return fl.airport_search(w.read("airport_dim"), _legs(w))


def airport_info(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return ans.airport_info(w.read("airport_dim"), _legs(w), w.read("carrier_dim"))


def route_airport_reports_json(spark: SparkSession, warehouse: str) -> DataFrame:
    """Builds the report of every route and airport, writes them as JSON lines, and returns them."""
    w = _tables(spark, warehouse)
    reports = ans.route_airport_reports(_legs(w), w.read("carrier_dim"), w.read("airport_dim"))
    written = ans.write_reports(reports, scratch_dir(spark, "route-airport-reports"))
    origin = F.get_json_object("report", "$.origin")
    return written.select(
        F.when(origin.isNotNull(), "route").otherwise("airport").alias("kind"),
        F.coalesce(origin, F.get_json_object("report", "$.airport.airport_code")).alias("airport_code"),
        F.get_json_object("report", "$.destination").alias("dest_airport"),
        "report",
    )


# ---------------------------------------------------------------- health


def table_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return fl.table_counts(_legs(w), w.read("carrier_dim"), w.read("airport_dim"), w.read("weather_obs"), _hourly(w))


def flight_date_range(spark: SparkSession, warehouse: str) -> DataFrame:
    return fl.flight_date_range(_legs(_tables(spark, warehouse)))


def system_health(spark: SparkSession, warehouse: str) -> DataFrame:
    return ans.system_health(table_counts(spark, warehouse), flight_date_range(spark, warehouse))


def flight_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    return fl.flight_summary(_legs(_tables(spark, warehouse)))


def weather_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    return fl.weather_summary(_tables(spark, warehouse).read("weather_obs"))


def page_flights(spark: SparkSession, warehouse: str) -> DataFrame:
    legs = _legs(_tables(spark, warehouse)).select(*fl.PAGE_COLUMNS)
    return fl.page_flights(legs, PAGE_SIZE, offset=PAGE_OFFSET)


# ---------------------------------------------------------------- weather


def classify_weather(spark: SparkSession, warehouse: str) -> DataFrame:
    return wx.classify_weather(_tables(spark, warehouse).read("weather_obs"))


def derive_dep_hour(spark: SparkSession, warehouse: str) -> DataFrame:
    return wx.derive_dep_hour(_legs(_tables(spark, warehouse)))


def build_weather_hourly(spark: SparkSession, warehouse: str) -> DataFrame:
    return wx.build_weather_hourly(_tables(spark, warehouse).read("weather_obs"))


def origin_weather_flights(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return wx.origin_weather_flights(_legs(w), _hourly(w))


def weather_by_condition(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return wx.weather_by_condition(_legs(w), _hourly(w))


def weather_by_temperature(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return wx.weather_by_temperature(_legs(w), _hourly(w))


def weather_by_visibility(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return wx.weather_by_visibility(_legs(w), _hourly(w))


def weather_by_wind(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return wx.weather_by_wind(_legs(w), _hourly(w))


def weather_origin_vs_dest(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return wx.weather_origin_vs_dest(_legs(w), _hourly(w))


def weather_impact(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return ans.weather_impact(_legs(w), _hourly(w))


def weather_coverage(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return wx.weather_coverage(w.read("station_map"), _legs(w), _hourly(w))


def cascade_airports(spark: SparkSession, warehouse: str) -> DataFrame:
    return wx.cascade_airports(_legs(_tables(spark, warehouse)))


def cascade_hourly_weather(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return wx.cascade_hourly_weather(wx.cascade_airports(_legs(w)), _hourly(w))


def cascade_worst_days(spark: SparkSession, warehouse: str) -> DataFrame:
    return wx.cascade_worst_days(_legs(_tables(spark, warehouse)))


def cascade_events(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return ans.cascade_events(_legs(w), _hourly(w))


# ---------------------------------------------------------------- loading

def _flight_load(spark: SparkSession, warehouse: str, run_ts: Column | None = None) -> ld.FlightLoadResult:
    """Run airports, carriers and flights into a fresh warehouse layer over ``warehouse``."""
    base = _tables(spark, warehouse)
    w = base.on_top(scratch_dir(spark, "warehouse"))
    return ld.run_full_flight_load(
        w,
        base.read("flight_rows"),
        base.read("airport_rows"),
        base.read("carrier_names"),
        ld.run_timestamp() if run_ts is None else run_ts,
        scratch_dir(spark, "staged-flights"),
        scratch_dir(spark, "warehouse"),
    )


def new_files(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return ld.new_files(w.read("flight_rows"), w.read("load_runs"))


def missing_dates(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return ld.missing_dates(w.read("flight_rows"), _legs(w))


def normalize_flights(spark: SparkSession, warehouse: str) -> DataFrame:
    return ld.normalize_flights(_tables(spark, warehouse).read("flight_rows"))


def dedup_flight_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    return ld.dedup_flight_rows(_tables(spark, warehouse).read("flight_rows"))


def _flagged_flights(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every raw flight row, checked against the dimensions as a load would leave them."""
    w = _tables(spark, warehouse)
    raw = w.read("flight_rows")
    airports = ld.merge_airports(w.read("airport_rows"), w.read("airport_dim"))
    carriers = ld.merge_carriers(raw, w.read("carrier_names"), w.read("carrier_dim"))
    return ld.flag_flight_rows(raw, airports, carriers)


def quarantine_flights(spark: SparkSession, warehouse: str) -> DataFrame:
    return ld.quarantine_rows(_flagged_flights(spark, warehouse))


def rejection_reasons(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quarantine reasons per landed file, over every raw flight row."""
    return ld.rejection_reasons(_flagged_flights(spark, warehouse))


def revised_flights(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return ld.revised_flights(w.read("flight_rows"), _legs(w))


def apply_flight_revisions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Correct stored legs that landed files deliver again, in a new layer of the warehouse."""
    w = _tables(spark, warehouse).on_top(scratch_dir(spark, "warehouse"))
    return revisions.apply_flight_revisions(
        w, _flagged_flights(spark, warehouse), scratch_dir(spark, "staged-revisions")
    ).select(*REVISION_SAMPLE)


def load_airports(spark: SparkSession, warehouse: str) -> DataFrame:
    base = _tables(spark, warehouse)
    w = base.on_top(scratch_dir(spark, "warehouse"))
    ld.run_airport_load(w, base.read("airport_rows"), ld.run_timestamp())
    return w.read("airport_dim").select(*ld.AIRPORT_COLUMNS)


def build_carrier_dim(spark: SparkSession, warehouse: str) -> DataFrame:
    base = _tables(spark, warehouse)
    w = base.on_top(scratch_dir(spark, "warehouse"))
    ld.run_carrier_build(w, base.read("flight_rows"), base.read("carrier_names"), ld.run_timestamp())
    return w.read("carrier_dim").select("carrier_code", "carrier_name", "dot_id")


def build_date_dim(spark: SparkSession, warehouse: str) -> DataFrame:
    base = _tables(spark, warehouse)
    w = ld.run_date_build(base.on_top(scratch_dir(spark, "warehouse")), base.read("flight_rows"))
    return w.read("date_dim")


def load_flights(spark: SparkSession, warehouse: str) -> DataFrame:
    return _flight_load(spark, warehouse).files


def assign_flight_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    result = _flight_load(spark, warehouse)
    appended = result.warehouse.location(result.warehouse.path("flight_legs"))
    if appended is None:
        return spark.createDataFrame([], "file_name string, row_number int, flight_id bigint")
    return appended.select(
        appended.source_file.alias("file_name"), appended.source_row.alias("row_number"), "flight_id"
    )


def record_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ledger as the flight load leaves it: the stored ledger with the loaded files upserted."""
    run_ts = ld.run_timestamp()
    result = _flight_load(spark, warehouse, run_ts)
    stored = _tables(spark, warehouse).read("load_runs")
    return ld.record_runs(stored, result.files, run_ts).select(*ld.LEDGER_COLUMNS[:-1])


def normalize_weather(spark: SparkSession, warehouse: str) -> DataFrame:
    return ld.normalize_weather(_tables(spark, warehouse).read("weather_reports"))


def load_weather(spark: SparkSession, warehouse: str) -> DataFrame:
    base = _tables(spark, warehouse)
    w = ld.run_date_build(base.on_top(scratch_dir(spark, "warehouse")), base.read("flight_rows"))
    return ld.run_weather_load(
        w, base.read("weather_reports"), base.read("station_map"), ld.run_timestamp(), scratch_dir(spark, "staged-weather")
    )


def weather_request_plan(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return ld.weather_request_plan(w.read("airport_dim"), w.read("station_map"), _legs(w))


# ---------------------------------------------------------------- delays ahead and behind


def trace_late_aircraft(spark: SparkSession, warehouse: str) -> DataFrame:
    return ripples.trace_late_aircraft(_legs(_tables(spark, warehouse)))


def predict_late_arrivals(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return forecast.predict_late_arrivals(_legs(w), _hourly(w), scratch_dir(spark, "forecast"))


# ---------------------------------------------------------------- checks


def validate_flights(spark: SparkSession, warehouse: str) -> DataFrame:
    return qc.validate_flights(_tables(spark, warehouse).read("flight_rows"))


def validate_airports(spark: SparkSession, warehouse: str) -> DataFrame:
    return qc.validate_airports(ld.airport_candidates(_tables(spark, warehouse).read("airport_rows")))


def validate_weather(spark: SparkSession, warehouse: str) -> DataFrame:
    return qc.validate_weather(ld.normalize_weather(_tables(spark, warehouse).read("weather_reports")))


def find_orphans(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return qc.find_orphans(_legs(w), w.read("airport_dim"), w.read("carrier_dim"))


def check_constraints(spark: SparkSession, warehouse: str) -> DataFrame:
    w = _tables(spark, warehouse)
    return qc.check_constraints(
        _legs(w), w.read("weather_obs"), w.read("airport_dim"), w.read("carrier_dim"), w.read("load_runs")
    )


def quality_gate(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten-check report; ``contrail.plans.checks.enforce_quality_gate`` fails a run on it."""
    w = _tables(spark, warehouse)
    return qc.quality_gate(
        w.read("airport_dim"), w.read("carrier_dim"), _legs(w), w.read("weather_obs"), w.read("load_runs")
    )
