"""Loading raw flight, airport and weather data into the warehouse.

The raw inputs arrive as text (see ``contrail.sources``). Loading them:

* cleans the airport file into the airport dimension, keeping stored airports;
* names every carrier seen in the flight files, keeping stored carriers;
* adds every new flight date to the calendar;
* splits new flight rows into valid legs and quarantined rows, with every reason;
* inserts valid legs whose flight key is not stored yet, with fresh surrogate ids;
* records per-file counts in the load ledger;
* loads station reports for mapped airports on flight dates, skipping stored ones.

Every step is a DataFrame plan. ``run_flight_load`` and ``run_weather_load`` perform
the writes in an order that makes a retry after a crash safe (facts, then rejects,
then the ledger), and a rerun over the same input changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import calendar
from contrail.functions import parse as p
from contrail.functions import weather as wx
from contrail.operators.dedup import first_per_key
from contrail.plans.checks import flight_rules, report_from_flags, rule_flag_columns, validate_airports, validate_weather
from contrail.operators.ids import ids_by_group_span, ids_by_partition
from contrail.operators.merge import rows_to_insert, upsert
from contrail.operators.spread import spread
from contrail.sources.warehouse import Warehouse, month_of

# The unique flight key of the fact table.
FLIGHT_KEY = ["flight_date", "carrier_code", "flight_number", "origin_airport", "scheduled_dep"]

# File order of raw rows.
FILE_ORDER = ["file_name", "row_number"]

# Raw on-time CSV field, warehouse column, and how the text is parsed, in warehouse order.
LEG_FIELDS = [
    ("FlightDate", "flight_date", "date"),
    ("Reporting_Airline", "carrier_code", "text"),
    ("Tail_Number", "tail_number", "text"),
    ("Flight_Number_Reporting_Airline", "flight_number", "int"),
    ("Origin", "origin_airport", "text"),
    ("OriginCityName", "origin_city", "text"),
    ("OriginState", "origin_state", "text"),
    ("Dest", "dest_airport", "text"),
    ("DestCityName", "dest_city", "text"),
    ("DestState", "dest_state", "text"),
    ("CRSDepTime", "scheduled_dep", "clock"),
    ("DepTime", "actual_dep", "clock"),
    ("DepDelay", "dep_delay", "double"),
    ("DepDelayMinutes", "dep_delay_minutes", "double"),
    ("DepDel15", "dep_delay_15", "flag"),
    ("CRSArrTime", "scheduled_arr", "clock"),
    ("ArrTime", "actual_arr", "clock"),
    ("ArrDelay", "arr_delay", "double"),
    ("ArrDelayMinutes", "arr_delay_minutes", "double"),
    ("ArrDel15", "arr_delay_15", "flag"),
    ("Cancelled", "cancelled", "flag"),
    ("CancellationCode", "cancellation_code", "text"),
    ("Diverted", "diverted", "flag"),
    ("Distance", "distance", "double"),
    ("AirTime", "air_time", "double"),
    ("CRSElapsedTime", "scheduled_elapsed", "double"),
    ("ActualElapsedTime", "actual_elapsed", "double"),
    ("CarrierDelay", "carrier_delay", "double"),
    ("WeatherDelay", "weather_delay", "double"),
    ("NASDelay", "nas_delay", "double"),
    ("SecurityDelay", "security_delay", "double"),
    ("LateAircraftDelay", "late_aircraft_delay", "double"),
]

LEG_COLUMNS = [name for _, name, _ in LEG_FIELDS]

_TYPES = {"date": "date", "text": "string", "int": "int", "clock": "string", "double": "double", "flag": "boolean"}

AIRPORT_COLUMNS = [
    "airport_code",
    "airport_name",
    "city",
    "state",
    "country",
    "latitude",
    "longitude",
    "altitude",
    "timezone",
]

# Ledger names of the airport and weather loads.
AIRPORT_LOAD_NAME = ("airports.dat", "airports")
WEATHER_LOAD_NAME = ("iem_hourly_weather", "weather")

LEDGER_COLUMNS = [
    "run_id",
    "file_name",
    "source",
    "rows_processed",
    "rows_loaded",
    "rows_rejected",
    "status",
    "started_at",
    "completed_at",
    "error_message",
]


def _field(raw: DataFrame, name: str) -> Column:
    """A raw field, or NULL text when this batch's files lack the column."""
    return F.col(name) if name in raw.columns else F.lit(None).cast("string")


def run_timestamp(value: dt.datetime | None = None) -> Column:
    """The load's run time as a zone-less timestamp literal (pass one to make reruns repeat)."""
    value = value or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return F.lit(value).cast("timestamp_ntz")


# ---------------------------------------------------------------- flight rows


def normalize_flights(
    raw: DataFrame, carry: list[str] | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Typed leg columns from raw text rows, one output row per input row.

    Text is stripped and missing spellings become NULL; numbers that do not parse
    become NULL; integers truncate toward zero; flags are "number is not 0" with
    missing meaning false; clock times become zero-padded ``hhmm``; a date must be
    exactly ``yyyy-MM-dd`` for a real day. Codes keep their case. ``carry`` names
    further columns of ``raw`` to pass through, ``columns`` the leg columns if not all.
    """
    fields = [field for field in LEG_FIELDS if columns is None or field[1] in columns]
    of_kind = {kind: [raw_name for raw_name, _, k in fields if k == kind] for _, _, kind in fields}
    arrays = {f"_{kind}": p.parsed_array([_field(raw, name) for name in names], kind) for kind, names in of_kind.items()}
    typed = [
        F.get(f"_{kind}", F.lit(of_kind[kind].index(field))).cast(_TYPES[kind]).alias(name) for field, name, kind in fields
    ]
    return raw.withColumns(arrays).select(*FILE_ORDER, *typed, *(carry or []))


def dedup_flight_rows(raw: DataFrame) -> DataFrame:
    """The raw rows a load keeps: the first per flight key in file order, and every
    row whose key has a NULL part."""
    keyed = normalize_flights(raw, columns=FLIGHT_KEY)
    return first_per_key(keyed, FLIGHT_KEY, FILE_ORDER).select(*FILE_ORDER)


def new_files(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed flight files with no completed flights entry in the ledger."""
    done = runs.where((F.col("source") == "flights") & (F.col("status") == "completed")).select("file_name")
    return raw.select("file_name").distinct().join(done, "file_name", "left_anti")


def missing_dates(raw: DataFrame, legs: DataFrame) -> DataFrame:
    """Real dates written exactly as yyyy-MM-dd in the raw rows that no stored leg has."""
    landed = raw.select(p.exact_date("FlightDate").alias("date_id")).where(F.col("date_id").isNotNull()).distinct()
    stored = legs.select(F.col("flight_date").alias("date_id")).distinct()
    return landed.join(stored, "date_id", "left_anti")


# ---------------------------------------------------------------- dimensions


def _airport_text(c: str) -> Column:
    """Airport file text with ``\\N`` and empty meaning missing."""
    return F.when(~F.col(c).isin("\\N", ""), F.col(c))


def airport_candidates(airport_rows: DataFrame) -> DataFrame:
    """Rows of the airport file that can become airports: a three-character code, not
    ``\\N``, taken as written; per code the row with the lowest numeric id."""
    rows = airport_rows.where(
        F.col("airport_code").isNotNull() & (F.col("airport_code") != "\\N") & (F.length("airport_code") == 3)
    ).withColumn("_id", p.lenient_double("id"))
    rows = rows.withColumn("_no_number", F.col("_id").isNull())
    return first_per_key(rows, ["airport_code"], ["_no_number", "_id", "id"]).drop("_id", "_no_number")


def clean_airports(candidates: DataFrame) -> DataFrame:
    """Typed airport rows from candidates: numbers parsed, integer altitude, no state."""
    return candidates.select(
        "airport_code",
        _airport_text("airport_name").alias("airport_name"),
        _airport_text("city").alias("city"),
        F.lit(None).cast("string").alias("state"),
        _airport_text("country").alias("country"),
        p.lenient_double(_airport_text("latitude")).alias("latitude"),
        p.lenient_double(_airport_text("longitude")).alias("longitude"),
        p.lenient_int(_airport_text("altitude")).alias("altitude"),
        _airport_text("timezone").alias("timezone"),
    )


def merge_airports(airport_rows: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """The airport dimension after a load: stored airports unchanged, plus new codes."""
    stored = airport_dim.select(*AIRPORT_COLUMNS)
    fresh = clean_airports(airport_candidates(airport_rows)).join(
        stored.select("airport_code"), "airport_code", "left_anti"
    )
    return stored.unionByName(fresh)


def merge_carriers(raw: DataFrame, carrier_names: DataFrame, carrier_dim: DataFrame) -> DataFrame:
    """The carrier dimension after a load: stored carriers unchanged, plus every new code.

    A code is the airline field exactly as written. Its DOT id comes from its first
    row in file order, NULL when that row has none. Its name comes from the lookup,
    else ``Carrier <code>``.
    """
    code = F.col("Reporting_Airline")
    seen = raw.where(~p.is_missing(code, trimmed=False)).select(
        code.alias("carrier_code"),
        p.lenient_int(_field(raw, "DOT_ID_Reporting_Airline")).alias("dot_id"),
        *FILE_ORDER,
    )
    firsts = seen.groupBy("carrier_code").agg(
        F.min_by(F.struct("dot_id"), F.struct(*FILE_ORDER)).alias("_first")
    )
    stored = carrier_dim.select("carrier_code", "carrier_name", "dot_id")
    fresh = (
        firsts.join(stored.select("carrier_code"), "carrier_code", "left_anti")
        .join(carrier_names.select("carrier_code", F.col("carrier_name").alias("_name")), "carrier_code", "left")
        .select(
            "carrier_code",
            F.coalesce(F.col("_name"), F.concat(F.lit("Carrier "), F.col("carrier_code"))).alias("carrier_name"),
            F.col("_first.dot_id").alias("dot_id"),
        )
    )
    return stored.unionByName(fresh)


def date_dimension(dates: DataFrame) -> DataFrame:
    """Calendar rows for a column ``date_id`` of distinct dates."""
    return dates.select("date_id", *calendar.date_attributes("date_id"))


def build_date_dim(legs: DataFrame, raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Calendar of every stored flight date and every real date in the raw rows.

    With a stored calendar, its rows are kept and only missing dates are added.
    """
    dates = (
        legs.select(F.col("flight_date").alias("date_id"))
        .unionByName(raw.select(p.exact_date("FlightDate").alias("date_id")))
        .where(F.col("date_id").isNotNull())
        .distinct()
    )
    if stored is None:
        return date_dimension(dates)
    return stored.unionByName(date_dimension(dates.join(stored.select("date_id"), "date_id", "left_anti")))


# ---------------------------------------------------------------- quarantine


def _known(codes: DataFrame, column: str, alias: str) -> DataFrame:
    return codes.select(F.col(column).alias(alias)).distinct().withColumn(f"{alias}_ok", F.lit(True))


def flag_flight_rows(
    raw: DataFrame, airports: DataFrame, carriers: DataFrame, carry: list[Column] | None = None
) -> DataFrame:
    """Raw rows with their typed leg columns, ``raw_data``, ``rejection_reason`` and ``failures``.

    The four keys are stripped and checked: origin and destination against the
    airport codes, the airline against the carrier codes, the date for exact
    ``yyyy-MM-dd``. ``rejection_reason`` lists every failure in that order, joined by
    ``; ``, and is NULL for a valid row; ``failures`` lists their kinds alone. Missing
    values are written ``nan``. ``carry``
    adds columns computed from the raw text (such as validation flags) to the output.
    """
    carry = carry or []
    k_date = p.missing_as_nan(_field(raw, "FlightDate"))
    k_carrier = p.missing_as_nan(_field(raw, "Reporting_Airline"))
    k_origin = p.missing_as_nan(_field(raw, "Origin"))
    k_dest = p.missing_as_nan(_field(raw, "Dest"))
    with_keys = raw.select(
        "*",
        k_date.alias("_k_date"),
        k_carrier.alias("_k_carrier"),
        k_origin.alias("_k_origin"),
        k_dest.alias("_k_dest"),
        *carry,
    )
    extra = with_keys.columns[len(raw.columns):]
    keyed = normalize_flights(with_keys, carry=extra)
    checked = (
        keyed.join(_known(airports, "airport_code", "_k_origin"), "_k_origin", "left")
        .join(_known(airports, "airport_code", "_k_dest"), "_k_dest", "left")
        .join(_known(carriers, "carrier_code", "_k_carrier"), "_k_carrier", "left")
    )
    failures = [
        ("Unknown origin airport", F.col("_k_origin_ok").isNull(), "_k_origin"),
        ("Unknown dest airport", F.col("_k_dest_ok").isNull(), "_k_dest"),
        ("Unknown carrier", F.col("_k_carrier_ok").isNull(), "_k_carrier"),
        ("Unknown date", F.col("flight_date").isNull(), "_k_date"),
    ]
    reason = F.concat_ws("; ", *[F.when(failed, F.concat(F.lit(f"{kind}: "), key)) for kind, failed, key in failures])
    kinds = F.array_compact(F.array(*[F.when(failed, F.lit(kind)) for kind, failed, _ in failures]))
    return checked.select(
        *FILE_ORDER,
        *LEG_COLUMNS,
        F.concat_ws(",", "_k_date", "_k_carrier", "_k_origin", "_k_dest").alias("raw_data"),
        F.when(reason != "", reason).alias("rejection_reason"),
        kinds.alias("failures"),
        *extra[4:],
    )


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("rejection_reason").isNotNull()).select(
        F.lit("flights").alias("source"), *FILE_ORDER, "raw_data", "rejection_reason"
    )


def quarantine_flights(raw: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Raw flight rows with an unknown airport, carrier or date, with every reason."""
    return quarantine_rows(flag_flight_rows(raw, airports, carriers))


def rejection_reasons(flagged: DataFrame) -> DataFrame:
    """Per file and kind of failure, how many flagged rows have it (a row can have several)."""
    return (
        flagged.select("file_name", F.explode("failures").alias("reason"))
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
        .orderBy("file_name", F.col("rejected_rows").desc(), "reason")
    )


# Measures that a later delivery of a leg may correct.
REVISED_MEASURES = [
    "dep_delay",
    "arr_delay",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
    "cancelled",
]


def revised_flights(raw: DataFrame, legs: DataFrame) -> DataFrame:
    """Measures of stored legs that raw rows deliver again with another value.

    A load keeps the stored values, so these are the corrections it passes over. Keys
    with a NULL part match nothing; NaN counts as missing.
    """

    def measured(df: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
        none = F.lit(None).cast("double")
        values = [F.nanvl(F.col(c).cast("double"), none).alias(f"{prefix}_{c}") for c in REVISED_MEASURES]
        return df.select(*columns, *FLIGHT_KEY, *values)

    both = measured(normalize_flights(raw, columns=[*FLIGHT_KEY, *REVISED_MEASURES]), "delivered", FILE_ORDER).join(
        measured(legs, "stored", ["flight_id"]), FLIGHT_KEY
    )
    compared = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.col(f"stored_{c}").alias("stored_value"),
                F.col(f"delivered_{c}").alias("delivered_value"),
            )
            for c in REVISED_MEASURES
        ]
    )
    changed = F.filter(compared, lambda x: ~x["stored_value"].eqNullSafe(x["delivered_value"]))
    return both.select("flight_id", *FILE_ORDER, F.inline(changed)).dropDuplicates(
        ["flight_id", *FILE_ORDER, "measure"]
    )


# ---------------------------------------------------------------- inserting legs


def on_days(df: DataFrame, day: str, month: str, days: list) -> DataFrame:
    """Rows of a fact table on the listed days, reading only those months' folders.

    The month predicate selects partition folders of month-partitioned parts (rows
    of unpartitioned parts have no month and are kept by it); the day predicate
    reaches the Parquet scan for row-group skipping.
    """
    rows = df.where(F.col(day).isin(days))
    if month in df.columns:
        months = sorted({month_of(d) for d in days})
        rows = rows.where(F.col(month).isNull() | F.col(month).isin(months))
    return rows


def in_months(df: DataFrame, day: str, month: str, starts: list[dt.date]) -> DataFrame:
    """Rows of a fact table in the months that begin on ``starts``, reading only their folders."""
    spans = [F.col(day).between(start, F.last_day(F.lit(start))) for start in sorted(starts)]
    rows = df.where(reduce(or_, spans))
    if month in df.columns:
        rows = rows.where(F.col(month).isNull() | F.col(month).isin([month_of(start) for start in sorted(starts)]))
    return rows


def legs_to_insert(valid: DataFrame, stored_legs: DataFrame) -> DataFrame:
    """Valid rows that become new legs.

    A row is skipped when a stored leg or an earlier valid row has the same flight
    key; a key with a NULL part never conflicts. Rows an interrupted earlier run
    already inserted (recognized by their source file and row) are skipped too.

    Only stored legs on the batch's flight dates can conflict, so the stored side is
    first cut to those dates: a literal list, at most one value per calendar day,
    read from the staged batch. As a filter on the scan it selects the month folders
    of appended legs and lets Parquet skip row groups of date-ordered files, so a
    daily load reads one month's folders and shuffles one day of stored keys rather
    than the whole history. The retry check is cut to the same dates.
    """
    # One row per calendar day in the batch: a bounded list.
    days = [r.flight_date for r in valid.select("flight_date").where(F.col("flight_date").isNotNull()).distinct().collect()]
    candidates = on_days(stored_legs, "flight_date", "flight_month", days)
    fresh = rows_to_insert(valid, candidates.select(*FLIGHT_KEY), FLIGHT_KEY, FILE_ORDER)
    if "source_file" in stored_legs.columns:
        files = valid.select(F.col("file_name").alias("source_file")).distinct()
        done = (
            candidates.select("source_file", "source_row")
            .where(F.col("source_file").isNotNull())
            .join(files, "source_file", "left_semi")
            .select(F.col("source_file").alias("file_name"), F.col("source_row").alias("row_number"))
        )
        fresh = fresh.join(done, FILE_ORDER, "left_anti")
    return fresh


def reserve_ids(w: Warehouse, table: str, id_column: str, n: int) -> int:
    """Reserve ``n`` ids of a fact table and return the last id before them.

    The last reserved id of each table is kept in ``id_marks``, so that only a table that
    has no mark yet is searched for its largest id. The mark is appended before the rows
    are, so an interrupted run leaves a gap instead of ids that are given twice.
    """
    last = None
    if w.has("id_marks"):
        last = w.read("id_marks").where(F.col("table_name") == table).agg(F.max("last_id")).first()[0]
    if last is None:
        last = w.read(table).agg(F.max(id_column)).first()[0] or 0
    if n:
        mark = w.spark.createDataFrame([(table, last + n)], "table_name string, last_id bigint")
        w.append("id_marks", mark.coalesce(1))
    return last


def assign_flight_ids(w: Warehouse, inserted: DataFrame, batch: DataFrame) -> DataFrame:
    """Surrogate ids above every stored id, increasing in file order.

    Each file of the batch gets a block of ids as long as its row count; a row's id
    is its file's block start plus its row number. Ids therefore do not depend on partitioning.
    """
    spans = batch.groupBy("file_name").agg((F.max("row_number") + 1).cast("bigint").alias("span"))
    base = reserve_ids(w, "flight_legs", "flight_id", spans.agg(F.sum("span")).first()[0] or 0)
    return ids_by_group_span(inserted, spans, "file_name", "row_number", F.lit(base), "flight_id")


def leg_rows(with_ids: DataFrame, run_ts: Column) -> DataFrame:
    """Rows as the fact table stores them, with the file and row they come from."""
    return with_ids.select(
        "flight_id",
        *LEG_COLUMNS,
        F.col("file_name").alias("source_file"),
        F.col("row_number").alias("source_row"),
        run_ts.alias("created_at"),
    )


def file_counts(flagged: DataFrame) -> DataFrame:
    """Per file: rows processed, rejected, and loaded (processed minus rejected)."""
    per = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_processed"),
        F.count_if(F.col("rejection_reason").isNotNull()).alias("rows_rejected"),
    )
    return per.withColumn("rows_loaded", F.col("rows_processed") - F.col("rows_rejected"))


def record_runs(runs: DataFrame, counts: DataFrame, run_ts: Column) -> DataFrame:
    """The ledger after a flight load, one row per (file_name, source).

    A loaded file's row becomes ``completed`` with the new loaded and rejected counts
    and completion time; an existing row keeps its run id, processed count and start
    time. New files get the next run ids in file name order.
    """
    batch = counts.select(
        F.lit(None).cast("bigint").alias("run_id"),
        "file_name",
        F.lit("flights").alias("source"),
        F.col("rows_processed").cast("int").alias("rows_processed"),
        F.col("rows_loaded").cast("int").alias("rows_loaded"),
        F.col("rows_rejected").cast("int").alias("rows_rejected"),
        F.lit("completed").alias("status"),
        run_ts.alias("started_at"),
        run_ts.alias("completed_at"),
        F.lit(None).cast("string").alias("error_message"),
    )
    stored = runs.select(*LEDGER_COLUMNS)
    merged = upsert(
        stored, batch, ["file_name", "source"], ["rows_loaded", "rows_rejected", "status", "completed_at"]
    )
    return number_new_runs(merged, stored)


def number_new_runs(ledger: DataFrame, stored: DataFrame) -> DataFrame:
    """Fill missing run ids with the next ids after the stored ones, in file name order.

    Only the new ledger rows (one per new file) are numbered by the window.
    """
    base = F.coalesce(stored.agg(F.max("run_id")).scalar(), F.lit(0))
    old = ledger.where(F.col("run_id").isNotNull())
    new = ledger.where(F.col("run_id").isNull())
    order = Window.orderBy("file_name", "source")
    numbered = new.withColumn("run_id", (base + F.row_number().over(order)).cast("bigint"))
    return old.unionByName(numbered.select(*LEDGER_COLUMNS))


def ledger_entry(ledger: DataFrame, name: tuple[str, str], counts: DataFrame, run_ts: Column) -> DataFrame:
    """The ledger after a one-entry load (airports or weather), upserted by name."""
    file_name, source = name
    batch = counts.select(
        F.lit(None).cast("bigint").alias("run_id"),
        F.lit(file_name).alias("file_name"),
        F.lit(source).alias("source"),
        F.col("rows_processed").cast("int").alias("rows_processed"),
        F.col("rows_loaded").cast("int").alias("rows_loaded"),
        F.lit(0).alias("rows_rejected"),
        F.lit("completed").alias("status"),
        run_ts.alias("started_at"),
        run_ts.alias("completed_at"),
        F.lit(None).cast("string").alias("error_message"),
    )
    stored = ledger.select(*LEDGER_COLUMNS)
    merged = upsert(stored, batch, ["file_name", "source"], ["rows_loaded", "rows_rejected", "status", "completed_at"])
    return number_new_runs(merged, stored)


# ---------------------------------------------------------------- flight load jobs


@dataclass
class FlightLoadResult:
    """What a flight load wrote: the warehouse after it and the per-file counts."""

    warehouse: Warehouse
    files: DataFrame


def run_airport_load(w: Warehouse, airport_rows: DataFrame, run_ts: Column) -> Warehouse:
    """Merge the airport file into the airport dimension and log it; returns ``w``."""
    stored = w.read("airport_dim")
    merged = merge_airports(airport_rows, stored)
    created = stored.select("airport_code", "created_at") if "created_at" in stored.columns else None
    if created is not None:
        merged = merged.join(created, "airport_code", "left").withColumn(
            "created_at", F.coalesce(F.col("created_at"), run_ts)
        )
    n = airport_candidates(airport_rows).agg(F.count(F.lit(1)).alias("rows_processed")).withColumn(
        "rows_loaded", F.col("rows_processed")
    )
    ledger = ledger_entry(w.read("load_runs"), AIRPORT_LOAD_NAME, n, run_ts)
    w.write("airport_validation", validate_airports(airport_candidates(airport_rows)))
    w.write("airport_dim", merged)
    w.write("load_runs", ledger)
    return w


def run_date_build(w: Warehouse, raw: DataFrame) -> Warehouse:
    """Write the calendar with every date of the stored legs and the raw rows; returns ``w``."""
    if w.has("date_dim"):
        stored = w.read("date_dim")
        legs = stored.select(F.col("date_id").alias("flight_date"))
    else:
        stored, legs = None, w.read("flight_legs")
    w.write("date_dim", build_date_dim(legs, raw, stored))
    return w


def run_carrier_build(w: Warehouse, raw: DataFrame, carrier_names: DataFrame, run_ts: Column) -> Warehouse:
    stored = w.read("carrier_dim")
    merged = merge_carriers(raw, carrier_names, stored)
    if "created_at" in stored.columns:
        merged = merged.join(stored.select("carrier_code", "created_at"), "carrier_code", "left").withColumn(
            "created_at", F.coalesce(F.col("created_at"), run_ts)
        )
    w.write("carrier_dim", merged)
    return w


def with_earlier_parts(
    runs: DataFrame, counts: DataFrame, done: DataFrame, earlier: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The ledger and per-file counts of a batch, for files whose first parts came in earlier batches.

    Counts become those of the whole file so far. So does the ledger's processed count,
    unless the file's entry is from before the first batch (``done``).
    """
    names = ["rows_processed", "rows_rejected", "rows_loaded"]
    before = earlier.join(counts.select("file_name"), "file_name", "left_semi").select("file_name", *names)
    total = counts.unionByName(before).groupBy("file_name").agg(*[F.sum(c).alias(c) for c in names])
    own = before.join(done.where("source = 'flights'").select("file_name"), "file_name", "left_anti")
    grown = total.join(own.select("file_name"), "file_name", "left_semi").select(
        "file_name", F.lit("flights").alias("source"), F.col("rows_processed").cast("int").alias("_so_far")
    )
    ledger = runs.join(grown, ["file_name", "source"], "left").withColumn(
        "rows_processed", F.coalesce("_so_far", "rows_processed")
    )
    return ledger.drop("_so_far"), total


def run_flight_load(
    w: Warehouse,
    raw: DataFrame,
    run_ts: Column,
    staging: str,
    done: DataFrame | None = None,
    earlier: DataFrame | None = None,
) -> FlightLoadResult:
    """Load the raw rows of files not yet completed into the warehouse ``w``.

    The batch is flagged once and written to ``staging`` (a folder in the shared
    checkpoint location), so every later step reads the staged rows instead of
    re-parsing the raw text, and a lost executor costs only a re-read. Writes happen
    in the order calendar, legs, rejects, ledger: a crash before the ledger leaves
    the files unfinished, and the retry skips the legs and rejects already written.

    A load that gets its files in parts over several batches passes ``done``, the ledger
    before the first batch, and ``earlier``, the per-file counts of the batches so far.
    """
    spark = w.spark
    runs = w.read("load_runs")
    batch = spread(raw.join(new_files(raw, runs if done is None else done), "file_name", "left_semi"), FILE_ORDER)
    airports = w.read("airport_dim")
    carriers = w.read("carrier_dim")
    rules = flight_rules(batch)
    flagged = flag_flight_rows(batch, airports, carriers, carry=rule_flag_columns(rules))
    flagged.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    w.write("flight_validation", report_from_flags(staged, rules))

    stored_legs = w.read("flight_legs")
    if w.has("date_dim"):
        calendar_before = w.read("date_dim")
        missing = staged.select(F.col("flight_date").alias("date_id")).where(F.col("date_id").isNotNull()).distinct()
        missing = missing.join(calendar_before.select("date_id"), "date_id", "left_anti")
        w.write("date_dim", calendar_before.unionByName(date_dimension(missing)))
    else:
        dates = (
            stored_legs.select(F.col("flight_date").alias("date_id"))
            .unionByName(staged.select(F.col("flight_date").alias("date_id")))
            .where(F.col("date_id").isNotNull())
            .distinct()
        )
        w.write("date_dim", date_dimension(dates))

    valid = staged.where(F.col("rejection_reason").isNull()).select(*FILE_ORDER, *LEG_COLUMNS)
    inserted = legs_to_insert(valid, stored_legs)
    with_ids = assign_flight_ids(w, inserted, staged.select(*FILE_ORDER))
    w.append("flight_legs", leg_rows(with_ids, run_ts))

    rejects = quarantine_rows(staged).withColumn("rejected_at", run_ts)
    if w.has("rejected_records"):
        # One name per landed file: a bounded list, which lets Parquet skip earlier loads.
        names = [r.file_name for r in staged.select("file_name").distinct().collect()]
        seen = w.read("rejected_records").where(F.col("file_name").isin(names)).select("source", *FILE_ORDER)
        rejects = rejects.join(seen, ["source", *FILE_ORDER], "left_anti")
    w.append("rejected_records", rejects)

    counts = file_counts(staged)
    if done is not None and earlier is not None:
        runs, counts = with_earlier_parts(runs, counts, done, earlier)
    w.write("load_runs", record_runs(runs, counts, run_ts))

    # Legs the fact folder holds for this batch's files (a file loads once, so these
    # are the legs loaded for it, a retry's included).
    appended = w.location(w.path("flight_legs"))
    if appended is not None and w.has("withdrawn_legs"):
        appended = appended.join(w.read("withdrawn_legs"), ["source_file", "source_row"], "left_anti")
    batch_files = counts.select(F.col("file_name").alias("source_file"))
    if appended is None:
        inserted_per_file = counts.select("file_name", F.lit(0).cast("bigint").alias("rows_inserted"))
    else:
        inserted_per_file = (
            appended.join(batch_files, "source_file", "left_semi")
            .groupBy(F.col("source_file").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("rows_inserted"))
        )
    files = counts.join(inserted_per_file, "file_name", "left").select(
        "file_name",
        "rows_processed",
        "rows_rejected",
        "rows_loaded",
        F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("bigint").alias("rows_inserted"),
    )
    return FlightLoadResult(w, files)


# ---------------------------------------------------------------- weather


def report_order(reports: DataFrame) -> DataFrame:
    """Station reports with their position in the stored table (file, then row)."""
    return reports.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


REPORT_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"


def normalize_weather(reports: DataFrame) -> DataFrame:
    """Typed observations from raw station reports; reports without a time are dropped.

    Blank, ``M`` (missing), ``T`` (trace) and other non-numbers become NULL; wind is
    converted from knots to mph at one decimal. Extra columns pass through.
    """
    valid = p.strip("valid")
    kept = reports.where(valid.isNotNull() & (valid != ""))
    extra = [c for c in kept.columns if c.startswith("_")]
    return kept.select(
        "airport_code",
        F.substring_index(valid, " ", 1).try_cast("date").alias("observation_date"),
        # Without a zone on the way, so the session's zone cannot shift it.
        F.when(valid.rlike(REPORT_TIME), valid).try_cast("timestamp_ntz").alias("observation_time"),
        p.lenient_double("tmpf").alias("avg_temperature"),
        F.round(p.lenient_double("sknt") * F.lit(wx.KNOTS_TO_MPH), 1).alias("avg_wind_speed"),
        p.lenient_double("vsby").alias("avg_visibility"),
        p.lenient_double("p01i").alias("precipitation"),
        *extra,
    )


OBSERVATION_COLUMNS = [
    "airport_code",
    "observation_date",
    "observation_time",
    "avg_temperature",
    "avg_wind_speed",
    "avg_visibility",
    "precipitation",
]


def usable_reports(typed: DataFrame, station_map: DataFrame, airports: DataFrame, dates: DataFrame) -> DataFrame:
    """Reports with a real time, for an airport that is loaded and mapped to a station, on one of the dates ``date_id``."""
    mapped = station_map.select("airport_code").join(airports.select("airport_code"), "airport_code", "left_semi")
    return (
        typed.join(mapped, "airport_code", "left_semi")
        .join(dates.select(F.col("date_id").alias("observation_date")), "observation_date", "left_semi")
        .where(F.col("observation_time").isNotNull())
    )


def weather_to_insert(
    reports: DataFrame,
    station_map: DataFrame,
    airports: DataFrame,
    dates: DataFrame,
    stored_obs: DataFrame,
) -> DataFrame:
    """New observations a weather load inserts, with their condition label.

    Reports must count (``usable_reports``). Among repeats of one airport and
    minute the earliest report in the table wins, and stored ones are skipped.
    """
    kept = usable_reports(normalize_weather(report_order(reports)), station_map, airports, dates)
    firsts = first_per_key(kept, ["airport_code", "observation_time"], ["_file", "_row"], keep_null_keys=False)
    # Only stored reports on the batch's dates can repeat; one value per calendar day.
    days = [r.observation_date for r in firsts.select("observation_date").distinct().collect()]
    stored = on_days(stored_obs, "observation_date", "observation_month", days).select(
        "airport_code", "observation_time"
    )
    fresh = firsts.join(stored, ["airport_code", "observation_time"], "left_anti")
    return fresh.select(
        *OBSERVATION_COLUMNS,
        wx.condition("avg_temperature", "precipitation", "avg_visibility").alias("conditions"),
    )


def weather_request_plan(airports: DataFrame, station_map: DataFrame, legs: DataFrame) -> DataFrame:
    """One request per loaded airport that has a station, spanning the flight dates.

    The span runs from the first flight date to the day after the last; the request
    end is exclusive, so the last day is fetched whole. No rows without flights.
    """
    span = legs.agg(F.min("flight_date").alias("s"), F.max("flight_date").alias("e"))
    start = span.select("s").scalar()
    end = span.select(F.date_add("e", 1)).scalar()
    plan = station_map.select("airport_code", "station_id").join(
        airports.select("airport_code"), "airport_code", "left_semi"
    )
    return plan.select("airport_code", "station_id", start.alias("start_date"), end.alias("end_date")).where(
        F.col("start_date").isNotNull()
    )


def known_dates(w: Warehouse) -> DataFrame:
    """``date_id`` of the stored calendar, or of the stored legs where no load has written one."""
    if w.has("date_dim"):
        return w.read("date_dim", ["date_id"])
    return w.read("flight_legs").select(F.col("flight_date").alias("date_id")).distinct()


def run_weather_load(
    w: Warehouse,
    reports: DataFrame,
    station_map: DataFrame,
    run_ts: Column,
    staging: str,
    dates: DataFrame | None = None,
) -> DataFrame:
    """Append new observations with fresh ids, log the load, renew the hourly table.

    ``dates`` are those a report may have; by default the known dates of flights. Only the
    months that get new observations are built again in the hourly table. Returns the
    inserted observations as read back from storage.
    """
    spark = w.spark
    dates = known_dates(w) if dates is None else dates
    fresh = weather_to_insert(reports, station_map, w.read("airport_dim"), dates, w.read("weather_obs"))
    fresh.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(fresh.schema).parquet(staging)
    w.write("weather_validation", validate_weather(normalize_weather(reports)))
    loaded = staged.count()
    base = reserve_ids(w, "weather_obs", "observation_id", loaded)
    with_ids = ids_by_partition(staged, F.lit(base), "observation_id")
    w.append("weather_obs", with_ids.select("observation_id", *OBSERVATION_COLUMNS))
    counts = normalize_weather(reports).agg(F.count(F.lit(1)).alias("rows_processed"))
    counts = counts.withColumn("rows_loaded", F.lit(loaded))
    w.write("load_runs", ledger_entry(w.read("load_runs"), WEATHER_LOAD_NAME, counts, run_ts))
    renew_weather_hourly(w, staged)
    return staged


def renew_weather_hourly(w: Warehouse, changed: DataFrame) -> None:
    """Build the hourly weather again for the months of the ``changed`` observations.

    Where there is no hourly table yet, all months are built.
    """
    from contrail.plans.weather import build_weather_hourly

    obs = w.read("weather_obs")
    if w.has("weather_hourly"):
        # One value per calendar month: a bounded list.
        starts = [r[0] for r in changed.select(F.trunc("observation_date", "month")).distinct().collect()]
        if not starts:
            return
        obs = in_months(obs, "observation_date", "observation_month", starts)
    w.write("weather_hourly", build_weather_hourly(obs))


def run_full_flight_load(
    w: Warehouse,
    raw: DataFrame,
    airport_rows: DataFrame,
    carrier_names: DataFrame,
    run_ts: Column,
    staging: str,
    flights_root: str,
) -> FlightLoadResult:
    """Airports, carriers and calendar into ``w``, then flights into a new layer at ``flights_root``.

    The airport load and the flight load both rewrite the ledger, and a layer holds
    one version of a table, so the flight load writes into a layer of its own.
    """
    run_airport_load(w, airport_rows, run_ts)
    run_carrier_build(w, raw, carrier_names, run_ts)
    run_date_build(w, raw)
    return run_flight_load(w.on_top(flights_root), raw, run_ts, staging)
