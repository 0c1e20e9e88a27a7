"""Judging rejected flight rows again, when airports or carriers they need have been added.

A flight file is loaded once, so a row that was rejected for an unknown code stays out even
when that code becomes known later. Readmitting judges such rows with the dimensions as they
are now: valid ones become legs and leave the quarantine, the others stay with their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.dedup import first_per_key
from contrail.operators.ids import ids_by_partition
from contrail.plans import load as ld
from contrail.sources.warehouse import Warehouse

SOURCE = ["source_file", "source_row"]


def _stored_near(w: Warehouse, rows: DataFrame) -> DataFrame:
    """Keys and sources of the stored legs on the days of ``rows``."""
    legs = w.read("flight_legs")
    for name, kind in zip(SOURCE, ("string", "int")):
        if name not in legs.columns:
            legs = legs.withColumn(name, F.lit(None).cast(kind))
    # One value per calendar day: a bounded list.
    days = [r[0] for r in rows.select("flight_date").distinct().collect()]
    return ld.on_days(legs, "flight_date", "flight_month", days).select(*ld.FLIGHT_KEY, *SOURCE)


def readmit(w: Warehouse, judged: DataFrame, run_ts: Column, staging: str, replace_later: bool = False) -> DataFrame:
    """Take rejected rows that have been judged again into the warehouse ``w``.

    ``judged`` has the columns of ``flag_flight_rows``. Legs are inserted as in a flight load:
    a stored leg or an earlier row with the same key wins. With ``replace_later`` a leg that was
    loaded from a later row gives way instead, so that the legs are those of one load over all
    files. The quarantine, calendar and ledger follow. An interrupted run can be repeated.

    Returns ``(file_name, row_number, outcome, rejection_reason)`` for each row: it is
    ``inserted``, a ``duplicate``, or still ``rejected``.
    """
    valid = judged.where(F.col("rejection_reason").isNull())
    stored = _stored_near(w, valid)
    place, other = (F.struct(F.col(a).alias("file"), F.col(b).alias("row")) for a, b in (ld.FILE_ORDER, SOURCE))
    wins = F.col("source_file").isNull() | (other < place if replace_later else other != place)
    firsts = first_per_key(valid.select(*ld.FILE_ORDER, *ld.FLIGHT_KEY), ld.FLIGHT_KEY, ld.FILE_ORDER)
    blocked = firsts.join(stored, ld.FLIGHT_KEY).where(wins).select(*ld.FILE_ORDER)
    accepted = firsts.join(blocked, ld.FILE_ORDER, "left_anti").select(*ld.FILE_ORDER, F.lit("inserted").alias("_new"))
    outcome = F.when(F.col("rejection_reason").isNotNull(), "rejected").otherwise(F.coalesce("_new", F.lit("duplicate")))
    judged.join(accepted, ld.FILE_ORDER, "left").withColumn("outcome", outcome).write.parquet(f"{staging}/judged")
    rows = w.spark.read.parquet(f"{staging}/judged")
    inserted = rows.where("outcome = 'inserted'")

    if replace_later:
        of_row = inserted.select(*ld.FLIGHT_KEY, place.alias("_place"))
        later = stored.join(of_row, ld.FLIGHT_KEY).where(other > F.col("_place")).select(*SOURCE).distinct()
        _withdraw(w, "withdrawn_legs", later)
    _add_dates(w, inserted)
    done = stored.select(*[F.col(a).alias(b) for a, b in zip(SOURCE, ld.FILE_ORDER)])
    inserted.join(done, ld.FILE_ORDER, "left_anti").write.parquet(f"{staging}/legs")
    new = w.spark.read.schema(rows.schema).parquet(f"{staging}/legs")
    base = ld.reserve_ids(w, "flight_legs", "flight_id", new.count())
    w.append("flight_legs", ld.leg_rows(ids_by_partition(new, F.lit(base), "flight_id"), run_ts))

    quarantined = w.read("rejected_records")
    reasons = rows.select(*ld.FILE_ORDER, F.col("rejection_reason").alias("_now"))
    old = quarantined.join(reasons, ld.FILE_ORDER).where(~F.col("rejection_reason").eqNullSafe(F.col("_now")))
    _withdraw(w, "withdrawn_rejects", old.select(*ld.FILE_ORDER, "rejection_reason"))
    still = ld.quarantine_rows(rows).withColumn("rejected_at", run_ts)
    seen = w.read("rejected_records").select("source", *ld.FILE_ORDER)
    w.append("rejected_records", still.join(seen, ["source", *ld.FILE_ORDER], "left_anti"))

    moved = rows.where("outcome != 'rejected'").groupBy("file_name").agg(F.count("*").cast("int").alias("_moved"))
    ledger = w.read("load_runs")
    moved = moved.withColumn("source", F.lit("flights"))
    changed = ledger.join(moved, ["file_name", "source"], "left").withColumns(
        {
            "rows_loaded": F.when(F.col("_moved").isNull(), F.col("rows_loaded")).otherwise(
                F.coalesce("rows_loaded", F.lit(0)) + F.col("_moved")
            ),
            "rows_rejected": F.col("rows_rejected") - F.coalesce("_moved", F.lit(0)),
        }
    )
    w.write("load_runs", changed.select(*ledger.columns))
    return rows.select(*ld.FILE_ORDER, "outcome", "rejection_reason")


def _withdraw(w: Warehouse, table: str, rows: DataFrame) -> None:
    listed = w.read(table).unionByName(rows) if w.has(table) else rows
    w.write(table, listed.distinct())


def _add_dates(w: Warehouse, rows: DataFrame) -> None:
    known = ld.known_dates(w)
    missing = rows.select(F.col("flight_date").alias("date_id")).distinct().join(known, "date_id", "left_anti")
    before = w.read("date_dim") if w.has("date_dim") else ld.date_dimension(known)
    w.write("date_dim", before.unionByName(ld.date_dimension(missing)))


def replay_rejected_flights(w: Warehouse, raw: DataFrame, run_ts: Column, staging: str) -> DataFrame:
    """Judge every quarantined row again by its raw text in ``raw``, and readmit those now valid."""
    quarantined = w.read("rejected_records").where("source = 'flights'").select(*ld.FILE_ORDER).distinct()
    rows = raw.join(quarantined, ld.FILE_ORDER, "left_semi")
    judged = ld.flag_flight_rows(rows, w.read("airport_dim"), w.read("carrier_dim"))
    return readmit(w, judged, run_ts, staging)


def of_new_carriers(flagged: DataFrame, carriers: list[str]) -> DataFrame:
    """Rows that were rejected for one of the ``carriers``, judged again now that it is known."""
    kind = "Unknown carrier"
    late = flagged.where(F.array_contains("failures", kind) & F.col("carrier_code").isin(carriers))
    failures = F.array_remove("failures", kind)
    own = F.concat(F.lit(f"{kind}: "), F.col("carrier_code"))
    # The reason is between two separators once the text gets one at each end.
    parts = F.replace(F.concat(F.lit("; "), "rejection_reason", F.lit("; ")), F.concat(F.lit("; "), own, F.lit("; ")), F.lit("; "))
    rest = F.substring(parts, F.lit(3), F.length(parts) - 4)
    return late.withColumns({"rejection_reason": F.when(F.size(failures) > 0, rest), "failures": failures})
