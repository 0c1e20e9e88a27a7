"""Correcting stored legs by later deliveries.

A load keeps the first delivery of a leg, so corrected delays and cancellations that arrive in
a later file are passed over. Applying revisions takes them into the stored legs.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.plans import load as ld
from contrail.sources.warehouse import Warehouse

# What a later delivery of a leg replaces.
REVISED_COLUMNS = [c for c in ld.LEG_COLUMNS if c not in ld.FLIGHT_KEY]


def last_deliveries(flagged: DataFrame) -> DataFrame:
    """The last valid row in file order of each flight key; keys with a NULL part are left out.

    ``flagged`` has the columns of ``flag_flight_rows``. The result has the key, the row's place
    and its other leg columns in a struct ``delivered``.
    """
    whole_key = [F.col(c).isNotNull() for c in ld.FLIGHT_KEY]
    valid = flagged.where(F.col("rejection_reason").isNull()).where(reduce(lambda a, b: a & b, whole_key))
    row = F.struct(*ld.FILE_ORDER, *REVISED_COLUMNS)
    return valid.groupBy(*ld.FLIGHT_KEY).agg(F.max_by(row, F.struct(*ld.FILE_ORDER)).alias("delivered"))


def apply_flight_revisions(w: Warehouse, flagged: DataFrame, staging: str) -> DataFrame:
    """Give stored legs of ``w`` the values of the last valid row that delivers them again.

    All leg columns but the id and the flight key are replaced, by delivered NULLs too. Only
    months in which a leg changes are written anew, into the newest root of ``w``; a run that
    changes nothing writes nothing, so a repeated run is harmless.

    Returns every leg that was delivered again, as it is afterwards, with the ``file_name`` and
    ``row_number`` of the row it took.
    """
    last_deliveries(flagged).write.parquet(f"{staging}/deliveries")
    deliveries = w.spark.read.parquet(f"{staging}/deliveries")
    stored = w.read("flight_legs")
    # One value per calendar day: a bounded list.
    days = [r[0] for r in deliveries.select("flight_date").distinct().collect()]
    again = ld.on_days(stored, "flight_date", "flight_month", days).join(deliveries, ld.FLIGHT_KEY)
    differs = [~F.col(c).eqNullSafe(F.col(f"delivered.{c}")) for c in REVISED_COLUMNS]
    changed = again.where(reduce(or_, differs)).select(F.trunc("flight_date", "month").alias("month")).distinct()
    months = [r[0] for r in changed.collect()]
    if months:
        legs = ld.in_months(stored, "flight_date", "flight_month", months).join(deliveries, ld.FLIGHT_KEY, "left")
        taken = F.col("delivered").isNotNull()
        revised = [
            F.when(taken, F.col(f"delivered.{c}")).otherwise(F.col(c)).alias(c) if c in REVISED_COLUMNS else F.col(c)
            for c in stored.columns
        ]
        w.replace_months("flight_legs", legs.select(*revised))
    return again.select("flight_id", "delivered.file_name", "delivered.row_number", *ld.FLIGHT_KEY, *[f"delivered.{c}" for c in REVISED_COLUMNS])
