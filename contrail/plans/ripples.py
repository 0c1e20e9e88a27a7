"""Following delays from leg to leg of one aircraft.

A leg that waits for a late aircraft inherits its delay from the leg that aircraft flew
before. Tracing such legs back shows where the ripple of a day began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import parse


def trace_late_aircraft(legs: DataFrame) -> DataFrame:
    """``(flight_id, inbound_flight_id, root_flight_id, hops)`` of every leg held up by a late aircraft.

    The inbound leg is the one the same aircraft (``tail_number``) was scheduled to fly last
    before on that date, ties by the lowest id; cancelled legs are never inbound. The trace goes
    back while the leg reached waited for a late aircraft too and has an inbound leg. It ends at
    the root, after ``hops`` steps. A leg without aircraft or numeric ``scheduled_dep`` has no
    inbound leg and is its own root.

    Every trace of a day runs through the same legs: the first usable one of each departure
    time. So the root is the last of them, before the leg, at which a trace stops, and window
    functions over an aircraft's day find it in one shuffle, however long the chain.
    """
    late = F.coalesce(F.nanvl("late_aircraft_delay", F.lit(0.0)) > 0, F.lit(False))
    departure = parse.lenient_double("scheduled_dep")
    placed = F.col("tail_number").isNotNull() & F.col("flight_date").isNotNull() & F.col("_dep").isNotNull()
    rows = legs.select(
        "flight_id",
        "tail_number",
        "flight_date",
        departure.alias("_dep"),
        F.coalesce("cancelled", F.lit(False)).alias("_cancelled"),
        late.alias("_late"),
        # Legs that cannot be placed in an aircraft's day stand alone instead of piling up in one group.
    ).withColumn("_alone", F.when(~placed, F.xxhash64("flight_id")))
    day = Window.partitionBy("tail_number", "flight_date", "_alone")
    in_order = day.orderBy("_dep", "_cancelled", "flight_id")
    previous = F.lag(F.struct("_dep")).over(in_order)
    ranked = rows.withColumns(
        {
            "_time": F.dense_rank().over(day.orderBy("_dep")),
            "_step": F.col("_alone").isNull() & ~F.col("_cancelled") & ~previous.eqNullSafe(F.struct("_dep")),
        }
    )
    earlier = day.orderBy("_time").rangeBetween(Window.unboundedPreceding, -1)
    step = F.when(F.col("_step"), F.struct("_time", "flight_id"))
    counted = ranked.withColumns({"_inbound": F.max(step).over(earlier), "_before": F.count(step).over(earlier)})
    stops = F.col("_step") & ~(F.col("_late") & (F.col("_before") > 0))
    stop = F.when(stops, F.struct("_time", "flight_id", "_before"))
    traced = counted.withColumn("_root", F.max(stop).over(earlier)).where("_late")
    return traced.select(
        "flight_id",
        F.col("_inbound.flight_id").alias("inbound_flight_id"),
        F.coalesce("_root.flight_id", "flight_id").alias("root_flight_id"),
        F.coalesce(F.col("_before") - F.col("_root._before"), F.lit(0)).cast("int").alias("hops"),
    )
