"""Analytics over stored flight legs: carriers, delay patterns, routes, airports, health.

Every job aggregates the legs first and attaches dimension attributes (carrier
names, cities) afterwards, so the join sees one row per group instead of one row per
leg. The aggregates combine partially on the map side, so a hub airport or a large
carrier does not concentrate work on one task. Dimension joins are left to the
optimizer: it broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffled join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import calendar
from contrail.functions import measures as m
from contrail.operators.topk import page_after, page_by_offset, top_k_per_group
from contrail.sources.warehouse import month_of

# Sort keys of the carrier ranking, by the name a caller uses.
CARRIER_SORT_KEYS = {
    "flights": "total_flights",
    "delay": "avg_delay",
    "cancel_rate": "cancel_rate",
    "on_time": "on_time_pct",
}

# Answer size caps.
CARRIER_RANKING_LIMIT = 20
TOP_ROUTES = 15
TOP_AIRPORT_CARRIERS = 5
TOP_SEARCH_MATCHES = 15


def code_param(value: str | None) -> str | None:
    """An optional code parameter: upper-cased, with None and '' meaning no filter."""
    if value is None or value == "":
        return None
    return value.upper()


def _code_column(code: str | Column) -> Column:
    return F.upper(code) if isinstance(code, Column) else F.lit(code.upper())


def filter_legs(
    legs: DataFrame,
    carrier: str | None = None,
    origin: str | None = None,
    dest: str | None = None,
    flight_date: str | None = None,
) -> DataFrame:
    """AND of optional equality filters; codes are upper-cased, None or '' means none."""
    carrier, origin, dest = code_param(carrier), code_param(origin), code_param(dest)
    if carrier:
        legs = legs.where(F.col("carrier_code") == carrier)
    if origin:
        legs = legs.where(F.col("origin_airport") == origin)
    if dest:
        legs = legs.where(F.col("dest_airport") == dest)
    if flight_date:
        legs = on_date(legs, flight_date)
    return legs


def on_date(legs: DataFrame, flight_date: str) -> DataFrame:
    """Legs of one date, adding the month predicate that selects partition folders."""
    day = dt.date.fromisoformat(flight_date)
    legs = legs.where(F.col("flight_date") == F.lit(day))
    if "flight_month" in legs.columns:
        legs = legs.where(F.col("flight_month").isNull() | (F.col("flight_month") == month_of(day)))
    return legs


# ---------------------------------------------------------------- carriers


def carrier_performance(legs: DataFrame, carriers: DataFrame, sort_by: str = "flights") -> DataFrame:
    """Carriers ranked by volume, delay, cancellation rate or punctuality (first 20).

    Legs of carriers missing from the dimension drop out. Descending order puts NULLs
    first; ties go to the lower carrier code.
    """
    key = CARRIER_SORT_KEYS.get(sort_by, "total_flights")
    per_carrier = legs.groupBy("carrier_code").agg(
        m.total_flights(), m.avg_delay(), m.cancel_rate(), m.on_time_pct()
    )
    return (
        per_carrier.join(carriers.select("carrier_code", "carrier_name"), "carrier_code")
        .select("carrier_code", "carrier_name", "total_flights", "avg_delay", "cancel_rate", "on_time_pct")
        .orderBy(F.col(key).desc_nulls_first(), F.col("carrier_code"))
        .limit(CARRIER_RANKING_LIMIT)
    )


def carrier_lookup(carriers: DataFrame, code: str | Column) -> DataFrame:
    """The carrier's row, or one row with an error when the code is unknown."""
    spark = carriers.sparkSession
    probe = spark.range(1).select(_code_column(code).alias("_code"))
    found = probe.join(carriers, F.col("_code") == F.col("carrier_code"), "left")
    return found.select(
        "carrier_code",
        "carrier_name",
        F.when(F.col("carrier_code").isNull(), F.format_string("Carrier '%s' not found", F.col("_code"))).alias(
            "error"
        ),
    )


DELAY_CAUSES = [
    ("carrier_delay", "Carrier"),
    ("weather_delay", "Weather"),
    ("nas_delay", "NAS"),
    ("security_delay", "Security"),
    ("late_aircraft_delay", "Late Aircraft"),
]


def carrier_delay_breakdown(legs: DataFrame, carriers: DataFrame, code: str | None = None) -> DataFrame:
    """Mean minutes of each delay cause over each carrier's late legs (zeros included)."""
    late = filter_legs(legs, carrier=code).where(F.col("arr_delay_15"))
    per_carrier = late.groupBy("carrier_code").agg(
        *[m.mean_1dp(c).alias(f"avg_{c}") for c, _ in DELAY_CAUSES]
    )
    return per_carrier.join(carriers.select("carrier_code", "carrier_name"), "carrier_code").select(
        "carrier_code", "carrier_name", *[f"avg_{c}" for c, _ in DELAY_CAUSES]
    )


def carrier_monthly_trend(legs: DataFrame, carriers: DataFrame, code: str | None = None) -> DataFrame:
    """Volume, delay and cancellation rate per carrier and calendar month (years merged)."""
    per_month = (
        filter_legs(legs, carrier=code)
        .groupBy("carrier_code", F.month("flight_date").alias("month"))
        .agg(m.total_flights(), m.avg_delay(), m.cancel_rate())
    )
    return (
        per_month.join(carriers.select("carrier_code"), "carrier_code")
        .select(
            "carrier_code",
            "month",
            calendar.month_name_of_number("month").alias("month_name"),
            "total_flights",
            "avg_delay",
            "cancel_rate",
        )
        .orderBy("carrier_code", "month")
    )


# Official cancellation codes.
CANCELLATION_CAUSES = {"A": "Carrier", "B": "Weather", "C": "National Aviation System", "D": "Security"}


def cancellation_causes(legs: DataFrame) -> DataFrame:
    """Per carrier and cancellation code, the cancelled legs and their share of the carrier's."""
    per = (
        legs.where("cancelled")
        .groupBy("carrier_code", "cancellation_code")
        .agg(m.count_rows().alias("cancellations"))
    )
    cause = F.lit(None).cast("string")
    for code, name in CANCELLATION_CAUSES.items():
        cause = F.when(F.col("cancellation_code") == code, name).otherwise(cause)
    of_carrier = F.sum("cancellations").over(Window.partitionBy("carrier_code"))
    return per.select(
        "carrier_code",
        "cancellation_code",
        cause.alias("cause"),
        "cancellations",
        m.percent(F.col("cancellations"), of_carrier, 1).alias("share_pct"),
    )


# ---------------------------------------------------------------- delay patterns

# A Monday, from which weekday numbers are turned into names.
_A_MONDAY = "2024-01-01"


def weekday_name(number: Column) -> Column:
    """Name of a weekday number, Monday 0 to Sunday 6."""
    return calendar.day_name(F.date_add(F.lit(_A_MONDAY).cast("date"), number))


def delay_by_day_of_week(legs: DataFrame, carrier: str | None = None, origin: str | None = None) -> DataFrame:
    """Delay pattern by weekday, Monday 0 to Sunday 6."""
    per_day = (
        filter_legs(legs, carrier=carrier, origin=origin)
        .groupBy(calendar.day_of_week("flight_date").alias("day_of_week"))
        .agg(m.total_flights(), m.avg_delay(), m.delayed_pct())
    )
    return per_day.select(
        "day_of_week", weekday_name(F.col("day_of_week")).alias("day_name"), "total_flights", "avg_delay", "delayed_pct"
    ).orderBy("day_of_week")


def delay_by_month(legs: DataFrame, carrier: str | None = None, origin: str | None = None) -> DataFrame:
    """Delay pattern by calendar month, years merged."""
    per_month = (
        filter_legs(legs, carrier=carrier, origin=origin)
        .groupBy(F.month("flight_date").alias("month"))
        .agg(m.total_flights(), m.avg_delay(), m.delayed_pct())
    )
    return per_month.select(
        "month",
        calendar.month_name_of_number("month").alias("month_name"),
        "total_flights",
        "avg_delay",
        "delayed_pct",
    ).orderBy("month")


def delay_by_dep_hour(legs: DataFrame, carrier: str | None = None, origin: str | None = None) -> DataFrame:
    """Delay pattern by scheduled departure hour (0-23); legs without a schedule drop out."""
    from contrail.plans.weather import dep_hour

    per_hour = (
        filter_legs(legs, carrier=carrier, origin=origin)
        .select(dep_hour().alias("dep_hour"), "arr_delay", "arr_delay_15", "cancelled")
        .where(F.col("dep_hour").isNotNull())
        .groupBy("dep_hour")
        .agg(m.total_flights(), m.avg_delay(), m.delayed_pct(), m.cancel_rate())
    )
    return per_hour.orderBy("dep_hour")


def cause_sums() -> list[Column]:
    """Aggregates over legs: for each delay cause the late legs it touched (value > 0) and their mean."""
    late = F.col("arr_delay_15")
    sums = []
    for c, _ in DELAY_CAUSES:
        touched = F.col(c) > 0
        n = F.sum(F.when(late, F.when(touched, F.lit(1)).otherwise(F.lit(0)))).cast("bigint")
        sums += [n.alias(f"n_{c}"), m.mean_1dp(F.when(late & touched, F.col(c))).alias(f"avg_{c}")]
    return sums


def cause_measures() -> list[dict[str, Column]]:
    """The result columns of each delay cause, from ``cause_sums``."""
    return [
        {"delay_type": F.lit(label), "flights_affected": F.col(f"n_{c}"), "avg_minutes": F.col(f"avg_{c}")}
        for c, label in DELAY_CAUSES
    ]


def delay_type_breakdown(legs: DataFrame, carrier: str | None = None, origin: str | None = None) -> DataFrame:
    """For each of the five delay causes, late legs it touched (value > 0) and their mean.

    One aggregate computes all ten measures in a single scan; the five result rows
    are then unfolded from that one row. Over no late leg both measures are NULL.
    """
    late = filter_legs(legs, carrier=carrier, origin=origin).where(F.col("arr_delay_15"))
    rows = [F.struct(*[value.alias(name) for name, value in cause.items()]) for cause in cause_measures()]
    causes = late.agg(*cause_sums()).select(F.inline(F.array(*rows)))
    return causes.orderBy(F.col("flights_affected").desc_nulls_first(), "delay_type")


# ---------------------------------------------------------------- routes


def route_summary(legs: DataFrame, origin: str | None = None, dest: str | None = None) -> DataFrame:
    """Volume, delay and cancellation rate per directed route.

    Given both codes, exactly one row for that route: total_flights 0 and NULL
    measures when it has no legs.
    """
    origin, dest = code_param(origin), code_param(dest)
    if origin and dest:
        one = filter_legs(legs, origin=origin, dest=dest).agg(m.total_flights(), m.avg_delay(), m.cancel_rate())
        return one.select(
            F.lit(origin).alias("origin_airport"), F.lit(dest).alias("dest_airport"), "*"
        )
    return legs.groupBy("origin_airport", "dest_airport").agg(m.total_flights(), m.avg_delay(), m.cancel_rate())


def route_carriers(
    legs: DataFrame, carriers: DataFrame, origin: str | None = None, dest: str | None = None
) -> DataFrame:
    """Carriers on each directed route with their legs and mean delay there."""
    per = (
        filter_legs(legs, origin=origin, dest=dest)
        .groupBy("origin_airport", "dest_airport", "carrier_code")
        .agg(m.count_rows().alias("flights"), m.avg_delay())
    )
    return (
        per.join(carriers.select("carrier_code", "carrier_name"), "carrier_code")
        .select("origin_airport", "dest_airport", "carrier_code", "carrier_name", "flights", "avg_delay")
        .orderBy("origin_airport", "dest_airport", F.col("flights").desc(), "carrier_code")
    )


def busiest_routes(legs: DataFrame, airports: DataFrame, origin: str | None = None) -> DataFrame:
    """The fifteen busiest directed routes with both cities; unknown airports drop out."""
    per = (
        filter_legs(legs, origin=origin)
        .groupBy("origin_airport", "dest_airport")
        .agg(m.total_flights(), m.avg_delay())
    )
    cities = airports.select("airport_code", "city")
    o = cities.select(F.col("airport_code").alias("origin_airport"), F.col("city").alias("origin_city"))
    d = cities.select(F.col("airport_code").alias("dest_airport"), F.col("city").alias("dest_city"))
    return (
        per.join(o, "origin_airport")
        .join(d, "dest_airport")
        .select(
            F.col("origin_airport").alias("origin"),
            "origin_city",
            F.col("dest_airport").alias("destination"),
            "dest_city",
            "total_flights",
            "avg_delay",
        )
        .orderBy(F.col("total_flights").desc(), "origin", "destination")
        .limit(TOP_ROUTES)
    )


# ---------------------------------------------------------------- airports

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


def busiest_origin(legs: DataFrame) -> Column:
    """The origin with the most departures (the hub), as a scalar subquery column."""
    return (
        legs.groupBy("origin_airport")
        .agg(m.count_rows().alias("n"))
        .orderBy(F.col("n").desc(), "origin_airport")
        .limit(1)
        .select("origin_airport")
        .scalar()
    )


def largest_carrier(legs: DataFrame) -> Column:
    """The carrier with the most legs, as a scalar subquery column."""
    return (
        legs.groupBy("carrier_code")
        .agg(m.count_rows().alias("n"))
        .orderBy(F.col("n").desc(), "carrier_code")
        .limit(1)
        .select("carrier_code")
        .scalar()
    )


def airport_lookup(airports: DataFrame, code: str | Column) -> DataFrame:
    """The airport's stored row, or one row of NULLs with an error when unknown."""
    spark = airports.sparkSession
    probe = spark.range(1).select(_code_column(code).alias("_code"))
    found = probe.join(airports, F.col("_code") == F.col("airport_code"), "left")
    return found.select(
        *AIRPORT_COLUMNS,
        F.when(F.col("airport_code").isNull(), F.format_string("Airport '%s' not found", F.col("_code"))).alias(
            "error"
        ),
    )


def airport_stats(legs: DataFrame, code: str | None = None) -> DataFrame:
    """Departures, arrivals, delays and cancellation rate per airport.

    Legs are summed per route, and each route then counts for both its ends, or once
    where they are one airport. Given a code, only the legs that touch it are read.
    """
    code = code_param(code)
    if code:
        legs = legs.where((F.col("origin_airport") == code) | (F.col("dest_airport") == code))
    delays = ["dep_delay", "arr_delay"]
    routes = legs.groupBy("origin_airport", "dest_airport").agg(
        m.count_rows().alias("n"),
        m.count_true("cancelled").alias("n_cancelled"),
        *[F.sum(m.exact(c)).alias(f"sum_{c}") for c in delays],
        *[F.count(m.exact(c)).alias(f"n_{c}") for c in delays],
    )
    ends = F.explode(F.array_distinct(F.array("origin_airport", "dest_airport")))
    touched = routes.withColumn("airport_code", ends)
    if code:
        touched = touched.where(F.col("airport_code") == code)
    is_dep = F.col("airport_code") == F.col("origin_airport")
    is_arr = F.col("airport_code") == F.col("dest_airport")

    def mean_where(end: Column, c: str) -> Column:
        return m.exact_mean(F.sum(F.when(end, F.col(f"sum_{c}"))), F.sum(F.when(end, F.col(f"n_{c}"))), 1)

    measures = [
        F.sum(F.when(is_dep, F.col("n")).otherwise(0)).alias("departures"),
        F.sum(F.when(is_arr, F.col("n")).otherwise(0)).alias("arrivals"),
        mean_where(is_dep, "dep_delay").alias("avg_dep_delay"),
        mean_where(is_arr, "arr_delay").alias("avg_arr_delay"),
        m.percent(F.sum("n_cancelled"), F.sum("n"), 2).alias("cancel_rate"),
    ]
    if code:
        return touched.agg(*measures).select(F.lit(code).alias("airport_code"), "*")
    return touched.groupBy("airport_code").agg(*measures)


def airport_top_carriers(legs: DataFrame, carriers: DataFrame, code: str | None = None) -> DataFrame:
    """The five carriers with the most departures at each origin airport."""
    per = (
        filter_legs(legs, origin=code)
        .groupBy("origin_airport", "carrier_code")
        .agg(m.count_rows().alias("flights"))
        .join(carriers.select("carrier_code", "carrier_name"), "carrier_code")
    )
    top = top_k_per_group(
        per, ["origin_airport"], [F.col("flights").desc(), F.col("carrier_code")], TOP_AIRPORT_CARRIERS
    )
    return top.select(
        F.col("origin_airport").alias("airport_code"), "carrier_code", "carrier_name", "flights"
    ).orderBy("airport_code", F.col("flights").desc(), "carrier_code")


def departures_per_origin(legs: DataFrame) -> DataFrame:
    return legs.groupBy(F.col("origin_airport").alias("airport_code")).agg(m.count_rows().alias("flight_count"))


def airport_search(airports: DataFrame, legs: DataFrame, search: str | None = None) -> DataFrame:
    """Airports matching code, name or city text, busiest fifteen by departures.

    The code must be like the upper-cased text; name or city must contain it. Case is
    ignored and ``%`` and ``_`` in the text stay wildcards.
    """
    candidates = airports.select("airport_code", "airport_name", "city", "state")
    if search:
        candidates = candidates.where(
            F.col("airport_code").ilike(search.upper())
            | F.col("airport_name").ilike(f"%{search}%")
            | F.col("city").ilike(f"%{search}%")
        )
    counted = candidates.join(departures_per_origin(legs), "airport_code", "left").withColumn(
        "flight_count", F.coalesce(F.col("flight_count"), F.lit(0).cast("bigint"))
    )
    return counted.orderBy(F.col("flight_count").desc(), "airport_code").limit(TOP_SEARCH_MATCHES)


# ---------------------------------------------------------------- health and summaries


def flight_date_range(legs: DataFrame) -> DataFrame:
    """First and last flight date as yyyy-MM-dd text."""
    return legs.agg(
        F.date_format(F.min("flight_date"), "yyyy-MM-dd").alias("min_date"),
        F.date_format(F.max("flight_date"), "yyyy-MM-dd").alias("max_date"),
    )


def table_counts(legs: DataFrame, carriers: DataFrame, airports: DataFrame, obs: DataFrame, hourly: DataFrame) -> DataFrame:
    """Row counts of the six warehouse tables; date_dim counts distinct flight dates."""
    leg_counts = legs.agg(
        m.count_rows().alias("flights"), F.count_distinct("flight_date").alias("date_dim")
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("flights").alias("table_name"), F.col("flights").alias("row_count")),
                F.struct(F.lit("date_dim").alias("table_name"), F.col("date_dim").alias("row_count")),
            )
        )
    )

    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(m.count_rows().alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    return (
        leg_counts.unionByName(count_of(carriers, "carriers"))
        .unionByName(count_of(airports, "airports"))
        .unionByName(count_of(obs, "weather_observations"))
        .unionByName(count_of(hourly, "weather_hourly"))
    )


def flight_summary(legs: DataFrame) -> DataFrame:
    """Counts, exact distinct carriers and airports, mean delay and cancellations."""
    return legs.agg(
        m.count_rows().alias("total_flights"),
        F.count_distinct("carrier_code").alias("carriers"),
        F.count_distinct("origin_airport").alias("origins"),
        F.count_distinct("dest_airport").alias("dests"),
        F.avg("arr_delay").alias("avg_delay"),
        m.sum_true("cancelled").alias("cancellations"),
    )


def weather_summary(obs: DataFrame) -> DataFrame:
    """Observation count, distinct airports, mean temperature, wet and snowy observations."""
    return obs.agg(
        m.count_rows().alias("total_obs"),
        F.count_distinct("airport_code").alias("airports"),
        F.avg("avg_temperature").alias("avg_temp"),
        m.sum_true(F.col("precipitation") > 0).alias("precip_days"),
        m.sum_true(F.col("snow_depth") > 0).alias("snow_days"),
    )


PAGE_COLUMNS = ["flight_id", "flight_date", "carrier_code", "origin_airport", "dest_airport"]


def page_flights(legs: DataFrame, size: int, offset: int | None = None, after: int | None = None) -> DataFrame:
    """One page of legs in flight_id order, by offset or by cursor (``after``)."""
    if after is not None or offset is None:
        return page_after(legs, "flight_id", size, after)
    return page_by_offset(legs, "flight_id", size, offset)
