"""Weather at the airports and its effect on flights.

Station reports arrive at irregular minutes, several per hour at times. They are
summarized into one row per airport and clock hour (the hourly weather table), and a
leg is matched to the hour of its scheduled departure at its origin (and, for the
origin-versus-destination comparison, at its destination too). Times are compared
as stored, with no zone shift.

The hourly table is bounded by airports x hours, whatever the number of legs. Legs
meet it before they are aggregated: few of them share an airport and hour, so summing
them first would shuffle nearly the whole fact table, while the join broadcasts the
hourly table as long as it is small, and what follows is a handful of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import measures as m
from contrail.functions import parse
from contrail.functions import weather as wx
from contrail.operators.topk import top_k_per_group
from contrail.plans.flights import code_param, on_date

HOURLY_MEASURES = ["temperature", "wind_speed", "visibility", "precipitation", "conditions"]


def classify_weather(obs: DataFrame) -> DataFrame:
    """Each stored observation with its weather condition label."""
    return obs.select(
        "observation_id",
        wx.condition("avg_temperature", "precipitation", "avg_visibility").alias("conditions"),
    )


def dep_hour(scheduled_dep="scheduled_dep"):
    """Scheduled departure hour: floor(hhmm / 100) modulo 24, so 2400 is hour 0 of the same date."""
    value = parse.lenient_double(scheduled_dep)
    return F.pmod(F.floor(value / 100), F.lit(24)).cast("int")


def derive_dep_hour(legs: DataFrame) -> DataFrame:
    return legs.select("flight_id", dep_hour().alias("dep_hour"))


def to_local_time(obs: DataFrame, airports: DataFrame) -> DataFrame:
    """Observations with ``observation_time`` and ``observation_date`` moved from UTC to
    the airport's own time zone (``airports.timezone``); airports without a zone keep UTC.

    Station reports are timed in UTC while flight schedules are local, so matching
    them hour by hour is exact only after this shift.
    """
    zones = airports.select("airport_code", F.col("timezone").alias("_tz"))
    local = F.from_utc_timestamp(F.col("observation_time").cast("timestamp"), F.col("_tz")).cast("timestamp_ntz")
    shifted = obs.join(zones, "airport_code", "left").withColumn(
        "observation_time", F.when(F.col("_tz").isNotNull(), local).otherwise(F.col("observation_time"))
    )
    return shifted.withColumn("observation_date", F.to_date("observation_time")).drop("_tz")


def build_weather_hourly(obs: DataFrame, airports: DataFrame | None = None) -> DataFrame:
    """One row per airport and clock hour: mean temperature, wind and visibility at one
    decimal, the largest precipitation, and the condition label of those values.

    Hours are those of the stored times. Given ``airports``, reports are first moved to
    each airport's local time (``to_local_time``).
    """
    if airports is not None:
        obs = to_local_time(obs, airports)
    t = F.col("observation_time")
    hour_start = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    hourly = obs.groupBy("airport_code", hour_start.alias("observation_hour")).agg(
        m.mean_1dp("avg_temperature").alias("temperature"),
        m.mean_1dp("avg_wind_speed").alias("wind_speed"),
        m.mean_1dp("avg_visibility").alias("visibility"),
        F.max("precipitation").alias("precipitation"),
    )
    return hourly.select(
        "airport_code",
        F.to_date("observation_hour").alias("observation_date"),
        "observation_hour",
        F.hour("observation_hour").alias("hour"),
        "temperature",
        "wind_speed",
        "visibility",
        "precipitation",
        wx.condition("temperature", "precipitation", "visibility").alias("conditions"),
    )


def _hour_key(hourly: DataFrame, prefix: str) -> DataFrame:
    return hourly.select(
        F.col("airport_code").alias(f"{prefix}_airport"),
        F.col("observation_date").alias("flight_date"),
        F.col("hour").alias("dep_hour"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in HOURLY_MEASURES],
    )


def origin_weather_flights(legs: DataFrame, hourly: DataFrame) -> DataFrame:
    """Every leg with its origin's weather in the scheduled departure hour.

    The hourly table has one row per (airport, date, hour), so a leg matches at most
    one row; legs with no report in that hour drop out.
    """
    keyed = legs.select(
        "flight_id", "origin_airport", "flight_date", dep_hour().alias("dep_hour")
    ).where(F.col("dep_hour").isNotNull())
    joined = keyed.join(_hour_key(hourly, "origin"), ["origin_airport", "flight_date", "dep_hour"])
    return joined.select("flight_id", *[F.col(f"origin_{c}").alias(c) for c in HOURLY_MEASURES])


def origin_weather_legs(legs: DataFrame, hourly: DataFrame, airport: str | None = None) -> DataFrame:
    """``cancelled`` and ``arr_delay`` of each leg with its origin's weather at departure.

    Legs without a report in their scheduled departure hour drop out.
    """
    airport = code_param(airport)
    if airport:
        legs = legs.where(F.col("origin_airport") == airport)
    keyed = legs.select(
        "origin_airport", "flight_date", dep_hour().alias("dep_hour"), "cancelled", "arr_delay"
    ).where(F.col("dep_hour").isNotNull())
    return keyed.join(_hour_key(hourly, "origin"), ["origin_airport", "flight_date", "dep_hour"])


def weather_by_condition(
    legs: DataFrame, hourly: DataFrame, condition: str | None = None, airport: str | None = None
) -> DataFrame:
    """Volume, cancellations and delay under each condition at the origin's departure hour.

    ``condition`` keeps conditions containing it, case ignored (rain keeps Light Rain).
    """
    per = (
        origin_weather_legs(legs, hourly, airport)
        .where(F.col("origin_conditions").isNotNull())
        .groupBy(F.col("origin_conditions").alias("conditions"))
        .agg(*m.partial_flight_sums())
    )
    if condition:
        per = per.where(F.lower("conditions").contains(condition.lower()))
    return per.select(
        "conditions",
        F.col("n_flights").alias("total_flights"),
        F.col("n_cancelled").alias("cancelled"),
        m.percent(F.col("n_cancelled"), F.col("n_flights"), 1).alias("cancel_pct"),
        m.avg_delay_from_sums().alias("avg_delay"),
    ).orderBy(F.col("avg_delay").desc_nulls_last(), "conditions")


def _by_band(matched: DataFrame, value: str, band, name: str) -> DataFrame:
    per = (
        matched.where(F.col(value).isNotNull())
        .groupBy(band(value).alias(name))
        .agg(*m.partial_flight_sums())
    )
    return per.select(
        name,
        F.col("n_flights").alias("total_flights"),
        m.avg_delay_from_sums().alias("avg_delay"),
        m.percent(F.col("n_cancelled"), F.col("n_flights"), 2).alias("cancel_rate"),
    ).orderBy(F.col("avg_delay").desc_nulls_last(), name)


def weather_by_temperature(legs: DataFrame, hourly: DataFrame, airport: str | None = None) -> DataFrame:
    return _by_band(origin_weather_legs(legs, hourly, airport), "origin_temperature", wx.temperature_band, "temp_range")


def weather_by_visibility(legs: DataFrame, hourly: DataFrame, airport: str | None = None) -> DataFrame:
    return _by_band(
        origin_weather_legs(legs, hourly, airport), "origin_visibility", wx.visibility_band, "visibility_range"
    )


def weather_by_wind(legs: DataFrame, hourly: DataFrame, airport: str | None = None) -> DataFrame:
    return _by_band(origin_weather_legs(legs, hourly, airport), "origin_wind_speed", wx.wind_band, "wind_range")


def weather_origin_vs_dest(legs: DataFrame, hourly: DataFrame) -> DataFrame:
    """Flights with bad visibility (< 3 mi) at origin, destination, both or neither.

    Both ends are read at the departure date and hour; a leg needs a report at each.
    """
    keyed = legs.select(
        "origin_airport", "dest_airport", "flight_date", dep_hour().alias("dep_hour"), "cancelled", "arr_delay"
    ).where(F.col("dep_hour").isNotNull())
    both = keyed.join(_hour_key(hourly, "origin"), ["origin_airport", "flight_date", "dep_hour"]).join(
        _hour_key(hourly, "dest"), ["dest_airport", "flight_date", "dep_hour"]
    )
    bad_o = wx.is_bad_visibility("origin_visibility")
    bad_d = wx.is_bad_visibility("dest_visibility")
    situation = (
        F.when(bad_o & bad_d, "Bad at BOTH")
        .when(bad_o, "Bad at ORIGIN only")
        .when(bad_d, "Bad at DESTINATION only")
        .otherwise("Good at BOTH")
    )
    per = both.groupBy(situation.alias("situation")).agg(*m.partial_flight_sums())
    return per.select(
        "situation",
        F.col("n_flights").alias("total_flights"),
        F.col("n_cancelled").alias("cancelled"),
        m.avg_delay_from_sums().alias("avg_delay"),
    ).orderBy(F.col("avg_delay").desc_nulls_last(), "situation")


def weather_coverage(station_map: DataFrame, legs: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per station airport, its departures and how many have a report in their departure hour."""
    stations = station_map.select("airport_code")
    reported = hourly.select(
        "airport_code",
        F.col("observation_date").alias("flight_date"),
        F.col("hour").alias("dep_hour"),
        F.lit(True).alias("reported"),
    )
    per = (
        legs.select(F.col("origin_airport").alias("airport_code"), "flight_date", dep_hour().alias("dep_hour"))
        .join(stations, "airport_code", "left_semi")
        .join(reported, ["airport_code", "flight_date", "dep_hour"], "left")
        .groupBy("airport_code")
        .agg(m.count_rows().alias("departures"), m.count_true("reported").alias("matched"))
    )
    counts = [F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("departures", "matched")]
    return (
        stations.join(per, "airport_code", "left")
        .select("airport_code", *counts)
        .withColumn("coverage_pct", m.percent(F.col("matched"), F.col("departures"), 1))
    )


# ---------------------------------------------------------------- disruption days

CASCADE_MIN_WEATHER_CANCELLATIONS = 5
CASCADE_TOP_AIRPORTS = 15
CASCADE_TOP_DAYS = 15


def cascade_airports(legs: DataFrame, event_date: str | None = None) -> DataFrame:
    """Per date, origins with five or more weather cancellations, the worst fifteen."""
    if event_date:
        legs = on_date(legs, event_date)
    per = (
        legs.groupBy("flight_date", F.col("origin_airport").alias("airport_code"))
        .agg(
            m.total_flights(),
            m.count_true("cancelled").alias("cancelled"),
            m.count_true(m.is_weather_cancellation()).alias("weather_cancelled"),
            m.cancel_rate(1, "cancel_pct"),
            m.avg_delay(),
        )
        .where(F.col("weather_cancelled") >= CASCADE_MIN_WEATHER_CANCELLATIONS)
    )
    top = top_k_per_group(
        per, ["flight_date"], [F.col("weather_cancelled").desc(), F.col("airport_code")], CASCADE_TOP_AIRPORTS
    )
    return top.select(
        "flight_date", "airport_code", "total_flights", "cancelled", "weather_cancelled", "cancel_pct", "avg_delay"
    ).orderBy("flight_date", F.col("weather_cancelled").desc(), "airport_code")


def cascade_hourly_weather(airports_hit: DataFrame, hourly: DataFrame) -> DataFrame:
    """Hour-by-hour weather at each hit airport on its disruption date (no row cap)."""
    hits = airports_hit.select("flight_date", "airport_code")
    rows = hourly.join(
        hits, (hourly.airport_code == hits.airport_code) & (hourly.observation_date == hits.flight_date), "left_semi"
    )
    return rows.select(
        F.col("observation_date").alias("flight_date"),
        "airport_code",
        F.col("observation_hour").cast("timestamp_ntz").cast("string").alias("hour"),
        "temperature",
        "wind_speed",
        "visibility",
        "precipitation",
        "conditions",
    ).orderBy("flight_date", "airport_code", "hour")


def cascade_worst_days(legs: DataFrame) -> DataFrame:
    """The fifteen dates with the most weather cancellations."""
    per = legs.groupBy("flight_date").agg(
        m.count_true(m.is_weather_cancellation()).alias("weather_cancellations"),
        m.total_flights(),
        m.avg_delay(),
    )
    return (
        per.where(F.col("weather_cancellations") > 0)
        .orderBy(F.col("weather_cancellations").desc(), "flight_date")
        .limit(CASCADE_TOP_DAYS)
        .select(
            F.date_format("flight_date", "yyyy-MM-dd").alias("flight_date"),
            "weather_cancellations",
            "total_flights",
            "avg_delay",
        )
    )
