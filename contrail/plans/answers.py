"""Composite answers: several result tables returned together as JSON items.

Each answer is a table of ``(section, position, item)`` rows (see
``contrail.operators.answers``). The per-carrier answers carry ``carrier_code`` as
well, so the answers for every carrier come out of one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import calendar
from contrail.functions import measures as m
from contrail.functions import weather as wxf
from contrail.operators.answers import JSON_OPTIONS, answer, error_json, item, json_object, section, sections_of
from contrail.plans import flights as fl
from contrail.plans import weather as wx

TREND_COLUMNS = ["carrier_code", "month", "month_name", "total_flights", "avg_delay", "cancel_rate"]
BREAKDOWN_COLUMNS = [
    "carrier_code",
    "carrier_name",
    "avg_carrier_delay",
    "avg_weather_delay",
    "avg_nas_delay",
    "avg_security_delay",
    "avg_late_aircraft_delay",
]


def carrier_details(legs: DataFrame, carriers: DataFrame, code: str | None = None) -> DataFrame:
    """Per carrier: its row, its delay-cause breakdown and its monthly trend.

    With ``code`` only that carrier is answered; an unknown code gives the single item
    ``{"error": ...}`` in section ``carrier``.
    """
    if code:
        code = code.upper()
        looked_up = fl.carrier_lookup(carriers, code)
        carrier_items = looked_up.select(
            F.lit(code).alias("carrier_code"),
            F.lit("carrier").alias("section"),
            F.lit(1).alias("position"),
            F.when(F.col("error").isNull(), json_object(["carrier_code", "carrier_name"]))
            .otherwise(error_json(F.col("error")))
            .alias("item"),
        )
        carriers = carriers.where(F.col("carrier_code") == code)
    else:
        carrier_items = section(
            "carrier", carriers, [F.lit(1)], ["carrier_code"], ["carrier_code", "carrier_name"]
        )
    # One scan of the legs feeds both sections: a group per carrier, and one per carrier and month.
    keyed = fl.filter_legs(legs, carrier=code).withColumn("month", F.month("flight_date"))
    late = [m.mean_1dp(F.when(F.col("arr_delay_15"), F.col(c))).alias(f"avg_{c}") for c, _ in fl.DELAY_CAUSES]
    groups = keyed.groupingSets([["carrier_code"], ["carrier_code", "month"]], "carrier_code", "month").agg(
        F.grouping("month").alias("_whole"), m.count_true("arr_delay_15").alias("_late"),
        m.total_flights(), m.avg_delay(), m.cancel_rate(), *late,
    )
    known = groups.join(carriers.select("carrier_code", "carrier_name"), "carrier_code")
    known = known.withColumn("month_name", calendar.month_name_of_number("month"))
    text = F.lit("")
    breakdown = item("delay_breakdown", [F.lit(1), text], {c: F.col(c) for c in BREAKDOWN_COLUMNS})
    trend = item("monthly_trend", [F.col("month"), text], {c: F.col(c) for c in TREND_COLUMNS})
    items = F.when(F.col("_whole") == 0, F.array(trend)).when(F.col("_late") > 0, F.array(breakdown))
    return answer([carrier_items, sections_of(known, items, ["carrier_code"])])


def carrier_reports(legs: DataFrame, carriers: DataFrame) -> DataFrame:
    """One nested JSON report per carrier: ``carrier``, ``delay_breakdown`` (object or
    null) and ``monthly_trend`` (array in month order, empty when it has no legs)."""
    breakdown = fl.carrier_delay_breakdown(legs, carriers).select(
        "carrier_code", F.struct(*BREAKDOWN_COLUMNS).alias("delay_breakdown")
    )
    trend = fl.carrier_monthly_trend(legs, carriers).select(
        "carrier_code", "month", F.struct(*TREND_COLUMNS).alias("entry")
    )
    trends = (
        carriers.select("carrier_code")
        .join(trend, "carrier_code", "left")
        .groupBy("carrier_code")
        .agg(F.sort_array(F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", "entry")))).alias("t"))
        .select("carrier_code", F.transform("t", lambda x: x["entry"]).alias("monthly_trend"))
    )
    report = F.to_json(
        F.struct(
            F.struct("carrier_code", "carrier_name").alias("carrier"),
            F.col("delay_breakdown"),
            F.col("monthly_trend"),
        ),
        JSON_OPTIONS,
    )
    return (
        carriers.select("carrier_code", "carrier_name")
        .join(breakdown, "carrier_code", "left")
        .join(trends, "carrier_code", "left")
        .select("carrier_code", report.alias("report"))
    )


def route_airport_reports(legs: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """One nested JSON report per directed route and one per airport.

    A route's report has ``origin``, ``destination``, ``summary`` and ``carriers``; an
    airport's has ``airport``, ``stats`` (nulls without traffic) and ``top_carriers``.
    """

    def ranked(per: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
        """The carriers of each key as an array, most flights first, then by code."""
        rows = F.sort_array(F.collect_list(F.struct((-F.col("flights")).alias("_order"), *columns)))
        items = F.transform(rows, lambda row: F.struct(*[row[c].alias(c) for c in columns]))
        return per.groupBy(*keys).agg(items.alias("carriers"))

    listed = F.coalesce(F.col("carriers"), F.array())
    route = ["origin_airport", "dest_airport"]
    per_route = ranked(
        fl.route_carriers(legs, carriers), route, ["carrier_code", "carrier_name", "flights", "avg_delay"]
    )
    routes = fl.route_summary(legs).join(per_route, route, "left").select(
        F.lit("route").alias("kind"),
        F.col("origin_airport").alias("airport_code"),
        "dest_airport",
        F.to_json(
            F.struct(
                F.col("origin_airport").alias("origin"),
                F.col("dest_airport").alias("destination"),
                F.struct("total_flights", "avg_delay", "cancel_rate").alias("summary"),
                listed.alias("carriers"),
            ),
            JSON_OPTIONS,
        ).alias("report"),
    )
    top = ranked(
        fl.airport_top_carriers(legs, carriers), ["airport_code"], ["carrier_code", "carrier_name", "flights"]
    )
    stats = ["departures", "arrivals", "avg_dep_delay", "avg_arr_delay", "cancel_rate"]
    per_airport = (
        airports.select(*fl.AIRPORT_COLUMNS)
        .join(fl.airport_stats(legs), "airport_code", "left")
        .join(top, "airport_code", "left")
        .select(
            F.lit("airport").alias("kind"),
            "airport_code",
            F.lit(None).cast("string").alias("dest_airport"),
            F.to_json(
                F.struct(
                    F.struct(*fl.AIRPORT_COLUMNS).alias("airport"),
                    F.struct(*stats).alias("stats"),
                    listed.alias("top_carriers"),
                ),
                JSON_OPTIONS,
            ).alias("report"),
        )
    )
    return routes.unionByName(per_airport)


def write_reports(reports: DataFrame, path: str) -> DataFrame:
    """Write the reports as text files, one JSON report per line, and return them as written."""
    reports.select("report").write.mode("errorifexists").text(path)
    return reports.sparkSession.read.text(path).select(F.col("value").alias("report"))


def delay_patterns(legs: DataFrame, carrier: str | None = None, origin: str | None = None) -> DataFrame:
    """Weekday, month and delay-cause patterns, one optional carrier and origin filter for all."""
    # One scan of the legs feeds all sections: a group per weekday, one per month, and one of all.
    keyed = fl.filter_legs(legs, carrier, origin).withColumns(
        {"day_of_week": calendar.day_of_week("flight_date"), "month": F.month("flight_date")}
    )
    groups = keyed.groupingSets([["day_of_week"], ["month"], []], "day_of_week", "month").agg(
        F.grouping("day_of_week").alias("_no_day"), F.grouping("month").alias("_no_month"),
        m.total_flights(), m.avg_delay(), m.delayed_pct(), *fl.cause_sums(),
    )
    measures = {c: F.col(c) for c in ("total_flights", "avg_delay", "delayed_pct")}
    day, month, text = F.col("day_of_week"), F.col("month"), F.lit("")
    by_day = item("by_day_of_week", [day, text], {"day_of_week": day, "day_name": fl.weekday_name(day)} | measures)
    by_month = item("by_month", [month, text], {"month": month, "month_name": calendar.month_name_of_number("month")} | measures)
    causes = [
        item("delay_type_breakdown", [-cause["flights_affected"], cause["delay_type"]], cause) for cause in fl.cause_measures()
    ]
    items = F.when(F.col("_no_day") == 0, F.array(by_day)).when(F.col("_no_month") == 0, F.array(by_month))
    return sections_of(groups, items.otherwise(F.array(*causes)))


def route_info(
    legs: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    origin: str | None = None,
    dest: str | None = None,
) -> DataFrame:
    """A route's summary and carriers when both ends are given, else the busiest routes."""
    origin, dest = fl.code_param(origin), fl.code_param(dest)
    if origin and dest:
        return answer(
            [
                section("summary", fl.route_summary(legs, origin, dest), [F.lit(1)]),
                section(
                    "carriers",
                    fl.route_carriers(legs, carriers, origin, dest),
                    [F.col("flights").desc(), F.col("carrier_code")],
                ),
            ]
        )
    return section(
        "routes",
        fl.busiest_routes(legs, airports, origin),
        [F.col("total_flights").desc(), F.col("origin"), F.col("destination")],
    )


def weather_impact(
    legs: DataFrame, hourly: DataFrame, condition: str | None = None, airport: str | None = None
) -> DataFrame:
    """Flights by condition, temperature, visibility and wind at the origin's departure hour.

    All four sections come from one pass: legs are matched to the hourly weather once
    and summed per combination of condition and bands, and each combination contributes
    to one group per section. The sections are then numbered by one window partitioned
    by section, so legs and weather are each read once.
    """

    def banded(value: str, band) -> Column:
        return F.when(F.col(value).isNotNull(), band(value))

    groups = {
        "by_condition": F.col("origin_conditions"),
        "by_temperature": banded("origin_temperature", wxf.temperature_band),
        "by_visibility": banded("origin_visibility", wxf.visibility_band),
        "by_wind": banded("origin_wind_speed", wxf.wind_band),
    }
    matched = wx.origin_weather_legs(legs, hourly, airport)
    sums = matched.groupBy(*[key.alias(name) for name, key in groups.items()]).agg(*m.partial_flight_sums())
    keys = F.array(*[F.struct(F.lit(name).alias("section"), F.col(name).alias("key")) for name in groups])
    per = (
        sums.select(F.inline(keys), "n_flights", "n_cancelled", "sum_arr_delay", "n_arr_delay")
        .where(F.col("key").isNotNull())
        .groupBy("section", "key")
        .agg(*m.merge_flight_sums())
    )
    if condition:
        per = per.where((F.col("section") != "by_condition") | F.lower("key").contains(condition.lower()))
    measured = per.select(
        "section",
        "key",
        F.col("n_flights").alias("total_flights"),
        F.col("n_cancelled").alias("cancelled"),
        m.percent(F.col("n_cancelled"), F.col("n_flights"), 1).alias("cancel_pct"),
        m.percent(F.col("n_cancelled"), F.col("n_flights"), 2).alias("cancel_rate"),
        m.avg_delay_from_sums().alias("avg_delay"),
    )
    band_names = {"by_temperature": "temp_range", "by_visibility": "visibility_range", "by_wind": "wind_range"}
    item = F.when(
        F.col("section") == "by_condition",
        F.to_json(
            F.struct(
                F.col("key").alias("conditions"), "total_flights", "cancelled", "cancel_pct", "avg_delay"
            ),
            JSON_OPTIONS,
        ),
    )
    for section_name, band in band_names.items():
        item = item.when(
            F.col("section") == section_name,
            F.to_json(F.struct(F.col("key").alias(band), "total_flights", "avg_delay", "cancel_rate"), JSON_OPTIONS),
        )
    order = Window.partitionBy("section").orderBy(F.col("avg_delay").desc_nulls_last(), F.col("key"))
    return measured.select("section", F.row_number().over(order).alias("position"), item.alias("item"))


def cascade_events(legs: DataFrame, hourly: DataFrame, event_date: str | None = None) -> DataFrame:
    """For a date, the hit airports and their hourly weather; without one, the worst days."""
    if event_date:
        hit = wx.cascade_airports(legs, event_date)
        weather = wx.cascade_hourly_weather(hit, hourly)
        return answer(
            [
                section(
                    "airports",
                    hit.drop("flight_date"),
                    [F.col("weather_cancelled").desc(), F.col("airport_code")],
                ),
                section("hourly_weather", weather.drop("flight_date"), [F.col("airport_code"), F.col("hour")]),
            ]
        )
    return section(
        "worst_days",
        wx.cascade_worst_days(legs),
        [F.col("weather_cancellations").desc(), F.col("flight_date")],
    )


def airport_info(
    airports: DataFrame,
    legs: DataFrame,
    carriers: DataFrame,
    code: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """An airport's row, traffic and top carriers for a code; else a search over airports."""
    code = fl.code_param(code)
    if code:
        looked_up = fl.airport_lookup(airports, code)
        found = looked_up.where(F.col("error").isNull())
        missing = looked_up.where(F.col("error").isNotNull()).select(
            F.lit("airport").alias("section"), F.lit(1).alias("position"), error_json(F.col("error")).alias("item")
        )
        # Traffic sections only when the airport exists.
        known = airports.where(F.col("airport_code") == code).select("airport_code")
        stats = fl.airport_stats(legs, code).join(known, "airport_code", "left_semi")
        top = fl.airport_top_carriers(legs, carriers, code).join(known, "airport_code", "left_semi")
        return answer(
            [
                section("airport", found, [F.lit(1)], columns=fl.AIRPORT_COLUMNS),
                missing,
                section("stats", stats, [F.lit(1)]),
                section("top_carriers", top, [F.col("flights").desc(), F.col("carrier_code")]),
            ]
        )
    return section(
        "airports",
        fl.airport_search(airports, legs, search),
        [F.col("flight_count").desc(), F.col("airport_code")],
    )


def system_health(counts: DataFrame, date_range: DataFrame) -> DataFrame:
    """Table counts as one ``{table_name: row_count}`` item, and the flight date range."""
    tables = counts.agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("table_name", "row_count")))).alias("item")
    ).select(F.lit("tables").alias("section"), F.lit(1).alias("position"), "item")
    return answer([tables, section("date_range", date_range, [F.lit(1)])])
