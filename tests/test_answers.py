"""Composite answers and checks on the smallest tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import answers as ans
from contrail.plans import flights as fl
from contrail.sources.warehouse import Warehouse


def items(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.section, []).append((r.position, json.loads(r.item)))
    return {k: [i for _, i in sorted(v)] for k, v in out.items()}


def test_delay_patterns_sections_match_their_queries(spark, sf_small):
    w = Warehouse(spark, sf_small)
    legs = w.read("flight_legs")
    got = items(ans.delay_patterns(legs))
    assert [i["day_of_week"] for i in got["by_day_of_week"]] == sorted(i["day_of_week"] for i in got["by_day_of_week"])
    assert len(got["delay_type_breakdown"]) == 5
    want = [r.asDict() for r in fl.delay_by_month(legs).collect()]
    assert got["by_month"] == want


def test_carrier_details_for_unknown_code_is_one_error(spark, sf_small):
    w = Warehouse(spark, sf_small)
    got = items(ans.carrier_details(w.read("flight_legs"), w.read("carrier_dim"), "zz"))
    assert got == {"carrier": [{"error": "Carrier 'ZZ' not found"}]}


def test_airport_info_for_a_code_and_for_an_unknown_code(spark, sf_small):
    w = Warehouse(spark, sf_small)
    legs, airports, carriers = w.read("flight_legs"), w.read("airport_dim"), w.read("carrier_dim")
    hub = legs.groupBy("origin_airport").count().orderBy("count", ascending=False).first().origin_airport
    got = items(ans.airport_info(airports, legs, carriers, hub.lower()))
    assert got["airport"][0]["airport_code"] == hub
    assert got["stats"][0]["departures"] > 0
    assert 1 <= len(got["top_carriers"]) <= 5
    assert items(ans.airport_info(airports, legs, carriers, "zzz")) == {"airport": [{"error": "Airport 'ZZZ' not found"}]}


def test_route_info_with_both_ends_and_an_empty_route(spark, sf_small):
    w = Warehouse(spark, sf_small)
    legs = w.read("flight_legs")
    route = legs.groupBy("origin_airport", "dest_airport").count().orderBy("count", ascending=False).first()
    got = items(ans.route_info(legs, w.read("carrier_dim"), w.read("airport_dim"), route.origin_airport, route.dest_airport))
    assert got["summary"][0]["total_flights"] == route["count"]
    assert sum(i["flights"] for i in got["carriers"]) <= route["count"]
    empty = items(ans.route_info(legs, w.read("carrier_dim"), w.read("airport_dim"), "zzz", "yyy"))
    assert empty["summary"] == [{"origin_airport": "ZZZ", "dest_airport": "YYY", "total_flights": 0,
                                 "avg_delay": None, "cancel_rate": None}]


def test_system_health_counts_every_table(spark, sf_small):
    got = items(jobs.system_health(spark, sf_small))
    assert set(got["tables"][0]) == {"flights", "carriers", "airports", "date_dim", "weather_observations", "weather_hourly"}
    assert set(got["date_range"][0]) == {"min_date", "max_date"}


def test_carrier_reports_hold_every_carrier(spark, sf_small):
    w = Warehouse(spark, sf_small)
    reports = ans.carrier_reports(w.read("flight_legs"), w.read("carrier_dim")).collect()
    assert len(reports) == w.read("carrier_dim").count()
    for r in reports:
        report = json.loads(r.report)
        assert report["carrier"]["carrier_code"] == r.carrier_code
        months = [m["month"] for m in report["monthly_trend"]]
        assert months == sorted(months)


def test_validation_reports_drop_no_rows_and_cover_every_rule(spark, sf_small):
    rows = jobs.validate_flights(spark, sf_small).collect()
    assert len(rows) == 26
    assert all(r.failures >= 0 for r in rows)
    assert len(jobs.validate_airports(spark, sf_small).collect()) == 10
    assert len(jobs.validate_weather(spark, sf_small).collect()) == 11


def test_weather_impact_sections_equal_their_queries(spark, sf_medium):
    from contrail.plans import weather as wx

    w = Warehouse(spark, sf_medium)
    legs, hourly = w.read("flight_legs"), wx.build_weather_hourly(w.read("weather_obs"))
    got = items(ans.weather_impact(legs, hourly))
    parts = {
        "by_condition": wx.weather_by_condition(legs, hourly),
        "by_temperature": wx.weather_by_temperature(legs, hourly),
        "by_visibility": wx.weather_by_visibility(legs, hourly),
        "by_wind": wx.weather_by_wind(legs, hourly),
    }
    for name, df in parts.items():
        assert got[name] == [r.asDict() for r in df.collect()]
    rain = items(ans.weather_impact(legs, hourly, condition="rain"))
    assert {i["conditions"] for i in rain["by_condition"]} <= {"Rain", "Light Rain"}
    assert rain["by_wind"] == got["by_wind"]


def test_local_time_moves_reports_to_the_airport_zone(spark):
    import datetime as dt

    from contrail.plans import weather as wx

    # Made-up reports at two airports, one with a zone and one without.
    obs = spark.createDataFrame(
        [("ORD", dt.datetime(2025, 1, 1, 5, 30), 20.0, 10.0, 5.0, 0.0),
         ("XXX", dt.datetime(2025, 1, 1, 5, 30), 20.0, 10.0, 5.0, 0.0)],
        "airport_code string, observation_time timestamp_ntz, avg_temperature double, avg_visibility double, "
        "avg_wind_speed double, precipitation double",
    )
    airports = spark.createDataFrame([("ORD", "America/Chicago"), ("XXX", None)], "airport_code string, timezone string")
    rows = {r.airport_code: r for r in wx.build_weather_hourly(obs, airports).collect()}
    assert rows["ORD"].observation_date == dt.date(2024, 12, 31) and rows["ORD"].hour == 23
    assert rows["XXX"].observation_date == dt.date(2025, 1, 1) and rows["XXX"].hour == 5


def test_airport_info_for_an_orphan_origin_is_only_the_error(spark):
    # Made-up legs from an airport the dimension lacks.
    legs = spark.createDataFrame(
        [("QQQ", "ORD", "AA", -5.0, 3.0, False)],
        "origin_airport string, dest_airport string, carrier_code string, dep_delay double, arr_delay double, cancelled boolean",
    )
    airports = spark.createDataFrame(
        [("ORD", "O'Hare", "Chicago", None, "United States", 41.9, -87.9, 672, "America/Chicago")],
        "airport_code string, airport_name string, city string, state string, country string, latitude double, "
        "longitude double, altitude int, timezone string",
    )
    carriers = spark.createDataFrame([("AA", "American")], "carrier_code string, carrier_name string")
    assert items(ans.airport_info(airports, legs, carriers, "qqq")) == {"airport": [{"error": "Airport 'QQQ' not found"}]}


def test_parameterized_edge_cases(spark, sf_small):
    w = Warehouse(spark, sf_small)
    legs, airports = w.read("flight_legs"), w.read("airport_dim")
    none_late = fl.delay_type_breakdown(legs, carrier="zz").collect()
    assert [r.delay_type for r in none_late] and len(none_late) == 5
    assert all(r.flights_affected is None and r.avg_minutes is None for r in none_late)
    quiet = fl.airport_stats(legs, "zzz").collect()
    assert len(quiet) == 1 and quiet[0].airport_code == "ZZZ"
    assert all(quiet[0][c] is None for c in ["departures", "arrivals", "avg_dep_delay", "avg_arr_delay", "cancel_rate"])
    hub = legs.groupBy("origin_airport").count().orderBy(F.col("count").desc()).first().origin_airport
    by_code = [r.airport_code for r in fl.airport_search(airports, legs, hub.lower()).collect()]
    assert hub in by_code
    name = airports.where(F.col("airport_code") == hub).first().airport_name
    fragment = name[1:4].upper()
    found = fl.airport_search(airports, legs, fragment).collect()
    assert hub in [r.airport_code for r in found] or len(found) == 15
    wildcard = fl.airport_search(airports, legs, hub[0] + "_" + hub[2]).collect()
    assert hub in [r.airport_code for r in wildcard] or len(wildcard) == 15
