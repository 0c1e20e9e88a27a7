"""Means over values that are small, huge or beyond a double; made up for the test."""

from __future__ import annotations

import os
import tempfile

from contrail.functions import measures as m
from contrail.functions import parse as p
from contrail.sources.raw_files import FLIGHT_CSV_FIELDS, scan_flight_csv


def test_mean_keeps_small_values_and_survives_huge_ones(spark):
    rows = spark.createDataFrame([(0.045,), (0.045,), (1e30,), (None,)], "x double")
    assert rows.agg(m.mean_1dp("x")).first()[0] == 0.0
    assert spark.createDataFrame([(0.25,)], "x double").agg(m.mean_1dp("x")).first()[0] == 0.3


def test_text_beyond_a_double_is_no_number(spark):
    rows = spark.createDataFrame([("1e999",), ("-1e999",), ("12.5",)], "x string")
    assert [r[0] for r in rows.select(p.lenient_double("x")).collect()] == [None, None, 12.5]


def test_wide_files_keep_their_last_fields(spark):
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    names = [f"extra{i}" for i in range(80)] + FLIGHT_CSV_FIELDS[::-1]
    with open(os.path.join(folder, "wide.csv"), "w") as out:
        out.write(",".join(names) + "\n" + ",".join(f"v-{n}" for n in names) + "\n")
    row = scan_flight_csv(spark, folder).first()
    assert [row[n] for n in FLIGHT_CSV_FIELDS] == [f"v-{n}" for n in FLIGHT_CSV_FIELDS]
    assert scan_flight_csv(spark, folder, columns=["Origin"]).columns == ["file_name", "row_number", "Origin"]
