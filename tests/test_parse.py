"""Lenient parsing of raw text fields; every input here is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.functions import parse as p


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def parsed(spark, values, fn):
    rows = one_column(spark, values).select(F.col("v"), fn("v").alias("out")).collect()
    return {r.v: r.out for r in rows}


def test_lenient_double_accepts_number_forms_and_rejects_junk(spark):
    out = parsed(spark, ["5", "5.0", "5.00", " -3.5\t", "1e3", "NA", "N/A", "NaN", "12..5", "-", "", None, "abc"], p.lenient_double)
    assert out["5"] == 5.0 and out["5.0"] == 5.0 and out["5.00"] == 5.0
    assert out[" -3.5\t"] == -3.5
    assert out["1e3"] == 1000.0
    for junk in ["NA", "N/A", "NaN", "12..5", "-", "", "abc"]:
        assert out[junk] is None
    assert out[None] is None


def test_lenient_int_truncates_toward_zero(spark):
    out = parsed(spark, ["3403.0", "3403.9", "-2.7", "7", "x"], p.lenient_int)
    assert out == {"3403.0": 3403, "3403.9": 3403, "-2.7": -2, "7": 7, "x": None}


def test_flags_are_nonzero_numbers_and_missing_is_false(spark):
    out = parsed(spark, ["0", "1", "0.00", "1.00", "0.5", "2", "", None, "NA"], p.lenient_flag)
    assert out == {"0": False, "1": True, "0.00": False, "1.00": True, "0.5": False, "2": True,
                   "": False, None: False, "NA": False}


def test_clock_times_are_zero_padded(spark):
    out = parsed(spark, ["5", "0005", "5.0", "659", "659.0", "2400", "", "x"], p.clock_hhmm)
    assert out == {"5": "0005", "0005": "0005", "5.0": "0005", "659": "0659", "659.0": "0659",
                   "2400": "2400", "": None, "x": None}


def test_exact_date_requires_iso_text_of_a_real_day(spark):
    out = parsed(spark, ["2025-10-05", " 2025-10-05 ", "10/5/2025", "2025-1-5", "2025-13-40", "2025-02-30", "2025", ""],
                 p.exact_date)
    assert out["2025-10-05"] == dt.date(2025, 10, 5)
    assert out[" 2025-10-05 "] == dt.date(2025, 10, 5)
    for bad in ["10/5/2025", "2025-1-5", "2025-13-40", "2025-02-30", "2025", ""]:
        assert out[bad] is None


def test_clean_text_strips_and_nulls_missing_spellings(spark):
    out = parsed(spark, ["  ABC ", "\tXY\t", "NULL", "None", "#N/A", "<NA>", "n/a", ""], p.clean_text)
    assert out["  ABC "] == "ABC" and out["\tXY\t"] == "XY"
    for token in ["NULL", "None", "#N/A", "<NA>", "n/a", ""]:
        assert out[token] is None


def test_missing_as_nan(spark):
    out = parsed(spark, [" ORD", "", None, "nan"], p.missing_as_nan)
    assert out == {" ORD": "ORD", "": "nan", None: "nan", "nan": "nan"}


@pytest.mark.parametrize(
    "kind, alone",
    [
        ("text", p.clean_text),
        ("date", p.exact_date),
        ("double", p.lenient_double),
        ("int", p.lenient_int),
        ("flag", p.lenient_flag),
        ("clock", p.clock_hhmm),
    ],
)
def test_fields_parsed_together_equal_fields_parsed_alone(spark, kind, alone):
    texts = [" 5.0", "659", "-2.7", "NA", "", None, "1e999", "2025-02-30", "2025-02-28\t", "12..5", "99999999999"]
    row = spark.createDataFrame([(texts,)], "texts array<string>")
    together = row.select(p.parsed_array([F.col("texts")[i] for i in range(len(texts))], kind)).first()[0]
    assert together == row.select(F.array(*[alone(F.col("texts")[i]) for i in range(len(texts))])).first()[0]
