"""The lenient parsers agree with a plain statement of their rules on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions import parse as p

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WS = " \t\n\r\f\x0b"


def expected_double(text):
    if text is None:
        return None
    t = text.strip(WS)
    return float(t) if NUMBER.fullmatch(t) else None


def expected_int(text):
    v = expected_double(text)
    if v is None or math.isinf(v):
        return None
    n = math.trunc(v)
    return n if -(2**31) <= n < 2**31 else None


def expected_clock(text):
    n = expected_int(text)
    return None if n is None or n < 0 else str(n).zfill(4)


number_text = st.builds(
    lambda sign, whole, frac, pad: f"{pad}{sign}{whole}{frac}{pad}",
    st.sampled_from(["", "-", "+"]),
    st.integers(min_value=0, max_value=99999).map(str),
    st.sampled_from(["", ".", ".0", ".00", ".5", ".25", ".999"]),
    st.sampled_from(["", " ", "\t"]),
)
junk_text = st.sampled_from(["", "NA", "N/A", "NaN", "nan", "NULL", "-", "12..5", "1,000", "abc", "Infinity", "1e", "--1", "0x10"])
field = st.one_of(st.none(), number_text, junk_text, st.text(alphabet="0123456789.-eE +", max_size=6))


@settings(max_examples=8, deadline=None)
@given(st.lists(field, min_size=1, max_size=150))
def test_parsers_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v",
        p.lenient_double("v").alias("d"),
        p.lenient_int("v").alias("i"),
        p.clock_hhmm("v").alias("c"),
        p.lenient_flag("v").alias("f"),
    ).collect()
    for r in rows:
        want = expected_double(r.v)
        if want is None:
            assert r.d is None, r.v
        else:
            assert r.d == want, r.v
        assert r.i == expected_int(r.v), r.v
        assert r.c == expected_clock(r.v), r.v
        assert r.f == (expected_int(r.v) not in (None, 0)), r.v
