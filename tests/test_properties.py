"""Property tests: the JVM parsers against plain-Python statements of the rules."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorflow.functions.timeparse import sample_time
from sensorflow.functions.values import value_double

PREFIX = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?infinity)")
BLANKS = " \t\n\r\f\x0b"


def expected_time(text):
    m = PREFIX.match(text or "")
    if not m:
        return None
    mo, d, y, h, mi, s = (int(g) for g in m.groups())
    try:
        return datetime(y, mo, d, h, mi, s, tzinfo=timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def expected_value(text):
    if text is None:
        return None
    t = text.strip(BLANKS)
    return float(t) if NUMBER.fullmatch(t) else None


digits = st.integers(0, 99).map(str)
padded = st.integers(0, 99).map(lambda n: f"{n:02d}")
field = st.one_of(digits, padded)
times = st.one_of(
    st.builds(lambda mo, d, y, h, mi, s, tail: f"{mo}/{d}/{y} {h}:{mi}:{s}{tail}",
              field, field, st.integers(1900, 2100).map(str), field, field, field,
              st.sampled_from(["", ".500", " junk", "0", "Z"])),
    st.sampled_from(["", "NaT", "--", "junk", "2026-03-08 10:00:00", "3/8/26 1:2:3"]),
    st.text(alphabet="0123456789/: .", max_size=22),
    st.none(),
)
numbers = st.one_of(
    st.builds(lambda sign, a, b, e, pad: f"{pad}{sign}{a}{b}{e}{pad}",
              st.sampled_from(["", "+", "-"]), st.sampled_from(["", "0", "5", "123"]),
              st.sampled_from(["", ".", ".5", ".25"]), st.sampled_from(["", "e3", "E-2", "e+400", "e"]),
              st.sampled_from(["", " ", "\t"])),
    st.sampled_from(["NaN", "nan", "Infinity", "-INFINITY", "inf", "1d", "0x10", "Bad Input", "", " ", "5.0"]),
    st.text(alphabet="0123456789+-.eE naIf", max_size=10),
    st.none(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(times, min_size=50, max_size=120))
def test_sample_time_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(sample_time("t").alias("s")).collect()]
    assert got == [expected_time(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(numbers, min_size=50, max_size=120))
def test_value_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(value_double("t").alias("v")).collect()]
    expected = [expected_value(t) for t in texts]
    assert [repr(g) for g in got] == [repr(e) for e in expected]
