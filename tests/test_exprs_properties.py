"""Cleaning expressions against plain-Python definitions on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions.exprs import parse_local_ts, truncate_money

money_text = st.one_of(
    st.decimals(min_value=-10**12, max_value=10**12, places=2, allow_nan=False).map(str),
    st.integers(min_value=-10**15, max_value=10**15).map(str),
    st.sampled_from(["", "n/a", "-", ".5", "12.", "1e5", " 12.5", "+7", "--1", "12.345.6"]),
    st.text(max_size=6),
)


def python_money(text):
    if text is None or not re.fullmatch(r"-?\d+(\.\d+)?", text):
        return None
    value = int(Decimal(text))  # int() truncates toward zero
    return value if -2**63 <= value < 2**63 else None


@settings(max_examples=60, deadline=None)
@given(st.lists(money_text, min_size=1, max_size=40))
def test_money_truncates_like_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(truncate_money("v")).collect()]
    assert got == [python_money(v) for v in values]


times = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31)).map(
    lambda t: t.replace(microsecond=0))
time_text = st.one_of(
    st.tuples(times, st.sampled_from(["+03", "+07", "-02", ""])).map(
        lambda p: p[0].strftime("%Y-%m-%d %H:%M:%S") + p[1]),
    times.map(lambda t: t.strftime("%Y-%m-%dT%H:%M")),
    st.sampled_from(["", "unknown", "2025-02-30 10:00:00+03", "2025-13-01T10:00", "25-01-01 10:00"]),
)


def python_ts(text):
    head = text[:19]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?", head):
        return None
    head = head.replace("T", " ")
    try:
        return dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S" if len(head) == 19 else "%Y-%m-%d %H:%M")
    except ValueError:
        return None


@settings(max_examples=60, deadline=None)
@given(st.lists(time_text, min_size=1, max_size=40))
def test_local_times_parse_like_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_local_ts(F.col("v"))).collect()]
    assert got == [python_ts(v) for v in values]
