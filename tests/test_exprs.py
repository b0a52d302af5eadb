"""Cleaning expressions on hand-written odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyledger.functions.exprs import (
    digits_to_long,
    encode_localized,
    json_member,
    localize,
    mean_minutes,
    parse_local_ts,
    round_half_away,
    truncate_money,
)


def one_col(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_local_times_drop_offset_and_accept_t(spark):
    got = one_col(spark, ["2017-09-14 20:55:00+03", "2017-09-14 20:55:00+07", "2017-09-14T20:55", "", "unknown",
                          None, "2025-02-30 10:00:00+03"], parse_local_ts)
    want = dt.datetime(2017, 9, 14, 20, 55)
    assert got == [want, want, want, None, None, None, None]


def test_money_truncates_toward_zero(spark):
    got = one_col(spark, ["12.7", "-12.7", "junk", "", "n/a", None, "153700.75", "-3200.50", "9400.0"],
                  truncate_money)
    assert got == [12, -12, None, None, None, None, 153700, -3200, 9400]


def test_padded_ticket_numbers(spark):
    assert one_col(spark, ["0000543000001", "", "12a", None], digits_to_long) == [543000001, None, None, None]


def test_english_member_only(spark):
    got = one_col(spark, ['{"en": "  A ", "ru": "b"}', '{"ru": "b"}', "{}", None, "Plain", '"Str"'],
                  lambda c: json_member(c, "en"))
    assert got == ["  A ", None, None, None, None, None]


def test_localize_falls_back(spark):
    got = one_col(spark, ['{"en":"A","ru":"B"}', '{"ru":"B"}', "{}", None, "Plain", "", '"Quoted"',
                          '{"ru": "x", "de": "y"}'], localize)
    assert got == ["A", "B", "Unknown", "Unknown", "Plain", "Unknown", "Quoted", "x"]


def test_encode_round_trips(spark):
    values = ["Kestiva RA-340", 'Say "hi"', "back\\slash", "кириллица", None]
    encoded = one_col(spark, values, encode_localized)
    assert encoded[0] == '{"en":"Kestiva RA-340"}'
    assert encoded[3] == '{"en":"кириллица"}'
    assert encoded[4] == '{"en":null}'
    back = one_col(spark, encoded, lambda c: json_member(c, "en"))
    assert back == values


def test_rounding_half_away_from_zero(spark):
    got = one_col(spark, [1.005, 2.5, -2.5, 0.125, -0.0001, 75.0], lambda c: round_half_away(c, 2), "double")
    assert got[1] == 2.5 and got[2] == -2.5
    assert got[3] == 0.13
    assert got[4] == 0.0 and str(got[4]) == "0.0"
    assert got[5] == 75.0


def test_mean_minutes_round_ties_away_from_zero(spark):
    # 4581 s over 2 flights are 38.175 minutes; 19.025 minutes are 2283 s over 2.
    rows = [(4581, 2), (2283, 2), (-2283, 2), (-1, 2), (0, 5), (7, 0), (None, 3)]
    df = spark.createDataFrame(rows, "s long, n long").select(mean_minutes("s", "n").alias("m"))
    assert [r.m for r in df.collect()] == [38.18, 19.03, -19.03, -0.01, 0.0, None, None]


def test_many_decimals_and_lists_of_strings(spark):
    rows = spark.createDataFrame([("0.99999999999", '"a", "b"'), ("-12.5", '"a"'), ("-0.5", '""')], "money string, name string")
    got = [tuple(r) for r in rows.select(truncate_money("money"), localize("name")).collect()]
    assert got == [(0, '"a", "b"'), (-12, "a"), (0, "")]
