"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lendflow.functions.aggregates import count_where, mean_half_up
from lendflow.functions.text import (
    format_instant,
    parse_flag,
    parse_instant,
    parse_whole_number,
    utf8_text,
)


def _values(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_flag(spark):
    values = ["true", " TRUE ", "\tTrue", "True\n", "yes", "1", "", None, "false", "truee", "t rue"]
    assert _values(spark, values, parse_flag("v")) == [
        True, True, True, True, False, False, False, False, False, False, False,
    ]


def test_parse_instant_one_and_two_digit_fields(spark):
    values = [
        "2026-05-07T09:03:11Z",
        "2026-5-7T9:3:1Z",
        "2026-05-07T09:03:11Zjunk",
        "2026-05-07 09:03:11",
        "05-07-2026",
        "2026-02-30T10:00:00Z",
        " 2026-05-07T09:03:11Z",
        "",
        None,
    ]
    got = _values(spark, values, parse_instant("v"))
    assert got[0] == dt.datetime(2026, 5, 7, 9, 3, 11)
    assert got[1] == dt.datetime(2026, 5, 7, 9, 3, 1)
    assert got[2:] == [None] * 7


def test_format_instant_pads(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 5, 7, 9, 3, 1),)], "t timestamp")
    assert df.select(format_instant("t")).first()[0] == "2026-05-07T09:03:01Z"


def test_parse_whole_number(spark):
    values = ["42", " 7 ", "-3", "+5", "\t12\n", "1.5", "n/a", "12s", "-", "3e2", "", None,
              "2147483647", "2147483648", "٣"]
    assert _values(spark, values, parse_whole_number("v")) == [
        42, 7, -3, 5, 12, None, None, None, None, None, None, None, 2147483647, None, None,
    ]


def test_mean_half_up_rounds_ties_away_from_zero(spark):
    # 201 / 200 = 1.005 exactly, which a double mean would round down.
    rows = [("a", 1)] * 199 + [("a", 2)] + [("b", None), ("c", 2), ("c", 3), ("d", -1), ("d", -2)]
    rows += [("e", 1), ("e", 1), ("e", 2)]
    df = spark.createDataFrame(rows, "k string, x int")
    got = {r.k: r.m for r in df.groupBy("k").agg(mean_half_up("x").alias("m")).collect()}
    assert got == {"a": 1.01, "b": None, "c": 2.5, "d": -1.5, "e": 1.33}


def test_count_where_counts_true_only(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert df.agg(count_where(F.col("x") > 1)).first()[0] == 1
    assert df.where("x > 5").agg(count_where(F.col("x") > 1)).first()[0] == 0


def test_utf8_text_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"ok \xff end"),), (None,)], "b binary")
    got = [r[0] for r in df.select(utf8_text("b")).collect()]
    assert got == ["ok � end", None]
