"""Strict parsing of feed text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.functions.text import parse_decimal_text, parse_int_text, strip_control, strip_spaces

INT_CASES = [
    ("12", 12), (" 12 ", 12), ("\t+7\n", 7), ("-3", -3), ("0007", 7), ("12.0", None), ("1e2", None),
    ("12 min", None), ("abc", None), ("", None), ("   ", None), ("99999999999", None), ("2147483647", 2147483647),
    ("٣", None), ("NULL", None), ("1,5", None),
]

RATE_CASES = [
    ("2.99", 2.99), (" 2.99 ", 2.99), ("+1.5", 1.5), ("-0.5", -0.5), ("1e2", 100.0), ("1.5E-1", 0.15),
    (".5", 0.5), ("3.", 3.0), ("NaN", "nan"), ("nan", "nan"), ("Infinity", float("inf")),
    ("-infinity", float("-inf")), ("2,99", None), ("$4.99", None), ("4.99 USD", None), ("free", None),
    ("1.5d", None), ("0x10", None), ("inf", None), ("", None),
]


def _parse(spark, fn, cases):
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_integer_text(spark):
    assert _parse(spark, parse_int_text, INT_CASES) == [e for _, e in INT_CASES]


def test_rate_text(spark):
    got = _parse(spark, parse_decimal_text, RATE_CASES)
    for (text, expected), value in zip(RATE_CASES, got):
        if expected == "nan":
            assert value != value, text
        else:
            assert value == (pytest.approx(expected) if isinstance(expected, float) else expected), text


def test_space_stripping_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("  a\t ",), (" b ",)], "t string")
    assert [r[0] for r in df.select(strip_spaces("t")).collect()] == ["a\t", " b"]
    assert [r[0] for r in df.select(strip_control("t")).collect()] == ["a", " b"]
