"""Column rules: text measures, dates, clock times, blank labels and display width."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from contrail.functions import flight_date, hhmm_minutes, is_blank, measure, truncate_label


def test_measure_accepts_only_optional_minus_and_digits(spark):
    values = ["12", "-5", "0", "NA", "+5", " 5", "5 ", "1.5", "", None, "99999999999999999999",
              "٣", "12\n", "-"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(measure("x")).collect()]
    assert got == [12, -5, 0, None, None, None, None, None, None, None, None, None, None, None]


def test_flight_date_rejects_impossible_dates(spark):
    df = spark.createDataFrame([(2015, 2, 28), (2015, 2, 29), (2016, 2, 29), (2014, 13, 1),
                                (2014, 4, 31), (None, 1, 1)], "Year int, Month int, DayofMonth int")
    got = [r[0] for r in df.select(flight_date()).collect()]
    assert got == [dt.date(2015, 2, 28), None, dt.date(2016, 2, 29), None, None, None]


def test_hhmm_minutes(spark):
    df = spark.createDataFrame([(0,), (5,), (1745,), (2400,), (None,)], "t int")
    assert [r[0] for r in df.select(hhmm_minutes("t")).collect()] == [0, 5, 1065, 1440, None]


def test_blank_is_control_or_space_only_and_never_null(spark):
    values = [None, "", " ", "\t", "\n \r", " ", " a ", "x"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    assert [r[0] for r in df.select(is_blank("x")).collect()] == [
        True, True, True, True, True, False, False, False]


def test_truncate_counts_code_points(spark):
    values = ["a" * 28, "b" * 29, "é" * 30, None, "short"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(truncate_label("x", 28)).collect()]
    assert got == ["a" * 28, "b" * 25 + "...", "é" * 25 + "...", None, "short"]
    assert df.select(F.length(truncate_label("x"))).first()[0] == 28


_TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), _TEXT,
                          st.sampled_from(["\t \n", "NA", "-12", "007", " ", "12\n"])),
                min_size=1, max_size=30))
def test_rules_agree_with_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = df.select(is_blank("x").alias("b"), truncate_label("x", 10).alias("t"),
                    measure("x").alias("m")).collect()
    for v, r in zip(values, got):
        assert r["b"] == (v is None or all(ord(ch) <= 0x20 for ch in v))
        assert r["t"] == (None if v is None else (v if len(v) <= 10 else v[:7] + "..."))
        digits = v is not None and re.fullmatch(r"-?[0-9]+", v, flags=re.ASCII) is not None
        assert r["m"] == (int(v) if digits and -2**63 <= int(v) < 2**63 else None)
