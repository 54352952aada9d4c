"""Column functions: race start times, names, name keys and missing-field lists."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from pitwall.functions.columns import (full_name, name_key, null_field_names,
                                       race_start_timestamp)


def test_race_start_timestamp(spark):
    d = datetime.date(2021, 3, 28)
    df = spark.createDataFrame([(d, "15:10:00"), (d, "\\N"), (d, "TBC"), (d, None), (None, "12:00:00"),
                                (d, "25:00:00"), (d, "")], "date date, time string")
    got = [r[0] for r in df.select(race_start_timestamp(F.col("date"), F.col("time"))).collect()]
    assert got[0] == datetime.datetime(2021, 3, 28, 15, 10)
    assert got[1:] == [None] * 6


def test_full_name_keeps_text_and_propagates_null(spark):
    df = spark.createDataFrame([(" Ann ", "Lee"), ("Bo", None), (None, "X")], "f string, s string")
    got = [r[0] for r in df.select(full_name(F.col("f"), F.col("s"))).collect()]
    assert got == [" Ann  Lee", None, None]


def test_name_key_ignores_case_blanks_and_unicode_form(spark):
    composed, decomposed = "Jos\u00e9", "Jose\u0301"
    df = spark.createDataFrame([(composed, "Ruiz"), (f"  {decomposed}", "  RUIZ "),
                                ("josé\t", "ruiz"), (None, "Ruiz")], "f string, s string")
    got = [r[0] for r in df.select(name_key(F.col("f"), F.col("s"))).collect()]
    assert got[0] == got[1] == got[2] == "josé ruiz"
    assert got[3] is None


def test_null_field_names(spark):
    df = spark.createDataFrame([(1, None, None), (1, 2, 3)], "a int, b int, c int")
    got = [r[0] for r in df.select(null_field_names(
        [("a", F.col("a")), ("b", F.col("b")), ("c", F.col("c"))])).collect()]
    assert got == ["b,c", None]
