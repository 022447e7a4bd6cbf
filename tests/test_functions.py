"""Parsing and arithmetic at their edges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larder.functions.dates import run_stamp_time
from larder.functions.numbers import is_number_text, mean_cents_half_away, mean_cents_half_even, to_cents
from larder.functions.text import flatten_tags


def results(spark, values, kind, change):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in rows.orderBy("i").select(change(F.col("v"))).collect()]


def test_only_arrays_of_strings_are_flattened(spark):
    texts = ['["a", "b"]', "[]", "[1,2]", '["a"] x', "a, b", '{"a": 1}', "", None]
    assert results(spark, texts, "string", flatten_tags) == ["a, b", "", "[1,2]", '["a"] x', "a, b", '{"a": 1}', "", ""]


def test_numbers_beyond_a_double_are_invalid(spark):
    assert results(spark, ["1e400", " 1e4 ", "x", None], "string", is_number_text) == [False, True, False, None]


def test_run_stamps_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = results(spark, ["20260329_023000", "20261341_000000", "2026", None], "string", run_stamp_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [dt.datetime(2026, 3, 29, 2, 30), None, None, None]


def test_large_amounts_are_summed_exactly(spark):
    rows = spark.createDataFrame([("a", 1e18), ("a", 0.25), ("b", 0.01), ("b", 0.02), ("c", -0.01), ("c", -0.02)], "k string, v double")
    cents, n = F.sum(to_cents(F.col("v"))), F.count("v")
    out = rows.groupBy("k").agg(cents.alias("cents"), mean_cents_half_even(cents, n), mean_cents_half_away(cents, n)).orderBy("k").collect()
    assert [tuple(r) for r in out] == [("a", 10**20 + 25, 5e17, 5e17), ("b", 3, 0.02, 0.02), ("c", -3, -0.02, -0.02)]
