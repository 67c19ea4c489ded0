"""Column helpers: value parsing, durations, bins and labels."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from tidewatch.functions import timefuncs as tf
from tidewatch.functions import values as vf
from tidewatch.sources.readings import cast_value


@pytest.mark.parametrize("text,expected", [
    ("12", 12.0), (" 9.8 ", 9.8), ("-3.5", -3.5), (".5", 0.5), ("7.", 7.0), ("2.15e+01", 21.5),
    ("3.350E+01", 33.5), ("+4", 4.0), ("13,2", None), ("NaN", None), ("nan", None),
    ("Infinity", None), ("-inf", None), ("1e999", None), ("", None), ("-", None), ("n/a", None),
    ("ERR", None), ("1.0d", None), ("0x1p3", None), ("1 2", None), (None, None),
])
def test_text_values(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    (got,) = df.select(vf.text_to_double("t")).first()
    assert got == expected


def test_nan_words_and_numbers(spark):
    df = spark.createDataFrame([(" NaN ",), ("-Infinity",), ("inf",), ("12",), ("x",)], "t string")
    got = [(r[0], r[1]) for r in df.select(vf.is_nan_word("t"), vf.is_number_text("t")).collect()]
    assert got == [(True, False), (True, False), (True, False), (False, True), (False, False)]


def test_double_slot_drops_non_finite(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (float("inf"),), (None,)], "v double")
    assert [r[0] for r in df.select(vf.slot_to_double("v", "value_double")).collect()] == \
        [1.5, None, None, None]


def test_strict_cast_raises_on_text(spark):
    df = spark.createDataFrame([("12",), ("NaN",), (None,)], "value_varchar string")
    assert [r.value for r in cast_value(df, "value_varchar", strict=True).collect()] == \
        [12.0, None, None]
    bad = spark.createDataFrame([("12",), ("ERR",)], "value_varchar string")
    with pytest.raises(Exception):
        cast_value(bad, "value_varchar", strict=True).collect()


def test_value_or_zero(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("2.5",)], "v string")
    assert [r[0] for r in df.select(vf.value_or_zero("v")).collect()] == [0.0, 0.0, 0.0, 2.5]


@pytest.mark.parametrize("text,micros", [("15m", 900_000_000), ("1h", 3_600_000_000),
                                         ("30d", 2_592_000_000_000), ("250ms", 250_000),
                                         (timedelta(hours=2), 7_200_000_000)])
def test_durations(text, micros):
    assert tf.parse_duration(text) == micros


@pytest.mark.parametrize("bad", ["1 hour", "h", "-1h", "0m", "", None, "1w"])
def test_bad_durations(bad):
    with pytest.raises(ValueError):
        tf.parse_duration(bad)


def test_rule_units():
    with pytest.raises(ValueError):
        tf.parse_duration("10s", units=("m", "h", "d"))


def test_points_in_time():
    assert tf.to_epoch_micros("2026-01-01 00:00:00") == 1_767_225_600_000_000
    assert tf.to_epoch_micros("2026-01-01T01:00:00+01:00") == 1_767_225_600_000_000
    assert tf.to_epoch_micros(datetime(2026, 1, 1, tzinfo=timezone.utc)) == 1_767_225_600_000_000


def test_bins_and_days_before_1970(spark):
    rows = [(datetime(1969, 12, 31, 22, 0, 3, tzinfo=timezone.utc),),
            (datetime(2025, 3, 1, 10, 59, 59, tzinfo=timezone.utc),)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = df.select(tf.epoch_micros(tf.bin_time("t", 3_600_000_000)).alias("b"),
                    tf.day_start_ms("t").alias("d"), tf.utc_date("t").alias("u")).collect()
    assert got[0].b == -2 * 3_600_000_000 and got[0].d == -86_400_000
    assert str(got[0].u) == "1969-12-31"
    assert got[1].b == tf.to_epoch_micros("2025-03-01 10:00:00")


def test_duration_labels(spark):
    df = spark.createDataFrame([(None,), (0,), (86_399_999,), (86_400_000,), (194_400_000,)],
                               "ms long")
    assert [r[0] for r in df.select(tf.duration_label("ms")).collect()] == \
        ["NaN", "0", "0", "1", "2"]


def test_ago_with_as_of(spark):
    (r,) = spark.range(1).select(tf.epoch_micros(tf.ago("1d", "2026-01-02 00:00:00"))).collect()
    assert r[0] == 1_767_225_600_000_000


def test_means_of_very_large_and_very_small_values(spark):
    from tidewatch.functions.values import exact_mean
    from tidewatch.operators.bins import bin_partials, merge_partials, rounded_mean

    cases = {"large": [2e19, 1.0], "sum": [9e18] * 20, "small": [1e-19], "plain": [0.1, 0.2]}
    table = spark.createDataFrame([(name, v) for name, vs in cases.items() for v in vs],
                                  "slice string, value double").selectExpr(
        "slice", "timestamp_micros(0) AS time", "value")
    means = {r.slice: r.m for r in table.groupBy("slice").agg(exact_mean("value").alias("m")).collect()}
    assert means == {"large": 1e19, "sum": 9e18, "small": 1e-19, "plain": 0.15}
    parts = bin_partials(table, 3_600_000_000)
    binned = {r.slice: r.m for r in merge_partials(parts.union(parts)).select(
        "slice", rounded_mean().alias("m")).collect()}
    assert binned == {"large": 1e19, "sum": 9e18, "small": 0.0, "plain": 0.15}
