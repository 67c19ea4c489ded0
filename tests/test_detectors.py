"""Detection on hand-worked cases: sustained thresholds, rates, rounding and value parsing."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tests.tables import write_tables
from tests.compare import null_safe_sorted
from tidewatch.plans import detection

AS_OF = "2024-01-10 00:00:00"

WIND = [
    ("2024-01-01 00:10:00", "A", "wind", "18"),
    ("2024-01-01 00:40:00", "A", "wind", "20"),
    ("2024-01-01 01:15:00", "A", "wind", "22"),
    ("2024-01-01 01:45:00", "A", "wind", "24"),
    ("2024-01-01 02:00:00", "A", "wind", "25"),
    ("2024-01-01 03:30:00", "A", "wind", " 27 "),
    ("2024-01-01 04:00:00", "A", "wind", "20"),
    ("2024-01-03 05:00:00", "A", "wind", "30"),
    ("2024-01-03 09:00:00", "A", "wind", "3.2e1"),
    ("2024-01-01 06:00:00", "B", "wind", "21"),
    ("2024-01-01 07:00:00", "B", "wind", "23"),
    ("2024-01-05 00:00:00", "C", "wind", "40"),
    ("2024-01-05 01:00:00", "C", "wind", "41"),
    # Unusable values in a qualifying hour change nothing.
    ("2024-01-05 01:10:00", "C", "wind", "NaN"),
    ("2024-01-05 01:20:00", "C", "wind", "ERR"),
    ("2024-01-05 01:30:00", "C", "wind", None),
    ("2024-01-05 01:40:00", "C", "wind", "41,5"),
    ("2024-01-05 01:50:00", "C", "wind", "1e999"),
    # Another measure name, by case, is not wind.
    ("2024-01-05 02:00:00", "C", "Wind", "99"),
    ("2024-01-05 03:00:00", "C", "wind ", "99"),
]

RAIN = [
    ("2024-01-02 00:10:00", "A", "rain", "5"),
    ("2024-01-02 00:50:00", "A", "rain", "0"),
    ("2024-01-02 01:00:00", "A", "rain", "20"),
    ("2024-01-02 02:00:00", "A", "rain", "35"),
    ("2024-01-02 04:00:00", "A", "rain", "85"),
    ("2024-01-02 05:00:00", "A", "rain", "0"),
    ("2024-01-02 10:00:00", "B", "rain", "0"),
    ("2024-01-02 11:00:00", "B", "rain", "16"),
    ("2024-01-02 23:00:00", "B", "rain", "0"),
    ("2024-01-03 00:00:00", "B", "rain", "30"),
]


@pytest.fixture(scope="module")
def golden(spark, scratch):
    return write_tables(spark, f"{scratch}/golden", weather=WIND + RAIN)


def test_sustained_wind_days(spark, golden):
    rows = detection.threshold_events(spark, golden, "wind", "1h", "30d", 20.0, AS_OF) \
        .orderBy("x").collect()
    assert [(r.x, r.y, r.duration_ms, r.event_parm1, r.event_parm2) for r in rows] == [
        (1704067200000, 25.0, 3600000, "0", "0"),
        (1704240000000, 32.0, 194400000, "2", "0"),
        (1704412800000, 41.0, None, "NaN", "0"),
    ]


def test_sustained_bin_detail(spark, golden):
    rows = detection.sustained_bin_detail(spark, golden, "wind", "1h", "30d", 20.0, AS_OF) \
        .orderBy("slice", "bin_start").collect()
    assert [(r.slice, r.avg_value, r.prev_avg_value, r.gap_ms) for r in rows] == [
        ("A", 25.0, 23.0, None), ("A", 27.0, 25.0, 3600000), ("A", 32.0, 30.0, 194400000),
        ("B", 23.0, 21.0, None), ("C", 41.0, 40.0, None)]


def test_per_slice_days(spark, golden):
    rows = detection.per_slice_threshold_events(spark, golden, "wind", "1h", "30d", 20.0, AS_OF) \
        .orderBy("slice", "x").collect()
    assert [(r.slice, r.y, r.duration_ms, r.event_parm1, r.n_bins) for r in rows] == [
        ("A", 26.0, 3600000, "0", 2), ("A", 32.0, 194400000, "2", 1),
        ("B", 23.0, None, "NaN", 1), ("C", 41.0, None, "NaN", 1)]


def test_rain_rate_days(spark, golden):
    rows = detection.rate_events(spark, golden, "rain", "1h", "30d", 15.0, 0.01, AS_OF) \
        .orderBy("slice", "x").collect()
    assert [(r.slice, r.x, r.y, r.event_parm1, r.event_parm2) for r in rows] == [
        ("A", 1704153600000, 0.45, "1", "0"),
        ("B", 1704153600000, 0.16, "1", "0"),
        ("B", 1704240000000, 0.3, "1", "0"),
    ]


def test_falling_rates(spark, golden):
    rows = detection.rate_events(spark, golden, "rain", "1h", "30d", 15.0, 0.01, AS_OF,
                                 falling=True).orderBy("slice", "x").collect()
    # Falls: A 85 -> 0 (85), B 16 -> 0 over 12 h (1.33, kept out).
    assert [(r.slice, r.y) for r in rows] == [("A", 0.85)]


def test_lookback_bounds_are_inclusive(spark, scratch):
    rows = [("2024-01-01 00:00:00", "A", "wind", "30"), ("2024-01-01 01:00:00", "A", "wind", "30"),
            ("2024-01-10 00:00:00", "A", "wind", "30"), ("2024-01-10 00:00:01", "A", "wind", "30"),
            ("2023-12-31 23:59:59", "A", "wind", "30")]
    base = write_tables(spark, f"{scratch}/bounds", weather=rows)
    # Look-back 9 days from 2024-01-10 starts exactly at 2024-01-01 00:00.
    out = detection.sustained_bin_detail(spark, base, "wind", "1h", "9d", 20.0, AS_OF) \
        .orderBy("bin_start").collect()
    assert [r.bin_start.isoformat()[:19] for r in out] == ["2024-01-01T01:00:00",
                                                          "2024-01-10T00:00:00"]


@pytest.mark.parametrize("values,expected", [
    (["20.01", "20.00"], 20.01),          # exact mean 20.005 rounds up
    (["20.00499"], 20.0),                # just below the tie
    (["20.004999999999999"], 20.01),     # the same double as 20.005, whose digits are a tie
    (["-20.01", "-20.00"], -20.01),      # away from zero for negative means
    (["1.005"], 1.01),
    (["0.125", "0.125"], 0.13),
])
def test_bin_mean_rounding(spark, scratch, values, expected):
    rows = [(f"2024-01-02 00:{i:02d}:00", "A", "wind", v) for i, v in enumerate(values)]
    base = write_tables(spark, f"{scratch}/round{abs(hash(tuple(values)))}", weather=rows)
    from tidewatch.plans.series_reports import hourly_bin_means
    (row,) = hourly_bin_means(spark, base, "wind").collect()
    assert row.avg_value == expected


def test_exact_rate_at_threshold(spark, scratch):
    # 20.3 - 5.3 is exactly 15, not above it; a double subtraction would say 15.000000000000002.
    rows = [("2024-01-02 00:00:00", "A", "rain", "5.3"), ("2024-01-02 01:00:00", "A", "rain", "20.3"),
            ("2024-01-02 02:00:00", "A", "rain", "35.4")]
    base = write_tables(spark, f"{scratch}/exactrate", weather=rows)
    out = detection.rate_events(spark, base, "rain", "1h", "30d", 15.0, 0.01, AS_OF).collect()
    assert [(r.slice, r.y) for r in out] == [("A", 0.151)]


def test_results_do_not_depend_on_partitioning(spark, golden, tmp_dir):
    weather = spark.read.parquet(f"{golden}/weather_data.parquet")
    # The same rows, scattered over many files in reverse order.
    (weather.orderBy(F.col("time").desc()).repartition(7)
     .write.parquet(f"{tmp_dir}/weather_data.parquet"))
    for t in ("temp_logger", "water_quality", "measure_catalog", "detection_rules",
              "event_history"):
        spark.read.parquet(f"{golden}/{t}.parquet").write.parquet(f"{tmp_dir}/{t}.parquet")
    a = detection.threshold_events(spark, golden, "wind", "1h", "30d", 20.0, AS_OF).collect()
    b = detection.threshold_events(spark, tmp_dir, "wind", "1h", "30d", 20.0, AS_OF).collect()
    assert null_safe_sorted(a) == null_safe_sorted(b)


def test_unknown_measure_is_an_error(spark, golden):
    with pytest.raises(ValueError):
        detection.threshold_events(spark, golden, "nosuch", "1h", "30d", 20.0, AS_OF)


def test_measure_without_readings_gives_no_rows(spark, golden):
    assert detection.threshold_events(spark, golden, "ph", "1h", "30d", 7.0, AS_OF).count() == 0
    assert detection.rate_events(spark, golden, "ph", "1h", "30d", 1.0, 0.01, AS_OF).count() == 0


def test_detection_plan_is_jvm_side_and_pushed_down(spark, golden):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    df = detection.threshold_events(spark, golden, "wind", "1h", "30d", 20.0, AS_OF)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(measure_name), IsNotNull(time), EqualTo(measure_name,wind)" in plan
    assert "GreaterThanOrEqual(time" in plan and "LessThanOrEqual(time" in plan


def test_straight_line_has_constant_rate(spark, scratch):
    # A counter rising by 7.5 an hour, with a missing hour that dilutes nothing.
    rows = [(f"2024-01-02 {h:02d}:00:00", "A", "rain", str(10 + 7.5 * h)) for h in range(12)
            if h != 5]
    base = write_tables(spark, f"{scratch}/line", weather=rows)
    rates = detection.lookback_bin_rates(spark, base, "rain", "1h", "30d", AS_OF).collect()
    assert len(rates) == 10 and {r.rate for r in rates} == {7.5}


@pytest.mark.parametrize("build", ["threshold", "rate", "backfill"])
def test_no_single_partition_exchange(spark, golden, build):
    from tidewatch.plans import backfill
    if build == "threshold":
        df = detection.threshold_events(spark, golden, "wind", "1h", "30d", 20.0, AS_OF)
    elif build == "rate":
        df = detection.rate_events(spark, golden, "rain", "1h", "30d", 15.0, 0.01, AS_OF)
    else:
        df = backfill.scheduled_records(spark, golden, "2024-01-03 00:00:00",
                                        "2024-01-10 00:00:00", "1d")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    assert "SinglePartition" not in out.getvalue()


def test_results_do_not_depend_on_session_time_zone(spark, golden):
    from tidewatch.plans import readings_reports
    runs = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            runs.append((
                null_safe_sorted(detection.threshold_events(spark, golden, "wind", "1h", "30d", 20.0,
                                                  AS_OF).collect()),
                null_safe_sorted(detection.rate_events(spark, golden, "rain", "1h", "30d", 15.0, 0.01,
                                             AS_OF).collect()),
                null_safe_sorted((r.measure, r.slice, str(r.day)) for r in
                       readings_reports.daily_measure_stats(spark, golden).collect()),
            ))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert runs[0] == runs[1] == runs[2]
