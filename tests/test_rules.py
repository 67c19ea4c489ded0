"""Runs of the configured rules and the reports on them."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.tables import write_tables
from tidewatch.plans import detection, rule_reports, rules
from tidewatch.sinks.event_table import EventLog
from tidewatch.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def windy(*extra, source="ws-1"):
    """Made-up hours of wind: 25 mph on 30 December from 00:00 to 04:00, then calm."""
    rows = [(f"2025-12-30 0{h}:10:00", source, "wind", "25") for h in range(5)]
    return rows + [(f"2025-12-31 0{h}:10:00", source, "wind", "5") for h in range(2)] + list(extra)


def test_strict_run_holds_back_single_rules(spark, tmp_dir):
    rain = [(f"2025-12-30 0{h}:00:00", "ws-1", "rain", str(100 * h)) for h in range(3)]
    bad = ("2025-12-30 09:00:00", "ws-2", "rain", "ERR")
    base = write_tables(spark, f"{tmp_dir}/tables", weather=windy(*rain, bad, ("2025-12-30 10:00:00", "w", "wind", None),
                                                                 ("2025-12-30 10:00:00", "w", "wind", " NaN ")))
    report = {r.rule_id: r[1:] for r in rules.strict_rule_run(spark, base, path=f"{tmp_dir}/a").collect()}
    assert report == {1: ("wind", 9, 0, True, 1), 2: ("rain", 4, 1, False, 0)}
    assert [r.measure_name for r in EventLog(spark, f"{tmp_dir}/a/events").read_current().collect()] == ["wind"]
    with pytest.raises(rules.UnreadableReadings, match="rules 2") as failed:
        rules.strict_rule_run(spark, base, path=f"{tmp_dir}/b", strict=True)
    assert failed.value.rule_ids == [2]
    assert EventLog(spark, f"{tmp_dir}/b/events").read_log().count() == 1


def test_unreadable_text_outside_the_lookback_changes_nothing(spark, tmp_dir):
    base = write_tables(spark, f"{tmp_dir}/tables", weather=windy(("2025-12-01 23:59:59", "ws-1", "wind", "ERR"),
                                                                 ("2026-01-01 00:00:01", "ws-1", "wind", "")))
    wind = rules.strict_rule_run(spark, base, path=f"{tmp_dir}/a", strict=True).where("rule_id = 1").first()
    assert (wind.readings, wind.passed, wind.written) == (7, True, 1)


def test_strict_run_writes_what_detection_finds(spark, small, tmp_dir):
    report = rules.strict_rule_run(spark, small, path=tmp_dir).collect()
    events = rules.rule_driven_detection(spark, small, write=False)
    passed = [r.rule_id for r in report if r.passed]
    wanted = sorted(map(str, events.where(F.col("rule_id").isin(passed)).collect()))
    columns = events.columns
    found = spark.read.parquet(f"{tmp_dir}/records").select(*columns)
    assert sorted(map(str, found.collect())) == wanted
    assert sum(r.written for r in report) == len(wanted)


def test_summary_counts_every_rule(spark, small, tmp_dir):
    summary = rules.rule_run_summary(spark, small, path=tmp_dir).collect()
    counts = {r.rule_id: r["count"] for r in rules.rule_driven_detection(
        spark, small, write=False).groupBy("rule_id").count().collect()}
    assert {r.rule_id: r.ingested for r in summary} == {
        int(r["key"]): counts.get(int(r["key"]), 0) for r in rules.enabled_rules(spark, small)}
    assert all(r.processing_ms >= 0 and r.ingested == r.processed for r in summary)


def test_sweep_equals_detection_at_each_threshold(spark, small):
    swept = rule_reports.rule_threshold_sweep(spark, small, factors=(0.5, 1, 1.3)).collect()
    configured = rules.enabled_rules(spark, small)
    assert len(swept) == 3 * len(configured)
    for factor in (0.5, 1.0, 1.3):
        moved = [{**r, "threshold": r["threshold"] * factor} for r in configured]
        found = rules.rule_events(spark, small, moved, 1).groupBy("rule_id").agg(
            F.count(F.lit(1)), F.countDistinct("time"), F.countDistinct("slice")).collect()
        wanted = {r[0]: tuple(r[1:]) for r in found}
        assert {r.rule_id: (r.events, r.days, r.slices) for r in swept if r.factor == factor} == {
            int(r["key"]): wanted.get(int(r["key"]), (0, 0, 0)) for r in configured}


def test_reconcile_tells_four_cases(spark, tmp_dir):
    def stored(day, value, version, label="0", kind="high"):
        return ("threshold", kind, label, "0", None, "wind", value, f"2025-12-{day} 00:00:00", version)

    weather = [(f"2025-12-{d} 0{h}:00:00", "ws-1", "wind", "25") for d in (10, 12, 14) for h in range(2)]
    base = write_tables(spark, f"{tmp_dir}/tables", weather=weather, history=[
        stored(10, 25.0, 2, "7"), stored(10, 21.0, 1), stored(12, 30.0, 1), stored(20, 30.0, 1),
        stored(21, 30.0, 1, kind="other"), ("threshold", "high", "0", "0", None, "wind", 30.0, "2025-11-01 00:00:00", 1)])
    found = {r.time.day: (r.status, r.stored_value, r.found_value)
             for r in rule_reports.event_table_reconcile(spark, base).collect()}
    assert found == {10: ("confirmed", 25.0, 25.0), 12: ("changed", 30.0, 25.0), 14: ("missing", None, 25.0),
                     20: ("unsupported", 30.0, None)}


def test_audit_equals_detection_on_clean_tables(spark, small, tmp_dir):
    for name in ("measure_catalog", "detection_rules", "event_history"):
        read_table(spark, small, name).write.parquet(f"{tmp_dir}/{name}.parquet")
    weather = read_table(spark, small, "weather_data").distinct()
    value = F.trim("value_varchar").try_cast("double")
    weather.where(~F.coalesce(value.isin(999.9, -9999.0), F.lit(False))).write.parquet(f"{tmp_dir}/weather_data.parquet")
    number, name = F.coalesce("value_double", F.lit(7.5)), F.col("measure_name")
    read_table(spark, small, "temp_logger").distinct().where(
        ~((name == "tempf") & number.isin(-196.6, 185.0)) & ~((name == "lumensft2") & (number == 54612.0))).write.parquet(
        f"{tmp_dir}/temp_logger.parquet")
    read_table(spark, small, "water_quality").distinct().where(
        ~((name == "tempf") & (number == -40.0)) & ~((name != "tempf") & number.isin(0.0, -1.0))).write.parquet(
        f"{tmp_dir}/water_quality.parquet")

    def events(base):
        return {(r.rule_id, r.slice, r.time): r.measure_value
                for r in rules.rule_driven_detection(spark, base, write=False).collect()}

    reported, clean = events(small), events(tmp_dir)
    audit = {(r.rule_id, r.slice, r.time): r for r in rule_reports.faulty_event_audit(spark, small).collect()}
    assert {k: r.reported_value for k, r in audit.items() if r.reported_value is not None} == reported
    assert {k: r.clean_value for k, r in audit.items() if r.clean_value is not None} == clean
    assert {r.status for k, r in audit.items() if k not in clean} <= {"false"}
    assert all((r.status == "sound") == (r.reported_value == pytest.approx(r.clean_value, rel=1e-9))
               for k, r in audit.items() if k in clean and k in reported)


def test_chart_series_hold_every_event(spark, small):
    events = rules.rule_driven_detection(spark, small, write=False).collect()
    series = rule_reports.event_chart_series(spark, small).collect()
    assert sum(len(r.points) for r in series) == len(events)
    for r in series:
        points = [(p.x, p.y) for p in r.points]
        assert points == sorted(points) and r.title
        assert (r.high_x, r.high_y) == min(points, key=lambda p: (-p[1], p[0]))
        assert (r.low_x, r.low_y) == min(points, key=lambda p: (p[1], p[0]))


def test_calendar_tells_outage_from_calm(spark, tmp_dir):
    base = write_tables(spark, f"{tmp_dir}/tables", weather=windy())
    days = {r.day: (r.bins, r.hits, r.status) for r in rule_reports.event_calendar(spark, base).where("rule_id = 1").collect()}
    assert len(days) == 30 and min(days) == date(2025, 12, 2) and max(days) == date(2025, 12, 31)
    assert days[date(2025, 12, 30)] == (4, 4, "event") and days[date(2025, 12, 31)] == (2, 0, "calm")
    assert days[date(2025, 12, 29)] == (0, 0, "unobserved")


def test_calendar_has_hits_where_events_are(spark, small):
    calendar = rule_reports.event_calendar(spark, small).where("hits > 0").collect()
    rates = [int(r["key"]) for r in rules.enabled_rules(spark, small) if r["detector"] == "rateofchange"]
    found = {(r.rule_id, r.slice if r.rule_id in rates else None, r.day) for r in calendar}
    events = {(r.rule_id, r.slice, r.time.date()) for r in
              rules.rule_driven_detection(spark, small, write=False).where("time < '2026-01-01'").collect()}
    assert found == events


def test_threshold_events_come_in_day_order(spark, small):
    days = [r.x for r in detection.threshold_events(spark, small, lookback="365d").collect()]
    assert days == sorted(days) and len(days) > 1
