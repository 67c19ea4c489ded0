"""The versioned event table, hints, and the scheduled jobs built on it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.tables import write_tables
from tests.compare import null_safe_sorted
from tidewatch.plans import backfill, event_reports, jobs
from tidewatch.sinks.event_table import EVENT_DAY_KEY, EventLog, current_view
from tidewatch.sources.tables import EVENT_COLUMNS, EVENT_RECORDS, read_table


def _rec(etype, parm1, slice_, value, time, version):
    from tests.tables import ts
    return (etype, "high", parm1, "0", slice_, "wind", value, ts(time), version)


def test_current_view_highest_version_and_ties(spark):
    rows = [
        _rec("threshold", "0", None, 21.0, "2025-01-02 00:00:00", 1),
        _rec("threshold", "0", None, 22.0, "2025-01-02 00:00:00", 3),
        _rec("threshold", "0", None, 20.0, "2025-01-02 00:00:00", 2),
        # equal top version, different values: the larger wins
        _rec("threshold", "0", None, 30.0, "2025-01-03 00:00:00", 5),
        _rec("threshold", "0", None, 31.0, "2025-01-03 00:00:00", 5),
        _rec("threshold", "0", None, 31.0, "2025-01-03 00:00:00", 5),
        # another event_parm1 is another key
        _rec("threshold", "1", None, 40.0, "2025-01-03 00:00:00", 1),
        # slices: null and a value are different keys
        _rec("threshold", "0", "s1", 50.0, "2025-01-03 00:00:00", 1),
    ]
    view = current_view(spark.createDataFrame(rows, EVENT_RECORDS))
    got = null_safe_sorted((r.event_parm1, r.slice or "", r.time.day, r.measure_value, r.version)
                 for r in view.collect())
    assert got == [("0", "", 2, 22.0, 3), ("0", "", 3, 31.0, 5), ("0", "s1", 3, 50.0, 1),
                   ("1", "", 3, 40.0, 1)]


def test_append_rejects_null_keys(spark, tmp_dir):
    rows = [_rec(None, "0", None, 1.0, "2025-01-02 00:00:00", 1)]
    log = EventLog(spark, tmp_dir)
    with pytest.raises(Exception):
        log.append(spark.createDataFrame(rows, EVENT_RECORDS), run="1")


def test_rerun_replaces_its_own_partition(spark, tmp_dir):
    log = EventLog(spark, tmp_dir)
    a = spark.createDataFrame([_rec("threshold", "0", None, 1.0, "2025-01-02 00:00:00", 7)],
                              EVENT_RECORDS)
    b = spark.createDataFrame([_rec("threshold", "0", None, 2.0, "2025-01-03 00:00:00", 8)],
                              EVENT_RECORDS)
    log.append(a, run="7")
    log.append(b, run="8")
    log.append(a, run="7")
    assert log.read_log().count() == 2
    assert null_safe_sorted(r.version for r in log.publish_current().collect()) == [7, 8]


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_empty_rerun_leaves_no_earlier_rows(spark, tmp_dir):
    log = EventLog(spark, tmp_dir)
    rows = spark.createDataFrame([_rec("threshold", "0", None, 21.0, "2025-01-02 00:00:00", 1)], EVENT_RECORDS)
    assert log.read_log().count() == 0
    log.append(rows, run="a:1")
    log.append(rows, run="2")
    log.append(rows.limit(0), run="a:1")
    assert log.read_run("a:1").count() == 0
    assert log.read_run("2").count() == 1 and log.read_log().count() == 1


def test_rolling_refresh_is_idempotent(spark, small, tmp_dir):
    first = null_safe_sorted(jobs.rolling_refresh(spark, small, path=tmp_dir).collect())
    log_rows = null_safe_sorted(EventLog(spark, tmp_dir).read_log().collect())
    second = null_safe_sorted(jobs.rolling_refresh(spark, small, path=tmp_dir).collect())
    assert first == second
    assert null_safe_sorted(EventLog(spark, tmp_dir).read_log().collect()) == log_rows


def test_upsert_keeps_history_and_adds_records(spark, small, tmp_dir):
    view = jobs.event_table_upsert(spark, small, path=tmp_dir)
    history = read_table(spark, small, "event_history")
    records = jobs.shipped_records(spark, small)
    expected = current_view(history.unionByName(records))
    assert null_safe_sorted(view.collect()) == null_safe_sorted(expected.collect())
    log = EventLog(spark, tmp_dir, seed=history)
    assert log.read_log().count() == history.count() + records.count()


def test_weekly_detection_returns_what_it_wrote(spark, small, tmp_dir):
    written = jobs.weekly_event_detection(spark, small, version=123, path=tmp_dir)
    expected = jobs.shipped_records(spark, small, version=123)
    assert null_safe_sorted(written.collect()) == null_safe_sorted(expected.collect())
    summary = jobs.run_summary(spark, small, version=123, path=f"{tmp_dir}/again").collect()
    counts = {(r.event_type, r.measure_name): (r.ingested, r.processed) for r in summary}
    n_wind = expected.where(F.col("event_type") == "threshold").count()
    n_rain = expected.where(F.col("event_type") == "rateofchange").count()
    assert counts == {("threshold", "wind"): (n_wind, n_wind),
                      ("rateofchange", "rain"): (n_rain, n_rain)}


def test_backfill_equals_runs_one_by_one(spark, small, tmp_dir):
    first, last = "2025-11-02 06:00:00", "2026-01-01 00:00:00"
    one_plan = backfill.weekly_backfill(spark, small, first, last, "7d", path=f"{tmp_dir}/a")
    first_us, step, n = backfill.schedule(first, last, "7d")
    log = EventLog(spark, f"{tmp_dir}/b")
    # Runs in reverse order: the view must not depend on the order of runs.
    for k in reversed(range(n)):
        as_of = (first_us + k * step)
        records = jobs.shipped_records(spark, small, as_of=as_of)
        log.append(records, run=str(as_of // 1000))
    assert null_safe_sorted(one_plan.collect()) == null_safe_sorted(log.publish_current().collect())


def test_run_diff_statuses(spark, small):
    diff = jobs.as_of_run_diff(spark, small, "2025-12-25 00:00:00", "2026-01-01 00:00:00")
    a = jobs.records_without_version(spark, small, "2025-12-25 00:00:00").collect()
    b = jobs.records_without_version(spark, small, "2026-01-01 00:00:00").collect()
    def key(r):
        return (r.event_type, r.event_classification, r.event_parm1, r.event_parm2,
                r.slice, r.measure_name, r.time)
    va, vb = {key(r): r.measure_value for r in a}, {key(r): r.measure_value for r in b}
    expected = {}
    for k in set(va) | set(vb):
        if k not in vb:
            expected[k] = "only_a"
        elif k not in va:
            expected[k] = "only_b"
        elif va[k] != vb[k]:
            expected[k] = "changed"
    assert {key(r): r.status for r in diff.collect()} == expected


POINTS = [("threshold", 3, 5.0, "0", "0", None), ("threshold", 1, 5.0, "1", "0", None),
          ("threshold", 2, 1.0, "2", "0", None), ("threshold", 4, 1.0, "3", "0", None),
          ("rateofchange", 9, 2.0, "1", "0", "b"), ("rateofchange", 9, 2.0, "1", "0", "a")]


def _points(spark):
    return spark.createDataFrame(POINTS, "detector string, x long, y double, event_parm1 string, "
                                         "event_parm2 string, slice string")


def test_extreme_hints_ties(spark):
    got = {(r.detector, r.type): (r.x, r.y, r.event_parm1)
           for r in event_reports.extreme_hints(_points(spark)).collect()}
    assert got == {("threshold", "max"): (1, 5.0, "1"), ("threshold", "min"): (2, 1.0, "2"),
                   ("rateofchange", "max"): (9, 2.0, "1"), ("rateofchange", "min"): (9, 2.0, "1")}
    legacy = {(r.detector, r.type): (r.x, r.y)
              for r in event_reports.extreme_hints(_points(spark), legacy_labels=True).collect()}
    assert legacy[("threshold", "max")] == (2, 1.0) and legacy[("threshold", "min")] == (1, 5.0)


def test_empty_result_hints(spark, tmp_dir):
    base = write_tables(spark, tmp_dir)
    assert event_reports.event_extreme_hints(spark, base).count() == 0
    legacy = {(r.detector, r.type): (r.x, r.y, r.event_parm1)
              for r in event_reports.legacy_event_hints(spark, base).collect()}
    assert legacy == {("threshold", "max"): (0, 99999.0, None),
                      ("threshold", "min"): (0, -99999.0, None),
                      ("rateofchange", "max"): (0, 99999.0, None),
                      ("rateofchange", "min"): (0, -99999.0, None)}


def test_rules_are_validated(spark, tmp_dir):
    from tests.tables import RULES
    bad_measure = [(9, "nosuch", "threshold", "1h", "30d", 1.0, "t", "c", None, True)]
    base = write_tables(spark, f"{tmp_dir}/m", rules=RULES + bad_measure)
    with pytest.raises(ValueError):
        jobs.rule_driven_detection(spark, base, write=False)
    bad_width = [(9, "wind", "threshold", "1 hour", "30d", 1.0, "t", "c", None, True)]
    base = write_tables(spark, f"{tmp_dir}/w", rules=RULES + bad_width)
    with pytest.raises(ValueError):
        jobs.rule_driven_detection(spark, base, write=False)


def test_disabled_rules_give_nothing(spark, small, tmp_dir):
    out = jobs.rule_driven_detection(spark, small, path=tmp_dir)
    enabled = {r.rule_id for r in read_table(spark, small, "detection_rules")
               .where("enabled").collect()}
    assert {r.rule_id for r in out.select("rule_id").distinct().collect()} <= enabled
    assert set(out.columns) >= set(EVENT_COLUMNS) | {"rule_id"}


def test_shared_detection_equals_separate_detections(spark, data_dir):
    from tidewatch.plans import detection
    from tidewatch.sinks.event_table import event_records
    base = f"{data_dir}/odd"
    catalog = detection.load_catalog(spark, base)
    rules = read_table(spark, base, "detection_rules").where("enabled").collect()
    separate = None
    for r in rules:
        entry = detection.resolve_measure(catalog, r.measure)
        if r.detector == "threshold":
            pts = detection.threshold_events(spark, base, entry, r.bin_width, r.lookback,
                                             r.threshold)
        else:
            pts = detection.rate_events(spark, base, entry, r.bin_width, r.lookback,
                                        r.threshold, r.rate_scale)
        rec = event_records(pts, r.event_type, r.event_classification, entry.stored_name, 5,
                            with_slice=r.detector != "threshold")
        rec = rec.withColumn("rule_id", F.lit(r.rule_id))
        separate = rec if separate is None else separate.unionByName(rec)
    shared = jobs.rule_driven_detection(spark, base, version=5, write=False)
    assert null_safe_sorted(shared.collect()) == null_safe_sorted(separate.collect())


def test_weekly_job_writes_its_summary(spark, small, tmp_dir):
    records = jobs.weekly_event_detection(spark, small, version=9, path=tmp_dir).count()
    summary = spark.read.parquet(f"{tmp_dir}/summary").collect()
    assert sum(r.processed for r in summary) == records
    assert {r.event_type for r in summary} == {"threshold", "rateofchange"}
    assert all(r.processing_ms >= 0 and r.end_time >= r.start_time for r in summary)


def test_failed_writes_change_nothing(spark, tmp_dir):
    log = EventLog(spark, tmp_dir)
    rows = spark.createDataFrame([_rec("threshold", "0", None, 21.0, "2025-01-02 00:00:00", 1)], EVENT_RECORDS)
    log.append(rows, run="1", publish=True)
    before = log.read_log().collect(), log.read_current().collect()
    broken = rows.withColumn("measure_value", F.raise_error(F.lit("lost")).cast("double"))
    with pytest.raises(Exception, match="lost"):
        log.append(broken.withColumn("run", F.lit("1")), runs=["1", "2"], publish=True)
    assert (log.read_log().collect(), log.read_current().collect()) == before and before[0] == before[1]


def test_many_runs_switch_at_once(spark, tmp_dir):
    log = EventLog(spark, tmp_dir)
    a, b = (_rec("threshold", "0", None, 20.0 + v, f"2025-01-0{v} 00:00:00", v) for v in (1, 2))
    both = spark.createDataFrame([a, b], EVENT_RECORDS).withColumn("run", F.col("version").cast("string"))
    log.append(both, runs=["1", "2", "3"], publish=True)
    log.append(both.where("version = 2"), runs=["1", "2"], publish=True)
    assert [r.version for r in log.read_log().collect()] == [r.version for r in log.read_current().collect()] == [2]


def test_event_days_have_one_row(spark, tmp_dir):
    day = "2025-01-02 00:00:00"
    rows = [_rec("threshold", "0", None, 21.0, day, 1), _rec("threshold", "2", None, 20.0, day, 2),
            _rec("threshold", "NaN", None, 22.0, day, 2), _rec("threshold", "1", None, 22.0, day, 2),
            _rec("threshold", "1", "s1", 9.0, day, 1)]
    log = EventLog(spark, tmp_dir, seed=spark.createDataFrame(rows, EVENT_RECORDS), key=EVENT_DAY_KEY)
    assert {(r.slice, r.event_parm1, r.measure_value) for r in log.publish_current().collect()} == {
        (None, "1", 22.0), ("s1", "1", 9.0)}
    assert log.read_log().count() == 5


def test_replayed_runs_replace_what_they_own(spark, small, tmp_dir):
    history = read_table(spark, small, "event_history")
    runs = ["2025-12-14 06:00:00", "2025-12-28 06:00:00"]
    catalog_names = [("threshold", "wind"), ("rateofchange", "rain")]
    spans = [(jobs.version_of(r), jobs.version_of(r) + 7 * 86_400_000) for r in runs]

    def owned(row):
        return (row.event_classification == "high" and (row.event_type, row.measure_name) in catalog_names
                and any(lo <= row.version < hi for lo, hi in spans))

    kept = [r for r in history.collect() if not owned(r)]
    assert len(kept) < history.count()
    new = [r for run in runs for r in jobs.shipped_records(spark, small, as_of=run).select(*EVENT_COLUMNS).collect()]
    wanted = null_safe_sorted(current_view(spark.createDataFrame(kept + new, EVENT_RECORDS)).collect())
    first = backfill.event_run_replay(spark, small, runs[:1], path=tmp_dir).count()
    both = backfill.event_run_replay(spark, small, runs[1:], path=tmp_dir)
    assert first and null_safe_sorted(both.collect()) == wanted
    again = backfill.event_run_replay(spark, small, runs, path=tmp_dir)
    assert null_safe_sorted(again.collect()) == wanted
    with pytest.raises(ValueError, match="schedule"):
        backfill.event_run_replay(spark, small, ["2025-12-15 06:00:00"], path=tmp_dir)
