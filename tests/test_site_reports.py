"""Storm days, salinity after rain, sensor bias and stream retention against plain Python."""

from __future__ import annotations

import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.tables import ts, write_tables
from tidewatch.operators.ordering import ranked
from tidewatch.operators.series import ewma
from tidewatch.plans import detection, readings_reports, series_reports, site_reports
from tidewatch.sources.tables import read_table
from tidewatch.streaming import retention


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def hours(first: str, n: int, name: str, value, source="ws-1"):
    """Made-up hourly readings from a point in time on."""
    start = datetime.fromisoformat(first)
    return [(str(start + timedelta(hours=i)), source, name, value(i) if callable(value) else value) for i in range(n)]


def test_storms_list_the_days_they_touch(spark, tmp_dir):
    base = write_tables(spark, tmp_dir, weather=[
        *hours("2025-03-01 20:00:00", 4, "wind", "25"),           # ends at midnight
        *hours("2025-03-05 01:00:00", 3, "wind", "30"), *hours("2025-03-05 10:00:00", 3, "wind", "40"),
        *hours("2025-03-07 22:00:00", 5, "wind", "22"),           # reaches the next day
        *hours("2025-03-10 05:00:00", 1, "wind", "50"), *hours("2025-03-01 18:00:00", 1, "wind", "5")])
    found = [(r.storm_start.replace(tzinfo=None).isoformat(" "), [d.day for d in r.event_days], r.max_y)
             for r in site_reports.event_episode_rollup(spark, base).orderBy("storm_start").collect()]
    assert [f[:2] for f in found] == [("2025-03-01 20:00:00", [1]), ("2025-03-05 01:00:00", [5]),
                                      ("2025-03-05 10:00:00", [5]), ("2025-03-07 22:00:00", [7, 8]),
                                      ("2025-03-10 05:00:00", [10])]
    assert found[1][2] == found[2][2] and found[0][2] == 25


def test_storms_without_event_days_stay(spark, tmp_dir):
    base = write_tables(spark, tmp_dir, weather=hours("2025-03-01 20:00:00", 1, "wind", "25"))
    row, = site_reports.event_episode_rollup(spark, base).collect()
    assert (row.event_days, row.max_y) == ([], None)


def test_salinity_after_rain(spark, tmp_dir):
    def bursts(day):
        return hours(f"{day} 06:00:00", 3, "rain", lambda i: str(100 * i))

    def salinity(sonde, days):
        return [(f"2025-04-{d:02d} 12:00:00", sonde, "salinity", float(v)) for d, v in days.items()]

    base = write_tables(spark, tmp_dir, weather=[*bursts("2025-04-02"), *bursts("2025-04-03"), *bursts("2025-04-05")],
                        water_quality=[*salinity("a", {1: 9000, 2: 8000, 3: 7000, 4: 6000, 5: 7500, 6: 9500}),
                                       *salinity("b", {1: 5000, 5: 100}), *salinity("c", {4: 10, 6: 20, 7: 1})])
    found = {(r.spell_start.day, r.spell_end.day, r.sensorid): (r.before, r.lowest, r.fall)
             for r in site_reports.rain_salinity_response(spark, base).collect()}
    assert found == {(2, 3, "a"): (9000, 6000, 3000), (5, 5, "a"): (6000, 7500, -1500), (5, 5, "c"): (10, 20, -10)}


def test_salinity_response_on_stored_tables(spark, small):
    rain = defaultdict(float)
    for r in detection.rain_rate_events(spark, small).collect():
        rain[date(1970, 1, 1) + timedelta(milliseconds=r.x)] += r.y
    means = {(r.slice, r.day): r.mean_value for r in
             readings_reports.daily_measure_stats(spark, small).where("measure = 'salinity'").collect()}
    wanted = {}
    one = timedelta(days=1)
    for start in (d for d in rain if d - one not in rain):
        end = start
        while end + one in rain:
            end += one
        for sonde in {s for s, _ in means}:
            since = [means[sonde, d] for d in (start + one * i for i in range((end - start).days + 2)) if (sonde, d) in means]
            if since and (sonde, start - one) in means:
                wanted[start, sonde] = (end, means[sonde, start - one], min(since))
    rows = site_reports.rain_salinity_response(spark, small).collect()
    assert {(r.spell_start, r.sensorid): (r.spell_end, r.before, r.lowest) for r in rows} == wanted and wanted


def test_sensor_bias(spark, small):
    means = defaultdict(dict)
    for r in series_reports.hourly_bin_means(spark, small, "watertemprt").collect():
        means[r.bin_start][r.slice] = r.avg_value
    apart = defaultdict(list)
    for hour, values in means.items():
        if len(values) >= 3:
            for sensor, value in values.items():
                apart[sensor, hour.date().replace(day=1)].append(value - statistics.median(values.values()))
    rows = site_reports.sensor_network_bias(spark, small).where("measure = 'watertemprt'").collect()
    assert len(rows) == len(apart)
    for r in rows:
        values = apart[r.slice, r.month]
        middle = statistics.median(values)
        assert r.hours == len(values) and r.bias == pytest.approx(middle, abs=1.1e-5)
        assert r.spread == pytest.approx(statistics.median(abs(v - middle) for v in values), abs=1.1e-5)


def test_smoothing_in_other_time_zones(spark):
    # Across the hour that New York's clocks repeat, and over more bins than one pass spans.
    start = ts("2025-11-01 00:00:00")
    values = [(i * 7919 % 101) / 3 for i in range(400)]
    rows = [(s, start + timedelta(hours=i), v) for s in ("a", "b") for i, v in enumerate(values)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for alpha in (0.02, 0.3, 1.0):
            means = spark.createDataFrame(rows, "slice string, bin_start timestamp, avg_value double")
            found = ewma(means, alpha).where("slice = 'b'").select(F.unix_micros("bin_start").alias("t"), "ewma").collect()
            smooth, wanted = values[0], []
            for v in values:
                smooth = alpha * v + (1 - alpha) * smooth if wanted else v
                wanted.append(smooth)
            assert [r.ewma for r in sorted(found)] == pytest.approx(wanted, rel=1e-12) and len({r.t for r in found}) == 400
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_ranks_across_ranges(spark):
    rows = spark.createDataFrame([(i % 2, i * 37 % 50, i) for i in range(500)], "part int, size int, name int")
    found = ranked(rows, "part", [F.desc("size"), F.asc("name")]).collect()
    for part in (0, 1):
        some = sorted((r for r in found if r.part == part), key=lambda r: (-r.size, r.name))
        assert [r["rank"] for r in some] == list(range(1, 251))


def by_definition(folders, as_of):
    """Superseded folders by comparing every folder with every snapshot of its stream."""
    found = {}
    for f in folders:
        def covers(s):
            if s.stream != f.stream or s.kind != "snapshot" or not s.committed:
                return False
            if f.kind == "partition":
                return f.batch <= s.batch
            return f.kind == "snapshot" and (f.batch, f.written_at, f.folder_id) < (s.batch, s.written_at, s.folder_id)
        first = min((s.written_at for s in folders if covers(s)), default=None)
        if first is not None:
            at = max(f.written_at, first)
            until = at + (timedelta(days=1) if f.kind == "partition" else timedelta(days=7))
            found[f.folder_id] = (at, until, until <= as_of)
    return found


@pytest.mark.parametrize("block", [3, 10_000])
def test_superseded_folders(spark, small, monkeypatch, block):
    monkeypatch.setattr(retention, "BLOCK_BATCHES", block)
    folders = read_table(spark, small, "stream_folders")
    streams = [r.stream for r in folders.groupBy("stream").count().orderBy("count", "stream").limit(12).collect()]
    some = folders.where(F.col("stream").isin(streams))
    rows = retention.superseded_folders(some).collect()
    assert {r.folder_id: (r.superseded_at, r.removable_from, r.removable) for r in rows} == by_definition(
        some.collect(), datetime(2026, 1, 1)) and rows
