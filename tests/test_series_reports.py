"""Series and reading reports against brute-force versions computed with pandas."""

from __future__ import annotations

import contextlib
import io
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.tables import write_tables
from tidewatch.plans import event_reports, readings_reports, series_reports
from tidewatch.sources.readings import filter_span, scan_measure
from tidewatch.sources.tables import read_table

HOUR = pd.Timedelta(hours=1)


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def _means(spark, base, measure, span=True):
    df = series_reports._span_means(spark, base, measure) if span else \
        series_reports.hourly_bin_means(spark, base, measure)
    return df.toPandas().sort_values(["slice", "bin_start"]).reset_index(drop=True)


def test_ewma_matches_recurrence(spark, base):
    got = series_reports.ewma_smoothed_series(spark, base, "wind", 0.3).toPandas()
    means = _means(spark, base, "wind")
    expected = []
    for _, g in means.groupby("slice"):
        e = None
        for v in g["avg_value"]:
            e = v if e is None else 0.3 * v + 0.7 * e
            expected.append(e)
    means["ewma"] = expected
    merged = got.merge(means, on=["slice", "bin_start"], suffixes=("", "_x"))
    assert len(merged) == len(means) == len(got)
    assert np.allclose(merged["ewma"], merged["ewma_x"], rtol=1e-12, atol=1e-9)


def test_gap_interpolation(spark, base):
    got = series_reports.gap_interpolated_bins(spark, base, "watertemprt").toPandas()
    means = _means(spark, base, "watertemprt")
    rows = []
    for s, g in means.groupby("slice"):
        g = g.set_index("bin_start")["avg_value"]
        full = pd.date_range(g.index.min(), g.index.max(), freq="h")
        for t in full:
            if t in g.index:
                rows.append((s, t, g[t], False))
            else:
                before, after = g[:t].iloc[-1:], g[t:].iloc[:1]
                t0, v0, t1, v1 = before.index[0], before.iloc[0], after.index[0], after.iloc[0]
                rows.append((s, t, v0 + (v1 - v0) * ((t - t0) / (t1 - t0)), True))
    expected = pd.DataFrame(rows, columns=["slice", "bin_start", "value", "filled"])
    merged = got.merge(expected, on=["slice", "bin_start"], suffixes=("", "_x"))
    assert len(merged) == len(expected) == len(got)
    assert (merged["filled"] == merged["filled_x"]).all()
    assert np.allclose(merged["value"], merged["value_x"], rtol=1e-12)


def test_rolling_24h_mean(spark, base):
    got = series_reports.rolling_24h_mean(spark, base, "temp").toPandas()
    raw = filter_span(scan_measure(spark, base, "temp")).toPandas()
    sample = got.sample(n=min(300, len(got)), random_state=1)
    for r in sample.itertuples():
        window = raw[(raw.slice == r.slice) & (raw.time >= r.bin_start - 23 * HOUR) &
                     (raw.time < r.bin_start + HOUR)]
        assert r.n_24h == len(window)
        assert math.isclose(r.mean_24h, window["value"].mean(), rel_tol=1e-9)


def test_threshold_episodes_and_storms(spark, base):
    eps = series_reports.threshold_episodes(spark, base, "wind", "1h", 20.0).toPandas()
    means = _means(spark, base, "wind", span=False)
    expected = []
    for s, g in means.groupby("slice"):
        run = []
        for t, v in zip(g["bin_start"], g["avg_value"]):
            if v > 20 and run and t - run[-1][0] == HOUR:
                run.append((t, v))
            else:
                if run:
                    expected.append((s, run[0][0], len(run), max(x[1] for x in run)))
                run = [(t, v)] if v > 20 else []
        if run:
            expected.append((s, run[0][0], len(run), max(x[1] for x in run)))
    got = sorted(zip(eps["slice"], eps["start"], eps["n_bins"], eps["peak"]))
    assert got == sorted(expected)

    storms = series_reports.storm_clusters(spark, base).toPandas()
    year = eps[(eps.start >= "2025-01-01") & (eps.start < "2026-01-01")].sort_values("start")
    clusters, end = [], None
    for r in year.itertuples():
        if end is None or r.start >= end:
            clusters.append([r])
            end = r.end
        else:
            clusters[-1].append(r)
            end = max(end, r.end)
    want = sorted((c[0].start, max(x.end for x in c), len(c), len({x.slice for x in c}),
                   max(x.peak for x in c)) for c in clusters)
    have = sorted(zip(storms.storm_start, storms.storm_end, storms.n_episodes,
                      storms.n_slices, storms.peak))
    assert have == want


def test_seasonal_anomalies(spark, base):
    got = series_reports.seasonal_baseline_anomalies(spark, base, "watertemprt", 3.0).toPandas()
    m = _means(spark, base, "watertemprt")
    m["hod"] = m.bin_start.dt.hour
    grp = m.groupby(["slice", "hod"])["avg_value"]
    m["mu"], m["sd"] = grp.transform("mean"), grp.transform(lambda x: x.std(ddof=0))
    m["score"] = (m.avg_value - m.mu) / m.sd
    want = m[(m.sd > 0) & (m.score.abs() > 3.0)]
    assert sorted(zip(got.slice, got.bin_start)) == sorted(zip(want.slice, want.bin_start))


def test_pack_then_unnest_is_identity(spark, base):
    packed = series_reports.packed_time_series(spark, base)
    flat = series_reports.unnest_time_series(spark, base)
    mins = series_reports.hourly_bin_minimums(spark, base, "rain") \
        .where((F.col("bin_start") >= F.lit("2025-01-01").cast("timestamp")) &
               (F.col("bin_start") <= F.lit("2026-01-01").cast("timestamp")))
    assert sorted(flat.collect()) == sorted(
        mins.select("slice", F.col("bin_start").alias("time"),
                    F.col("min_value").alias("value")).collect())
    assert packed.agg(F.sum("n_points")).first()[0] == flat.count()


def test_multi_width_counts_add_up(spark, base):
    bins = series_reports.multi_width_bins(spark, base).groupBy("width", "slice") \
        .agg(F.sum("n").alias("n")).collect()
    valid = {r.slice: r["count"] for r in scan_measure(spark, base, "salinity")
             .groupBy("slice").count().collect()}
    assert {r.width for r in bins} == {"15m", "1h", "1d"}
    for r in bins:
        assert r.n == valid[r.slice]


def test_wide_pivot_matches_bins(spark, base):
    wide = series_reports.hourly_wide_pivot(spark, base).toPandas()
    for measure in ("temp", "wind", "humidity"):
        m = _means(spark, base, measure, span=False)
        merged = m.merge(wide, left_on=["slice", "bin_start"], right_on=["source", "bin_start"])
        assert len(merged) == len(m)
        assert (merged["avg_value"] == merged[measure]).all()


def test_quantiles_within_rank_error(spark, base):
    got = readings_reports.approx_daily_quantiles(spark, base).toPandas()
    raw = readings_reports.catalog_readings(spark, base).where(F.col("value").isNotNull()) \
        .select("measure", F.to_date("time").alias("day"), "value").toPandas()
    groups = {k: np.sort(g["value"].to_numpy()) for k, g in raw.groupby(["measure", "day"])}
    assert len(groups) == len(got)
    for r in got.itertuples():
        vals = groups[(r.measure, r.day)]
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            exact = math.ceil(q * n)
            ranks = np.nonzero(vals == v)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - exact)) <= 0.01 * n


def test_distinct_devices_estimate(spark, base):
    got = readings_reports.approx_distinct_slices(spark, base).toPandas()
    raw = readings_reports.raw_readings(spark, base).select(
        "table_name", F.to_date("time").alias("day"), "slice").toPandas()
    exact = raw.groupby(["table_name", "day"])["slice"].nunique()
    merged = got.set_index(["table_name", "day"]).join(exact.rename("exact"))
    assert len(merged) == len(exact)
    small = merged[merged.exact <= 100]
    assert (small.devices == small.exact).all()
    assert ((merged.devices - merged.exact).abs() <= 0.05 * merged.exact).all()


def test_salinity_fit(spark, base):
    got = readings_reports.salinity_from_conductivity_fit(spark, base).toPandas()
    pairs = readings_reports.salinity_ec_pairs(spark, base).toPandas()
    for r in got.itertuples():
        p = pairs[pairs.sensorid == r.sensorid]
        slope, intercept = np.polyfit(p.e, p.s, 1)
        assert math.isclose(r.slope, slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.intercept, intercept, rel_tol=1e-6, abs_tol=1e-6)
        assert r.n == len(p)


def test_quarantine_and_dedup_account_for_every_row(spark, base, tmp_dir):
    total = sum(read_table(spark, base, t).count()
                for t in ("weather_data", "temp_logger", "water_quality"))
    readings_reports.reading_quarantine(spark, base, path=tmp_dir)
    stored = spark.read.parquet(f"{tmp_dir}/classified")
    assert stored.count() == total
    dedup = readings_reports.reading_dedup(spark, base, path=f"{tmp_dir}/d")
    assert dedup.agg(F.sum("copies")).first()[0] == total


def test_quality_report_repeats(spark, base):
    report = {(r.table_name, r.measure_name): r
              for r in readings_reports.reading_quality_report(spark, base).collect()}
    raw = read_table(spark, base, "temp_logger").toPandas()
    for name, g in raw.groupby("measure_name"):
        r = report[("temp_logger", name)]
        assert r.rows == len(g)
        assert r.repeat_rows == len(g) - len(g.drop_duplicates())
    # pandas cannot tell null from NaN in a float column, so count those with Spark.
    table = read_table(spark, base, "temp_logger")
    for r in table.groupBy("measure_name").agg(
            F.sum(F.col("value_double").isNull().cast("long")).alias("nulls"),
            F.sum(F.isnan("value_double").cast("long")).alias("nans")).collect():
        assert report[("temp_logger", r.measure_name)].null_values == r.nulls
        assert report[("temp_logger", r.measure_name)].nan_values == r.nans


def test_strict_cast_fails_on_bad_text(spark, base):
    report = readings_reports.strict_cast_validation(spark, base)
    if report.where(~F.col("passes")).count():
        with pytest.raises(ValueError):
            readings_reports.assert_strict_cast(report)


def test_parm_changes(spark, base):
    got = event_reports.event_parm_changes(spark, base).toPandas()
    h = read_table(spark, base, "event_history").toPandas()
    h["slice"] = h["slice"].fillna("\0")
    keys = ["event_type", "event_classification", "event_parm2", "slice", "measure_name", "time"]
    want = {}
    for k, g in h.groupby(keys):
        if g.event_parm1.nunique() >= 2:
            top = g.sort_values(["version", "measure_value", "event_parm1"],
                                ascending=[False, False, True]).iloc[0]
            want[k] = (sorted(g.event_parm1.unique()), top.event_parm1, len(g))
    got["slice"] = got["slice"].fillna("\0")
    have = {tuple(r[k] for k in keys): (list(r.parm1_values), r.latest_parm1, r.n_rows)
            for _, r in got.iterrows()}
    assert have == want


def test_device_health_agrees_with_its_parts(spark, base):
    health = {(r.table_name, r.slice): r
              for r in readings_reports.device_health(spark, base).collect()}
    seen = readings_reports.sensor_last_seen(spark, base).collect()
    assert set(health) == {(r.table_name, r.slice) for r in seen}
    gaps = readings_reports.sensor_outage_gaps(spark, base).toPandas()
    per_device = gaps.groupby(["table_name", "slice"]).size().to_dict()
    for k, r in health.items():
        assert r.outages == per_device.get(k, 0)
        assert 0 <= r.usable_rows <= r.rows and r.usable_share == r.usable_rows / r.rows


@pytest.mark.parametrize("report", ["reading_quality_report", "sensor_outage_gaps", "device_health"])
def test_device_reports_read_each_table_once(spark, base, report):
    plan = getattr(readings_reports, report)(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    readings = [line for line in plan.splitlines() if "Relation [" in line and "measure_name" in line]
    assert len(readings) == 3


def _plan(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().splitlines()


@pytest.mark.parametrize("report", ["sensor_outage_gaps", "device_health"])
def test_reading_times_are_summed_up_before_they_are_shuffled(spark, base, report):
    plan = _plan(getattr(readings_reports, report)(spark, base))
    first_shuffle = max(i for i, line in enumerate(plan) if "Exchange hashpartitioning(" in line and "slice#" in line)
    assert "partial_min(time" in plan[first_shuffle + 1]


@pytest.mark.parametrize("min_gap", ["7m", "6h", "3d"])
def test_outages_are_the_long_steps_between_reading_times(spark, base, min_gap):
    got = readings_reports.sensor_outage_gaps(spark, base, min_gap).where("table_name = 'water_quality'").toPandas()
    times = filter_span(read_table(spark, base, "water_quality")).select("sensorid", "time").distinct().toPandas()
    times = times.sort_values(["sensorid", "time"])
    times["before"] = times.groupby("sensorid", dropna=False)["time"].shift()
    want = times[times["time"] - times["before"] > pd.Timedelta(min_gap.replace("m", "min"))]
    assert len(want) and sorted(zip(got["slice"], got["gap_start"], got["gap_end"])) == \
        sorted(zip(want["sensorid"], want["before"], want["time"]))


def test_quality_report_holds_only_counts_per_device(spark, base):
    plan = _plan(readings_reports.reading_quality_report(spark, base))
    assert not [line for line in plan if "HashAggregate" in line and "time#" in line.split("functions=")[0]]


def test_quality_report_of_odd_moments(spark, tmp_dir):
    # Made up for the test: repeats, conflicts and values that only look different.
    at = "2025-03-01 00:00:00"
    rows = [(at, "A", "wind", v) for v in ("1", "1", "1.0", None, None, "x", "NaN")]
    rows += [(at, "B", "wind", v) for v in ("1", "2", "2", "3")] + [("2024-03-01 00:00:00", "B", "wind", "5")]
    water = [(at, "S", "ph", v) for v in (0.0, -0.0, float("nan"), float("nan"), None)]
    tables = write_tables(spark, tmp_dir, weather=rows, water_quality=water)
    report = {r.measure_name: tuple(r)[2:] for r in readings_reports.reading_quality_report(spark, tables).collect()}
    # rows, null_values, not_numeric, nan_values, repeat_rows, conflict_keys, out_of_span, slices
    assert report == {"wind": (12, 2, 1, 1, 3, 1, 1, 2), "ph": (5, 1, 0, 2, 2, 0, 0, 1)}


def test_conflicting_readings_are_shuffled_once(spark, base):
    plan = _plan(readings_reports.conflicting_readings(spark, base))
    assert sum("Exchange" in line for line in plan) == 1
