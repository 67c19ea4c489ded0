"""Streaming jobs equal their batch counterparts, across a stop and restart."""

from __future__ import annotations

import itertools
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tidewatch.functions.timefuncs import parse_duration
from tidewatch.operators.bins import bin_avg
from tidewatch.plans import detection, jobs, rules
from tidewatch.sources.tables import read_table
from tidewatch.streaming import alerts
from tidewatch.streaming.retention import superseded_folders


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def split_into_files(spark, df, folder: str, parts: int, order_col: str | None = None) -> list[str]:
    """Write ``df`` as ``parts`` separate parquet files, in arrival order; return the files."""
    staged = df
    if order_col:
        staged = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    else:
        staged = df.withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int") + 1)
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part-{p:03d}"
        staged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(paths, target: str) -> None:
    """Make written files appear in the stream folder (an atomic rename per file)."""
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.rename(os.path.join(p, f), os.path.join(target, f"{os.path.basename(p)}-{f}"))


def test_alert_board_across_restarts(spark, base, tmp_dir):
    sources = {}
    for table in ("weather_data", "temp_logger", "water_quality"):
        staged = split_into_files(spark, read_table(spark, base, table), f"{tmp_dir}/staged-{table}", 2, "measure_name")
        sources[table] = f"{tmp_dir}/{table}"
        arrive(staged[:1], sources[table])
        staged[:1] = []
        sources[f"{table}-rest"] = staged
    places = {"checkpoint": f"{tmp_dir}/ckpt", "path": f"{tmp_dir}/out"}
    alerts.live_rule_alerts(spark, base, "2025-12-31 00:00:00", sources, **places)
    for table in ("weather_data", "temp_logger", "water_quality"):
        arrive(sources.pop(f"{table}-rest"), sources[table])
    board = {(r.rule_id, r.slice): r for r in alerts.live_rule_alerts(spark, base, sources=sources, **places).collect()}
    wanted = {}
    for rule in rules.enabled_rules(spark, base):
        if rule["detector"] == "threshold":
            series = detection.lookback_series(spark, base, rule["measure"], rule["lookback"], rule["as_of"]).where(
                "time < '2026-01-01'")
            for r in bin_avg(series, parse_duration(rule["width"])).orderBy("bin_start").collect():
                wanted.setdefault((int(rule["key"]), r.slice, rule["threshold"]), []).append((r.bin_start, r.avg_value))
    assert len(board) == len(wanted)
    for (rule_id, sensor, threshold), bins in wanted.items():
        run = list(itertools.takewhile(lambda b: b[1] > threshold, reversed(bins)))
        row = board[rule_id, sensor]
        assert (row.last_bin, row.last_mean, row.n_above, row.alert) == (*bins[-1], len(run), len(run) >= 2)
        assert (row.since, row.peak) == ((run[-1][0], max(v for _, v in run)) if run else (None, None))
