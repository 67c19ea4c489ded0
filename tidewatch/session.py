"""Spark session settings and the shared folders jobs write to.

All readings are in UTC. Every computation of bins and days in this library works on
epoch microseconds, so results do not depend on the session time zone; the session zone is
still pinned to UTC so that timestamps print as the devices stamped them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_KEY = "spark.sql.warehouse.dir"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tidewatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured for these jobs: UTC, ANSI casts, adaptive execution, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage write there. It is read from the session; when it is unset (a
    laptop or a test) a folder under the warehouse is used and registered.
    """
    sc = spark.sparkContext
    registered = sc.getCheckpointDir()
    if registered:
        return str(registered)
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return str(configured)
    chosen = os.path.join(_strip_scheme(spark.conf.get(WAREHOUSE_KEY)), "_checkpoints")
    sc.setCheckpointDir(chosen)
    return chosen


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a folder of its own below the checkpoint folder and read it back."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by the packaged jobs: the warehouse of the session."""
    return os.path.join(_strip_scheme(spark.conf.get(WAREHOUSE_KEY)), "tidewatch")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a packaged job under the output root."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
