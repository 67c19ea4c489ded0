"""The scheduled detect-and-write jobs and the event-table jobs around them.

``weekly_event_detection`` is the scheduled job: it runs the two shipped rules over their
look-backs, writes versioned event records to the event log and reports a run summary.
The other jobs merge records into an event history, publish its current view, rerun the
look-back idempotently, replay a year of weekly runs, compare two runs, or run every
configured rule.

Jobs that write take a ``path`` for their event log; the packaged entry points give each call
a fresh folder under the session's warehouse.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType, TimestampType)

from tidewatch.plans.detection import DEFAULT_AS_OF, RAIN_RULE, WIND_RULE, detect_rules
from tidewatch.plans.rules import rule_driven_detection, version_of
from tidewatch.session import new_run_dir
from tidewatch.sinks.event_table import EVENT_DAY_KEY, EventLog
from tidewatch.sources.catalog import catalog_entries, load_catalog, resolve_measure
from tidewatch.sources.tables import EVENT_KEY, read_table

# Labels of the two shipped rules, as written on their events.
SHIPPED_RULES = [
    {"event_type": "threshold", "event_classification": "high", **WIND_RULE},
    {"event_type": "rateofchange", "event_classification": "high", **RAIN_RULE},
]


def shipped_records(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                    version: int | None = None) -> DataFrame:
    """Event records of both shipped rules at ``as_of`` (sustained wind, rain bursts).

    Both rules read the weather table, so they are detected together in one plan with one
    scan of it (see ``detect_rules``).
    """
    version = version_of(as_of) if version is None else int(version)
    catalog = catalog_entries(load_catalog(spark, base))
    specs = []
    for rule in SHIPPED_RULES:
        detector = "threshold" if rule["event_type"] == "threshold" else "rateofchange"
        specs.append({**rule, "key": rule["measure"], "detector": detector, "as_of": as_of,
                      "measure": resolve_measure(catalog, rule["measure"])})
    return detect_rules(spark, base, specs, version).drop("rule_key")


RUN_SUMMARY_SCHEMA = StructType([
    StructField("event_type", StringType()),
    StructField("measure_name", StringType()),
    StructField("ingested", LongType()),
    StructField("processed", LongType()),
    StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()),
    StructField("processing_ms", LongType()),
])


def detect_and_write(spark: SparkSession, base: str, path: str, as_of=DEFAULT_AS_OF,
                     version: int | None = None, seed: DataFrame | None = None,
                     key: list[str] | None = None):
    """Run both shipped rules, commit their records and the new current view to the log at ``path``.

    Returns ``(log, run, summary)``. The records are materialised once by the write; the
    prepared count is taken from the same write, and a failed write raises.
    """
    version = version_of(as_of) if version is None else int(version)
    records = shipped_records(spark, base, as_of, version)
    log = EventLog(spark, path, seed=seed, key=key)
    pairs = [("threshold", "wind"), ("rateofchange", "rain")]
    summary = log.append(records, run=str(version), count_by=pairs, publish=True)
    return log, str(version), summary


def summary_frame(spark: SparkSession, summary) -> DataFrame:
    """One row per shipped rule: records prepared and written, write start, end and time."""
    start = datetime.fromtimestamp(summary.start_time, tz=timezone.utc)
    end = datetime.fromtimestamp(summary.end_time, tz=timezone.utc)
    rows = [(etype, mname, n, n, start, end, summary.processing_ms)
            for (etype, mname), n in summary.counts.items()]
    return spark.createDataFrame(rows, RUN_SUMMARY_SCHEMA)


def weekly_event_detection(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                           version: int | None = None, path: str | None = None) -> DataFrame:
    """The scheduled job. Returns exactly the records it wrote (read back from the log).

    Beside the log it writes the current view and the run summary
    (``summary``: per shipped rule, records prepared and written, start, end and time).
    """
    path = path or new_run_dir(spark, "weekly_event_detection")
    log, run, summary = detect_and_write(spark, base, path, as_of, version)
    summary_frame(spark, summary).write.mode("overwrite").parquet(f"{path}/summary")
    return log.read_run(run)


def run_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, version: int | None = None,
                path: str | None = None) -> DataFrame:
    """Summary of one scheduled run: per shipped rule, records prepared and written, with the
    start, end and elapsed time of the write."""
    path = path or new_run_dir(spark, "run_summary")
    _, _, summary = detect_and_write(spark, base, path, as_of, version)
    return summary_frame(spark, summary)


def event_current_view(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The current state of the stored event history, written as a compacted table."""
    path = path or new_run_dir(spark, "event_current_view")
    log = EventLog(spark, path, seed=read_table(spark, base, "event_history"))
    return log.publish_current()


def event_table_upsert(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                       version: int | None = None, path: str | None = None) -> DataFrame:
    """Merge the weekly records at ``as_of`` into the event history; publish the current view."""
    path = path or new_run_dir(spark, "event_table_upsert")
    history = read_table(spark, base, "event_history")
    log, _, _ = detect_and_write(spark, base, path, as_of, version, seed=history)
    return log.read_current()


def event_day_upsert(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                     version: int | None = None, path: str | None = None) -> DataFrame:
    """Merge the weekly records at ``as_of`` into the event history, one current row per event day.

    A run that labels a day with another duration replaces the day's row instead of adding one. The log
    keeps every row.
    """
    path = path or new_run_dir(spark, "event_day_upsert")
    history = read_table(spark, base, "event_history")
    log, _, _ = detect_and_write(spark, base, path, as_of, version, seed=history, key=EVENT_DAY_KEY)
    return log.read_current()


def rolling_refresh(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                    path: str | None = None) -> DataFrame:
    """Recompute both look-backs at ``as_of`` (version = as_of in ms) and upsert.

    Rerunning with the same ``as_of`` rewrites the same log partition with the same rows, so
    the log and the current view stay the same.
    """
    return event_table_upsert(spark, base, as_of, version_of(as_of),
                              path or new_run_dir(spark, "rolling_refresh"))


def records_without_version(spark: SparkSession, base: str, as_of) -> DataFrame:
    return shipped_records(spark, base, as_of).drop("version")


def as_of_run_diff(spark: SparkSession, base: str, as_of_a="2025-12-25 00:00:00",
                   as_of_b=DEFAULT_AS_OF) -> DataFrame:
    """Event keys new, vanished or re-valued between the weekly runs at two ``as_of``.

    Both runs are detected in full; a null-safe full outer join on the event key pairs them.
    """
    def side(as_of, tag):
        recs = records_without_version(spark, base, as_of)
        return recs.select(*[F.col(c).alias(f"{c}_{tag}") for c in EVENT_KEY],
                           F.col("measure_value").alias(f"value_{tag}"),
                           F.lit(True).alias(f"in_{tag}"))

    a, b = side(as_of_a, "a"), side(as_of_b, "b")
    cond = [F.col(f"{c}_a").eqNullSafe(F.col(f"{c}_b")) for c in EVENT_KEY]
    joined = a.join(b, cond, "full_outer")
    key_cols = [F.when(F.col("in_a"), F.col(f"{c}_a")).otherwise(F.col(f"{c}_b")).alias(c)
                for c in EVENT_KEY]
    in_a, in_b = F.col("in_a").isNotNull(), F.col("in_b").isNotNull()
    status = (F.when(in_a & ~in_b, "only_a").when(in_b & ~in_a, "only_b")
              .when(~F.col("value_a").eqNullSafe(F.col("value_b")), "changed"))
    return (joined.select(*key_cols, status.alias("status"), "value_a", "value_b")
            .where(F.col("status").isNotNull()))


def attach_metadata(events: DataFrame, catalog: DataFrame, on: str = "measure") -> DataFrame:
    """Carry each event's measure metadata (units, title, band, chart range) with it.

    The catalog is configuration of a few rows, which Spark broadcasts once it has seen its size.
    """
    meta = catalog.select("measure", "units", "title", "band_low", "band_high", "chart_low",
                          "chart_high")
    if on != "measure":
        meta = meta.withColumnRenamed("measure", on)
    return events.join(meta, on, "left")


def events_with_metadata(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                         version: int | None = None) -> DataFrame:
    """Each rule's events with its measure's units, title, band and chart range."""
    events = rule_driven_detection(spark, base, as_of, version, write=False)
    rules = read_table(spark, base, "detection_rules").select("rule_id", "measure")
    tagged = events.join(rules, "rule_id", "left")
    return (attach_metadata(tagged, load_catalog(spark, base))
            .select("rule_id", "slice", "time", "event_parm1", "measure_value", "measure",
                    "units", "title", "band_low", "band_high", "chart_low", "chart_high"))


def storm_days(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days with both a sustained-wind event and at least one rain-burst event."""
    from tidewatch.plans.detection import rain_rate_events, wind_sustained_events
    wind = wind_sustained_events(spark, base, as_of).select(
        "x", F.col("y").alias("wind_y"), F.col("event_parm1").alias("wind_parm1"))
    rain = (rain_rate_events(spark, base, as_of).groupBy("x")
            .agg(F.sum("y").alias("rain_y"), F.count(F.lit(1)).alias("rain_slices")))
    return wind.join(rain, "x", "inner").select("x", "wind_y", "wind_parm1", "rain_y",
                                                "rain_slices")

