"""The configured detection rules: how they are read, checked, run together and held back.

A rule's parameters come from the rules table, its measure from the catalog; both are configuration of a
few rows. Rules on the same reading table are always detected together, from one scan of it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewatch.functions.timefuncs import parse_duration, to_epoch_micros
from tidewatch.plans.detection import DEFAULT_AS_OF, detect_rules, events_of_bins, lookback_bounds, rule_bins
from tidewatch.session import new_run_dir
from tidewatch.sinks.event_table import EventLog
from tidewatch.sources.catalog import catalog_entries, load_catalog, resolve_measure
from tidewatch.sources.tables import EVENT_RECORDS, read_table

RULE_EVENTS = StructType(EVENT_RECORDS.fields + [StructField("rule_id", LongType())])


def enabled_rules(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> list[dict]:
    """What the detectors need to know of every enabled rule, in the order of their ids.

    A rule naming a measure missing from the catalog, an unknown detector or a duration that does not
    parse is rejected.
    """
    catalog = catalog_entries(load_catalog(spark, base))
    rules = []
    for rule in read_table(spark, base, "detection_rules").where("enabled").orderBy("rule_id").collect():
        for duration in (rule.bin_width, rule.lookback):
            parse_duration(duration, units=("m", "h", "d"))
        if rule.detector not in ("threshold", "rateofchange"):
            raise ValueError(f"rule {rule.rule_id}: unknown detector {rule.detector!r}")
        rules.append({"key": str(rule.rule_id), "measure": resolve_measure(catalog, rule.measure),
                      "detector": rule.detector, "width": rule.bin_width, "lookback": rule.lookback,
                      "as_of": as_of, "threshold": rule.threshold,
                      "scale": 0.01 if rule.rate_scale is None else rule.rate_scale,
                      "event_type": rule.event_type, "event_classification": rule.event_classification})
    return rules


def for_each_table(rules: list[dict], made: Callable[[str, list[dict]], DataFrame]) -> DataFrame | None:
    """The union of what is made of each reading table and the rules on it; None without rules."""
    out = None
    for table in sorted({r["measure"].table_name for r in rules}):
        part = made(table, [r for r in rules if r["measure"].table_name == table])
        out = part if out is None else out.unionByName(part)
    return out


def with_rule_id(df: DataFrame) -> DataFrame:
    return df.withColumn("rule_id", F.col("rule_key").cast("long")).drop("rule_key")


def rule_events(spark: SparkSession, base: str, rules: list[dict], version: int,
                readings: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """Event records of the given rules, tagged with ``rule_id``; ``readings`` may replace stored tables."""
    found = for_each_table(rules, lambda table, some: with_rule_id(
        detect_rules(spark, base, some, version, readings and readings(table))))
    return spark.createDataFrame([], RULE_EVENTS) if found is None else found


def version_of(as_of) -> int:
    """The version of a run: its ``as_of`` in epoch milliseconds."""
    return to_epoch_micros(as_of) // 1000


def rule_table(spark: SparkSession, rules: list[dict]) -> DataFrame:
    """The rules as a small table, to join results with."""
    rows = []
    for r in rules:
        lo, hi = lookback_bounds(r["as_of"], r["lookback"])
        m = r["measure"]
        rows.append((int(r["key"]), m.measure, m.stored_name, r["detector"], r["event_type"],
                     r["event_classification"], float(r["threshold"]), lo, hi, m.title, m.units,
                     m.chart_low, m.chart_high))
    return spark.createDataFrame(
        rows, "rule_id long, measure string, measure_name string, detector string, event_type string, "
              "event_classification string, threshold double, from_us long, to_us long, title string, "
              "units string, chart_low double, chart_high double")


def _written(spark: SparkSession, events: DataFrame, version: int, path: str) -> tuple[DataFrame, float, float]:
    """Write tagged records, then commit them to the event log from storage: detection runs once."""
    start = time.time()
    events.write.mode("overwrite").parquet(f"{path}/records")
    records = spark.read.schema(RULE_EVENTS).parquet(f"{path}/records")
    # Other jobs may share the log and the version.
    EventLog(spark, f"{path}/events").append(records, run=f"rules-{version}", publish=True)
    return records, start, time.time()


def rule_driven_detection(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                          version: int | None = None, path: str | None = None,
                          write: bool = True) -> DataFrame:
    """Run every enabled detection rule and return the union of its event records.

    Records are written to the event log with the versioned upsert unless ``write`` is false.
    """
    version = version_of(as_of) if version is None else int(version)
    events = rule_events(spark, base, enabled_rules(spark, base, as_of), version)
    if not write:
        return events.select(*RULE_EVENTS.fieldNames())
    return _written(spark, events, version, path or new_run_dir(spark, "rule_driven_detection"))[0]


def rule_run_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, version: int | None = None,
                     path: str | None = None) -> DataFrame:
    """Per enabled rule, the records that one run prepared and wrote, with the time of the write."""
    version = version_of(as_of) if version is None else int(version)
    rules = enabled_rules(spark, base, as_of)
    records, start, end = _written(spark, rule_events(spark, base, rules, version), version,
                                   path or new_run_dir(spark, "rule_run_summary"))
    counts = records.groupBy("rule_id").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0))
    at = [datetime.fromtimestamp(t, tz=timezone.utc) for t in (start, end)]
    return rule_table(spark, rules).join(counts, "rule_id", "left").select(
        "rule_id", "measure", "event_type", "event_classification", n.alias("ingested"), n.alias("processed"),
        F.lit(at[0]).alias("start_time"), F.lit(at[1]).alias("end_time"),
        F.lit(int((end - start) * 1000)).cast("long").alias("processing_ms"))


class UnreadableReadings(ValueError):
    """A strict run met text that is no number. ``rule_ids`` names the rules that were held back."""

    def __init__(self, rule_ids: list[int]):
        super().__init__(f"text that is no number in the look-back of rules {', '.join(map(str, rule_ids))}")
        self.rule_ids = rule_ids


def strict_rule_run(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, version: int | None = None,
                    path: str | None = None, strict: bool = False) -> DataFrame:
    """Run every enabled rule, but hold back those whose look-back holds text that is no number.

    Readings are validated while they are binned, in the same scan. Rules that pass write their records;
    a rule that fails writes nothing and does not stop the others. Returns per rule its readings, the
    unreadable ones among them, whether it passed and the records written. With ``strict`` the run ends in
    ``UnreadableReadings`` if any rule failed, after the others were written.
    """
    version = version_of(as_of) if version is None else int(version)
    path = path or new_run_dir(spark, "strict_rule_run")
    rules = enabled_rules(spark, base, as_of)
    counts, events = {}, []
    for table in sorted({r["measure"].table_name for r in rules}):
        some = [r for r in rules if r["measure"].table_name == table]
        # Bins are written, as they are read twice: to see which rules pass, and to detect.
        rule_bins(spark, base, some, counted=True).write.mode("overwrite").parquet(f"{path}/bins/{table}")
        bins = spark.read.parquet(f"{path}/bins/{table}")
        for row in bins.groupBy("rule_key").agg(F.sum("readings").alias("readings"),
                                                F.sum("unreadable").alias("unreadable")).collect():
            counts[row.rule_key] = (row.readings, row.unreadable)
        passing = [r for r in some if not counts.get(r["key"], (0, 0))[1]]
        if passing:
            usable = bins.where((F.col("value_count") > 0) & F.col("rule_key").isin([r["key"] for r in passing]))
            events.append(with_rule_id(events_of_bins(usable, passing, version)))
    found = spark.createDataFrame([], RULE_EVENTS)
    for part in events:
        found = found.unionByName(part)
    records, _, _ = _written(spark, found, version, path)
    written = {r.rule_id: r["count"] for r in records.groupBy("rule_id").count().collect()}
    report = [(int(r["key"]), r["measure"].measure, *counts.get(r["key"], (0, 0)),
               not counts.get(r["key"], (0, 0))[1], written.get(int(r["key"]), 0)) for r in rules]
    failed = [row[0] for row in report if not row[4]]
    if strict and failed:
        raise UnreadableReadings(failed)
    return spark.createDataFrame(report, "rule_id long, measure string, readings long, unreadable long, "
                                         "passed boolean, written long")


def covered(events: DataFrame, rules: DataFrame) -> Column:
    """Whether a rule of ``rules`` could report an event on the day of a joined row of ``events``."""
    return ((events["event_type"] == rules["event_type"])
            & (events["event_classification"] == rules["event_classification"])
            & (events["measure_name"] == rules["measure_name"])
            & F.unix_micros(events["time"]).between(rules["from_us"], rules["to_us"]))
