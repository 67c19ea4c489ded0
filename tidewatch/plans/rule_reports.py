"""Reports on the detection rules: what they would find at other thresholds, where stored events no longer
hold, which events rest on faulty readings, and which days saw neither events nor readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.timefuncs import (MICROS_PER_DAY, epoch_ms, parse_duration, to_epoch_micros, utc_date)
from tidewatch.functions.values import slot_to_double
from tidewatch.plans.detection import DEFAULT_AS_OF, judged_bins, per_rule, rule_bins
from tidewatch.plans.rules import (covered, enabled_rules, for_each_table, rule_driven_detection, rule_events,
                                   rule_table, version_of, with_rule_id)
from tidewatch.sinks.event_table import EVENT_DAY_KEY, current_view
from tidewatch.sources.tables import VALUE_SLOTS, read_readings, read_table

# Values that a device sends when it is at fault, by measure, compared as numbers.
FAULT_VALUES = {
    "watertemp": [-196.6, 185.0], "waterlight": [54612.0], "watertemprt": [-40.0],
    "tds": [0.0, -1.0], "salinity": [0.0, -1.0], "ec": [0.0, -1.0],
}
WEATHER_FAULT_VALUES = [999.9, -9999.0]


def _judged(spark: SparkSession, base: str, rules: list[dict]) -> DataFrame | None:
    return for_each_table(rules, lambda table, some: judged_bins(rule_bins(spark, base, some), some))


def rule_threshold_sweep(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                         factors=(0.5, 0.75, 1.0, 1.25, 1.5)) -> DataFrame:
    """How many events each enabled rule would report at its threshold times each factor.

    Readings are binned once for all factors. A day has an event at a threshold just when the highest
    level of its bins exceeds it, so a few numbers per day answer every factor.
    """
    rules = enabled_rules(spark, base, as_of)
    tried = spark.createDataFrame(
        [(r["key"], float(f), r["measure"].measure, float(r["threshold"]) * float(f)) for r in rules for f in factors],
        "rule_key string, factor double, measure string, threshold double")
    counts = [F.lit(0).cast("long").alias(c) for c in ("events", "days", "slices")]
    judged = _judged(spark, base, rules)
    if judged is None:
        return with_rule_id(tried.select("*", *counts)).select("rule_id", *tried.columns[1:], "events", "days", "slices")
    by_slice = [r["key"] for r in rules if r["detector"] == "rateofchange"]
    days = judged.where(F.col("level").isNotNull()).groupBy(
        "rule_key", F.when(F.col("rule_key").isin(by_slice), F.col("slice")).alias("slice"),
        utc_date("bin_start").alias("day")).agg(F.max("level").alias("level"))
    hit = F.col("level") > F.col("threshold")
    found = tried.join(days, "rule_key", "left").groupBy("rule_key", "factor", "measure", "threshold").agg(
        F.count(F.when(hit, 1)).alias("events"), F.countDistinct(F.when(hit, F.col("day"))).alias("days"),
        F.countDistinct(F.when(hit, F.col("slice"))).alias("slices"))
    return with_rule_id(found).select("rule_id", "factor", "measure", "threshold", "events", "days", "slices")


def _compared(one: Column, other: Column, only_one: str, only_other: str, unequal: str, equal: str) -> Column:
    """How two values relate; values count as equal within a relative 1e-9."""
    apart = F.abs(one - other) > 1e-9 * F.greatest(F.abs(one), F.abs(other))
    return (F.when(other.isNull(), only_one).when(one.isNull(), only_other).when(apart, unequal).otherwise(equal))


def event_table_reconcile(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored event days against what the readings support at ``as_of``, to retract, correct or add events.

    Only days that an enabled rule covers are compared: an event of a rule that is off, or from before the
    look-back, is not unsupported just because nothing looks for it. The stored events stay as they are.
    """
    rules = enabled_rules(spark, base, as_of)
    ranges = rule_table(spark, rules)
    stored = current_view(read_table(spark, base, "event_history"), EVENT_DAY_KEY)
    found = rule_events(spark, base, rules, version_of(as_of))
    nothing = F.lit(None).cast("double")
    sides = stored.select(*EVENT_DAY_KEY, F.col("measure_value").alias("stored_value"), nothing.alias("found_value")).union(
        found.select(*EVENT_DAY_KEY, nothing, F.col("measure_value")))
    sides = sides.join(ranges, covered(sides, ranges), "left_semi")
    days = sides.groupBy(*EVENT_DAY_KEY).agg(F.max("stored_value").alias("stored_value"),
                                             F.max("found_value").alias("found_value"))
    status = _compared(F.col("stored_value"), F.col("found_value"), "unsupported", "missing", "changed", "confirmed")
    return days.select(*EVENT_DAY_KEY, status.alias("status"), "stored_value", "found_value")


def without_faults(readings: DataFrame, table: str, rules: list[dict]) -> DataFrame:
    """Readings of the rules' measures without fault values, and equal rows once."""
    slot = VALUE_SLOTS[table]
    value = slot_to_double(slot, slot)
    faulty = F.lit(False)
    for measure in {r["measure"] for r in rules}:
        faults = WEATHER_FAULT_VALUES if table == "weather_data" else FAULT_VALUES.get(measure.measure, [])
        faulty = faulty | ((F.col("measure_name") == measure.stored_name) & F.coalesce(value.isin(faults), F.lit(False)))
    return readings.where(~faulty).distinct()


def faulty_event_audit(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Reported events against those that the readings give without fault values and repeated rows.

    An event may rest on them alone, be distorted or be hidden by them. The event table stays as it is.
    """
    rules, version = enabled_rules(spark, base, as_of), version_of(as_of)

    def clean(table: str) -> DataFrame:
        return without_faults(read_readings(spark, base, table), table,
                              [r for r in rules if r["measure"].table_name == table])

    nothing = F.lit(None).cast("double")
    key = ["rule_id", "slice", "time"]
    sides = rule_events(spark, base, rules, version).select(
        *key, F.col("measure_value").alias("reported_value"), nothing.alias("clean_value")).union(
        rule_events(spark, base, rules, version, clean).select(*key, nothing, F.col("measure_value")))
    events = sides.groupBy(*key).agg(F.max("reported_value").alias("reported_value"),
                                     F.max("clean_value").alias("clean_value"))
    status = _compared(F.col("reported_value"), F.col("clean_value"), "false", "hidden", "distorted", "sound")
    return events.join(rule_table(spark, rules).select("rule_id", "measure"), "rule_id").select(
        *key, "measure", status.alias("status"), "reported_value", "clean_value")


def event_chart_series(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per rule and slice, its events in day order with the highest and the lowest, ready to draw.

    A series holds at most one point per day of the look-back.
    """
    events = rule_driven_detection(spark, base, as_of, write=False)
    x, y = epoch_ms("time"), F.col("measure_value")
    point = F.struct(x.alias("x"), y.alias("y"), "event_parm1", "event_parm2")
    series = events.groupBy("rule_id", "slice").agg(
        F.sort_array(F.collect_list(point)).alias("points"),
        F.min_by(F.struct(x.alias("x"), y.alias("y")), F.struct(-y, x)).alias("high"),
        F.min_by(F.struct(x.alias("x"), y.alias("y")), F.struct(y, x)).alias("low"))
    return series.join(rule_table(spark, enabled_rules(spark, base, as_of)), "rule_id").select(
        "rule_id", "slice", "measure", "title", "units", "chart_low", "chart_high", "points",
        F.col("high.x").alias("high_x"), F.col("high.y").alias("high_y"),
        F.col("low.x").alias("low_x"), F.col("low.y").alias("low_y"))


def event_calendar(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For every rule, device and day of the look-back: an event, calm, or nothing to judge.

    A device's first bin in the look-back has none before it to compare with, so it is not judged.
    """
    rules = enabled_rules(spark, base, as_of)
    judged = _judged(spark, base, rules)
    if judged is None:
        return spark.createDataFrame([], "rule_id long, slice string, day date, measure string, bins long, "
                                         "hits long, status string")
    hit = F.col("level") > per_rule({r["key"]: float(r["threshold"]) for r in rules})
    days = judged.groupBy("rule_key", "slice", utc_date("bin_start").alias("day")).agg(
        F.count("prev_t").alias("bins"), F.count(F.when(hit, 1)).alias("hits"))
    end = to_epoch_micros(as_of)
    first = per_rule({r["key"]: (end - parse_duration(r["lookback"])) // MICROS_PER_DAY for r in rules})
    every = F.sequence(F.date_from_unix_date(first.cast("int")),
                       F.date_from_unix_date(F.lit((end - 1) // MICROS_PER_DAY).cast("int")))
    none = F.lit(None).cast("long")
    calendar = days.select("rule_key", "slice").distinct().select(
        "rule_key", "slice", F.explode(every).alias("day"), none.alias("bins"), none.alias("hits"), F.lit(True).alias("shown"))
    filled = calendar.union(days.select("*", F.lit(None).cast("boolean"))).groupBy("rule_key", "slice", "day").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("bins", "hits")], F.max("shown").alias("shown")).where("shown")
    status = F.when(F.col("hits") > 0, "event").when(F.col("bins") > 0, "calm").otherwise("unobserved")
    return with_rule_id(filled).join(rule_table(spark, rules).select("rule_id", "measure"), "rule_id").select(
        "rule_id", "slice", "day", "measure", "bins", "hits", status.alias("status"))
