"""Event detection jobs over stored readings.

Each job takes the Spark session and the folder holding the tables, resolves its measure
through the catalog and returns a lazy DataFrame. The look-back filter sits on the raw time
column, so it reaches the parquet scan as a pushed filter.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.timefuncs import (day_start_ms, duration_label, elapsed_ms, epoch_micros,
                                           parse_duration, to_epoch_micros, ts_literal)
from tidewatch.functions.values import exact_count, exact_sum, exact_value, slot_to_double, unreadable_text
from tidewatch.operators.bins import bin_means, bin_minimums, bin_partials, rounded_mean
from tidewatch.operators.detectors import (bin_rates, daily_threshold_rollup, order_events,
                                           rate_events_from_minimums, sustained_bins,
                                           threshold_events_from_means)
from tidewatch.sources.catalog import Measure, load_catalog, resolve_measure
from tidewatch.sources.readings import filter_lookback, scan_measure
from tidewatch.sources.tables import read_readings

DEFAULT_AS_OF = "2026-01-01 00:00:00"

# The two rules the weekly job ships with: sustained high wind and rain bursts.
WIND_RULE = {"measure": "wind", "width": "1h", "lookback": "30d", "threshold": 20.0}
RAIN_RULE = {"measure": "rain", "width": "1h", "lookback": "365d", "threshold": 15.0,
             "scale": 0.01}


def lookback_bounds(as_of, lookback) -> tuple[int, int]:
    """``(as_of - lookback, as_of)`` in epoch microseconds, both inclusive."""
    hi = to_epoch_micros(as_of)
    return hi - parse_duration(lookback), hi


def _entry(spark: SparkSession, base: str, measure, catalog: DataFrame | None) -> Measure:
    if isinstance(measure, Measure):
        return measure
    return resolve_measure(catalog if catalog is not None else load_catalog(spark, base), measure)


def lookback_series(spark: SparkSession, base: str, measure, lookback, as_of,
                    catalog: DataFrame | None = None) -> DataFrame:
    """The measure's series restricted to the look-back ending at ``as_of`` (values may be
    null where unusable; the binning skips them)."""
    lo, hi = lookback_bounds(as_of, lookback)
    entry = _entry(spark, base, measure, catalog)
    return filter_lookback(scan_measure(spark, base, entry, usable_only=False), lo, hi)


def lookback_means(spark, base, measure, width, lookback, as_of, catalog=None) -> DataFrame:
    w = parse_duration(width)
    series = lookback_series(spark, base, measure, lookback, as_of, catalog)
    return bin_means(bin_partials(series, w, kinds=("mean",)))


def lookback_minimums(spark, base, measure, width, lookback, as_of, catalog=None) -> DataFrame:
    w = parse_duration(width)
    series = lookback_series(spark, base, measure, lookback, as_of, catalog)
    return bin_minimums(bin_partials(series, w, kinds=("min",)))


def threshold_events(spark: SparkSession, base: str, measure: str = "wind", width="1h",
                     lookback="30d", threshold: float = 20.0, as_of=DEFAULT_AS_OF,
                     catalog: DataFrame | None = None, below: bool = False) -> DataFrame:
    """Days on which a measure's bin mean stayed past a threshold for consecutive bins, in day order.

    Columns ``x`` (day start, epoch ms), ``y``, ``duration_ms``, ``event_parm1`` (whole days
    of the summed gap, 'NaN' when there is none) and ``event_parm2`` ('0').
    """
    means = lookback_means(spark, base, measure, width, lookback, as_of, catalog)
    return order_events(threshold_events_from_means(means, threshold, below=below))


def wind_sustained_events(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days on which hourly mean wind stayed above 20 mph over the last 30 days."""
    return threshold_events(spark, base, as_of=as_of, **WIND_RULE)


def low_threshold_events(spark: SparkSession, base: str, measure: str = "watertemp",
                         width="1h", lookback="365d", threshold: float | None = None,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days on which the bin mean stayed below a low threshold (default: the band's low end)."""
    catalog = load_catalog(spark, base)
    entry = resolve_measure(catalog, measure)
    limit = entry.band_low if threshold is None else threshold
    return threshold_events(spark, base, entry, width, lookback, limit, as_of, catalog,
                            below=True)


def sustained_bin_detail(spark: SparkSession, base: str, measure: str = "wind", width="1h",
                         lookback="30d", threshold: float = 20.0, as_of=DEFAULT_AS_OF
                         ) -> DataFrame:
    """Each qualifying bin with its previous mean and its gap to the previous qualifying bin."""
    means = lookback_means(spark, base, measure, width, lookback, as_of)
    return sustained_bins(means, threshold).select("slice", "bin_start", "avg_value",
                                                   "prev_avg_value", "gap_ms")


def per_slice_threshold_events(spark: SparkSession, base: str, measure: str = "wind",
                               width="1h", lookback="30d", threshold: float = 20.0,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Threshold events kept per slice and day instead of merged across slices."""
    means = lookback_means(spark, base, measure, width, lookback, as_of)
    daily = daily_threshold_rollup(sustained_bins(means, threshold), per_slice=True)
    return daily.select("slice", "x", "y", "duration_ms", "event_parm1", "n_bins")


def rate_events(spark: SparkSession, base: str, measure: str = "rain", width="1h",
                lookback="365d", threshold: float = 15.0, scale: float = 0.01,
                as_of=DEFAULT_AS_OF, catalog: DataFrame | None = None,
                falling: bool = False) -> DataFrame:
    """Per slice and day, the scaled sum of bin-minimum rises faster than a threshold.

    Columns ``slice``, ``x`` (day start, epoch ms), ``y``, ``event_parm1`` ('1') and
    ``event_parm2`` ('0'). With ``falling`` the falls faster than the threshold are kept and
    their sizes summed instead.
    """
    w = parse_duration(width)
    minimums = lookback_minimums(spark, base, measure, width, lookback, as_of, catalog)
    return rate_events_from_minimums(minimums, w, threshold, scale, falling=falling)


def rain_rate_events(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per station and day, the scaled sum of hourly rain rises faster than 15 per hour."""
    return rate_events(spark, base, as_of=as_of, **RAIN_RULE)


def falling_rate_events(spark: SparkSession, base: str, measure: str = "ec", width="1h",
                        lookback="30d", threshold: float = 1500.0, scale: float = 0.01,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per slice and day, the scaled sum of falls faster than a threshold (a freshwater pulse
    lowering conductivity, for example)."""
    return rate_events(spark, base, measure, width, lookback, threshold, scale, as_of,
                       falling=True)


def lookback_bin_rates(spark: SparkSession, base: str, measure: str = "rain", width="1h",
                       lookback="365d", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rate between consecutive existing bin minimums, before any threshold."""
    w = parse_duration(width)
    minimums = lookback_minimums(spark, base, measure, width, lookback, as_of)
    return bin_rates(minimums, w).select("slice", F.col("bin_start").alias("time"), "prev_time",
                                         "rate")


def shared_scan_bins(spark: SparkSession, base: str, specs: list[dict],
                     readings: DataFrame | None = None, counted: bool = False) -> DataFrame:
    """Bin partials for several detections on **one** reading table from a single scan.

    Each spec is ``{"key", "measure" (a Measure), "width", "lookback", "as_of", "kinds"}``.
    The scan keeps a reading when it falls in any spec's measure and look-back (the
    disjunction is pushed to parquet), tags it with every spec it belongs to, and one
    partial aggregation bins all specs at once. Returns ``rule_key, slice, bin_start`` and
    the partial columns; each detection then filters its own key.

    ``readings`` replaces the stored table. With ``counted`` bins without a usable value stay, and
    ``readings`` and ``unreadable`` count a bin's rows and those whose text is no number.
    """
    tables = {s["measure"].table_name for s in specs}
    if len(tables) != 1:
        raise ValueError("a shared scan covers one table")
    entry0 = specs[0]["measure"]
    if readings is None:
        readings = read_readings(spark, base, entry0.table_name)
    conds, tags, widths = [], [], {}
    for s in specs:
        lo, hi = lookback_bounds(s["as_of"], s["lookback"])
        cond = (F.col("measure_name") == s["measure"].stored_name) & \
            F.col("time").between(ts_literal(lo), ts_literal(hi))
        conds.append(cond)
        tags.append(F.when(cond, F.lit(s["key"])))
        widths[s["key"]] = parse_duration(s["width"])
    keep = conds[0]
    for c in conds[1:]:
        keep = keep | c
    slot = entry0.value_slot
    names = [s["measure"].stored_name for s in specs]
    if len(set(names)) == len(names):
        # Each reading belongs to at most one spec: tag it without a generator.
        tag = F.lit(None).cast("string")
        for c, s in zip(conds, specs):
            tag = F.when(c, F.lit(s["key"])).otherwise(tag)
    else:
        tag = F.explode(F.array_compact(F.array(*tags)))
    rows = (readings.where(keep)
            .select("slice", "time", slot_to_double(slot, slot).alias("value"),
                    *([unreadable_text(slot, slot).alias("unreadable")] if counted else []),
                    tag.alias("rule_key")))
    width = F.lit(None).cast("long")
    for key, w in widths.items():
        width = F.when(F.col("rule_key") == key, F.lit(w)).otherwise(width)
    us = epoch_micros("time")
    start = F.timestamp_micros(us - F.pmod(us, width))
    wants_mean = [s["key"] for s in specs if "mean" in s["kinds"]]
    wants_min = [s["key"] for s in specs if "min" in s["kinds"]]
    v = F.col("value")
    mean_v = F.when(F.col("rule_key").isin(wants_mean), v)
    aggs = [F.count(v).alias("value_count"),
            exact_sum(mean_v).alias("value_sum"),
            F.sum(mean_v).alias("value_dsum"),
            exact_count(mean_v).alias("exact_count"),
            F.min(F.when(F.col("rule_key").isin(wants_min), v)).alias("value_min")]
    if counted:
        aggs += [F.count(F.lit(1)).alias("readings"), F.sum(F.col("unreadable").cast("long")).alias("unreadable")]
    bins = rows.groupBy("rule_key", "slice", start.alias("bin_start")).agg(*aggs)
    return bins if counted else bins.where(F.col("value_count") > 0)


def rule_bins(spark: SparkSession, base: str, specs: list[dict], readings: DataFrame | None = None,
              counted: bool = False) -> DataFrame:
    """Bins of several rules on one reading table, each with what its detector needs."""
    for s in specs:
        if s["detector"] not in ("threshold", "rateofchange"):
            raise ValueError(f"unknown detector {s['detector']!r}")
    return shared_scan_bins(spark, base, [
        {**s, "kinds": ("mean",) if s["detector"] == "threshold" else ("min",)} for s in specs],
        readings, counted)


def per_rule(values: dict, otherwise=None) -> Column:
    """The value of the row's rule, as a column."""
    out = F.lit(otherwise)
    for k, v in values.items():
        out = F.when(F.col("rule_key") == k, F.lit(v)).otherwise(out)
    return out


def _is_threshold(specs: list[dict]) -> Column:
    keys = [s["key"] for s in specs if s["detector"] == "threshold"]
    return F.col("rule_key").isin(keys) if keys else F.lit(False)


def judged_bins(bins: DataFrame, specs: list[dict]) -> DataFrame:
    """Each rule's bins with ``level``, the number that must exceed the rule's threshold for a bin to
    count towards an event.

    For a sustained threshold it is the smaller of the bin's mean and that of the slice's previous
    existing bin; for a rate of change it is the rate since that bin. It is null for a slice's first bin.
    """
    is_thr = _is_threshold(specs)
    width = per_rule({s["key"]: parse_duration(s["width"]) for s in specs})
    w = Window.partitionBy("rule_key", "slice").orderBy("bin_start")
    staged = (bins.select("rule_key", "slice", "bin_start",
                          F.when(is_thr, rounded_mean()).alias("avg_value"), "value_min")
              .withColumn("prev_avg", F.lag("avg_value").over(w))
              .withColumn("prev_min", F.lag("value_min").over(w))
              .withColumn("prev_t", F.lag("bin_start").over(w)))
    steps = ((epoch_micros("bin_start") - epoch_micros("prev_t")) / width).cast("long")
    rate_exact = (exact_value("value_min") - exact_value("prev_min")) / steps
    rate = F.coalesce(rate_exact.cast("double"), (F.col("value_min") - F.col("prev_min")) / steps)
    staged = staged.withColumn("rate_exact", rate_exact).withColumn("rate", rate)
    return staged.withColumn("level", F.when(F.col("prev_t").isNotNull(), F.when(
        is_thr, F.least("avg_value", "prev_avg")).otherwise(F.col("rate"))))


def detect_rules(spark: SparkSession, base: str, specs: list[dict], version: int,
                 readings: DataFrame | None = None) -> DataFrame:
    """Event records of several rules on one reading table, in a single plan.

    Each spec is ``{"key", "measure" (Measure), "detector" ('threshold'|'rateofchange'),
    "width", "lookback", "as_of", "threshold", "scale", "event_type",
    "event_classification"}``. One scan and one partial aggregation bin every rule
    (``shared_scan_bins``); one window pass partitioned by ``(rule_key, slice)`` gives the
    previous bin of each rule's series; one roll-up groups the kept bins per rule and day
    (and slice, for rate rules). Rule parameters enter the plan as column expressions, so the
    plan does not grow a branch per rule.
    """
    return events_of_bins(rule_bins(spark, base, specs, readings), specs, version)


def events_of_bins(bins: DataFrame, specs: list[dict], version: int) -> DataFrame:
    """Event records of several rules from their bins (see ``detect_rules``)."""
    is_thr = _is_threshold(specs)
    w = Window.partitionBy("rule_key", "slice").orderBy("bin_start")
    kept = judged_bins(bins, specs).where(
        F.col("level") > per_rule({s["key"]: float(s["threshold"]) for s in specs}))
    kept = kept.withColumn("gap_ms", F.when(is_thr, elapsed_ms(
        F.col("bin_start"), F.lag("bin_start").over(w))))
    slice_key = F.when(~is_thr, F.col("slice"))
    daily = (kept.groupBy("rule_key", slice_key.alias("slice"),
                          day_start_ms("bin_start").alias("x"))
             .agg(F.sum(F.col("avg_value").cast("decimal(30,2)")).alias("_mean_sum"),
                  F.count("avg_value").alias("_mean_n"),
                  F.sum("gap_ms").alias("duration_ms"),
                  F.sum("rate_exact").alias("_rate_sum"),
                  F.count("rate_exact").alias("_rate_exact_n"),
                  F.count("rate").alias("_rate_n"),
                  F.sum("rate").alias("_rate_dsum")))
    # A scale of 0 is a scale; only a missing one has the default.
    scales = {s["key"]: 0.01 if s.get("scale") is None else float(s["scale"])
              for s in specs if s["detector"] != "threshold"}
    scale_dec = per_rule({key: Decimal(repr(scale)) for key, scale in scales.items()})
    scale_dbl = per_rule(scales)
    rate_y = F.when(F.col("_rate_exact_n") == F.col("_rate_n"),
                    (F.col("_rate_sum") * scale_dec).cast("double")) \
        .otherwise(F.col("_rate_dsum") * scale_dbl)
    mean_y = F.col("_mean_sum").cast("double") / F.col("_mean_n")
    return daily.select(
        per_rule({s["key"]: s["event_type"] for s in specs}).alias("event_type"),
        per_rule({s["key"]: s["event_classification"] for s in specs})
        .alias("event_classification"),
        F.when(is_thr, duration_label("duration_ms")).otherwise(F.lit("1")).alias("event_parm1"),
        F.lit("0").alias("event_parm2"),
        F.col("slice"),
        per_rule({s["key"]: s["measure"].stored_name for s in specs}).alias("measure_name"),
        F.when(is_thr, mean_y).otherwise(rate_y).alias("measure_value"),
        F.timestamp_millis("x").alias("time"),
        F.lit(int(version)).cast("long").alias("version"),
        F.col("rule_key"))
