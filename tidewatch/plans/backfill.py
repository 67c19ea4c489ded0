"""Replay of the weekly detect-and-upsert over a whole schedule of runs, in one Spark plan.

Running the weekly job once per ``as_of`` would scan and bin the same readings again for
every run: a 365-day look-back replayed weekly reads each rain reading 52 times. Instead the
series is binned and detected **once**, and only what a detector keeps (qualifying bins,
rates above the threshold) is handed to the runs whose look-back holds it. The hand-over is
an ``explode`` over a computed range of run numbers, so its size is the number of kept items
times the runs that see each one, never the number of bins times runs.

Why one global pass gives every run's answer. Run ``k`` keeps readings with
``as_of_k - lookback <= time <= as_of_k``. When the schedule start, the step and the look-back
are whole bins, a run sees whole bins from ``as_of_k - lookback`` to ``as_of_k - width`` and,
at its end, the *edge piece* of the bin starting at ``as_of_k``: only the readings stamped
exactly at ``as_of_k``. Inside a run the previous existing bin of a bin is its global previous
bin when that lies in the run, and none otherwise; the previous qualifying bin likewise. So:

* a bin that qualifies globally (it and its global previous bin are above the threshold)
  qualifies in exactly the runs that contain both; its gap is the global gap in the runs that
  also contain the previous qualifying bin's own previous bin, and null in the others;
* a rate between a bin and its global previous bin belongs to the runs that contain both;
* each run's edge piece is detected against the last whole bin before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.timefuncs import (bin_time, day_start_ms, duration_label, epoch_micros,
                                           parse_duration, to_epoch_micros, ts_literal)
from tidewatch.functions.values import exact_value
from tidewatch.operators.bins import partial_aggregates, rounded_mean
from tidewatch.plans.jobs import SHIPPED_RULES
from tidewatch.session import new_run_dir
from tidewatch.sinks.event_table import EventLog
from tidewatch.sources.catalog import catalog_entries, load_catalog, resolve_measure
from tidewatch.sources.readings import scan_measure
from tidewatch.sources.tables import read_table

RUN = "run_k"


def schedule(first, last, every) -> tuple[int, int, int]:
    """``(first_us, step_us, n_runs)`` of runs at ``first + k * every`` up to ``last``."""
    first_us, last_us, step = to_epoch_micros(first), to_epoch_micros(last), parse_duration(every)
    if last_us < first_us:
        return first_us, step, 0
    return first_us, step, (last_us - first_us) // step + 1


class Schedule:
    """Run arithmetic: which runs hold a bin, as column expressions on epoch microseconds."""

    def __init__(self, first: int, step: int, n: int, width: int, lookback: int):
        for name, value in (("schedule start", first), ("step", step), ("look-back", lookback)):
            if value % width:
                raise ValueError(f"the {name} must be a whole number of bin widths")
        self.first, self.step, self.n, self.width, self.lookback = first, step, n, width, lookback

    def first_run_ending_after(self, micros: Column) -> Column:
        """The smallest k with ``as_of_k >= micros``."""
        return F.greatest(F.ceil((micros - F.lit(self.first)) / F.lit(self.step)).cast("long"),
                          F.lit(0).cast("long"))

    def last_run_holding(self, micros: Column) -> Column:
        """The largest k whose look-back still holds ``micros`` (``as_of_k - L <= micros``)."""
        return F.least(F.floor((micros + F.lit(self.lookback) - F.lit(self.first)) /
                               F.lit(self.step)).cast("long"), F.lit(self.n - 1).cast("long"))

    def as_of(self, k: Column) -> Column:
        return F.lit(self.first) + k * F.lit(self.step)

    @property
    def bounds(self) -> tuple[int, int]:
        return self.first - self.lookback, self.first + (self.n - 1) * self.step


def _sequence(series: DataFrame, sched: Schedule, kinds) -> DataFrame:
    """Whole bins and run edge pieces of a series, ordered per slice by ``(bin_start, kind)``.

    ``kind`` is 0 for an edge piece (readings exactly at a run's as_of) and 1 for a whole bin,
    so an edge piece sorts before the whole bin that starts at the same time.
    """
    lo, hi = sched.bounds
    t = epoch_micros("time")
    is_edge = (F.pmod(t - F.lit(sched.first), F.lit(sched.step)) == 0) & \
        (t >= F.lit(sched.first)) & (t <= F.lit(hi))
    rows = series.where(F.col("time").between(ts_literal(lo), ts_literal(hi))).withColumn(
        "edge", F.when(is_edge, F.col("value")))
    # Both come from one pass: an edge piece starts a bin, as runs start at whole bins.
    pieces = F.array(*[F.struct(*partial_aggregates(value, kinds), F.lit(kind).alias("kind"))
                       for kind, value in enumerate(("edge", "value"))])
    return (rows.groupBy("slice", bin_time("time", sched.width).alias("bin_start")).agg(pieces.alias("pieces"))
            .select("slice", "bin_start", F.inline("pieces")).where(F.col("value_count") > 0))


def _earlier(order: Window) -> Window:
    return order.rowsBetween(Window.unboundedPreceding, -1)


def threshold_points(series: DataFrame, sched: Schedule, threshold: float) -> DataFrame:
    """Daily threshold events of every run: ``run_k, x, y, duration_ms, event_parm1,
    event_parm2``."""
    seq = _sequence(series, sched, ("mean",)).withColumn("avg_value", rounded_mean())
    order = Window.partitionBy("slice").orderBy("bin_start", "kind")
    whole = F.col("kind") == 1
    b = epoch_micros("bin_start")
    # The last whole bin before each row, and whether a whole bin qualifies globally.
    seq = seq.withColumn("_prev", F.last(F.when(whole, F.struct(b.alias("t"), F.col("avg_value")
                                                                .alias("v"))), True)
                         .over(_earlier(order)))
    t = F.lit(float(threshold))
    above = (F.col("avg_value") > t) & (F.col("_prev.v") > t)
    seq = seq.withColumn("_q", whole & F.coalesce(above, F.lit(False)))
    # The last globally qualifying whole bin before each row, with its own previous bin.
    seq = seq.withColumn("_last_q", F.last(F.when(F.col("_q"), F.struct(
        b.alias("t"), F.col("_prev.t").alias("p"))), True).over(_earlier(order)))

    gap_until = sched.last_run_holding(F.col("_last_q.p"))
    gap = (b - F.col("_last_q.t")) / F.lit(1000)
    # Whole qualifying bins: runs that hold the bin and its previous bin.
    kept = seq.where(F.col("_q"))
    k_lo = sched.first_run_ending_after(b + F.lit(sched.width))
    k_hi = sched.last_run_holding(F.col("_prev.t"))
    from_whole = (kept.where(k_lo <= k_hi)
                  .select("bin_start", "avg_value", gap.alias("_gap"), gap_until.alias("_gu"),
                          F.explode(F.sequence(k_lo, k_hi)).alias(RUN)))
    # Edge pieces: each belongs to its own run and is compared with the last whole bin.
    edge_run = ((b - F.lit(sched.first)) / F.lit(sched.step)).cast("long")
    lo_edge = b - F.lit(sched.lookback)
    edge_ok = (F.col("kind") == 0) & (F.col("avg_value") > t) & (F.col("_prev.v") > t) & \
        (F.col("_prev.t") >= lo_edge)
    from_edges = (seq.where(edge_ok)
                  .select("bin_start", "avg_value", gap.alias("_gap"), gap_until.alias("_gu"),
                          edge_run.alias(RUN)))
    items = from_whole.unionByName(from_edges)
    gap_in_run = F.when(F.col(RUN) <= F.col("_gu"), F.col("_gap")).cast("long")
    total = F.sum(F.col("avg_value").cast("decimal(30,2)")).cast("double")
    return (items.withColumn("gap_ms", gap_in_run)
            .groupBy(RUN, day_start_ms("bin_start").alias("x"))
            .agg((total / F.count("avg_value")).alias("y"), F.sum("gap_ms").alias("duration_ms"))
            .withColumn("event_parm1", duration_label("duration_ms"))
            .withColumn("event_parm2", F.lit("0")))


def rate_points(series: DataFrame, sched: Schedule, threshold: float, scale: float) -> DataFrame:
    """Daily rate events of every run: ``run_k, slice, x, y, event_parm1, event_parm2``."""
    from decimal import Decimal
    seq = _sequence(series, sched, ("min",))
    order = Window.partitionBy("slice").orderBy("bin_start", "kind")
    whole = F.col("kind") == 1
    b = epoch_micros("bin_start")
    seq = seq.withColumn("_prev", F.last(F.when(whole, F.struct(
        b.alias("t"), F.col("value_min").alias("v"))), True).over(_earlier(order)))
    steps = ((b - F.col("_prev.t")) / F.lit(sched.width)).cast("long")
    rate_exact = (exact_value("value_min") - exact_value(F.col("_prev.v"))) / steps
    rate = F.coalesce(rate_exact.cast("double"),
                      (F.col("value_min") - F.col("_prev.v")) / steps)
    rated = (seq.where(F.col("_prev").isNotNull())
             .withColumn("_rate_exact", rate_exact).withColumn("_rate", rate)
             .where(F.col("_rate") > F.lit(float(threshold))))
    k_lo = sched.first_run_ending_after(b + F.lit(sched.width))
    k_hi = sched.last_run_holding(F.col("_prev.t"))
    cols = ["slice", "bin_start", "_rate_exact", "_rate"]
    from_whole = (rated.where(whole & (k_lo <= k_hi))
                  .select(*cols, F.explode(F.sequence(k_lo, k_hi)).alias(RUN)))
    edge_run = ((b - F.lit(sched.first)) / F.lit(sched.step)).cast("long")
    from_edges = (rated.where((F.col("kind") == 0) &
                              (F.col("_prev.t") >= b - F.lit(sched.lookback)))
                  .select(*cols, edge_run.alias(RUN)))
    items = from_whole.unionByName(from_edges)
    exact_total = (F.sum("_rate_exact") * F.lit(Decimal(repr(float(scale))))).cast("double")
    total = F.when(F.count("_rate_exact") == F.count("_rate"), exact_total) \
        .otherwise(F.sum("_rate") * F.lit(float(scale)))
    return (items.groupBy(RUN, "slice", day_start_ms("bin_start").alias("x"))
            .agg(total.alias("y"))
            .withColumn("event_parm1", F.lit("1"))
            .withColumn("event_parm2", F.lit("0")))


def scheduled_records(spark: SparkSession, base: str, first, last, every="7d") -> DataFrame:
    """Records of both shipped rules for every run of the schedule, with a ``run`` column."""
    first_us, step, n = schedule(first, last, every)
    catalog = catalog_entries(load_catalog(spark, base))
    parts = []
    for rule in SHIPPED_RULES:
        entry = resolve_measure(catalog, rule["measure"])
        sched = Schedule(first_us, step, n, parse_duration(rule["width"]),
                         parse_duration(rule["lookback"]))
        series = scan_measure(spark, base, entry, usable_only=False)
        if rule["event_type"] == "threshold":
            points, with_slice = threshold_points(series, sched, rule["threshold"]), False
        else:
            points = rate_points(series, sched, rule["threshold"], rule["scale"])
            with_slice = True
        version = (sched.as_of(F.col(RUN)) / F.lit(1000)).cast("long")
        parts.append(_records_with_version(points.withColumn("_v", version), rule,
                                           entry.stored_name, with_slice))
    return parts[0].unionByName(parts[1])


def _records_with_version(points: DataFrame, rule: dict, stored_name: str,
                          with_slice: bool) -> DataFrame:
    slice_col = F.col("slice") if with_slice else F.lit(None).cast("string")
    return points.select(
        F.lit(rule["event_type"]).alias("event_type"),
        F.lit(rule["event_classification"]).alias("event_classification"),
        "event_parm1", "event_parm2", slice_col.alias("slice"),
        F.lit(stored_name).alias("measure_name"),
        F.col("y").cast("double").alias("measure_value"),
        F.timestamp_millis("x").alias("time"),
        F.col("_v").alias("version"),
        F.col("_v").cast("string").alias("run"))


def weekly_backfill(spark: SparkSession, base: str, first="2025-01-05 06:00:00",
                    last="2026-01-01 00:00:00", every="7d", path: str | None = None) -> DataFrame:
    """Replay the weekly job at every ``as_of`` of the schedule into one log that starts
    empty (version = as_of in ms) and return its current view.

    One write, partitioned by run, puts each run's records in its own log partition.
    """
    log = EventLog(spark, path or new_run_dir(spark, "weekly_backfill"))
    records = scheduled_records(spark, base, first, last, every)
    # Files stay few where runs are small, and a large run is split.
    log.append(records.hint("rebalance", "run"), runs=run_names(first, last, every), publish=True)
    return log.read_current()


def run_names(first, last, every) -> list[str]:
    """The name of every run of a schedule: its ``as_of`` in epoch milliseconds."""
    first_us, step, n = schedule(first, last, every)
    return [str((first_us + k * step) // 1000) for k in range(n)]


def event_run_replay(spark: SparkSession, base: str, runs: list | None = None,
                     first="2025-01-05 06:00:00", last="2026-01-01 00:00:00", every="7d",
                     path: str | None = None) -> DataFrame:
    """Repeat runs of the weekly job over the existing event log, after readings were corrected, and return
    the current view.

    ``runs`` are points in time of the schedule, all by default. A run owns the history's rows of the
    shipped rules whose version lies from its ``as_of`` up to the next run's. All that a repeated run owns
    is replaced by what it finds now, be it nothing; other rows stay. Runs and view change in one commit,
    so a replay that fails leaves the earlier log and view as they were.
    """
    known = run_names(first, last, every)
    wanted = known if runs is None else [str(to_epoch_micros(r) // 1000) for r in runs]
    if unknown := sorted(set(wanted) - set(known)):
        raise ValueError(f"not runs of the schedule: {unknown}")
    catalog = catalog_entries(load_catalog(spark, base))
    own = F.lit(False)
    for rule in SHIPPED_RULES:
        own = own | ((F.col("event_type") == rule["event_type"])
                     & (F.col("event_classification") == rule["event_classification"])
                     & (F.col("measure_name") == resolve_measure(catalog, rule["measure"]).stored_name))
    first_ms, step_ms = to_epoch_micros(first) // 1000, parse_duration(every) // 1000
    place = F.floor((F.col("version") - first_ms) / step_ms)
    owner = F.when(own & place.between(0, len(known) - 1), (first_ms + place * step_ms).cast("string"))
    log = EventLog(spark, path or new_run_dir(spark, "event_run_replay"),
                   seed=read_table(spark, base, "event_history").withColumn("run", owner))
    records = scheduled_records(spark, base, first, last, every).where(F.col("run").isin(wanted))
    log.append(records.hint("rebalance", "run"), runs=wanted, publish=True)
    return log.read_current()
