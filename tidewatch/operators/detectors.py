"""Event detectors over bins: sustained thresholds and rates of change.

Both detectors work on binned series, never on raw readings, so the only shuffle of raw rows
is the partial aggregation into bins. The window functions then run per ``keys + slice``
(``keys`` is empty for one run, or holds a run id when many look-backs are detected in one
plan); both lags share one partitioning and one sort.

Threshold detection ("sustained"):
  a bin qualifies when its rounded mean and the rounded mean of the slice's previous existing
  bin, however old, are both strictly above (or, for a low threshold, below) the threshold; a
  slice's first bin never qualifies. A qualifying bin's gap is the time since the slice's
  previous qualifying bin, null for the first. Days roll up across slices: y is the
  unweighted mean of the day's qualifying means, duration_ms the sum of the gaps.

Rate-of-change detection:
  between consecutive existing bins of a slice the rate is the change of the bin minimum per
  bin width, ``(v - v_prev) / ((t - t_prev) / width)``, stamped at the later bin, so a gap
  dilutes the rate. Kept rates are summed per slice and UTC day and scaled.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.timefuncs import day_start_ms, duration_label, elapsed_ms, epoch_micros
from tidewatch.functions.values import exact_value

THRESHOLD_EVENT_COLUMNS = ["x", "y", "duration_ms", "event_parm1", "event_parm2"]
RATE_EVENT_COLUMNS = ["slice", "x", "y", "event_parm1", "event_parm2"]


def _slice_window(keys: Sequence[str]):
    return Window.partitionBy(*keys, "slice").orderBy("bin_start")


def previous_value(means: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_avg_value``: the mean of the slice's previous existing bin."""
    return means.withColumn("prev_avg_value", F.lag("avg_value").over(_slice_window(keys)))


def filter_sustained(bins: DataFrame, threshold: float, below: bool = False) -> DataFrame:
    """Keep bins whose mean and previous mean are both strictly past the threshold."""
    t = F.lit(float(threshold))
    if below:
        return bins.where((F.col("avg_value") < t) & (F.col("prev_avg_value") < t))
    return bins.where((F.col("avg_value") > t) & (F.col("prev_avg_value") > t))


def event_gap(qualifying: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``gap_ms``: time since the slice's previous qualifying bin (null for the first)."""
    prev = F.lag("bin_start").over(_slice_window(keys))
    return qualifying.withColumn("gap_ms", elapsed_ms(F.col("bin_start"), prev))


def sustained_bins(means: DataFrame, threshold: float, keys: Sequence[str] = (),
                   below: bool = False) -> DataFrame:
    """Qualifying bins with ``prev_avg_value`` and ``gap_ms``; order of steps matters: the
    previous mean is taken before the filter, the gap after it."""
    return event_gap(filter_sustained(previous_value(means, keys), threshold, below), keys)


def daily_threshold_rollup(qualifying: DataFrame, keys: Sequence[str] = (),
                           per_slice: bool = False) -> DataFrame:
    """Per UTC day (and slice when ``per_slice``): mean of qualifying means, summed gaps.

    The means are summed exactly as decimals, so y does not depend on summation order.
    """
    group = [*keys, *(["slice"] if per_slice else []), day_start_ms("bin_start").alias("x")]
    total = F.sum(F.col("avg_value").cast("decimal(30,2)")).cast("double")
    return (qualifying
            .groupBy(*group)
            .agg((total / F.count("avg_value")).alias("y"),
                 F.sum("gap_ms").alias("duration_ms"),
                 F.count("avg_value").alias("n_bins"))
            .withColumn("event_parm1", duration_label("duration_ms"))
            .withColumn("event_parm2", F.lit("0")))


def threshold_events_from_means(means: DataFrame, threshold: float, keys: Sequence[str] = (),
                                below: bool = False) -> DataFrame:
    """Daily threshold events ``keys, x, y, duration_ms, event_parm1, event_parm2``."""
    daily = daily_threshold_rollup(sustained_bins(means, threshold, keys, below), keys)
    return daily.select(*keys, *THRESHOLD_EVENT_COLUMNS)


def bin_rates(minimums: DataFrame, width: int, keys: Sequence[str] = ()) -> DataFrame:
    """Rate between consecutive existing bin minimums of each slice.

    Adds ``prev_time``, ``rate`` (double) and ``rate_exact`` (decimal, for sums). A slice's
    first bin gives no row. The change is taken exactly in decimal, so readings such as 20.3
    and 5.3 differ by exactly 15.
    """
    w = _slice_window(keys)
    prev_v = F.lag("min_value").over(w)
    prev_t = F.lag("bin_start").over(w)
    steps = ((epoch_micros("bin_start") - epoch_micros("prev_time")) / F.lit(width)).cast("long")
    diff = exact_value("min_value") - exact_value("prev_value")
    fallback = (F.col("min_value") - F.col("prev_value")) / F.col("steps")
    return (minimums
            .withColumn("prev_value", prev_v)
            .withColumn("prev_time", prev_t)
            .where(F.col("prev_time").isNotNull())
            .withColumn("steps", steps)
            .withColumn("rate_exact", diff / F.col("steps"))
            .withColumn("rate", F.coalesce(F.col("rate_exact").cast("double"), fallback))
            .drop("prev_value", "steps"))


def filter_rate(rates: DataFrame, threshold: float, falling: bool = False) -> DataFrame:
    """Keep rates strictly above the threshold (or, when falling, strictly below minus it)."""
    t = float(threshold)
    if falling:
        return rates.where(F.col("rate") < F.lit(-t))
    return rates.where(F.col("rate") > F.lit(t))


def daily_rate_rollup(kept: DataFrame, scale: float = 0.01, keys: Sequence[str] = (),
                      absolute: bool = False) -> DataFrame:
    """Per slice and UTC day of the later bin: ``scale`` times the sum of the kept rates."""
    exact = F.abs(F.col("rate_exact")) if absolute else F.col("rate_exact")
    approx = F.abs(F.col("rate")) if absolute else F.col("rate")
    # The scale is applied in decimal too, so 41 * 0.01 is 0.41 and not 0.41000000000000003.
    exact_total = (F.sum(exact) * F.lit(Decimal(repr(float(scale))))).cast("double")
    total = F.when(F.count("rate_exact") == F.count("rate"), exact_total) \
        .otherwise(F.sum(approx) * F.lit(float(scale)))
    return (kept
            .groupBy(*keys, "slice", day_start_ms("bin_start").alias("x"))
            .agg(total.alias("y"))
            .withColumn("event_parm1", F.lit("1"))
            .withColumn("event_parm2", F.lit("0")))


def rate_events_from_minimums(minimums: DataFrame, width: int, threshold: float,
                              scale: float = 0.01, keys: Sequence[str] = (),
                              falling: bool = False) -> DataFrame:
    """Daily rate events ``keys, slice, x, y, event_parm1, event_parm2``."""
    kept = filter_rate(bin_rates(minimums, width, keys), threshold, falling)
    return daily_rate_rollup(kept, scale, keys, absolute=falling).select(*keys, *RATE_EVENT_COLUMNS)


def derivative_linear(minimums: DataFrame, width: int, keys: Sequence[str] = ()) -> DataFrame:
    """The backward difference of bin minimums per bin width, stamped at the later bin."""
    return bin_rates(minimums, width, keys)


def event_points(daily: DataFrame) -> DataFrame:
    """Typed event points: ``x`` (long), ``y`` (double), integer-text ``event_parm1`` and
    ``event_parm2``, keeping ``slice`` when present."""
    cols = [F.col("x").cast("long").alias("x"), F.col("y").cast("double").alias("y"),
            F.col("event_parm1").cast("string").alias("event_parm1"),
            F.col("event_parm2").cast("string").alias("event_parm2")]
    if "slice" in daily.columns:
        cols.insert(0, F.col("slice"))
    return daily.select(*cols)


def order_events(points: DataFrame) -> DataFrame:
    """Event points ascending by day, then slice."""
    order = ["x", "slice"] if "slice" in points.columns else ["x"]
    return points.orderBy(*order)
