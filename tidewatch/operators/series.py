"""Series operators over bins: packing, smoothing, gap filling, rolling means, episodes.

All take and return DataFrames of bins keyed by ``slice, bin_start``. Window functions run
per slice over binned rows; a slice holds at most one row per bin, so its size is bounded by
the span divided by the bin width however many readings its device sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.timefuncs import MICROS_PER_DAY, epoch_micros
from tidewatch.operators.ordering import running_flag_index


def create_time_series(bins: DataFrame, value: str = "min_value") -> DataFrame:
    """Pack each slice's bins into one time-ordered array of ``(time, value)`` points."""
    point = F.struct(F.col("bin_start").alias("time"), F.col(value).cast("double").alias("value"))
    return (bins.groupBy("slice").agg(F.array_sort(F.collect_list(point)).alias("series"))
            .withColumn("n_points", F.size("series")))


def unnest_series(packed: DataFrame, column: str = "series") -> DataFrame:
    """One row per point of a packed series; an empty or null series gives no rows."""
    return packed.select("slice", F.inline(column)).select("slice", "time", "value")


def rolling_mean(partials: DataFrame, window_micros: int, step_micros: int) -> DataFrame:
    """Trailing mean per slice stamped at each bin: values with
    ``bin_start - (window - step) <= time < bin_start + step``.

    Runs on bin partials (exact sum, count) with a range frame over the bin start, so raw
    readings are aggregated once and the window only sees bins.
    """
    order = (epoch_micros("bin_start") / F.lit(step_micros)).cast("long")
    span = window_micros // step_micros - 1
    w = Window.partitionBy("slice").orderBy(order).rangeBetween(-span, 0)
    count = F.sum("value_count").over(w)
    exact = F.when(F.sum("exact_count").over(w) == count,
                   (F.try_sum("value_sum").over(w) / count).cast("double"))
    return partials.select(
        "slice", "bin_start",
        F.coalesce(exact, F.sum("value_dsum").over(w) / count).alias("mean"),
        F.sum("value_count").over(w).alias("n"))


def interpolate_gaps(means: DataFrame, width: int) -> DataFrame:
    """Every bin from each slice's first to its last existing bin; missing bins get a
    linear interpolation between the nearest existing bins before and after.

    Each existing bin generates the missing bins up to its successor with ``sequence``, so
    the work is proportional to the output.
    """
    w = Window.partitionBy("slice").orderBy("bin_start")
    t0 = epoch_micros("bin_start")
    staged = (means.withColumn("_t1", epoch_micros(F.lead("bin_start").over(w)))
              .withColumn("_v1", F.lead("avg_value").over(w)))
    existing = staged.select("slice", "bin_start", F.col("avg_value").alias("value"),
                             F.lit(False).alias("filled"))
    gaps = staged.where(F.col("_t1") - t0 > F.lit(width))
    steps = F.sequence(F.lit(1).cast("long"), ((F.col("_t1") - t0) / F.lit(width)).cast("long") - 1)
    filled = (gaps.select("slice", t0.alias("_t0"), F.col("avg_value").alias("_v0"), "_t1", "_v1",
                          F.explode(steps).alias("_k"))
              .withColumn("_t", F.col("_t0") + F.col("_k") * F.lit(width))
              .select("slice", F.timestamp_micros("_t").alias("bin_start"),
                      (F.col("_v0") + (F.col("_v1") - F.col("_v0")) *
                       (F.col("_t") - F.col("_t0")) / (F.col("_t1") - F.col("_t0"))).alias("value"),
                      F.lit(True).alias("filled")))
    return existing.unionByName(filled)


def ewma(means: DataFrame, alpha: float) -> DataFrame:
    """Exponentially weighted moving average per slice over existing bins, in time order:
    ``e_1 = v_1``, ``e_k = alpha * v_k + (1 - alpha) * e_(k-1)``.

    A bin stands for the step ``keep * e + add``, and two steps in a row are one such step. Each pass joins
    every bin's step with the one that ends where it begins, so spans double: 1, 2, 4 bins and so on. Passes
    end when what lies further back weighs less than a double can tell, however long the slice is.
    """
    if not 0.0 < alpha <= 1.0:
        raise ValueError("alpha must be in (0, 1]")
    w = Window.partitionBy("slice").orderBy("bin_start")
    first = F.lag("avg_value").over(w).isNull()
    steps = means.select("slice", "bin_start", "avg_value",
                         F.when(first, F.lit(0.0)).otherwise(F.lit(1.0 - alpha)).alias("keep"),
                         F.when(first, F.col("avg_value")).otherwise(alpha * F.col("avg_value")).alias("add"))
    span = 1
    while (1.0 - alpha) ** span > 1e-20:
        before = F.lag(F.struct("keep", "add"), span).over(w)
        steps = (steps.withColumn("_before", before)
                 .withColumns({"add": F.col("add") + F.coalesce(F.col("keep") * F.col("_before.add"), F.lit(0.0)),
                               "keep": F.coalesce(F.col("keep") * F.col("_before.keep"), F.lit(0.0))})
                 .drop("_before"))
        span *= 2
    return steps.select("slice", "bin_start", "avg_value", F.col("add").alias("ewma"))


def episodes(means: DataFrame, width: int, threshold: float) -> DataFrame:
    """Maximal runs of a slice's adjacent bins (each one width after the previous) whose
    mean is strictly above the threshold: start, end, length, peak and mean of means."""
    above = means.where(F.col("avg_value") > F.lit(float(threshold)))
    w = Window.partitionBy("slice").orderBy("bin_start")
    prev = F.lag("bin_start").over(w)
    starts = above.withColumn(
        "_new", (prev.isNull() | (epoch_micros("bin_start") - epoch_micros(prev) != F.lit(width)))
        .cast("int"))
    numbered = starts.withColumn(
        "_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    total = F.sum(F.col("avg_value").cast("decimal(30,2)")).cast("double")
    return (numbered.groupBy("slice", "_episode")
            .agg(F.min("bin_start").alias("start"),
                 F.timestamp_micros(F.max(epoch_micros("bin_start")) + F.lit(width)).alias("end"),
                 F.count(F.lit(1)).alias("n_bins"), F.max("avg_value").alias("peak"),
                 (total / F.count(F.lit(1))).alias("mean_of_means"))
            .drop("_episode"))


def overlap_clusters(intervals: DataFrame) -> DataFrame:
    """Group intervals ``[start, end)`` into clusters linked by overlap, transitively.

    In start order an interval opens a new cluster when it starts at or after the latest end
    of every earlier interval. That running maximum and the cluster numbering are both
    computed per day of start with a per-day carry (see ``tidewatch.operators.ordering``),
    so no task sees all intervals. Adds ``cluster_id``.
    """
    day = F.floor(epoch_micros("start") / F.lit(MICROS_PER_DAY)).cast("long")
    staged = intervals.withColumn("_day", day)
    order = ["start", "slice", "end"]
    inner = Window.partitionBy("_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_local_max", F.max("end").over(inner))
    per_day = staged.groupBy("_day").agg(F.max("end").alias("_day_max"))
    # One row per day with intervals: a running maximum over a table bounded by the span.
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select("_day", F.max("_day_max").over(earlier).alias("_carry"))
    staged = staged.join(carry, "_day", "left")
    prev_end = F.greatest(F.col("_local_max"), F.col("_carry"))
    flag = prev_end.isNull() | (F.col("start") >= prev_end)
    return (running_flag_index(staged, flag, order, F.col("_day"), out="cluster_id")
            .drop("_day", "_local_max", "_carry"))


def seasonal_anomalies(means: DataFrame, z: float) -> DataFrame:
    """Bins far from the slice's mean level for that UTC hour of day: |score| > z, where the
    score is (value - baseline mean) / baseline population standard deviation."""
    hod = F.pmod(F.floor(epoch_micros("bin_start") / F.lit(3_600_000_000)), F.lit(24))
    w = Window.partitionBy("slice", "_hod")
    staged = (means.withColumn("_hod", hod)
              .withColumn("baseline_mean", F.avg("avg_value").over(w))
              .withColumn("baseline_sd", F.stddev_pop("avg_value").over(w)))
    score = (F.col("avg_value") - F.col("baseline_mean")) / F.col("baseline_sd")
    return (staged.withColumn("score", score)
            .where((F.col("baseline_sd") > 0) & (F.abs(F.col("score")) > F.lit(float(z))))
            .select("slice", "bin_start", "avg_value", "baseline_mean", "baseline_sd", "score"))

