"""Bin-level reports: bin means and minimums, drill-down widths, wide charts, smoothing,
gap filling, anomalies, spells of high values and storms.

Raw readings are reduced to bin partials first (one partial-aggregating shuffle); everything
after works on bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.timefuncs import bin_time, duration_text, parse_duration, ts_literal
from tidewatch.functions.values import exact_count, exact_sum, slot_to_double
from tidewatch.operators.bins import (bin_means, bin_minimums, bin_partials, partial_aggregates,
                                      rounded_mean)
from tidewatch.operators.series import (create_time_series, episodes, ewma, interpolate_gaps,
                                        overlap_clusters, rolling_mean, seasonal_anomalies,
                                        unnest_series)
from tidewatch.plans.detection import DEFAULT_AS_OF, lookback_minimums
from tidewatch.sources.catalog import load_catalog, measures_on_table
from tidewatch.sources.readings import (SPAN_END_US, SPAN_START_US, filter_span, scan_measure)
from tidewatch.sources.tables import read_readings

HOUR = 3_600_000_000


def hourly_bin_means(spark: SparkSession, base: str, measure: str = "wind", width="1h"
                     ) -> DataFrame:
    """Rounded mean and count per slice and bin over the whole input."""
    series = scan_measure(spark, base, measure, usable_only=False)
    return bin_means(bin_partials(series, parse_duration(width), kinds=("mean",)))


def hourly_bin_minimums(spark: SparkSession, base: str, measure: str = "wind", width="1h"
                        ) -> DataFrame:
    """Minimum and count per slice and bin over the whole input."""
    series = scan_measure(spark, base, measure, usable_only=False)
    return bin_minimums(bin_partials(series, parse_duration(width), kinds=("min",)))


def multi_width_bins(spark: SparkSession, base: str, measure: str = "salinity",
                     widths=("15m", "1h", "1d")) -> DataFrame:
    """Bin means at several widths from one scan: each reading is tagged once per width
    before the partial aggregation, so there is one scan and one shuffle for all widths."""
    micros = [parse_duration(w) for w in widths]
    series = scan_measure(spark, base, measure).where(F.col("value").isNotNull())
    tagged = F.explode(F.array(*[F.struct(F.lit(duration_text(m)).alias("width"),
                                          F.lit(m).alias("micros")) for m in micros]))
    staged = series.select("slice", "time", "value", tagged.alias("_w"))
    start = F.timestamp_micros(F.unix_micros("time") - F.pmod(F.unix_micros("time"),
                                                               F.col("_w.micros")))
    parts = (staged.groupBy(F.col("_w.width").alias("width"), "slice", start.alias("bin_start"))
             .agg(*partial_aggregates(kinds=("mean",))))
    return parts.select("width", "slice", "bin_start", rounded_mean().alias("avg_value"),
                        F.col("value_count").alias("n"))


def hourly_wide_pivot(spark: SparkSession, base: str) -> DataFrame:
    """One row per station and hour with temp, wind and humidity bin means and the rain bin
    minimum side by side; a measure absent in that hour is null.

    A single aggregation with conditional aggregates pivots the four measures, so there is
    one shuffle instead of four aggregations and three joins.
    """
    catalog = load_catalog(spark, base)
    names = {m.measure: m.stored_name for m in measures_on_table(catalog, "weather_data")}
    wanted = ["temp", "wind", "rain", "humidity"]
    missing = [m for m in wanted if m not in names]
    if missing:
        raise ValueError(f"catalog lacks weather measures {missing}")
    df = (read_readings(spark, base, "weather_data")
          .where(F.col("measure_name").isin([names[m] for m in wanted]))
          .select("slice", "time", "measure_name",
                  slot_to_double("value_varchar", "value_varchar").alias("value"))
          .where(F.col("value").isNotNull()))
    aggs = []
    for m in wanted:
        v = F.when(F.col("measure_name") == names[m], F.col("value"))
        if m == "rain":
            aggs.append(F.min(v).alias("rain"))
        else:
            aggs += [exact_sum(v).alias(f"{m}_s"), F.count(v).alias(f"{m}_n"),
                     F.sum(v).alias(f"{m}_d"), exact_count(v).alias(f"{m}_e")]
    agg = df.groupBy(F.col("slice").alias("source"), bin_time("time", HOUR).alias("bin_start")) \
        .agg(*aggs)
    cols = []
    for m in wanted:
        if m == "rain":
            cols.append(F.col("rain"))
        else:
            cols.append(F.when(F.col(f"{m}_n") > 0,
                               rounded_mean(f"{m}_s", f"{m}_n", f"{m}_d", f"{m}_e")).alias(m))
    return agg.select("source", "bin_start", *cols)


def top_windiest_hours(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k highest hourly mean wind speeds over all stations and the whole record.

    ``orderBy().limit()`` plans as a top-k per partition and one small merge.
    """
    means = hourly_bin_means(spark, base, "wind", "1h")
    order = [F.col("avg_value").desc(), F.col("bin_start").asc(), F.col("slice").asc()]
    top = means.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "slice", "bin_start", "avg_value")


def packed_time_series(spark: SparkSession, base: str, measure: str = "rain", width="1h",
                       lookback="365d", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each slice's bin minimums in the look-back packed into one time-ordered series."""
    mins = lookback_minimums(spark, base, measure, width, lookback, as_of)
    return create_time_series(mins).select("slice", "series", F.col("n_points").cast("int"))


def unnest_time_series(spark: SparkSession, base: str, measure: str = "rain", width="1h",
                       lookback="365d", as_of=DEFAULT_AS_OF) -> DataFrame:
    """The packed series flattened back to one row per point."""
    return unnest_series(packed_time_series(spark, base, measure, width, lookback, as_of))


def _span_means(spark: SparkSession, base: str, measure: str) -> DataFrame:
    series = filter_span(scan_measure(spark, base, measure, usable_only=False))
    return bin_means(bin_partials(series, HOUR, kinds=("mean",)))


def rolling_24h_mean(spark: SparkSession, base: str, measure: str = "temp") -> DataFrame:
    """Trailing 24-hour exact mean per slice, stamped at every hourly bin holding data."""
    series = filter_span(scan_measure(spark, base, measure, usable_only=False))
    parts = bin_partials(series, HOUR, kinds=("mean",))
    return (rolling_mean(parts, 24 * HOUR, HOUR)
            .select("slice", "bin_start", F.col("mean").alias("mean_24h"),
                    F.col("n").alias("n_24h")))


def gap_interpolated_bins(spark: SparkSession, base: str, measure: str = "watertemprt"
                          ) -> DataFrame:
    """Continuous hourly series per slice, empty hours filled by linear interpolation."""
    return interpolate_gaps(_span_means(spark, base, measure), HOUR)


def ewma_smoothed_series(spark: SparkSession, base: str, measure: str = "wind",
                         alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed hourly bin means per slice."""
    return ewma(_span_means(spark, base, measure), alpha)


def seasonal_baseline_anomalies(spark: SparkSession, base: str, measure: str = "watertemprt",
                                z: float = 3.0) -> DataFrame:
    """Hourly bins far from the slice's usual level for that hour of day."""
    return seasonal_anomalies(_span_means(spark, base, measure), z)


def threshold_episodes(spark: SparkSession, base: str, measure: str = "wind", width="1h",
                       threshold: float = 20.0) -> DataFrame:
    """Contiguous runs of bins above a threshold per slice: storm spells as units."""
    w = parse_duration(width)
    means = bin_means(bin_partials(scan_measure(spark, base, measure, usable_only=False), w,
                                   kinds=("mean",)))
    return episodes(means, w, threshold).select("slice", "start", "end", "n_bins", "peak",
                                                "mean_of_means")


def storm_clusters(spark: SparkSession, base: str, measure: str = "wind", width="1h",
                   threshold: float = 20.0) -> DataFrame:
    """Storms: episodes starting in 2025 linked through overlapping time, transitively."""
    eps = threshold_episodes(spark, base, measure, width, threshold)
    eps = eps.where((F.col("start") >= ts_literal(SPAN_START_US)) &
                    (F.col("start") < ts_literal(SPAN_END_US)))
    clustered = overlap_clusters(eps)
    return (clustered.groupBy("cluster_id")
            .agg(F.min("start").alias("storm_start"), F.max("end").alias("storm_end"),
                 F.count(F.lit(1)).alias("n_episodes"),
                 F.countDistinct("slice").alias("n_slices"), F.max("peak").alias("peak"))
            .drop("cluster_id"))
