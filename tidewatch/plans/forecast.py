"""Next-hour wind forecast per station, to warn before a sustained-wind event starts.

The model is a first-order autoregression per station, ``v(t+1) = intercept + slope * v(t)``
over consecutive hourly bin means, fitted by least squares with the distributed
``regr_slope`` / ``regr_intercept`` aggregates on the hours before ``train_end``. A station
with too little history to fit falls back to persistence (the next hour equals this hour).
Every hour with data gets a forecast for the following hour; ``warn`` is set when this hour
is above the threshold and the forecast is too, which is when a sustained event would start.

Sensor faults (sentinels such as 999.9 or -9999) would dominate a least-squares fit, so the
model is fitted on hours whose means lie in the measure's chart range from the catalog, and
an hour outside that range is forecast by the station's mean level instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.timefuncs import epoch_micros, to_epoch_micros, ts_literal
from tidewatch.operators.bins import bin_means, bin_partials
from tidewatch.sources.catalog import load_catalog, resolve_measure
from tidewatch.sources.readings import scan_measure

HOUR = 3_600_000_000


def hourly_pairs(means: DataFrame) -> DataFrame:
    """Each bin with the mean of the bin exactly one hour later (null when that hour is empty)."""
    w = Window.partitionBy("slice").orderBy("bin_start")
    next_t = F.lead("bin_start").over(w)
    next_v = F.lead("avg_value").over(w)
    adjacent = epoch_micros(next_t) - epoch_micros("bin_start") == F.lit(HOUR)
    return means.withColumn("actual_next", F.when(adjacent, next_v))


def in_range(column: str, low: float, high: float):
    return F.col(column).between(F.lit(float(low)), F.lit(float(high)))


def fit_ar1(pairs: DataFrame, low: float, high: float) -> DataFrame:
    """Least-squares AR(1) per slice on in-range pairs: ``slice, slope, intercept, level,
    n_train``; ``level`` is the mean in-range value."""
    ok = in_range("avg_value", low, high) & in_range("actual_next", low, high)
    fitted = (pairs.where(F.col("actual_next").isNotNull() & ok)
              .groupBy("slice")
              .agg(F.regr_slope("actual_next", "avg_value").alias("slope"),
                   F.regr_intercept("actual_next", "avg_value").alias("intercept"),
                   F.avg("avg_value").alias("level"),
                   F.count(F.lit(1)).alias("n_train")))
    usable = F.col("slope").isNotNull() & F.col("intercept").isNotNull()
    return fitted.select("slice",
                         F.when(usable, F.col("slope")).otherwise(F.lit(1.0)).alias("slope"),
                         F.when(usable, F.col("intercept")).otherwise(F.lit(0.0)).alias("intercept"),
                         "level", "n_train")


def wind_next_hour_forecast(spark: SparkSession, base: str, threshold: float = 20.0,
                            train_end="2025-12-01 00:00:00") -> DataFrame:
    """Per station and hour with data: the forecast mean wind of the next hour.

    Columns ``source, bin_start, forecast_start, avg_value, forecast, actual_next, warn,
    slope, intercept``; ``actual_next`` is the observed next-hour mean, for evaluation.
    """
    catalog = load_catalog(spark, base)
    entry = resolve_measure(catalog, "wind")
    low, high = entry.chart_low, entry.chart_high
    means = bin_means(bin_partials(scan_measure(spark, base, entry), HOUR, kinds=("mean",)))
    pairs = hourly_pairs(means)
    model = fit_ar1(pairs.where(F.col("bin_start") < ts_literal(to_epoch_micros(train_end))),
                    low, high)
    ar = F.coalesce(F.col("intercept"), F.lit(0.0)) + \
        F.coalesce(F.col("slope"), F.lit(1.0)) * F.col("avg_value")
    forecast = F.when(in_range("avg_value", low, high), ar) \
        .otherwise(F.coalesce(F.col("level"), F.col("avg_value")))
    t = F.lit(float(threshold))
    return (pairs.join(model, "slice", "left")
            .select(F.col("slice").alias("source"), "bin_start",
                    F.timestamp_micros(epoch_micros("bin_start") + F.lit(HOUR)).alias("forecast_start"),
                    "avg_value", forecast.alias("forecast"), "actual_next",
                    ((F.col("avg_value") > t) & (forecast > t)).alias("warn"),
                    F.coalesce(F.col("slope"), F.lit(1.0)).alias("slope"),
                    F.coalesce(F.col("intercept"), F.lit(0.0)).alias("intercept")))


def forecast_errors(forecasts: DataFrame, start="2025-12-01 00:00:00", low: float = 0.0,
                    high: float = 90.0) -> DataFrame:
    """Mean absolute error of the forecast and of persistence on held-out hours from
    ``start`` whose observed next hour is in range."""
    held_out = forecasts.where((F.col("bin_start") >= ts_literal(to_epoch_micros(start))) &
                               F.col("actual_next").isNotNull() &
                               in_range("actual_next", low, high))
    return held_out.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual_next"))).alias("mae_model"),
        F.avg(F.abs(F.col("avg_value") - F.col("actual_next"))).alias("mae_persistence"),
        F.count(F.lit(1)).alias("n"))
