"""Reports that bring several findings of the site together: storms and their event days, salinity after
rain, and sensors that read apart from the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.timefuncs import MICROS_PER_DAY, epoch_micros, utc_date
from tidewatch.functions.values import exact_mean
from tidewatch.operators.bins import bin_means, bin_partials
from tidewatch.plans.detection import DEFAULT_AS_OF, rain_rate_events, threshold_events
from tidewatch.plans.series_reports import HOUR, storm_clusters
from tidewatch.sources.catalog import catalog_entries, load_catalog
from tidewatch.sources.readings import scan_measure


def _day_of_ms(ms: str) -> Column:
    return F.date_from_unix_date(F.floor(F.col(ms) * 1000 / MICROS_PER_DAY).cast("int"))


def event_episode_rollup(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Storms with the sustained-wind event days that they touch, also storms without any.

    A storm is handed to each UTC day it overlaps, so days and storms meet by an equality. One that ends
    at midnight does not reach the new day; a day touched by several storms is listed with each.
    """
    days = threshold_events(spark, base, "wind", "1h", "365d", 20.0, as_of).select(_day_of_ms("x").alias("day"), "y")
    last = F.timestamp_micros(epoch_micros("storm_end") - 1)
    touched = storm_clusters(spark, base).withColumn(
        "day", F.explode(F.sequence(utc_date("storm_start"), utc_date(last))))
    return touched.join(days, "day", "left").groupBy("storm_start", "storm_end", "n_slices", "peak").agg(
        F.sort_array(F.collect_set(F.when(F.col("y").isNotNull(), F.col("day")))).alias("event_days"),
        F.max("y").alias("max_y"))


def rain_spells(events: DataFrame) -> DataFrame:
    """Maximal runs of consecutive UTC days with a rain event at any station: first and last day, and rain."""
    days = events.groupBy(_day_of_ms("x").alias("day")).agg(F.sum("y").alias("rain"))
    # One row per day with rain, so the window stays as small as the calendar.
    run = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    return days.withColumn("run", run).groupBy("run").agg(
        F.min("day").alias("spell_start"), F.max("day").alias("spell_end"), F.sum("rain").alias("rain")).drop("run")


def rain_salinity_response(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How far each sonde's daily mean salinity falls from the day before a rain spell to its lowest up to the
    day after. Sondes without a mean before the spell, or without one since, have no row."""
    spells = rain_spells(rain_rate_events(spark, base, as_of))
    means = scan_measure(spark, base, "salinity").groupBy(
        F.col("slice").alias("sensorid"), utc_date("time").alias("day")).agg(exact_mean("value").alias("mean"))
    around = spells.withColumn("day", F.explode(F.sequence(F.date_sub("spell_start", 1), F.date_add("spell_end", 1))))
    before = F.max(F.when(F.col("day") < F.col("spell_start"), F.col("mean")))
    lowest = F.min(F.when(F.col("day") >= F.col("spell_start"), F.col("mean")))
    return around.join(means, "day").groupBy("spell_start", "spell_end", "sensorid", "rain").agg(
        before.alias("before"), lowest.alias("lowest")).where("before is not null and lowest is not null").select(
        "spell_start", "spell_end", "sensorid", "rain", "before", "lowest", (F.col("before") - F.col("lowest")).alias("fall"))


def _middle(values: Column) -> Column:
    """The median of a sorted array; of an even number, the mean of the middle two."""
    half = F.floor(F.size(values) / 2).cast("int")
    upper = F.get(values, half)
    return F.when(F.size(values) % 2 == 1, upper).otherwise((F.get(values, half - 1) + upper) / 2)


def sensor_network_bias(spark: SparkSession, base: str, least: int = 3) -> DataFrame:
    """Per sensor and month, how far its hourly means lie above or below the median of all sensors.

    Hours with fewer than ``least`` sensors do not count. A sensor has at most 744 hours in a month, so
    its deviations fit an array.
    """
    means = None
    for name, entry in catalog_entries(load_catalog(spark, base)).items():
        bins = bin_means(bin_partials(scan_measure(spark, base, entry, usable_only=False), HOUR, kinds=("mean",)))
        bins = bins.select(F.lit(name).alias("measure"), "slice", "bin_start", "avg_value")
        means = bins if means is None else means.unionByName(bins)
    hours = means.groupBy("measure", "bin_start").agg(
        F.median("avg_value").alias("consensus"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    month = F.trunc(utc_date("bin_start"), "month")
    months = means.join(hours, ["measure", "bin_start"]).groupBy("measure", "slice", month.alias("month")).agg(
        F.sort_array(F.collect_list(F.col("avg_value") - F.col("consensus"))).alias("apart"))
    biased = months.withColumn("_bias", _middle(F.col("apart")))
    spread = _middle(F.sort_array(F.transform("apart", lambda d: F.abs(d - F.col("_bias")))))
    return biased.select("measure", "slice", "month", F.size("apart").cast("long").alias("hours"),
                         F.round("_bias", 5).alias("bias"), F.round(spread, 5).alias("spread"))
