"""Reports over detection results and the stored event history: chart hints, monthly
counts, version ties and changed duration labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidewatch.functions.timefuncs import utc_date
from tidewatch.plans.detection import DEFAULT_AS_OF, rain_rate_events, wind_sustained_events
from tidewatch.sinks.event_table import current_view
from tidewatch.sources.tables import EVENT_KEY, read_table

HINT_COLUMNS = ["detector", "type", "x", "y", "event_parm1", "event_parm2"]


def _points(points: DataFrame, detector: str) -> DataFrame:
    slice_col = F.col("slice") if "slice" in points.columns else F.lit(None).cast("string")
    return points.select(F.lit(detector).alias("detector"), "x", "y", "event_parm1",
                         "event_parm2", slice_col.alias("slice"))


def _detection_points(spark: SparkSession, base: str, as_of) -> DataFrame:
    return (_points(wind_sustained_events(spark, base, as_of), "threshold")
            .unionByName(_points(rain_rate_events(spark, base, as_of), "rateofchange")))


def extreme_hints(points: DataFrame, legacy_labels: bool = False) -> DataFrame:
    """Per detector, the point with the highest y and the one with the lowest y.

    Ties go to the smallest x, then the smallest slice (null first). With ``legacy_labels``
    the labels are swapped as the original charts expect ('max' holds the lowest y).
    Both picks are one partial-aggregating ``min_by`` each; no sort of the points.
    """
    point = F.struct("x", "y", "event_parm1", "event_parm2")
    highest = F.min_by(point, F.struct((-F.col("y")).alias("k"), "x", "slice"))
    lowest = F.min_by(point, F.struct("y", "x", "slice"))
    max_pick, min_pick = (lowest, highest) if legacy_labels else (highest, lowest)
    picked = points.groupBy("detector").agg(max_pick.alias("max"), min_pick.alias("min"))
    rows = F.array(F.struct(F.lit("max").alias("type"), F.col("max").alias("p")),
                   F.struct(F.lit("min").alias("type"), F.col("min").alias("p")))
    return (picked.select("detector", F.inline(rows))
            .select("detector", "type", "p.x", "p.y", "p.event_parm1", "p.event_parm2"))


def event_extreme_hints(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Chart hints for both shipped detectors; an empty result gives no hint rows."""
    return extreme_hints(_detection_points(spark, base, as_of))


LEGACY_SENTINELS = StructType([
    StructField("detector", StringType()), StructField("type", StringType()),
    StructField("x", LongType()), StructField("y", DoubleType()),
    StructField("event_parm1", StringType()), StructField("event_parm2", StringType()),
])


def legacy_event_hints(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The original hints: labels swapped, and sentinel points (x 0, y 99999 for 'max',
    -99999 for 'min') for a detector whose result is empty."""
    found = extreme_hints(_detection_points(spark, base, as_of), legacy_labels=True)
    # The sentinel rows: two per detector, fixed by the chart format, not by data.
    sentinels = spark.createDataFrame(
        [(d, "max", 0, 99999.0, None, None) for d in ("threshold", "rateofchange")] +
        [(d, "min", 0, -99999.0, None, None) for d in ("threshold", "rateofchange")],
        LEGACY_SENTINELS)
    missing = sentinels.join(found.select("detector").distinct(), "detector", "left_anti")
    return found.unionByName(missing)


def event_counts_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly counts, distinct slices, mean and max value of current events."""
    view = current_view(read_table(spark, base, "event_history"))
    month = F.trunc(utc_date("time"), "month")
    return (view.groupBy(month.alias("month"), "event_type", "event_classification",
                         "measure_name")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("slice").alias("slices"),
                 F.avg("measure_value").alias("mean_value"),
                 F.max("measure_value").alias("max_value")))


def event_version_ties(spark: SparkSession, base: str) -> DataFrame:
    """Event keys whose highest version carries two or more different values.

    Rows are first reduced to distinct (key, version, value) with their counts, a small
    table even for a key written very often; the highest version per key is then found with
    a window over those reduced rows.
    """
    log = read_table(spark, base, "event_history")
    reduced = (log.groupBy(*EVENT_KEY, "version", "measure_value")
               .agg(F.count(F.lit(1)).alias("_n")))
    at_top = (reduced.withColumn("_top", F.max("version").over(Window.partitionBy(*EVENT_KEY)))
              .where(F.col("version") == F.col("_top")))
    return (at_top.groupBy(*EVENT_KEY, "version")
            .agg(F.sum("_n").alias("n_rows"),
                 F.count("measure_value").alias("n_values"),
                 F.min("measure_value").alias("min_value"),
                 F.max("measure_value").alias("max_value"))
            .where(F.col("n_values") >= 2))


def event_parm_changes(spark: SparkSession, base: str) -> DataFrame:
    """Event days whose duration label event_parm1 changed between runs."""
    log = read_table(spark, base, "event_history")
    group = [c for c in EVENT_KEY if c != "event_parm1"]
    # Highest version first, then the larger value, then the smaller label.
    latest = F.min_by("event_parm1", F.struct((-F.col("version")).alias("v"),
                                              (-F.col("measure_value")).alias("m"),
                                              F.col("event_parm1").alias("p")))
    return (log.groupBy(*group)
            .agg(F.array_sort(F.collect_set("event_parm1")).alias("parm1_values"),
                 latest.alias("latest_parm1"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.size("parm1_values") >= 2)
            .select(*group, "parm1_values", "latest_parm1", "n_rows"))
