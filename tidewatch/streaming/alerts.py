"""The alert board: which sensors are above a rule's threshold now, kept up to date from streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.timefuncs import epoch_micros, parse_duration, to_epoch_micros
from tidewatch.operators.bins import merge_aggregates, rounded_mean
from tidewatch.plans.detection import DEFAULT_AS_OF
from tidewatch.plans.rules import enabled_rules
from tidewatch.streaming.jobs import HOUR, merged_partials, output_places, partials_stream, stream_path


def alert_board(partials: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per threshold rule and sensor with a bin: its latest mean and the run of bins above the
    threshold that ends there.

    ``partials`` are per ``measure, slice, bin_start``; ``rules`` gives each rule's ``width``, ``threshold``
    and the times ``from_us`` up to ``to_us``, which must be whole bins of the partials.
    """
    at = epoch_micros("bin_start")
    # Rules are a few rows; a shuffle by measure would send all bins of one measure to one task.
    bins = partials.join(F.broadcast(rules), "measure").where((at >= F.col("from_us")) & (at < F.col("to_us"))).groupBy(
        "rule_id", "slice", "measure", "threshold",
        F.timestamp_micros(at - F.pmod(at, F.col("width"))).alias("bin_start")).agg(*merge_aggregates(partials.columns))
    means = bins.select("rule_id", "slice", "measure", "bin_start", "threshold", rounded_mean().alias("mean"))
    sensor = Window.partitionBy("rule_id", "slice")
    last_calm = F.max(F.when(F.col("mean") <= F.col("threshold"), F.col("bin_start"))).over(sensor)
    above = F.col("_calm").isNull() | (F.col("bin_start") > F.col("_calm"))
    return means.withColumn("_calm", last_calm).groupBy("rule_id", "slice", "measure").agg(
        F.max("bin_start").alias("last_bin"), F.max_by("mean", "bin_start").alias("last_mean"),
        F.count(F.when(above, 1)).alias("n_above"), F.min(F.when(above, F.col("bin_start"))).alias("since"),
        F.max(F.when(above, F.col("mean"))).alias("peak")).select(
        "rule_id", "slice", "measure", "last_bin", "last_mean", "n_above", (F.col("n_above") >= 2).alias("alert"),
        "since", "peak")


def live_rule_alerts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, sources: dict[str, str] | None = None,
                     checkpoint: str | None = None, path: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in readings that have arrived and write the alert board at ``as_of``, a whole hour.

    The streams keep exact partials of small bins, whatever their time, so a late reading counts however
    late it is, and a restart with a later ``as_of`` finds all it needs.
    """
    end = to_epoch_micros(as_of)
    if end % HOUR:
        raise ValueError("as_of must be a whole hour")
    path, checkpoint = output_places(spark, "live_rule_alerts", path, checkpoint)
    rules = [r for r in enabled_rules(spark, base, as_of) if r["detector"] == "threshold"]
    # A size that divides every bin and every look-back of whole minutes.
    small = math.gcd(HOUR, *[parse_duration(r[k]) for r in rules for k in ("width", "lookback")])
    table = spark.createDataFrame(
        [(int(r["key"]), r["measure"].measure, float(r["threshold"]), parse_duration(r["width"]),
          end - parse_duration(r["lookback"]), end) for r in rules],
        "rule_id long, measure string, threshold double, width long, from_us long, to_us long")
    partials = None
    for name in ("weather_data", "temp_logger", "water_quality"):
        folder = f"{path}/{name}-{small}"
        partials_stream(spark, base, (sources or {}).get(name) or stream_path(base, name), f"{folder}/partials",
                        f"{checkpoint}/{name}-{small}", max_files_per_trigger, small, table=name)
        merged = merged_partials(spark, f"{folder}/partials", f"{folder}/compact")
        partials = merged if partials is None else partials.unionByName(merged)
    board = alert_board(partials, table)
    board.write.mode("overwrite").parquet(f"{path}/board")
    return spark.read.schema(board.schema).parquet(f"{path}/board")
