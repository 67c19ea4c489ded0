"""Fixed-width bins of a series and their partial aggregates.

A bin's partials are ``value_sum`` (exact decimal), ``value_count``, ``value_min`` and
``value_max``. Partials merge by addition and min/max, so they are computed map-side before the
shuffle, can be kept per stream batch and merged later, and a hot device only adds rows to
the partial aggregation, never to one task's memory.

The bin mean is the exact mean rounded half away from zero to two places. It is computed from
the exact decimal sum, because a double sum rounds differently depending on summation order
and sends a mean such as 20.005 either way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.timefuncs import bin_time
from tidewatch.functions.values import exact_count, exact_sum

PARTIAL_COLUMNS = ["value_sum", "value_count", "value_min", "value_max", "value_dsum",
                   "exact_count"]


def partial_aggregates(value: str = "value", kinds: Sequence[str] = ("mean", "min", "max")
                       ) -> list[Column]:
    """Aggregates that make a bin's mergeable partials; ``kinds`` picks mean, min and max."""
    v = F.col(value)
    out = [F.count(v).alias("value_count")]
    if "mean" in kinds:
        out += [exact_sum(v).alias("value_sum"),
                F.sum(v).alias("value_dsum"),
                exact_count(v).alias("exact_count")]
    if "min" in kinds:
        out.append(F.min(v).alias("value_min"))
    if "max" in kinds:
        out.append(F.max(v).alias("value_max"))
    return out


def _merged_exact_count(column: str) -> Column:
    return F.when(F.try_sum("value_sum").isNotNull(), F.sum(column)).otherwise(F.lit(0))


_MERGE = {"value_sum": F.try_sum, "value_count": F.sum, "value_min": F.min, "value_max": F.max,
          "value_dsum": F.sum, "exact_count": _merged_exact_count}


def merge_aggregates(columns: Sequence[str] = PARTIAL_COLUMNS) -> list[Column]:
    """Aggregates that merge partials of the same bin (for the partial columns present)."""
    return [_MERGE[c](c).alias(c) for c in PARTIAL_COLUMNS if c in columns]


def bin_partials(series: DataFrame, width: int, keys: Sequence[str] = (),
                 kinds: Sequence[str] = ("mean", "min", "max")) -> DataFrame:
    """Partials per ``keys, slice, bin_start`` of a series ``slice, time, value``.

    Only usable (non-null) values count; bins without one are absent. Unusable values are
    skipped by the aggregates themselves, so the series need not be filtered first.
    """
    return (series
            .groupBy(*keys, "slice", bin_time("time", width).alias("bin_start"))
            .agg(*partial_aggregates(kinds=kinds))
            .where(F.col("value_count") > 0))


def merge_partials(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge partials computed apart (per stream batch, per file) into one row per bin."""
    return partials.groupBy(*keys, "slice", "bin_start").agg(*merge_aggregates(partials.columns))


def rounded_mean(value_sum: str = "value_sum", value_count: str = "value_count",
                 value_dsum: str = "value_dsum", exact_count: str = "exact_count",
                 places: int = 2) -> Column:
    """The exact bin mean rounded half away from zero to ``places``, as a double.

    Decimal rounding is HALF_UP on the magnitude, which is half away from zero for negative
    means too. A bin holding a value too large for exact arithmetic falls back to the double
    mean rather than dropping the value.
    """
    exact = F.round(F.col(value_sum) / F.col(value_count), places).cast("double")
    fallback = F.round(F.col(value_dsum) / F.col(value_count), places)
    return F.when(F.col(exact_count) == F.col(value_count), exact).otherwise(fallback)


def bin_means(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys, slice, bin_start, avg_value, n`` from bin partials."""
    return partials.select(*keys, "slice", "bin_start", rounded_mean().alias("avg_value"),
                           F.col("value_count").alias("n"))


def bin_minimums(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys, slice, bin_start, min_value, n`` from bin partials."""
    return partials.select(*keys, "slice", "bin_start", F.col("value_min").alias("min_value"),
                           F.col("value_count").alias("n"))


def bin_avg(series: DataFrame, width: int) -> DataFrame:
    """Rounded mean per slice and bin: ``slice, bin_start, avg_value, n``."""
    return bin_means(bin_partials(series, width, kinds=("mean",)))


def bin_min(series: DataFrame, width: int) -> DataFrame:
    """Minimum per slice and bin: ``slice, bin_start, min_value, n``."""
    return bin_minimums(bin_partials(series, width, kinds=("min",)))
