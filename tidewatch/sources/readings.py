"""Scans that turn stored readings into typed series.

A series row is ``(slice, time, value)``: the device key as stored (case and spaces kept), the
reading time and the value as a usable double. A reading belongs to a measure when its
``measure_name`` equals the measure's stored name exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.timefuncs import ts_literal
from tidewatch.functions.values import is_nan_word, is_number_text, slot_to_double
from tidewatch.sources.catalog import Measure, load_catalog, resolve_measure
from tidewatch.sources.tables import VALUE_SLOTS, read_readings

SPAN_START_US = 1_735_689_600_000_000  # 2025-01-01 00:00:00 UTC
SPAN_END_US = 1_767_225_600_000_000    # 2026-01-01 00:00:00 UTC


def filter_measure(readings: DataFrame, stored_name: str) -> DataFrame:
    """Keep one stored measure name, compared exactly."""
    return readings.where(F.col("measure_name") == F.lit(stored_name))


def filter_lookback(df: DataFrame, lo_us: int, hi_us: int, column: str = "time") -> DataFrame:
    """Keep ``lo <= time <= hi`` (both ends inclusive); pushed down to the scan."""
    return df.where(F.col(column).between(ts_literal(lo_us), ts_literal(hi_us)))


def filter_span(df: DataFrame, start_us: int = SPAN_START_US, end_us: int = SPAN_END_US,
                column: str = "time") -> DataFrame:
    """Keep ``start <= time < end``, the reporting span; pushed down to the scan."""
    return df.where((F.col(column) >= ts_literal(start_us)) & (F.col(column) < ts_literal(end_us)))


def cast_value(readings: DataFrame, slot: str, strict: bool = False) -> DataFrame:
    """Add ``value``: the slot read as a usable double, null when unusable.

    With ``strict`` a non-null text value that is not a number (nor a NaN or infinity word)
    fails the job instead of becoming null, as a strict run of a detector requires.
    """
    value = slot_to_double(slot, slot)
    if strict and slot == "value_varchar":
        bad = F.col(slot).isNotNull() & ~is_number_text(slot) & ~is_nan_word(slot)
        value = F.when(bad, F.raise_error(F.concat(F.lit("not a number: "), F.col(slot)))) \
            .otherwise(value)
    return readings.withColumn("value", value)


def measure_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The measure catalog table, which drives scans and enrichment."""
    return load_catalog(spark, base)


def measure_readings(spark: SparkSession, base: str, entry: Measure) -> DataFrame:
    """The measure's raw rows: ``slice, time, measure_name`` and its value slot."""
    return filter_measure(read_readings(spark, base, entry.table_name), entry.stored_name)


def series_of(readings: DataFrame, slot: str, usable_only: bool = True) -> DataFrame:
    """Typed series rows; rows whose value is unusable are left out unless ``usable_only`` is
    false (aggregations skip null values anyway, and filtering after them keeps the parse
    from being evaluated twice)."""
    series = readings.select("slice", "time", slot_to_double(slot, slot).alias("value"))
    return series.where(F.col("value").isNotNull()) if usable_only else series


def scan_measure(spark: SparkSession, base: str, measure: str | Measure,
                 catalog: DataFrame | None = None, usable_only: bool = True) -> DataFrame:
    """Resolve a catalog measure and return its series ``slice, time, value``.

    Repeated rows stay repeated. Time filters applied to the result are pushed to the scan.
    """
    entry = measure if isinstance(measure, Measure) else resolve_measure(
        catalog if catalog is not None else load_catalog(spark, base), measure)
    return series_of(measure_readings(spark, base, entry), entry.value_slot, usable_only)


def all_readings(spark: SparkSession, base: str) -> DataFrame:
    """The three reading tables in one frame: ``table_name, slice, time, measure_name,
    value_text, value``; value_text is the stored text, or null for double tables."""
    parts = []
    for table, slot in VALUE_SLOTS.items():
        df = read_readings(spark, base, table)
        text = F.col(slot) if slot == "value_varchar" else F.lit(None).cast("string")
        parts.append(df.select(F.lit(table).alias("table_name"), "slice", "time", "measure_name",
                               text.alias("value_text"),
                               slot_to_double(slot, slot).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

