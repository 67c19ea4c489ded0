"""Declared schemas of the stored tables and readers that apply them.

Every table is read with its schema declared rather than inferred, so a file with a drifted
schema fails loudly instead of changing the meaning of a column. A table lives at
``<base>/<name>.parquet`` (a single file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

WEATHER_DATA = StructType([
    StructField("time", TimestampType()),
    StructField("source", StringType()),
    StructField("measure_name", StringType()),
    StructField("value_varchar", StringType()),
])

SENSOR_READINGS = StructType([
    StructField("time", TimestampType()),
    StructField("sensorid", StringType()),
    StructField("measure_name", StringType()),
    StructField("value_double", DoubleType()),
])

MEASURE_CATALOG = StructType([
    StructField("measure", StringType()),
    StructField("position", IntegerType()),
    StructField("table_name", StringType()),
    StructField("slice_column", StringType()),
    StructField("stored_name", StringType()),
    StructField("value_slot", StringType()),
    StructField("units", StringType()),
    StructField("title", StringType()),
    StructField("band_low", DoubleType()),
    StructField("band_high", DoubleType()),
    StructField("chart_low", DoubleType()),
    StructField("chart_high", DoubleType()),
])

DETECTION_RULES = StructType([
    StructField("rule_id", LongType()),
    StructField("measure", StringType()),
    StructField("detector", StringType()),
    StructField("bin_width", StringType()),
    StructField("lookback", StringType()),
    StructField("threshold", DoubleType()),
    StructField("event_type", StringType()),
    StructField("event_classification", StringType()),
    StructField("rate_scale", DoubleType()),
    StructField("enabled", BooleanType()),
])

EVENT_RECORDS = StructType([
    StructField("event_type", StringType()),
    StructField("event_classification", StringType()),
    StructField("event_parm1", StringType()),
    StructField("event_parm2", StringType()),
    StructField("slice", StringType()),
    StructField("measure_name", StringType()),
    StructField("measure_value", DoubleType()),
    StructField("time", TimestampType()),
    StructField("version", LongType()),
])

STREAM_FOLDERS = StructType([
    StructField("folder_id", LongType()),
    StructField("stream", StringType()),
    StructField("kind", StringType()),
    StructField("batch", LongType()),
    StructField("written_at", TimestampType()),
    StructField("committed", BooleanType()),
    StructField("size_bytes", LongType()),
])

SCHEMAS = {
    "weather_data": WEATHER_DATA,
    "temp_logger": SENSOR_READINGS,
    "water_quality": SENSOR_READINGS,
    "measure_catalog": MEASURE_CATALOG,
    "detection_rules": DETECTION_RULES,
    "event_history": EVENT_RECORDS,
    "stream_folders": STREAM_FOLDERS,
}

# The reading tables and the column holding each one's series key.
READING_TABLES = {"weather_data": "source", "temp_logger": "sensorid", "water_quality": "sensorid"}
# The value slot of each reading table.
VALUE_SLOTS = {"weather_data": "value_varchar", "temp_logger": "value_double",
               "water_quality": "value_double"}

EVENT_COLUMNS = [f.name for f in EVENT_RECORDS.fields]
# The identity of an event record; a null slice equals a null slice.
EVENT_KEY = ["event_type", "event_classification", "event_parm1", "event_parm2", "slice",
             "measure_name", "time"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_readings(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A reading table with its series key renamed ``slice`` and its value slot kept."""
    if table not in READING_TABLES:
        raise ValueError(f"{table!r} is not a reading table; known: {sorted(READING_TABLES)}")
    return read_table(spark, base, table).withColumnRenamed(READING_TABLES[table], "slice")
