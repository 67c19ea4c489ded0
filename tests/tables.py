"""Small hand-built tables for tests, written as parquet with the declared schemas."""

from __future__ import annotations

from datetime import datetime, timezone

from tidewatch.sources.tables import SCHEMAS

# A made-up measure catalog in the stored layout (configuration rows, not real data).
CATALOG = [
    ("watertemp", 1, "temp_logger", "sensorid", "tempf", "value_double", "F", "Logger water",
     38.0, 100.0, 0.0, 120.0),
    ("temp", 2, "weather_data", "source", "temp", "value_varchar", "F", "Air", 38.0, 100.0,
     0.0, 120.0),
    ("wind", 3, "weather_data", "source", "wind", "value_varchar", "mph", "Wind", 0.0, 50.0,
     0.0, 90.0),
    ("rain", 4, "weather_data", "source", "rain", "value_varchar", "in/100", "Rain", 0.0,
     500.0, 0.0, 1500.0),
    ("watertemprt", 6, "water_quality", "sensorid", "tempf", "value_double", "F", "Sonde water",
     38.0, 100.0, 0.0, 120.0),
    ("salinity", 8, "water_quality", "sensorid", "salinity", "value_double", "mg/L", "Salinity",
     0.0, 18000.0, 500.0, 20000.0),
    ("ec", 9, "water_quality", "sensorid", "ec", "value_double", "uS/cm", "Conductivity", 0.0,
     18000.0, 500.0, 20000.0),
    ("humidity", 10, "weather_data", "source", "humidity", "value_varchar", "%", "Humidity",
     20.0, 95.0, 0.0, 100.0),
    ("ph", 11, "water_quality", "sensorid", "ph", "value_double", "pH", "Acidity", 7.0, 8.5,
     6.0, 9.0),
]

RULES = [
    (1, "wind", "threshold", "1h", "30d", 20.0, "threshold", "high", None, True),
    (2, "rain", "rateofchange", "1h", "30d", 15.0, "rateofchange", "high", 0.01, True),
    (3, "temp", "threshold", "1h", "30d", 95.0, "threshold", "heat", None, False),
]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_tables(spark, folder: str, weather=(), temp_logger=(), water_quality=(),
                 catalog=CATALOG, rules=RULES, history=()) -> str:
    """Write the given rows as a full table set under ``folder`` and return it."""
    data = {"weather_data": weather, "temp_logger": temp_logger, "water_quality": water_quality,
            "measure_catalog": catalog, "detection_rules": rules, "event_history": history}
    for name, rows in data.items():
        rows = [tuple(ts(v) if isinstance(v, str) and i == _time_index(name) else v
                      for i, v in enumerate(r)) for r in rows]
        (spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/{name}.parquet"))
    return folder


def _time_index(name: str) -> int:
    return {"weather_data": 0, "temp_logger": 0, "water_quality": 0, "event_history": 7}.get(name, -1)
