"""The measure catalog: which table, series key and value slot hold each logical measure.

The catalog is configuration (a handful of rows), so resolving a measure collects its one row
to the driver; the readings themselves never leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.tables import READING_TABLES, VALUE_SLOTS, read_table


@dataclass(frozen=True)
class Measure:
    measure: str
    position: int
    table_name: str
    slice_column: str
    stored_name: str
    value_slot: str
    units: str
    title: str
    band_low: float
    band_high: float
    chart_low: float
    chart_high: float


def load_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "measure_catalog")


def list_measures(catalog: DataFrame) -> DataFrame:
    """Measure keys and where each is stored, in declaration order."""
    return (catalog
            .select("measure", "position", "table_name", "slice_column", "stored_name",
                    "value_slot")
            .orderBy("position", "measure"))


def catalog_entries(catalog: DataFrame) -> dict[str, Measure]:
    """Every catalog entry by measure key, collected once (the catalog is configuration)."""
    out: dict[str, Measure] = {}
    for row in catalog.collect():
        if row.measure in out:
            raise ValueError(f"measure {row.measure!r} appears more than once in the catalog")
        out[row.measure] = Measure(**row.asDict())
    return out


def resolve_measure(catalog: DataFrame | dict, measure: str) -> Measure:
    """The catalog entry of one measure key; ValueError when the key is unknown.

    ``catalog`` is the catalog table or the entries already collected by
    ``catalog_entries``.
    """
    if not isinstance(measure, str) or not measure:
        raise ValueError(f"measure must be a catalog key, not {measure!r}")
    if isinstance(catalog, dict):
        if measure not in catalog:
            raise ValueError(f"unknown measure {measure!r}")
        entry = catalog[measure]
    else:
        rows = catalog.where(F.col("measure") == measure).limit(2).collect()
        if not rows:
            raise ValueError(f"unknown measure {measure!r}")
        if len(rows) > 1:
            raise ValueError(f"measure {measure!r} appears more than once in the catalog")
        entry = Measure(**rows[0].asDict())
    if entry.table_name not in READING_TABLES:
        raise ValueError(f"measure {measure!r} names unknown table {entry.table_name!r}")
    if entry.slice_column != READING_TABLES[entry.table_name]:
        raise ValueError(f"measure {measure!r}: {entry.table_name} is keyed by "
                         f"{READING_TABLES[entry.table_name]}, not {entry.slice_column}")
    if entry.value_slot != VALUE_SLOTS[entry.table_name]:
        raise ValueError(f"measure {measure!r}: {entry.table_name} has no slot {entry.value_slot}")
    return entry


def measures_on_table(catalog: DataFrame, table: str) -> list[Measure]:
    """All catalog entries stored on one reading table, in declaration order."""
    rows = catalog.where(F.col("table_name") == table).orderBy("position").collect()
    return [Measure(**r.asDict()) for r in rows]
