"""Reports over raw readings: typing, cleaning, data quality, device health and daily stats.

Every report is one Spark plan over the three reading tables. Aggregations are partial
(map-side) before their shuffle, so a device that sends a third of all rows adds work to the
map side only. The catalog and rule tables are configuration of a few rows and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.timefuncs import (MICROS_PER_DAY, bin_time, elapsed_ms, epoch_micros,
                                           parse_duration, to_epoch_micros, ts_literal, utc_date)
from tidewatch.functions.values import (NUMBER_PATTERN, exact_mean, exact_value, finite_or_null,
                                        is_nan_word, slot_to_double)
from tidewatch.operators.ordering import ranked
from tidewatch.session import new_run_dir
from tidewatch.sources.catalog import list_measures, load_catalog
from tidewatch.sources.readings import (SPAN_END_US, SPAN_START_US, all_readings, filter_span,
                                        scan_measure)
from tidewatch.sources.tables import VALUE_SLOTS, read_readings

DEFAULT_AS_OF = "2026-01-01 00:00:00"
#: What one reading is about; the time comes first, as it tells readings apart soonest when they are sorted.
MOMENT = ["time", "slice", "measure_name", "table_name"]


# ---------------------------------------------------------------- catalog and scans

def measure_list(spark: SparkSession, base: str) -> DataFrame:
    """Configured measures in declaration order with where each is stored."""
    return list_measures(load_catalog(spark, base))


def measure_series_scan(spark: SparkSession, base: str, measure: str = "wind") -> DataFrame:
    """A catalog measure's typed series rows ``slice, time, value``."""
    return scan_measure(spark, base, measure)


def catalog_readings(spark: SparkSession, base: str, catalog: DataFrame | None = None,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Readings of every catalog measure: ``measure, slice, time, value, raw_text`` + extra.

    A row belongs to a measure when its table and exact measure name match a catalog entry;
    the catalog is broadcast (a few configuration rows).
    """
    catalog = catalog if catalog is not None else load_catalog(spark, base)
    cat = F.broadcast(catalog.select("measure", "table_name",
                                     F.col("stored_name").alias("measure_name"), *extra))
    readings = all_readings(spark, base)
    return (readings.join(cat, ["table_name", "measure_name"], "inner")
            .select("measure", "slice", "time", "value",
                    F.col("value_text").alias("raw_text"), *extra))


def readings_normalize(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """One long table of catalog measures with typed values, written as a table.

    Also writes ``null_counts`` (rows whose value is null, per measure) beside it.
    """
    path = path or new_run_dir(spark, "readings_normalize")
    long = catalog_readings(spark, base)
    long.write.mode("overwrite").partitionBy("measure").parquet(f"{path}/readings")
    written = spark.read.schema(long.schema).parquet(f"{path}/readings")
    (written.groupBy("measure")
     .agg(F.count(F.lit(1)).alias("rows"),
          F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).alias("null_values"))
     .write.mode("overwrite").parquet(f"{path}/null_counts"))
    return written.select("measure", "slice", "time", "value", "raw_text")


# ---------------------------------------------------------------- quarantine and dedup

QUARANTINE_COLUMNS = ["table_name", "slice", "time", "measure_name", "raw_text", "reason"]


def classify_readings(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a clean row): the first of unknown_measure, null_value,
    not_a_number, nan_or_infinite and time_out_of_span that applies.

    ``readings`` has ``table_name, slice, time, measure_name, value_text, value_double``.
    The text test and the parse are computed once per row in a first projection; the
    reason and the clean value are derived from those columns.
    """
    known = F.broadcast(catalog.select("table_name", F.col("stored_name").alias("measure_name"))
                        .distinct().withColumn("_known", F.lit(True)))
    is_text = F.col("table_name") == "weather_data"
    text = F.trim(F.col("value_text"))
    staged = (readings.join(known, ["table_name", "measure_name"], "left")
              .select("*", text.rlike(NUMBER_PATTERN).alias("_is_number"))
              .select("*", F.when(is_text, F.when(F.col("_is_number"), text.try_cast("double")))
                      .otherwise(F.col("value_double")).alias("_parsed")))
    null_value = F.when(is_text, F.col("value_text").isNull()) \
        .otherwise(F.col("value_double").isNull())
    not_number = is_text & ~F.col("_is_number")
    nan_inf = F.isnan("_parsed") | (F.abs("_parsed") == F.lit(float("inf")))
    out_of_span = (F.col("time") < ts_literal(SPAN_START_US)) | \
        (F.col("time") >= ts_literal(SPAN_END_US))
    reason = (F.when(F.col("_known").isNull(), "unknown_measure")
              .when(null_value, "null_value")
              .when(not_number, "not_a_number")
              .when(nan_inf, "nan_or_infinite")
              .when(out_of_span, "time_out_of_span"))
    raw_text = F.when(is_text, F.col("value_text")).otherwise(F.col("value_double").cast("string"))
    with_reason = staged.select("table_name", "slice", "time", "measure_name",
                                raw_text.alias("raw_text"), reason.alias("reason"), "_parsed")
    return with_reason.select("table_name", "slice", "time", "measure_name", "raw_text",
                              "reason",
                              F.when(F.col("reason").isNull(), F.col("_parsed")).alias("value"))


def raw_readings(spark: SparkSession, base: str) -> DataFrame:
    """All three reading tables as ``table_name, slice, time, measure_name, value_text,
    value_double``."""
    parts = []
    for table, slot in VALUE_SLOTS.items():
        df = read_readings(spark, base, table)
        text = F.col(slot) if slot == "value_varchar" else F.lit(None).cast("string")
        dbl = F.col(slot) if slot == "value_double" else F.lit(None).cast("double")
        parts.append(df.select(F.lit(table).alias("table_name"), "slice", "time", "measure_name",
                               text.alias("value_text"), dbl.alias("value_double")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reading_quarantine(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Bad reading rows with their reason; clean rows go to the readings table.

    One pass classifies every row and writes it once, partitioned by outcome: the readings
    table is ``classified/outcome=clean`` and the quarantine table
    ``classified/outcome=quarantine``, so clean plus quarantined equals the input row count by
    construction. Returns the quarantine.
    """
    path = path or new_run_dir(spark, "reading_quarantine")
    classified = classify_readings(raw_readings(spark, base), load_catalog(spark, base))
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    staged = classified.withColumn("outcome", outcome)
    staged.write.mode("overwrite").partitionBy("outcome").parquet(f"{path}/classified")
    stored = spark.read.schema(staged.schema).parquet(f"{path}/classified")
    return stored.where(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)


def reading_dedup(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Each distinct reading row once, with the number of copies; written as tables.

    Rows are compared on all four columns as stored (text as sent, doubles by their shortest
    decimal text), null equal to null. Readings that share a key but differ in value stay.
    """
    path = path or new_run_dir(spark, "reading_dedup")
    raw = raw_readings(spark, base)
    text = F.when(F.col("table_name") == "weather_data", F.col("value_text")) \
        .otherwise(F.col("value_double").cast("string"))
    dedup = (raw.groupBy("table_name", "time", "slice", "measure_name", text.alias("value_text"))
             .agg(F.count(F.lit(1)).alias("copies")))
    dedup.write.mode("overwrite").partitionBy("table_name").parquet(f"{path}/dedup")
    return spark.read.schema(dedup.schema).parquet(f"{path}/dedup").select(
        "table_name", "time", "slice", "measure_name", "value_text", "copies")


def conflicting_readings(spark: SparkSession, base: str) -> DataFrame:
    """Reading keys (table, time, device, measure) reported with two or more distinct values.

    Readings are shuffled once, by key; only those of keys whose values differ are then grouped.
    """
    key = Window.partitionBy(*MOMENT)
    r = all_readings(spark, base).select("*", F.min("value").over(key).alias("least"), F.max("value").over(key).alias("most"))
    return (r.where(F.col("least") < F.col("most")).groupBy("table_name", "time", "slice", "measure_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("value").alias("n_values"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def reading_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per table and stored measure name, counts of each kind of bad or suspicious reading.

    One scan, one shuffle and one sort of readings: rows of the same device and time lie side by side, where
    repeats and conflicting values show. Only counts per device and measure are held in memory.
    """
    measure = ["table_name", "measure_name"]
    text = F.trim(F.col("value_text"))
    is_text = F.col("table_name") == "weather_data"
    parsed = F.when(is_text, F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))) \
        .otherwise(F.col("value_double"))
    null_value = F.when(is_text, F.col("value_text").isNull()) \
        .otherwise(F.col("value_double").isNull())
    not_numeric = is_text & F.col("value_text").isNotNull() & ~text.rlike(NUMBER_PATTERN) & \
        ~is_nan_word("value_text")
    nan_value = F.when(is_text, is_nan_word("value_text") |
                       (F.abs(parsed) == F.lit(float("inf")))) \
        .otherwise(F.isnan("value_double") | (F.abs("value_double") == F.lit(float("inf"))))
    out_of_span = (F.col("time") < ts_literal(SPAN_START_US)) | \
        (F.col("time") >= ts_literal(SPAN_END_US))

    moment = Window.partitionBy(*MOMENT).orderBy("value_text", "value_double")
    whole = moment.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nth, value = F.row_number().over(moment), finite_or_null(parsed)
    flags = {"null_values": null_value, "not_numeric": not_numeric, "nan_values": nan_value,
             "repeat_rows": F.col("repeats"), "conflict_keys": F.col("conflict"), "out_of_span": out_of_span}
    devices = (raw_readings(spark, base)
               .select("*", (nth > F.rank().over(moment)).alias("repeats"),
                       ((nth == 1) & (F.min(value).over(whole) < F.max(value).over(whole))).alias("conflict"))
               .groupBy(*measure, "slice")
               .agg(F.count(F.lit(1)).alias("rows"), *(F.count_if(flag).alias(c) for c, flag in flags.items())))
    return devices.groupBy(*measure).agg(
        *(F.sum(c).cast("long").alias(c) for c in ("rows", *flags)), F.count(F.lit(1)).alias("slices"))


def strict_cast_validation(spark: SparkSession, base: str, lookback="30d",
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per text-valued measure, whether every non-null value in the look-back reads as a
    number; a measure with ``passes`` false would fail a strict run."""
    hi = to_epoch_micros(as_of)
    lo = hi - parse_duration(lookback)
    catalog = load_catalog(spark, base).where(F.col("value_slot") == "value_varchar")
    cat = F.broadcast(catalog.select("measure", "table_name",
                                     F.col("stored_name").alias("measure_name")))
    weather = (read_readings(spark, base, "weather_data")
               .where(F.col("time").between(ts_literal(lo), ts_literal(hi)))
               .withColumn("table_name", F.lit("weather_data")))
    text = F.trim(F.col("value_varchar"))
    nan_word = is_nan_word("value_varchar")
    bad = F.col("value_varchar").isNotNull() & ~nan_word & ~text.rlike(NUMBER_PATTERN)
    counts = (weather.join(cat, ["table_name", "measure_name"], "inner")
              .groupBy("measure")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.sum(bad.cast("long")).alias("bad_values"),
                   F.sum(F.coalesce(nan_word, F.lit(False)).cast("long")).alias("nan_values"),
                   F.sum(F.col("value_varchar").isNull().cast("long")).alias("null_values")))
    zero = F.lit(0).cast("long")
    return (catalog.select("measure").join(counts, "measure", "left")
            .select("measure",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ("rows", "bad_values", "nan_values", "null_values")])
            .withColumn("passes", F.col("bad_values") == 0))


def assert_strict_cast(report: DataFrame) -> None:
    """Raise ValueError when any measure of a strict-cast report does not pass."""
    failing = [r.measure for r in report.where(~F.col("passes")).select("measure").collect()]
    if failing:
        raise ValueError(f"non-numeric values in the look-back of: {', '.join(sorted(failing))}")


# ---------------------------------------------------------------- devices

def _any_readings(spark: SparkSession, base: str) -> DataFrame:
    return raw_readings(spark, base).select("table_name", "slice", "time")


def source_reading_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per device in each reading table, its share of the table and its rank."""
    counts = _any_readings(spark, base).groupBy("table_name", "slice").agg(
        F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("table_name").agg(F.sum("rows").alias("total"))
    shares = counts.join(totals, "table_name").select(
        "table_name", "slice", "rows", (F.col("rows") / F.col("total")).alias("share"))
    return ranked(shares, "table_name", [F.col("rows").desc(), F.col("slice").asc()])


def sensor_last_seen(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, quiet="1d") -> DataFrame:
    """Per device, first and last reading time in the span and whether it has gone quiet."""
    hi = to_epoch_micros(as_of)
    stale_before = hi - parse_duration(quiet)
    rows = filter_span(_any_readings(spark, base)).where(F.col("time") <= ts_literal(hi))
    return (rows.groupBy("table_name", "slice")
            .agg(F.min("time").alias("first_seen"), F.max("time").alias("last_seen"),
                 F.count(F.lit(1)).alias("rows"))
            .withColumn("stale", F.col("last_seen") < ts_literal(stale_before)))


def with_silences(readings: DataFrame, min_gap, *totals: Column) -> DataFrame:
    """Readings by device and bin of ``min_gap``: their ``first`` and ``last`` time, the last time ``before``
    the bin, ``silence_ms`` between the two, null if that is no longer than ``min_gap``, and ``totals``.

    Times in one bin are never further apart than ``min_gap``, so no silence is missed. A device adds one
    row per bin at most, however often it reports.
    """
    device = ["table_name", "slice"]
    width = parse_duration(min_gap)
    bins = readings.groupBy(*device, bin_time("time", width).alias("bin")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), *totals)
    before = F.lag("last").over(Window.partitionBy(*device).orderBy("bin"))
    return bins.withColumn("before", before).withColumn(
        "silence_ms", F.when(epoch_micros("first") - epoch_micros("before") > F.lit(width),
                             elapsed_ms("first", "before")))


def sensor_outage_gaps(spark: SparkSession, base: str, min_gap="6h") -> DataFrame:
    """Silences of each device longer than ``min_gap`` between consecutive reading times."""
    return (with_silences(filter_span(_any_readings(spark, base)), min_gap)
            .where(F.col("silence_ms").isNotNull())
            .select("table_name", "slice", F.col("before").alias("gap_start"), F.col("first").alias("gap_end"),
                    F.col("silence_ms").alias("gap_ms")))


def hourly_coverage(spark: SparkSession, base: str, measure: str = "wind") -> DataFrame:
    """Per device and day, how many of the 24 hourly bins hold a usable reading."""
    series = filter_span(scan_measure(spark, base, measure))
    hours = (series.groupBy("slice", bin_time("time", 3_600_000_000).alias("hour"))
             .agg(F.count(F.lit(1)).alias("n")))
    return (hours.groupBy("slice", utc_date("hour").alias("day"))
            .agg(F.count(F.lit(1)).cast("int").alias("hours_present"),
                 F.sum("n").alias("readings"))
            .withColumn("coverage", F.col("hours_present") / F.lit(24.0)))


# ---------------------------------------------------------------- daily statistics

def daily_measure_stats(spark: SparkSession, base: str) -> DataFrame:
    """Daily count, minimum, maximum and exact mean of usable values per measure and device."""
    r = catalog_readings(spark, base).where(F.col("value").isNotNull())
    return (r.groupBy("measure", "slice", utc_date("time").alias("day"))
            .agg(F.count("value").alias("n"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), exact_mean("value").alias("mean_value")))


def band_exceedance_days(spark: SparkSession, base: str) -> DataFrame:
    """Per measure, device and day: usable values below or above the catalog's normal band."""
    r = catalog_readings(spark, base, extra=("band_low", "band_high")).where(
        F.col("value").isNotNull())
    below = (F.col("value") < F.col("band_low")).cast("long")
    above = (F.col("value") > F.col("band_high")).cast("long")
    return (r.groupBy("measure", "slice", utc_date("time").alias("day"))
            .agg(F.sum(below).alias("below"), F.sum(above).alias("above"),
                 F.count("value").alias("n"), F.min("value").alias("lowest"),
                 F.max("value").alias("highest"))
            .where((F.col("below") + F.col("above")) > 0))


def approx_daily_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile of every measure over all its devices.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a huge day costs
    bounded memory; with the default accuracy the rank error is 1/accuracy of the count.
    """
    r = catalog_readings(spark, base).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (r.groupBy("measure", utc_date("time").alias("day"))
            .agg(F.count("value").alias("n"), q.alias("_q"))
            .select("measure", "day", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))


def approx_distinct_slices(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """Rows and an estimate of distinct reporting devices per table and day.

    The estimate comes from a mergeable HLL sketch (about 1% relative error at the default
    size, exact for small counts), so daily sketches can also be stored and unioned.
    """
    r = _any_readings(spark, base)
    return (r.groupBy("table_name", utc_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("slice", lg_config_k)).alias("devices")))


def daily_rain_totals(spark: SparkSession, base: str) -> DataFrame:
    """Rainfall per station and rain day from the counter that resets at 05:00 UTC."""
    series = filter_span(scan_measure(spark, base, _stored_measure(spark, base, "weather_data", "rain")))
    rain_day = F.date_from_unix_date(
        F.floor((epoch_micros("time") - F.lit(5 * 3_600_000_000)) / F.lit(MICROS_PER_DAY)).cast("int"))
    return (series.groupBy(F.col("slice").alias("source"), rain_day.alias("rain_day"))
            .agg(F.max("value").alias("max_count"), F.count("value").alias("readings"))
            .withColumn("inches", F.coalesce(
                (exact_value("max_count") * F.lit(0.01).cast("decimal(3,2)")).cast("double"),
                F.col("max_count") * 0.01))
            .select("source", "rain_day", "max_count", "inches", "readings"))


def _stored_measure(spark: SparkSession, base: str, table: str, stored_name: str):
    """The catalog entry on ``table`` whose stored name is ``stored_name``."""
    from tidewatch.sources.catalog import measures_on_table
    for m in measures_on_table(load_catalog(spark, base), table):
        if m.stored_name == stored_name:
            return m
    raise ValueError(f"no catalog measure stores {stored_name!r} on {table}")


# ---------------------------------------------------------------- cross checks

def _table_series(spark: SparkSession, base: str, table: str, stored_name: str) -> DataFrame:
    """Usable values of one stored name on one table, within the span."""
    df = read_readings(spark, base, table).where(F.col("measure_name") == stored_name)
    slot = VALUE_SLOTS[table]
    return filter_span(df.select("slice", "time", slot_to_double(slot, slot).alias("value"))
                       .where(F.col("value").isNotNull()))


def air_water_temp_spread(spark: SparkSession, base: str) -> DataFrame:
    """Daily air temperature (stations) minus water temperature (sondes)."""
    air = (_table_series(spark, base, "weather_data", "temp")
           .groupBy(utc_date("time").alias("day")).agg(exact_mean("value").alias("air_mean")))
    water = (_table_series(spark, base, "water_quality", "tempf")
             .groupBy(utc_date("time").alias("day")).agg(exact_mean("value").alias("water_mean")))
    return (air.join(water, "day", "inner")
            .withColumn("spread", F.col("air_mean") - F.col("water_mean")))


def water_temp_cross_check(spark: SparkSession, base: str) -> DataFrame:
    """Hourly water temperature of the loggers against the sondes (both store ``tempf``)."""
    hour = 3_600_000_000

    def hourly(table, prefix, devices):
        return (_table_series(spark, base, table, "tempf")
                .groupBy(bin_time("time", hour).alias("bin_start"))
                .agg(exact_mean("value").alias(f"{prefix}_mean"),
                     F.countDistinct("slice").alias(devices)))

    logger = hourly("temp_logger", "logger", "loggers")
    sonde = hourly("water_quality", "sonde", "sondes")
    return (logger.join(sonde, "bin_start", "inner")
            .select("bin_start", "logger_mean", "sonde_mean",
                    (F.col("sonde_mean") - F.col("logger_mean")).alias("diff"),
                    "loggers", "sondes"))


def salinity_ec_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Per sonde and exact time, mean salinity ``s`` and mean conductivity ``e`` (both
    present, ``e > 0``); one shuffle pairs the two measures."""
    df = (read_readings(spark, base, "water_quality")
          .where(F.col("measure_name").isin("salinity", "ec"))
          .select("slice", "time", "measure_name",
                  finite_or_null("value_double").alias("value")))
    df = filter_span(df)
    sal = F.when(F.col("measure_name") == "salinity", F.col("value"))
    ec = F.when(F.col("measure_name") == "ec", F.col("value"))
    pairs = (df.groupBy(F.col("slice").alias("sensorid"), "time")
             .agg(exact_mean(sal).alias("s"),
                  exact_mean(ec).alias("e")))
    return pairs.where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("e") > 0))


def salinity_ec_ratio_check(spark: SparkSession, base: str) -> DataFrame:
    """Per sonde and day, the salinity to conductivity ratio at paired times."""
    ratio = F.col("s") / F.col("e")
    return (salinity_ec_pairs(spark, base)
            .groupBy("sensorid", utc_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_times"), F.avg(ratio).alias("mean_ratio"),
                 F.min(ratio).alias("min_ratio"), F.max(ratio).alias("max_ratio")))


def salinity_from_conductivity_fit(spark: SparkSession, base: str) -> DataFrame:
    """Per sonde, the least-squares line salinity = intercept + slope * conductivity."""
    pairs = salinity_ec_pairs(spark, base)
    fit = (pairs.groupBy("sensorid")
           .agg(F.regr_slope("s", "e").alias("slope"), F.regr_intercept("s", "e").alias("intercept"),
                F.regr_r2("s", "e").alias("_r2"), F.count(F.lit(1)).alias("n"),
                F.min("e").alias("_emin"), F.max("e").alias("_emax"),
                F.min("s").alias("_smin"), F.max("s").alias("_smax")))
    r2 = F.when(F.col("_smin") == F.col("_smax"), F.lit(1.0)).otherwise(F.col("_r2"))
    return (fit.where((F.col("n") >= 2) & (F.col("_emin") < F.col("_emax")))
            .select("sensorid", "slope", "intercept", r2.alias("r2"), "n"))



def device_health(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, quiet="1d",
                  min_gap="6h") -> DataFrame:
    """One row per device: activity in the span, silences and how much of what it sent is
    usable — the device health dashboard.

    Columns ``table_name, slice, rows, first_seen, last_seen, stale, outages,
    longest_gap_ms, usable_rows, usable_share``. One scan: readings are summed by device and bin of
    ``min_gap``, and silences are found between the bins.
    """
    hi = to_epoch_micros(as_of)
    readings = filter_span(classify_readings(raw_readings(spark, base), load_catalog(spark, base)))
    bins = with_silences(readings.where(F.col("time") <= ts_literal(hi)), min_gap, F.count(F.lit(1)).alias("rows"),
                         F.sum(F.col("reason").isNull().cast("long")).alias("usable"))
    return (bins.groupBy("table_name", "slice")
            .agg(F.sum("rows").alias("rows"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
                 (F.max("last") < ts_literal(hi - parse_duration(quiet))).alias("stale"),
                 F.count("silence_ms").alias("outages"), F.max("silence_ms").alias("longest_gap_ms"),
                 F.sum("usable").alias("usable_rows"))
            .withColumn("usable_share", F.col("usable_rows") / F.col("rows")))
