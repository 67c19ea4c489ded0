"""Reference SQL for queries whose result plain SQL can state.

The statements run in DuckDB over the stored tables registered as views under their names;
days and hours are taken in UTC whatever the session time zone. They restate each query independently of the Spark plans: bin
means are rounded with exact integer arithmetic on the decimal sum, rates are compared in
exact decimals. The tests compare every query with its statement.
"""

from __future__ import annotations

# A usable weather value: trimmed text that is a decimal or exponent number and finite.
_TEXT_VALUE = """CASE WHEN regexp_full_match(trim(value_varchar),
    '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(trim(value_varchar) AS DOUBLE))
  THEN TRY_CAST(trim(value_varchar) AS DOUBLE) END"""
_DOUBLE_VALUE = "CASE WHEN isfinite(value_double) THEN value_double END"


def _series(table: str, slice_col: str, stored: str) -> str:
    value = _TEXT_VALUE if table == "weather_data" else _DOUBLE_VALUE
    return (f"SELECT {slice_col} AS slice, time, {value} AS value FROM {table} "
            f"WHERE measure_name = '{stored}'")


# Exact decimal of a double: its shortest text form.
_DEC = "CAST(CAST(value AS VARCHAR) AS DECIMAL(38,18))"


def _rounded(sum_dec: str, n: str) -> str:
    """Half-away-from-zero rounding to 2 places of sum/n, exact: integer division of the
    sum scaled to an integer."""
    s_int = f"CAST(replace(CAST(abs({sum_dec}) AS VARCHAR), '.', '') AS HUGEINT)"
    q = f"(({s_int} * 200 + {n} * CAST(1000000000000000000 AS HUGEINT)) // " \
        f"(2 * {n} * CAST(1000000000000000000 AS HUGEINT)))"
    return f"(sign({sum_dec}) * CAST({q} AS DOUBLE) / 100.0)"


def _bins(series_sql: str, width_us: int, extra_where: str = "") -> str:
    return f"""SELECT slice,
      make_timestamp(epoch_us(time) - (epoch_us(time) % {width_us} + {width_us}) % {width_us}) AS bin_start,
      {_rounded(f'sum({_DEC})', 'count(value)')} AS avg_value,
      min(value) AS min_value, count(value) AS n
    FROM ({series_sql}) s WHERE value IS NOT NULL {extra_where}
    GROUP BY ALL"""


_LOOKBACK_30D = ("AND time BETWEEN TIMESTAMPTZ '2025-12-02 00:00:00+00' "
                 "AND TIMESTAMPTZ '2026-01-01 00:00:00+00'")
_LOOKBACK_365D = ("AND time BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' "
                  "AND TIMESTAMPTZ '2026-01-01 00:00:00+00'")
_SPAN = ("time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' "
         "AND time < TIMESTAMPTZ '2026-01-01 00:00:00+00'")
_HOUR = 3_600_000_000

# Days of sustained high wind: hourly bins of the last 30 days, qualifying when the bin and
# the previous existing bin are above 20; gaps between qualifying bins summed per day.
WIND_SUSTAINED_EVENTS_SQL = f"""
WITH b AS ({_bins(_series('weather_data', 'source', 'wind'), _HOUR, _LOOKBACK_30D)}),
p AS (SELECT *, lag(avg_value) OVER (PARTITION BY slice ORDER BY bin_start) AS prev FROM b),
q AS (SELECT slice, bin_start, avg_value,
        epoch_ms(bin_start) - epoch_ms(lag(bin_start) OVER (PARTITION BY slice ORDER BY bin_start))
          AS gap
      FROM p WHERE avg_value > 20 AND prev > 20)
SELECT (epoch_ms(bin_start) // 86400000) * 86400000 AS x,
       sum(avg_value::DECIMAL(30,2))::DOUBLE / count(*) AS y,
       sum(gap)::BIGINT AS duration_ms,
       coalesce(CAST(sum(gap) // 86400000 AS VARCHAR), 'NaN') AS event_parm1,
       '0' AS event_parm2
FROM q GROUP BY 1
"""

# Rain bursts: per station and day, 0.01 times the sum of hourly bin-minimum rises above 15.
RAIN_RATE_EVENTS_SQL = f"""
WITH b AS ({_bins(_series('weather_data', 'source', 'rain'), _HOUR, _LOOKBACK_365D)}),
r AS (SELECT slice, bin_start,
        CAST(CAST(min_value AS VARCHAR) AS DECIMAL(38,18)) -
          CAST(CAST(lag(min_value) OVER w AS VARCHAR) AS DECIMAL(38,18)) AS diff,
        (epoch_us(bin_start) - epoch_us(lag(bin_start) OVER w)) // {_HOUR} AS steps
      FROM b WINDOW w AS (PARTITION BY slice ORDER BY bin_start))
SELECT slice, (epoch_ms(bin_start) // 86400000) * 86400000 AS x,
       sum(diff::DOUBLE / steps) * 0.01 AS y, '1' AS event_parm1, '0' AS event_parm2
FROM r WHERE steps IS NOT NULL AND diff > 15 * steps GROUP BY 1, 2
"""

# Rounded hourly mean of wind per station over the whole input.
HOURLY_BIN_MEANS_SQL = f"""
SELECT slice, bin_start, avg_value, n
FROM ({_bins(_series('weather_data', 'source', 'wind'), _HOUR)})
"""

# Hourly minimum of wind per station over the whole input.
HOURLY_BIN_MINIMUMS_SQL = f"""
SELECT slice, bin_start, min_value, n
FROM ({_bins(_series('weather_data', 'source', 'wind'), _HOUR)})
"""

# Qualifying wind bins with previous mean and gap.
SUSTAINED_BINS_SQL = f"""
WITH b AS ({_bins(_series('weather_data', 'source', 'wind'), _HOUR, _LOOKBACK_30D)}),
p AS (SELECT *, lag(avg_value) OVER (PARTITION BY slice ORDER BY bin_start) AS prev FROM b)
SELECT slice, bin_start, avg_value, prev AS prev_avg_value,
  epoch_ms(bin_start) - epoch_ms(lag(bin_start) OVER (PARTITION BY slice ORDER BY bin_start))
    AS gap_ms
FROM p WHERE avg_value > 20 AND prev > 20
"""

# Ten highest hourly wind means.
TOP_WINDIEST_HOURS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_value DESC, bin_start, slice) AS INTEGER) AS rank,
       slice, bin_start, avg_value
FROM ({_bins(_series('weather_data', 'source', 'wind'), _HOUR)})
ORDER BY avg_value DESC, bin_start, slice LIMIT 10
"""

# Catalog readings of every measure, for the daily statistics below.
_CATALOG_READINGS = f"""
SELECT c.measure, w.source AS slice, w.time, {_TEXT_VALUE} AS value, c.band_low, c.band_high
FROM weather_data w JOIN measure_catalog c
  ON c.table_name = 'weather_data' AND w.measure_name = c.stored_name
UNION ALL
SELECT c.measure, t.sensorid, t.time, {_DOUBLE_VALUE}, c.band_low, c.band_high
FROM temp_logger t JOIN measure_catalog c
  ON c.table_name = 'temp_logger' AND t.measure_name = c.stored_name
UNION ALL
SELECT c.measure, q.sensorid, q.time, {_DOUBLE_VALUE}, c.band_low, c.band_high
FROM water_quality q JOIN measure_catalog c
  ON c.table_name = 'water_quality' AND q.measure_name = c.stored_name
"""

# Daily count, min, max and mean per measure and device.
DAILY_MEASURE_STATS_SQL = f"""
SELECT measure, slice, CAST(timezone('UTC', time) AS DATE) AS day, count(value) AS n, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value
FROM ({_CATALOG_READINGS}) WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""

# Readings outside the normal band per measure, device and day.
BAND_EXCEEDANCE_DAYS_SQL = f"""
SELECT measure, slice, CAST(timezone('UTC', time) AS DATE) AS day,
       count(*) FILTER (WHERE value < band_low) AS below,
       count(*) FILTER (WHERE value > band_high) AS above,
       count(value) AS n, min(value) AS lowest, max(value) AS highest
FROM ({_CATALOG_READINGS}) WHERE value IS NOT NULL GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE value < band_low OR value > band_high) > 0
"""

_ALL_READINGS = f"""
SELECT 'weather_data' AS table_name, source AS slice, time, measure_name,
       value_varchar AS value_text, NULL::DOUBLE AS value_double, {_TEXT_VALUE} AS value
FROM weather_data
UNION ALL
SELECT 'temp_logger', sensorid, time, measure_name, NULL, value_double, {_DOUBLE_VALUE}
FROM temp_logger
UNION ALL
SELECT 'water_quality', sensorid, time, measure_name, NULL, value_double, {_DOUBLE_VALUE}
FROM water_quality
"""

# Keys reported with more than one distinct usable value.
CONFLICTING_READINGS_SQL = f"""
SELECT table_name, time, slice, measure_name, count(*) AS n_rows,
       count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM ({_ALL_READINGS}) GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT value) >= 2
"""

# Rows per device with share and rank.
SOURCE_READING_COUNTS_SQL = f"""
WITH c AS (SELECT table_name, slice, count(*) AS rows FROM ({_ALL_READINGS}) GROUP BY 1, 2)
SELECT table_name, slice, rows, rows / sum(rows) OVER (PARTITION BY table_name) AS share,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY rows DESC, slice) AS INTEGER)
         AS rank
FROM c
"""

# First and last reading time in the span per device, stale after a quiet day.
SENSOR_LAST_SEEN_SQL = f"""
SELECT table_name, slice, min(time) AS first_seen, max(time) AS last_seen, count(*) AS rows,
       max(time) < TIMESTAMPTZ '2025-12-31 00:00:00+00' AS stale
FROM ({_ALL_READINGS}) WHERE {_SPAN} GROUP BY 1, 2
"""

# Silences longer than six hours between consecutive distinct reading times.
SENSOR_OUTAGE_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT table_name, slice, time FROM ({_ALL_READINGS}) WHERE {_SPAN}),
g AS (SELECT table_name, slice, lag(time) OVER (PARTITION BY table_name, slice ORDER BY time)
        AS gap_start, time AS gap_end FROM t)
SELECT table_name, slice, gap_start, gap_end, epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms
FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > {6 * _HOUR}
"""

# Hours of the day holding a usable wind reading, per device and day.
HOURLY_COVERAGE_SQL = f"""
SELECT slice, CAST(timezone('UTC', time) AS DATE) AS day,
       CAST(count(DISTINCT date_trunc('hour', timezone('UTC', time))) AS INTEGER) AS hours_present,
       count(value) AS readings, count(DISTINCT date_trunc('hour', timezone('UTC', time))) / 24.0 AS coverage
FROM ({_series('weather_data', 'source', 'wind')}) WHERE value IS NOT NULL AND {_SPAN}
GROUP BY 1, 2
"""

# Rain per station and rain day (05:00 to 05:00 UTC).
DAILY_RAIN_TOTALS_SQL = f"""
SELECT slice AS source, CAST(timezone('UTC', time) - INTERVAL 5 HOUR AS DATE) AS rain_day,
       max(value) AS max_count, max(value) * 0.01 AS inches, count(value) AS readings
FROM ({_series('weather_data', 'source', 'rain')}) WHERE value IS NOT NULL AND {_SPAN}
GROUP BY 1, 2
"""

# Daily air temperature minus sonde water temperature.
AIR_WATER_TEMP_SPREAD_SQL = f"""
WITH a AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, avg(value) AS air_mean
           FROM ({_series('weather_data', 'source', 'temp')}) WHERE value IS NOT NULL AND {_SPAN}
           GROUP BY 1),
w AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, avg(value) AS water_mean
      FROM ({_series('water_quality', 'sensorid', 'tempf')}) WHERE value IS NOT NULL AND {_SPAN}
      GROUP BY 1)
SELECT day, air_mean, water_mean, air_mean - water_mean AS spread FROM a JOIN w USING (day)
"""

# Hourly logger against sonde water temperature.
WATER_TEMP_CROSS_CHECK_SQL = f"""
WITH l AS (SELECT date_trunc('hour', timezone('UTC', time)) AS bin_start, avg(value) AS logger_mean,
             count(DISTINCT slice) AS loggers
           FROM ({_series('temp_logger', 'sensorid', 'tempf')}) WHERE value IS NOT NULL AND {_SPAN}
           GROUP BY 1),
s AS (SELECT date_trunc('hour', timezone('UTC', time)) AS bin_start, avg(value) AS sonde_mean,
        count(DISTINCT slice) AS sondes
      FROM ({_series('water_quality', 'sensorid', 'tempf')}) WHERE value IS NOT NULL AND {_SPAN}
      GROUP BY 1)
SELECT bin_start, logger_mean, sonde_mean, sonde_mean - logger_mean AS diff, loggers, sondes
FROM l JOIN s USING (bin_start)
"""

_PAIRS = f"""
SELECT sensorid, time,
       avg(CASE WHEN measure_name = 'salinity' THEN {_DOUBLE_VALUE} END) AS s,
       avg(CASE WHEN measure_name = 'ec' THEN {_DOUBLE_VALUE} END) AS e
FROM water_quality WHERE measure_name IN ('salinity', 'ec') AND {_SPAN}
GROUP BY 1, 2
"""

# Daily salinity to conductivity ratio per sonde.
SALINITY_EC_RATIO_CHECK_SQL = f"""
SELECT sensorid, CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS n_times, avg(s / e) AS mean_ratio,
       min(s / e) AS min_ratio, max(s / e) AS max_ratio
FROM ({_PAIRS}) WHERE s IS NOT NULL AND e IS NOT NULL AND e > 0 GROUP BY 1, 2
"""

# Current event view: highest version per key, ties by the larger value.
EVENT_CURRENT_VIEW_SQL = """
SELECT event_type, event_classification, event_parm1, event_parm2, slice, measure_name,
       measure_value, time, version
FROM (SELECT *, row_number() OVER (
        PARTITION BY event_type, event_classification, event_parm1, event_parm2, slice,
                     measure_name, time
        ORDER BY version DESC, measure_value DESC) AS rn
      FROM event_history)
WHERE rn = 1
"""

# Keys whose highest version holds two or more values.
EVENT_VERSION_TIES_SQL = """
WITH t AS (SELECT *, max(version) OVER (PARTITION BY event_type, event_classification,
             event_parm1, event_parm2, slice, measure_name, time) AS top FROM event_history)
SELECT event_type, event_classification, event_parm1, event_parm2, slice, measure_name, time,
       version, count(*) AS n_rows, count(DISTINCT measure_value) AS n_values,
       min(measure_value) AS min_value, max(measure_value) AS max_value
FROM t WHERE version = top GROUP BY ALL HAVING count(DISTINCT measure_value) >= 2
"""

# Monthly counts of current events.
EVENT_COUNTS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', time)) AS DATE) AS month, event_type, event_classification,
       measure_name, count(*) AS events, count(DISTINCT slice) AS slices,
       avg(measure_value) AS mean_value, max(measure_value) AS max_value
FROM ({EVENT_CURRENT_VIEW_SQL}) GROUP BY 1, 2, 3, 4
"""

# Catalog entries in declaration order.
MEASURE_LIST_SQL = """
SELECT measure, position, table_name, slice_column, stored_name, value_slot
FROM measure_catalog ORDER BY position
"""


def _sustained(table: str, slice_col: str, stored: str, lookback: str, cmp: str,
               threshold: float) -> str:
    """Qualifying bins with their gap, for a comparison ``cmp`` ('>' or '<')."""
    return f"""
WITH b AS ({_bins(_series(table, slice_col, stored), _HOUR, lookback)}),
p AS (SELECT *, lag(avg_value) OVER (PARTITION BY slice ORDER BY bin_start) AS prev FROM b)
SELECT slice, bin_start, avg_value,
  epoch_ms(bin_start) - epoch_ms(lag(bin_start) OVER (PARTITION BY slice ORDER BY bin_start))
    AS gap
FROM p WHERE avg_value {cmp} {threshold} AND prev {cmp} {threshold}"""


# Days on which the logger water temperature stayed below its band (38) over 365 days.
LOW_THRESHOLD_EVENTS_SQL = f"""
SELECT (epoch_ms(bin_start) // 86400000) * 86400000 AS x,
       sum(avg_value::DECIMAL(30,2))::DOUBLE / count(*) AS y,
       sum(gap)::BIGINT AS duration_ms,
       coalesce(CAST(sum(gap) // 86400000 AS VARCHAR), 'NaN') AS event_parm1, '0' AS event_parm2
FROM ({_sustained('temp_logger', 'sensorid', 'tempf', _LOOKBACK_365D, '<', 38.0)}) GROUP BY 1
"""

# Wind days kept per station.
PER_SLICE_THRESHOLD_EVENTS_SQL = f"""
SELECT slice, (epoch_ms(bin_start) // 86400000) * 86400000 AS x,
       sum(avg_value::DECIMAL(30,2))::DOUBLE / count(*) AS y,
       sum(gap)::BIGINT AS duration_ms,
       coalesce(CAST(sum(gap) // 86400000 AS VARCHAR), 'NaN') AS event_parm1,
       count(*) AS n_bins
FROM ({_sustained('weather_data', 'source', 'wind', _LOOKBACK_30D, '>', 20.0)}) GROUP BY 1, 2
"""


def _rates(table: str, slice_col: str, stored: str, lookback: str) -> str:
    return f"""
WITH b AS ({_bins(_series(table, slice_col, stored), _HOUR, lookback)})
SELECT slice, bin_start, lag(bin_start) OVER w AS prev_time,
  CAST(CAST(min_value AS VARCHAR) AS DECIMAL(38,18)) -
    CAST(CAST(lag(min_value) OVER w AS VARCHAR) AS DECIMAL(38,18)) AS diff,
  (epoch_us(bin_start) - epoch_us(lag(bin_start) OVER w)) // {_HOUR} AS steps
FROM b WINDOW w AS (PARTITION BY slice ORDER BY bin_start)"""


# Rain rates between consecutive existing hourly minimums over 365 days.
BIN_RATES_SQL = f"""
SELECT slice, bin_start AS time, prev_time, diff::DOUBLE / steps AS rate
FROM ({_rates('weather_data', 'source', 'rain', _LOOKBACK_365D)}) WHERE steps IS NOT NULL
"""

_LOOKBACK_30D_END = ("AND time BETWEEN TIMESTAMPTZ '2025-12-02 00:00:00+00' "
                     "AND TIMESTAMPTZ '2026-01-01 00:00:00+00'")

# Conductivity falls faster than 1500 per hour over 30 days, per sonde and day.
FALLING_RATE_EVENTS_SQL = f"""
SELECT slice, (epoch_ms(bin_start) // 86400000) * 86400000 AS x,
       sum(abs(diff)::DOUBLE / steps) * 0.01 AS y, '1' AS event_parm1, '0' AS event_parm2
FROM ({_rates('water_quality', 'sensorid', 'ec', _LOOKBACK_30D_END)})
WHERE steps IS NOT NULL AND diff < -1500 * steps GROUP BY 1, 2
"""

# Runs of adjacent hourly wind bins above 20 per station, whole input.
THRESHOLD_EPISODES_SQL = f"""
WITH b AS ({_bins(_series('weather_data', 'source', 'wind'), _HOUR)}),
a AS (SELECT * FROM b WHERE avg_value > 20),
f AS (SELECT *, CASE WHEN epoch_us(bin_start) - epoch_us(lag(bin_start) OVER w) = {_HOUR}
                 THEN 0 ELSE 1 END AS new_run
      FROM a WINDOW w AS (PARTITION BY slice ORDER BY bin_start)),
g AS (SELECT *, sum(new_run) OVER (PARTITION BY slice ORDER BY bin_start) AS run FROM f)
SELECT slice, min(bin_start) AS start,
       make_timestamp(max(epoch_us(bin_start)) + {_HOUR}) AS "end",
       count(*) AS n_bins, max(avg_value) AS peak,
       sum(avg_value::DECIMAL(30,2))::DOUBLE / count(*) AS mean_of_means
FROM g GROUP BY slice, run
"""

# Text-valued measures: rows in the last 30 days that would fail a strict cast.
STRICT_CAST_VALIDATION_SQL = """
WITH r AS (
  SELECT c.measure, w.value_varchar AS v, w.time IS NOT NULL AS present,
         regexp_full_match(trim(w.value_varchar), '[+-]?(nan|inf|infinity)', 'i') AS nan_word,
         regexp_full_match(trim(w.value_varchar),
                           '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS number
  FROM measure_catalog c LEFT JOIN weather_data w
    ON c.table_name = 'weather_data' AND w.measure_name = c.stored_name
   AND w.time BETWEEN TIMESTAMPTZ '2025-12-02 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
  WHERE c.value_slot = 'value_varchar')
SELECT measure, count(*) FILTER (WHERE present) AS rows,
  count(*) FILTER (WHERE present AND v IS NOT NULL AND NOT nan_word AND NOT number) AS bad_values,
  count(*) FILTER (WHERE present AND nan_word) AS nan_values,
  count(*) FILTER (WHERE present AND v IS NULL) AS null_values,
  count(*) FILTER (WHERE present AND v IS NOT NULL AND NOT nan_word AND NOT number) = 0
    AS passes
FROM r GROUP BY measure
"""

# Usable typed rows of the wind measure.
MEASURE_SERIES_SCAN_SQL = f"""
SELECT slice, time, value FROM ({_series('weather_data', 'source', 'wind')}) s
WHERE value IS NOT NULL
"""

# Each distinct reading row once with its copies; doubles as Spark writes them.
_DOUBLE_TEXT = ("CASE WHEN isnan(value_double) THEN 'NaN' "
                "WHEN value_double = 'infinity'::DOUBLE THEN 'Infinity' "
                "WHEN value_double = '-infinity'::DOUBLE THEN '-Infinity' "
                "ELSE CAST(value_double AS VARCHAR) END")
READING_DEDUP_SQL = f"""
SELECT 'weather_data' AS table_name, time, source AS slice, measure_name,
       value_varchar AS value_text, count(*) AS copies FROM weather_data GROUP BY ALL
UNION ALL
SELECT 'temp_logger', time, sensorid, measure_name, {_DOUBLE_TEXT}, count(*)
FROM temp_logger GROUP BY ALL
UNION ALL
SELECT 'water_quality', time, sensorid, measure_name, {_DOUBLE_TEXT}, count(*)
FROM water_quality GROUP BY ALL
"""

# Days with both a sustained-wind event and rain bursts.
STORM_DAYS_SQL = f"""
WITH w AS ({WIND_SUSTAINED_EVENTS_SQL}), r AS ({RAIN_RATE_EVENTS_SQL})
SELECT w.x, w.y AS wind_y, w.event_parm1 AS wind_parm1, sum(r.y) AS rain_y,
       count(*) AS rain_slices
FROM w JOIN r ON w.x = r.x GROUP BY w.x, w.y, w.event_parm1
"""

# Event days whose duration label changed between runs.
EVENT_PARM_CHANGES_SQL = """
SELECT event_type, event_classification, event_parm2, slice, measure_name, time,
       list_sort(list_distinct(list(event_parm1))) AS parm1_values,
       first(event_parm1 ORDER BY version DESC, measure_value DESC, event_parm1)
         AS latest_parm1,
       count(*) AS n_rows
FROM event_history GROUP BY ALL HAVING count(DISTINCT event_parm1) >= 2
"""

# Least-squares line of salinity on conductivity per sonde.
SALINITY_FROM_CONDUCTIVITY_FIT_SQL = f"""
SELECT sensorid, regr_slope(s, e) AS slope, regr_intercept(s, e) AS intercept,
       CASE WHEN min(s) = max(s) THEN 1.0 ELSE regr_r2(s, e) END AS r2, count(*) AS n
FROM ({_PAIRS}) WHERE s IS NOT NULL AND e IS NOT NULL AND e > 0
GROUP BY 1 HAVING count(*) >= 2 AND min(e) < max(e)
"""


def _named_bins(measure: str) -> str:
    return _bins(_series('weather_data', 'source', measure), _HOUR)


# Four weather measures side by side per station and hour.
HOURLY_WIDE_PIVOT_SQL = f"""
WITH t AS ({_named_bins('temp')}), w AS ({_named_bins('wind')}),
     r AS ({_named_bins('rain')}), h AS ({_named_bins('humidity')}),
     k AS (SELECT slice, bin_start FROM t UNION SELECT slice, bin_start FROM w
           UNION SELECT slice, bin_start FROM r UNION SELECT slice, bin_start FROM h)
SELECT k.slice AS source, k.bin_start, t.avg_value AS temp, w.avg_value AS wind,
       r.min_value AS rain, h.avg_value AS humidity
FROM k LEFT JOIN t USING (slice, bin_start) LEFT JOIN w USING (slice, bin_start)
       LEFT JOIN r USING (slice, bin_start) LEFT JOIN h USING (slice, bin_start)
"""

# Salinity bin means at 15 minutes, an hour and a day.
MULTI_WIDTH_BINS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS width, slice, bin_start, avg_value, n FROM "
    f"({_bins(_series('water_quality', 'sensorid', 'salinity'), micros)})"
    for label, micros in (("15m", 900_000_000), ("1h", _HOUR), ("1d", 24 * _HOUR)))

# Trailing 24-hour mean of air temperature, stamped at each hourly bin with data.
ROLLING_24H_MEAN_SQL = f"""
WITH v AS (SELECT slice, epoch_us(time) AS t, value
           FROM ({_series('weather_data', 'source', 'temp')}) s
           WHERE value IS NOT NULL AND {_SPAN}),
b AS (SELECT DISTINCT slice, t - (t % {_HOUR} + {_HOUR}) % {_HOUR} AS b FROM v)
SELECT b.slice, make_timestamp(b.b) AS bin_start, avg(v.value) AS mean_24h, count(*) AS n_24h
FROM b JOIN v ON v.slice = b.slice AND v.t >= b.b - {23 * _HOUR} AND v.t < b.b + {_HOUR}
GROUP BY b.slice, b.b
"""


_DETECTION_POINTS = f"""
SELECT 'threshold' AS detector, x, y, event_parm1, event_parm2, NULL::VARCHAR AS slice
FROM ({WIND_SUSTAINED_EVENTS_SQL})
UNION ALL
SELECT 'rateofchange', x, y, event_parm1, event_parm2, slice FROM ({RAIN_RATE_EVENTS_SQL})
"""


def _pick(order: str) -> str:
    return ", ".join(f"first({c} ORDER BY {order}) AS {c}"
                     for c in ("x", "y", "event_parm1", "event_parm2"))


# Highest and lowest event point per detector; ties to the smaller x, then slice (null first).
EVENT_EXTREME_HINTS_SQL = f"""
SELECT detector, 'max' AS type, {_pick('y DESC, x, slice NULLS FIRST')}
FROM ({_DETECTION_POINTS}) GROUP BY detector
UNION ALL
SELECT detector, 'min' AS type, {_pick('y, x, slice NULLS FIRST')}
FROM ({_DETECTION_POINTS}) GROUP BY detector
"""

# The original labels: 'max' holds the lowest point, 'min' the highest; sentinels if empty.
LEGACY_EVENT_HINTS_SQL = f"""
WITH h AS (
  SELECT detector, 'max' AS type, {_pick('y, x, slice NULLS FIRST')}
  FROM ({_DETECTION_POINTS}) GROUP BY detector
  UNION ALL
  SELECT detector, 'min' AS type, {_pick('y DESC, x, slice NULLS FIRST')}
  FROM ({_DETECTION_POINTS}) GROUP BY detector),
s AS (SELECT * FROM (VALUES ('threshold', 'max', 0, 99999.0), ('threshold', 'min', 0, -99999.0),
                            ('rateofchange', 'max', 0, 99999.0), ('rateofchange', 'min', 0, -99999.0))
      t(detector, type, x, y))
SELECT * FROM h
UNION ALL
SELECT s.detector, s.type, CAST(s.x AS BIGINT), CAST(s.y AS DOUBLE), NULL, NULL
FROM s WHERE s.detector NOT IN (SELECT detector FROM h)
"""


def _between(lo: str, hi: str) -> str:
    return f"AND time BETWEEN TIMESTAMPTZ '{lo}+00' AND TIMESTAMPTZ '{hi}+00'"


def _weekly_records(as_of: str, wind_from: str, rain_from: str, version: int | None) -> str:
    """Event records of the two shipped rules at ``as_of`` (text 'YYYY-MM-DD HH:MM:SS')."""
    wind = WIND_SUSTAINED_EVENTS_SQL.replace(_LOOKBACK_30D, _between(wind_from, as_of))
    rain = RAIN_RATE_EVENTS_SQL.replace(_LOOKBACK_365D, _between(rain_from, as_of))
    v = "NULL::BIGINT" if version is None else f"CAST({version} AS BIGINT)"
    return f"""
SELECT 'threshold' AS event_type, 'high' AS event_classification, event_parm1, event_parm2,
       NULL::VARCHAR AS slice, 'wind' AS measure_name, y AS measure_value,
       make_timestamp(x * 1000) AS time, {v} AS version FROM ({wind})
UNION ALL
SELECT 'rateofchange', 'high', event_parm1, event_parm2, slice, 'rain', y,
       make_timestamp(x * 1000), {v} FROM ({rain})"""


_AS_OF_MS = 1_767_225_600_000
# Records of the scheduled job at 2026-01-01 00:00 UTC, version = as_of in ms.
WEEKLY_EVENT_DETECTION_SQL = _weekly_records("2026-01-01 00:00:00", "2025-12-02 00:00:00",
                                             "2025-01-01 00:00:00", _AS_OF_MS)


def _current_of(log_sql: str) -> str:
    return f"""
SELECT event_type, event_classification, event_parm1, event_parm2, slice, measure_name,
       measure_value, time, version
FROM (SELECT *, row_number() OVER (
        PARTITION BY event_type, event_classification, event_parm1, event_parm2, slice,
                     measure_name, time
        ORDER BY version DESC, measure_value DESC) AS rn
      FROM ({log_sql}))
WHERE rn = 1"""


# The history merged with the scheduled job's records: highest version per key.
EVENT_TABLE_UPSERT_SQL = _current_of(f"""
SELECT event_type, event_classification, event_parm1, event_parm2, slice, measure_name,
       measure_value, timezone('UTC', time) AS time, version FROM event_history
UNION ALL {WEEKLY_EVENT_DETECTION_SQL}""")

# Keys new, vanished or re-valued between the runs at 2025-12-25 and 2026-01-01.
AS_OF_RUN_DIFF_SQL = f"""
WITH a AS ({_weekly_records("2025-12-25 00:00:00", "2025-11-25 00:00:00",
                             "2024-12-25 00:00:00", None)}),
     b AS ({_weekly_records("2026-01-01 00:00:00", "2025-12-02 00:00:00",
                             "2025-01-01 00:00:00", None)})
SELECT coalesce(a.event_type, b.event_type) AS event_type,
       coalesce(a.event_classification, b.event_classification) AS event_classification,
       coalesce(a.event_parm1, b.event_parm1) AS event_parm1,
       coalesce(a.event_parm2, b.event_parm2) AS event_parm2,
       CASE WHEN a.event_type IS NOT NULL THEN a.slice ELSE b.slice END AS slice,
       coalesce(a.measure_name, b.measure_name) AS measure_name,
       coalesce(a.time, b.time) AS time,
       CASE WHEN b.event_type IS NULL THEN 'only_a' WHEN a.event_type IS NULL THEN 'only_b'
            ELSE 'changed' END AS status,
       a.measure_value AS value_a, b.measure_value AS value_b
FROM a FULL OUTER JOIN b
  ON a.event_type = b.event_type AND a.event_classification = b.event_classification
 AND a.event_parm1 = b.event_parm1 AND a.event_parm2 = b.event_parm2
 AND a.slice IS NOT DISTINCT FROM b.slice AND a.measure_name = b.measure_name
 AND a.time = b.time
WHERE a.event_type IS NULL OR b.event_type IS NULL OR a.measure_value <> b.measure_value
"""


_NUMBER = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_RAW_READINGS = """
SELECT 'weather_data' AS table_name, source AS slice, time, measure_name,
       value_varchar AS value_text, NULL::DOUBLE AS value_double FROM weather_data
UNION ALL
SELECT 'temp_logger', sensorid, time, measure_name, NULL, value_double FROM temp_logger
UNION ALL
SELECT 'water_quality', sensorid, time, measure_name, NULL, value_double FROM water_quality
"""

# Unusable reading rows with the first reason that applies.
READING_QUARANTINE_SQL = f"""
WITH k AS (SELECT DISTINCT table_name, stored_name AS measure_name, TRUE AS known
           FROM measure_catalog),
r AS (SELECT r.*, k.known, r.table_name = 'weather_data' AS is_text
      FROM ({_RAW_READINGS}) r LEFT JOIN k USING (table_name, measure_name)),
c AS (SELECT table_name, slice, time, measure_name,
        CASE WHEN is_text THEN value_text
             ELSE {_DOUBLE_TEXT} END AS raw_text,
        CASE WHEN known IS NULL THEN 'unknown_measure'
             WHEN (is_text AND value_text IS NULL) OR (NOT is_text AND value_double IS NULL)
               THEN 'null_value'
             WHEN is_text AND NOT regexp_full_match(trim(value_text), {_NUMBER})
               THEN 'not_a_number'
             WHEN (is_text AND coalesce(NOT isfinite(TRY_CAST(trim(value_text) AS DOUBLE)), TRUE))
               OR (NOT is_text AND NOT isfinite(value_double)) THEN 'nan_or_infinite'
             WHEN NOT ({_SPAN}) THEN 'time_out_of_span' END AS reason
      FROM r)
SELECT * FROM c WHERE reason IS NOT NULL
"""

# One long table of catalog measures with typed values.
READINGS_NORMALIZE_SQL = f"""
SELECT measure, slice, time, value, raw_text FROM (
  SELECT c.measure, w.source AS slice, w.time, {_TEXT_VALUE} AS value,
         w.value_varchar AS raw_text
  FROM weather_data w JOIN measure_catalog c
    ON c.table_name = 'weather_data' AND w.measure_name = c.stored_name
  UNION ALL
  SELECT c.measure, t.sensorid, t.time, {_DOUBLE_VALUE}, NULL
  FROM temp_logger t JOIN measure_catalog c
    ON c.table_name = 'temp_logger' AND t.measure_name = c.stored_name
  UNION ALL
  SELECT c.measure, q.sensorid, q.time, {_DOUBLE_VALUE}, NULL
  FROM water_quality q JOIN measure_catalog c
    ON c.table_name = 'water_quality' AND q.measure_name = c.stored_name)
"""

# Storms: wind episodes starting in 2025 linked through overlapping time, transitively.
STORM_CLUSTERS_SQL = f"""
WITH e AS ({THRESHOLD_EPISODES_SQL}),
y AS (SELECT * FROM e WHERE start >= TIMESTAMP '2025-01-01' AND start < TIMESTAMP '2026-01-01'),
o AS (SELECT *, max("end") OVER (ORDER BY start, slice, "end"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM y),
f AS (SELECT *, CASE WHEN prev_end IS NULL OR start >= prev_end THEN 1 ELSE 0 END AS new_storm
      FROM o),
g AS (SELECT *, sum(new_storm) OVER (ORDER BY start, slice, "end" ROWS UNBOUNDED PRECEDING)
        AS storm FROM f)
SELECT min(start) AS storm_start, max("end") AS storm_end, count(*) AS n_episodes,
       count(DISTINCT slice) AS n_slices, max(peak) AS peak
FROM g GROUP BY storm
"""


def _span_bins(table: str, slice_col: str, stored: str) -> str:
    return _bins(_series(table, slice_col, stored), _HOUR, "AND " + _SPAN)


# Sonde water temperature bins far from the slice's mean for that hour of day (z > 3).
SEASONAL_BASELINE_ANOMALIES_SQL = f"""
WITH b AS ({_span_bins('water_quality', 'sensorid', 'tempf')}),
s AS (SELECT slice, bin_start, avg_value,
        avg(avg_value) OVER w AS baseline_mean, stddev_pop(avg_value) OVER w AS baseline_sd
      FROM b WINDOW w AS (PARTITION BY slice, hour(bin_start)))
SELECT slice, bin_start, avg_value, baseline_mean, baseline_sd,
       (avg_value - baseline_mean) / baseline_sd AS score
FROM s WHERE baseline_sd > 0 AND abs(avg_value - baseline_mean) / baseline_sd > 3
"""

# Rain bin minimums of the 365-day look-back, one row per point.
UNNEST_TIME_SERIES_SQL = f"""
SELECT slice, bin_start AS time, min_value AS value
FROM ({_bins(_series('weather_data', 'source', 'rain'), _HOUR, _LOOKBACK_365D)})
"""

# Per-bin sums, counts and minimums of every weather measure over all readings.
STREAMING_BIN_PARTIALS_SQL = f"""
SELECT c.measure, s.slice AS source, s.bin_start, s.value_sum, s.value_count, s.value_min
FROM measure_catalog c JOIN (
  SELECT measure_name, source AS slice,
         make_timestamp(epoch_us(time) - (epoch_us(time) % {_HOUR} + {_HOUR}) % {_HOUR}) AS bin_start,
         sum(v) AS value_sum, count(v) AS value_count, min(v) AS value_min
  FROM (SELECT *, {_TEXT_VALUE} AS v FROM weather_data) w
  WHERE v IS NOT NULL GROUP BY ALL) s
  ON c.table_name = 'weather_data' AND s.measure_name = c.stored_name
"""

# The upsert over readings stamped before 2026-01-01 (a reading exactly then is left out).
INCREMENTAL_REFRESH_STREAM_SQL = EVENT_TABLE_UPSERT_SQL.replace(
    "AND time BETWEEN TIMESTAMPTZ '2025-12-02 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'",
    "AND time >= TIMESTAMPTZ '2025-12-02 00:00:00+00' AND time < TIMESTAMPTZ '2026-01-01 00:00:00+00'"
).replace(
    "AND time BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'",
    "AND time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND time < TIMESTAMPTZ '2026-01-01 00:00:00+00'")

# Every hour between each sonde's first and last bin, empty hours interpolated linearly.
GAP_INTERPOLATED_BINS_SQL = f"""
WITH b AS ({_span_bins('water_quality', 'sensorid', 'tempf')}),
n AS (SELECT slice, epoch_us(bin_start) AS t0, avg_value AS v0,
        lead(epoch_us(bin_start)) OVER w AS t1, lead(avg_value) OVER w AS v1
      FROM b WINDOW w AS (PARTITION BY slice ORDER BY bin_start))
SELECT slice, make_timestamp(t0) AS bin_start, v0 AS value, FALSE AS filled FROM n
UNION ALL
SELECT slice, make_timestamp(t) AS bin_start, v0 + (v1 - v0) * (t - t0) / (t1 - t0), TRUE
FROM (SELECT *, unnest(range(t0 + {_HOUR}, t1, {_HOUR})) AS t FROM n WHERE t1 - t0 > {_HOUR})
"""


# Per table and stored measure name: counts of bad or suspicious readings.
READING_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT *, table_name = 'weather_data' AS is_text,
             regexp_full_match(trim(value_text), {_NUMBER}) AS number,
             regexp_full_match(trim(value_text), '[+-]?(nan|inf|infinity)', 'i') AS nan_word
           FROM ({_RAW_READINGS})),
f AS (SELECT *,
        CASE WHEN is_text THEN value_text IS NULL ELSE value_double IS NULL END AS is_null,
        is_text AND value_text IS NOT NULL AND NOT number AND NOT nan_word AS not_numeric,
        CASE WHEN is_text THEN nan_word OR (number AND
                 NOT coalesce(isfinite(TRY_CAST(trim(value_text) AS DOUBLE)), FALSE))
             ELSE isnan(value_double) OR isinf(value_double) END AS nan_value,
        NOT ({_SPAN}) AS out_of_span,
        CASE WHEN is_text THEN CASE WHEN number AND isfinite(TRY_CAST(trim(value_text) AS DOUBLE))
                                    THEN TRY_CAST(trim(value_text) AS DOUBLE) END
             WHEN isfinite(value_double) THEN value_double END AS value
      FROM r),
conflicts AS (SELECT table_name, measure_name, count(*) AS conflict_keys FROM (
                SELECT table_name, measure_name, time, slice FROM f GROUP BY ALL
                HAVING count(DISTINCT value) >= 2) GROUP BY ALL),
distinct_rows AS (SELECT table_name, measure_name, count(*) AS n FROM (
                    SELECT DISTINCT table_name, measure_name, time, slice, value_text,
                           value_double FROM r) GROUP BY ALL)
SELECT f.table_name, f.measure_name, count(*) AS rows,
       CAST(count(*) FILTER (WHERE is_null) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE not_numeric) AS BIGINT) AS not_numeric,
       CAST(count(*) FILTER (WHERE nan_value) AS BIGINT) AS nan_values,
       CAST(count(*) - any_value(d.n) AS BIGINT) AS repeat_rows,
       CAST(coalesce(any_value(c.conflict_keys), 0) AS BIGINT) AS conflict_keys,
       CAST(count(*) FILTER (WHERE out_of_span) AS BIGINT) AS out_of_span,
       count(DISTINCT f.slice) AS slices
FROM f JOIN distinct_rows d USING (table_name, measure_name)
LEFT JOIN conflicts c USING (table_name, measure_name)
GROUP BY f.table_name, f.measure_name
"""


# Each station's rain bin minimums of the 365-day look-back as one time-ordered list.
PACKED_TIME_SERIES_SQL = f"""
SELECT slice, list({{'time': bin_start, 'value': min_value}} ORDER BY bin_start) AS series,
       CAST(count(*) AS INTEGER) AS n_points
FROM ({_bins(_series('weather_data', 'source', 'rain'), _HOUR, _LOOKBACK_365D)})
GROUP BY slice
"""


# Per device: activity in the span, silences over six hours and usable readings.
DEVICE_HEALTH_SQL = f"""
WITH seen AS ({SENSOR_LAST_SEEN_SQL}),
gaps AS (SELECT table_name, slice, count(*) AS outages, max(gap_ms) AS longest_gap_ms
         FROM ({SENSOR_OUTAGE_GAPS_SQL}) GROUP BY ALL),
bad AS ({READING_QUARANTINE_SQL}),
total AS (SELECT table_name, slice, count(*) AS n FROM ({_RAW_READINGS})
          WHERE time <= TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY ALL),
bad_n AS (SELECT table_name, slice, count(*) AS n FROM bad
          WHERE time <= TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY ALL)
SELECT seen.table_name, seen.slice, seen.rows, seen.first_seen, seen.last_seen, seen.stale,
       CAST(coalesce(gaps.outages, 0) AS BIGINT) AS outages, gaps.longest_gap_ms,
       CAST(coalesce(total.n, 0) - coalesce(bad_n.n, 0) AS BIGINT) AS usable_rows,
       (coalesce(total.n, 0) - coalesce(bad_n.n, 0)) / seen.rows AS usable_share
FROM seen LEFT JOIN gaps USING (table_name, slice) LEFT JOIN total USING (table_name, slice)
LEFT JOIN bad_n USING (table_name, slice)
"""


def restatements() -> dict[str, str]:
    """Query name to its reference SQL."""
    return {
        "wind_sustained_events": WIND_SUSTAINED_EVENTS_SQL,
        "threshold_events": WIND_SUSTAINED_EVENTS_SQL,
        "rain_rate_events": RAIN_RATE_EVENTS_SQL,
        "rate_events": RAIN_RATE_EVENTS_SQL,
        "hourly_bin_means": HOURLY_BIN_MEANS_SQL,
        "hourly_bin_minimums": HOURLY_BIN_MINIMUMS_SQL,
        "sustained_bins": SUSTAINED_BINS_SQL,
        "top_windiest_hours": TOP_WINDIEST_HOURS_SQL,
        "daily_measure_stats": DAILY_MEASURE_STATS_SQL,
        "band_exceedance_days": BAND_EXCEEDANCE_DAYS_SQL,
        "conflicting_readings": CONFLICTING_READINGS_SQL,
        "source_reading_counts": SOURCE_READING_COUNTS_SQL,
        "sensor_last_seen": SENSOR_LAST_SEEN_SQL,
        "sensor_outage_gaps": SENSOR_OUTAGE_GAPS_SQL,
        "hourly_coverage": HOURLY_COVERAGE_SQL,
        "daily_rain_totals": DAILY_RAIN_TOTALS_SQL,
        "air_water_temp_spread": AIR_WATER_TEMP_SPREAD_SQL,
        "water_temp_cross_check": WATER_TEMP_CROSS_CHECK_SQL,
        "salinity_ec_ratio_check": SALINITY_EC_RATIO_CHECK_SQL,
        "event_current_view": EVENT_CURRENT_VIEW_SQL,
        "event_version_ties": EVENT_VERSION_TIES_SQL,
        "event_counts_by_month": EVENT_COUNTS_BY_MONTH_SQL,
        "measure_list": MEASURE_LIST_SQL,
        "low_threshold_events": LOW_THRESHOLD_EVENTS_SQL,
        "per_slice_threshold_events": PER_SLICE_THRESHOLD_EVENTS_SQL,
        "bin_rates": BIN_RATES_SQL,
        "falling_rate_events": FALLING_RATE_EVENTS_SQL,
        "threshold_episodes": THRESHOLD_EPISODES_SQL,
        "measure_series_scan": MEASURE_SERIES_SCAN_SQL,
        "storm_days": STORM_DAYS_SQL,
        "salinity_from_conductivity_fit": SALINITY_FROM_CONDUCTIVITY_FIT_SQL,
        "strict_cast_validation": STRICT_CAST_VALIDATION_SQL,
        "reading_dedup": READING_DEDUP_SQL,
        "event_parm_changes": EVENT_PARM_CHANGES_SQL,
        "hourly_wide_pivot": HOURLY_WIDE_PIVOT_SQL,
        "multi_width_bins": MULTI_WIDTH_BINS_SQL,
        "rolling_24h_mean": ROLLING_24H_MEAN_SQL,
        "event_extreme_hints": EVENT_EXTREME_HINTS_SQL,
        "legacy_event_hints": LEGACY_EVENT_HINTS_SQL,
        "weekly_event_detection": WEEKLY_EVENT_DETECTION_SQL,
        "event_table_upsert": EVENT_TABLE_UPSERT_SQL,
        "rolling_refresh": EVENT_TABLE_UPSERT_SQL,
        "as_of_run_diff": AS_OF_RUN_DIFF_SQL,
        "reading_quarantine": READING_QUARANTINE_SQL,
        "streaming_reading_quarantine": READING_QUARANTINE_SQL,
        "readings_normalize": READINGS_NORMALIZE_SQL,
        "storm_clusters": STORM_CLUSTERS_SQL,
        "streaming_event_upsert": EVENT_CURRENT_VIEW_SQL,
        "seasonal_baseline_anomalies": SEASONAL_BASELINE_ANOMALIES_SQL,
        "unnest_time_series": UNNEST_TIME_SERIES_SQL,
        "streaming_bin_partials": STREAMING_BIN_PARTIALS_SQL,
        "incremental_refresh_stream": INCREMENTAL_REFRESH_STREAM_SQL,
        "gap_interpolated_bins": GAP_INTERPOLATED_BINS_SQL,
        "reading_quality_report": READING_QUALITY_REPORT_SQL,
        "packed_time_series": PACKED_TIME_SERIES_SQL,
        "device_health": DEVICE_HEALTH_SQL,
    }
