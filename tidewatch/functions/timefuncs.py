"""Durations, fixed-width bins and epoch conversions.

Bins and days are computed from epoch microseconds, so they are UTC and independent of the
session time zone. A bin floors a time to a multiple of its width counted from the epoch.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_DAY = 86_400_000_000
MS_PER_DAY = 86_400_000

# Duration units accepted in rules and arguments, in microseconds.
DURATION_UNITS = {"ms": 1_000, "s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000,
                  "d": 86_400_000_000}
_DURATION = re.compile(r"^\s*(\d+)\s*(ms|s|m|h|d)\s*$")


def parse_duration(value, units: tuple[str, ...] | None = None) -> int:
    """A duration such as '15m', '1h', '30d' or a timedelta, in microseconds.

    Raises ValueError for text that does not parse, for a unit outside ``units`` and for a
    duration that is not positive.
    """
    if isinstance(value, timedelta):
        micros = (value.days * 86_400 + value.seconds) * 1_000_000 + value.microseconds
    else:
        match = _DURATION.match(str(value)) if value is not None else None
        if not match:
            raise ValueError(f"duration {value!r} does not parse; use <integer><ms|s|m|h|d>")
        if units is not None and match.group(2) not in units:
            raise ValueError(f"duration {value!r} must use one of the units {units}")
        micros = int(match.group(1)) * DURATION_UNITS[match.group(2)]
    if micros <= 0:
        raise ValueError(f"duration {value!r} must be positive")
    return micros


def duration_text(micros: int) -> str:
    """The shortest '<integer><unit>' text for a duration in microseconds."""
    for unit in ("d", "h", "m", "s", "ms"):
        size = DURATION_UNITS[unit]
        if micros % size == 0:
            return f"{micros // size}{unit}"
    raise ValueError(f"{micros} microseconds is not a whole number of milliseconds")


def to_epoch_micros(value) -> int:
    """A point in time as epoch microseconds.

    Accepts a datetime (naive means UTC), a date, ISO text ('2026-01-01 00:00:00', with an
    optional offset) or an integer already in microseconds.
    """
    if isinstance(value, bool):
        raise TypeError("a point in time cannot be a boolean")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if not isinstance(value, datetime):
        raise TypeError(f"cannot read {value!r} as a point in time")
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def micros_to_datetime(micros: int) -> datetime:
    """Epoch microseconds as an aware UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def ts_literal(micros: int) -> Column:
    """A timestamp literal; constant folding turns it into a plain literal, so filters on it
    reach the parquet scan."""
    return F.timestamp_micros(F.lit(micros))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def epoch_ms(ts) -> Column:
    """Timestamp to epoch milliseconds (floor)."""
    return F.unix_millis(_col(ts))


def to_milliseconds(ts) -> Column:
    """Timestamp to epoch milliseconds; ``timestamp_millis`` is the inverse used on write."""
    return epoch_ms(ts)


def floor_micros(micros, width: int) -> Column:
    """Floor epoch microseconds to a multiple of ``width``; correct before 1970 too."""
    m = _col(micros)
    return m - F.pmod(m, F.lit(width))


def bin_time(ts, width: int) -> Column:
    """The start of the fixed-width bin holding ``ts`` (width in microseconds)."""
    return F.timestamp_micros(floor_micros(epoch_micros(ts), width))


def day_start_ms(ts) -> Column:
    """Epoch milliseconds of the start of the UTC day holding ``ts``."""
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("long") * F.lit(MS_PER_DAY)


def utc_date(ts) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def elapsed_ms(later, earlier) -> Column:
    """Milliseconds from ``earlier`` to ``later``; null if either is null."""
    return F.floor((epoch_micros(later) - epoch_micros(earlier)) / F.lit(MICROS_PER_MS)).cast("long")


def duration_label(ms) -> Column:
    """Whole days of a duration in ms as text; a missing duration reads 'NaN'."""
    return F.coalesce(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("long").cast("string"),
                      F.lit("NaN"))


def ago(duration, as_of=None) -> Column:
    """``as_of`` (or the current time) minus a duration, as a timestamp column."""
    micros = parse_duration(duration)
    if as_of is None:
        return F.timestamp_micros(F.unix_micros(F.current_timestamp()) - F.lit(micros))
    return ts_literal(to_epoch_micros(as_of) - micros)
