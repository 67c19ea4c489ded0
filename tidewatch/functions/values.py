"""Column helpers that read sensor values.

Devices send values as text or doubles. A usable value is a finite number: text is trimmed of
spaces and must be a plain decimal or exponent number; NaN and infinities are not usable.
Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A decimal or exponent number after trimming, such as 12, -3.5, .5, 7., 2.15e+01.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Words that read as NaN or an infinity: nan, inf, infinity in any case, with an optional sign.
NAN_WORD_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)$"

# Exact arithmetic for bin sums: 20 integer and 18 fractional digits hold any reading
# (shortest decimal form of a double has at most 17 fractional digits) and any bin sum.
EXACT = DecimalType(38, 18)
EXACT_LIMIT = 1e19


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(value) -> Column:
    """The double itself when finite, else null (NaN, +inf and -inf become null)."""
    v = _col(value)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def is_number_text(text) -> Column:
    """True when trimmed text is a decimal or exponent number; null for null text."""
    return F.trim(_col(text)).rlike(NUMBER_PATTERN)


def is_nan_word(text) -> Column:
    """True when trimmed text spells NaN or an infinity."""
    return F.trim(_col(text)).rlike(NAN_WORD_PATTERN)


def unreadable_text(column: str, slot: str) -> Column:
    """True where a reading's slot holds text that is neither a number nor a NaN or infinity word, as blank
    text; doubles and nulls are always readable."""
    if slot != "value_varchar":
        return F.lit(False)
    return F.coalesce(~is_number_text(column) & ~is_nan_word(column), F.lit(False))


def text_to_double(text) -> Column:
    """Text reading as a finite double, or null when it is not a usable number.

    Exponent forms that overflow, such as 1e999, read as infinity and so become null.
    """
    t = F.trim(_col(text))
    parsed = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return finite_or_null(parsed)


def slot_to_double(column: str, slot: str) -> Column:
    """The value slot of a reading as a usable double: text is parsed, doubles are checked."""
    if slot == "value_varchar":
        return text_to_double(column)
    if slot == "value_double":
        return finite_or_null(column)
    raise ValueError(f"unknown value slot {slot!r}")


def exact_value(value) -> Column:
    """A double as an exact decimal: its shortest decimal form, the digits the device sent.

    Values too large for the exact type (beyond 1e19 in size) give null; callers count them
    apart and fall back to double arithmetic, so no reading is lost.
    """
    v = _col(value)
    return F.when(F.abs(v) < F.lit(EXACT_LIMIT), v.cast(EXACT))


def exact_sum(value) -> Column:
    """Aggregate: the exact sum of the values that fit the exact type, null where the sum does not."""
    return F.try_sum(exact_value(value))


def exact_count(value) -> Column:
    """Aggregate: how many values ``exact_sum`` holds; 0 where the sum does not fit."""
    return F.when(exact_sum(value).isNotNull(), F.count(exact_value(value))).otherwise(F.lit(0))


def exact_mean(value) -> Column:
    """Aggregate: the mean of all values, from their exact sum, so order does not matter.

    Where a value or the sum does not fit the exact type, it is the mean in double arithmetic.
    """
    v = _col(value)
    exact = exact_value(v)
    fitting = F.when(exact.cast("double") == v, exact)
    return F.coalesce(F.when(F.count(fitting) == F.count(v),
                             (F.try_sum(fitting) / F.count(v)).cast("double")), F.avg(v))


def double_to_text(value) -> Column:
    """A double written as its shortest round-trip decimal ('NaN', 'Infinity' for specials)."""
    return _col(value).cast("string")


def value_or_zero(value) -> Column:
    """Blank or null becomes 0.0; anything else is read as a double."""
    v = _col(value)
    text = F.trim(v.cast("string"))
    return F.when(v.isNull() | (text == ""), F.lit(0.0)).otherwise(text.try_cast("double"))
