"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as exchanges print it: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  "NaN", "inf" and empty text
# do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes SQL NULL; other values pass through."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def parse_decimal(c) -> Column:
    """Decimal text to double; null for null, empty, NaN or unparseable text."""
    text = strip_ws(c)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def round_half_up(c, places: int) -> Column:
    """Round half up on doubles: floor(x * 10^k + 0.5) / 10^k."""
    scale = float(10 ** places)
    return F.floor(col_(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def norm_token(c) -> Column:
    """Lower-cased text without surrounding white space, for loose matching."""
    return F.lower(strip_ws(c))


def floor_to_micros(ts, width_micros: int) -> Column:
    """Start of the UTC bucket of ``width_micros`` holding ``ts`` (epoch based)."""
    us = F.unix_micros(col_(ts))
    return F.timestamp_micros(F.floor(us / F.lit(width_micros)).cast("long") * F.lit(width_micros))


def millis_to_ts(c) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(col_(c))


def seconds_to_ts(c) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(col_(c))


def minute_text(ts) -> Column:
    """UTC time as ``yyyy-MM-dd HH:mm`` (session pinned to UTC)."""
    return F.date_format(col_(ts), "yyyy-MM-dd HH:mm")


def last_value_by(value, order) -> Column:
    """Value at the greatest ``order`` among rows where ``value`` is not null."""
    value = col_(value)
    return F.max_by(value, F.when(value.isNotNull(), col_(order)))


def first_value_by(value, order) -> Column:
    """Value at the least ``order`` among rows where ``value`` is not null."""
    value = col_(value)
    return F.min_by(value, F.when(value.isNotNull(), col_(order)))


BAR_SIZES_MICROS = {
    "1m": MICROS_PER_MINUTE,
    "5m": 5 * MICROS_PER_MINUTE,
    "15m": 15 * MICROS_PER_MINUTE,
    "30m": 30 * MICROS_PER_MINUTE,
    "1h": MICROS_PER_HOUR,
    "2h": 2 * MICROS_PER_HOUR,
    "4h": 4 * MICROS_PER_HOUR,
    "1d": MICROS_PER_DAY,
}


def bar_start(ts, size: str) -> Column:
    """Start of the UTC bar of the given size holding ``ts``.

    Sizes up to a day are epoch aligned; ``1w`` starts on Monday 00:00 and
    ``1M`` on the first of the month (session in UTC).
    """
    if size in BAR_SIZES_MICROS:
        return floor_to_micros(ts, BAR_SIZES_MICROS[size])
    if size == "1w":
        return F.date_trunc("week", col_(ts))
    if size == "1M":
        return F.date_trunc("month", col_(ts))
    raise ValueError(f"unknown bar size {size!r}")
