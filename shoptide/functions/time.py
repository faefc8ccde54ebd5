"""Business-time helpers.

Event times are epoch milliseconds; text times are ``yyyy-MM-dd HH:mm:ss`` in
the business zone, a fixed offset from UTC.  Day and window arithmetic is done
on longs so it does not depend on the session time zone; parsing and printing
text uses Spark's formatter and expects the session zone to be UTC (see
``shoptide.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptide.config import DAY_MS, DEFAULT_CLOCK, TEXT_TIME_FORMAT, Clock


def business_day(ms: Column, clock: Clock = DEFAULT_CLOCK) -> Column:
    """Calendar date of an epoch-ms instant in the business zone."""
    days = F.floor((ms + F.lit(clock.offset_ms)) / F.lit(DAY_MS)).cast("int")
    return F.date_from_unix_date(days)


def window_start(ms: Column, size_ms: int, clock: Clock | None = None) -> Column:
    """Start (epoch ms) of the tumbling window of ``size_ms`` holding ``ms``.

    Windows are aligned to epoch multiples, or to the business zone's midnight
    when a clock is given (only matters for sizes that do not divide an hour).
    """
    shift = F.lit(clock.offset_ms if clock else 0)
    return ms - F.pmod(ms + shift, F.lit(size_ms))


def ms_to_text(ms: Column, clock: Clock = DEFAULT_CLOCK) -> Column:
    """Epoch ms as ``yyyy-MM-dd HH:mm:ss`` text in the business zone."""
    return F.date_format(F.timestamp_millis(ms + F.lit(clock.offset_ms)), TEXT_TIME_FORMAT)


def text_to_ms(text: Column, clock: Clock = DEFAULT_CLOCK) -> Column:
    """Business-zone ``yyyy-MM-dd HH:mm:ss`` text as epoch ms; null if it does not parse."""
    parsed = F.try_to_timestamp(text, F.lit(TEXT_TIME_FORMAT))
    return F.unix_millis(parsed) - F.lit(clock.offset_ms)


def timestamp_to_text(ts: Column, clock: Clock = DEFAULT_CLOCK) -> Column:
    """A UTC timestamp column as business-zone text."""
    return ms_to_text(F.unix_millis(ts.cast("timestamp")), clock)


def text_day(text: Column) -> Column:
    """The date part (first ten characters) of a business-zone text time."""
    return F.substring(text, 1, 10)
