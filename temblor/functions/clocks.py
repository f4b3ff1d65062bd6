"""Clock conversions that give the same answer in every session time zone.

All arithmetic is on exact epoch microseconds, so hours, dates and windows are UTC by
construction and never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
WINDOW_MINUTES = 5
# Largest epoch second Spark can hold as a timestamp (9999-12-31 23:59:59 UTC).
_MAX_SECONDS = 253_402_300_799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a whole-second timestamp, truncated toward zero.

    1704067200999 gives 2024-01-01 00:00:00 UTC and -1500 gives 1969-12-31 23:59:59 UTC.
    Null, and values outside the years 0001-9999, give null.
    """
    ms = _col(ms)
    seconds = ((ms - ms % 1000) / 1000).cast("long")
    return F.when(F.abs(seconds) <= _MAX_SECONDS, F.timestamp_seconds(seconds))


def timestamp_to_epoch_ms(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds (exact for whole-millisecond values)."""
    return F.unix_millis(_col(ts))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant, in UTC."""
    micros = F.unix_micros(_col(ts))
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant, in UTC."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def window_start(ts: Column | str, minutes: int = WINDOW_MINUTES) -> Column:
    """Start of the half-open, epoch-aligned window ``[s, s + minutes)`` holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    width = minutes * 60 * MICROS_PER_SECOND
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_text(ts: Column | str, date_time_sep: str = " ") -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC (the separator is configurable)."""
    micros = F.unix_micros(_col(ts))
    in_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    seconds = (in_day / MICROS_PER_SECOND).cast("int")
    return F.concat(
        utc_date(ts).cast("string"),
        F.format_string(
            date_time_sep.replace("%", "%%") + "%02d:%02d:%02d",
            (seconds / 3600).cast("int"),
            (F.pmod(seconds, F.lit(3600)) / 60).cast("int"),
            F.pmod(seconds, F.lit(60)),
        ),
    )
