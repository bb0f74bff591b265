"""Epoch-millisecond time helpers with an explicit time zone.

Calendar dates are computed arithmetically from epoch milliseconds, so they do
not depend on the session time zone.  Rendering to text goes through
``date_format``, which formats in the session zone; sessions built by
``eventide.session`` pin that zone to UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Default text form of an event time, as the event log renders it.
DEFAULT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"

_UTC_NAMES = {"UTC", "Z", "GMT", "+00:00", "Etc/UTC"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_epoch_ms(ms: Column | str, tz: str = "UTC") -> Column:
    """Epoch milliseconds shifted by the zone offset in force at that instant."""
    ms = _col(ms)
    if tz in _UTC_NAMES:
        return ms
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), tz))


def epoch_ms_to_date(ms: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an epoch-millisecond time in zone ``tz``."""
    local = local_epoch_ms(ms, tz)
    day = (local - F.pmod(local, F.lit(MS_PER_DAY))).cast("long") / F.lit(MS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp (an instant, millisecond precision)."""
    return F.timestamp_millis(_col(ms))


def epoch_ms_to_text(ms: Column | str, tz: str = "UTC", pattern: str = DEFAULT_TIME_PATTERN) -> Column:
    """Epoch milliseconds rendered as local text in zone ``tz``."""
    ts = F.timestamp_millis(_col(ms))
    if tz not in _UTC_NAMES:
        ts = F.from_utc_timestamp(ts, tz)
    return F.date_format(ts, pattern)


def local_text_to_epoch_ms(text: Column | str, tz: str = "UTC") -> Column:
    """Parse local ISO date-time text (``yyyy-MM-ddTHH:mm[:ss[.SSS]]``) in ``tz``.

    Text that does not parse gives NULL.
    """
    ntz = _col(text).try_cast("timestamp_ntz")
    seconds = F.extract(F.lit("SECOND"), ntz).cast("decimal(16,6)")
    ts = F.try_make_timestamp(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz), seconds, F.lit(tz)
    )
    return F.unix_millis(ts)


def ms_literal(value: str | _dt.datetime | int) -> int:
    """Epoch milliseconds of an ISO instant (``2025-10-20T00:00:00.000Z``), UTC when unzoned."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000
