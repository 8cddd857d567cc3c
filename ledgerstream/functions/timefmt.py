"""Instants: parsing ISO-8601 text, epoch milliseconds, and UTC hour/day buckets.

Hour and day buckets are computed from epoch microseconds, so they are UTC clock hours
and UTC calendar days whatever the session time zone is.  Formatting and reading
timestamps without time zone assume a UTC session (``ledgerstream.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text ('...Z', '+hh:mm', 0 to 6 fraction digits) -> timestamp, else NULL."""
    return _col(text).try_cast("timestamp")


def millis_to_instant(millis: Column | str) -> Column:
    """Milliseconds since the epoch -> timestamp."""
    return F.timestamp_millis(_col(millis))


def iso_utc(ts: Column | str) -> Column:
    """timestamp -> ISO-8601 UTC text ending in Z, with microseconds."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding the instant (closed and labelled on the left)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of the instant."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_DAY_MICROS)).cast("int"))


def ntz_as_utc(ts_ntz: Column | str) -> Column:
    """Read a timestamp without time zone as a UTC wall-clock instant (UTC session)."""
    return _col(ts_ntz).cast("timestamp")


def instant_literal(value) -> Column:
    """A timestamp literal; a naive datetime is read as UTC."""
    from datetime import datetime, timezone

    if isinstance(value, datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def ntz_literal(value) -> Column:
    """A timestamp-without-time-zone literal holding the UTC wall clock of ``value``."""
    from datetime import datetime, timezone

    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")
