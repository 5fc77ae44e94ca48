"""UTC calendar fields computed from the instant itself, whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_SECONDS = 86400


def _seconds(ts: Column | str) -> Column:
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 in UTC, as a bigint (useful for range windows)."""
    return F.floor(_seconds(ts) / _DAY_SECONDS).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.floor(F.pmod(_seconds(ts), F.lit(_DAY_SECONDS)) / 3600).cast("int")


def window_start(ts: Column | str, seconds: int) -> Column:
    """The instant rounded down to a multiple of ``seconds`` since the Unix epoch."""
    s = _seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))
