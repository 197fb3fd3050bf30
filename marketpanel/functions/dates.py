"""Date and timestamp expressions, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    substring,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from marketpanel.config import Period

SECONDS_PER_DAY = 86_400

# Spark resolves a literal time zone once but a time zone column per row, which is five times
# slower. Bars in other time zones fall back to the per-row lookup, with the same result.
COMMON_ZONES = ("America/New_York", "Europe/London")

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PREFIX_PATTERN = rf"\A{_DATE_PATTERN}(?:[ T]|\z)"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d[+-]\d\d:\d\d\z"


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_exchange_date(ts_col: str = "ts", tz_col: str = "exchange_tz") -> Column:
    """Convert a timestamp to its date in the row's time zone."""
    return to_utc_date(_to_local_timestamp(ts_col, tz_col))


def is_exchange_midnight(ts_col: str = "ts", tz_col: str = "exchange_tz") -> Column:
    """Check whether a timestamp is exactly 00:00 in the row's time zone."""
    return (
        unix_micros(_to_local_timestamp(ts_col, tz_col)) % (SECONDS_PER_DAY * 1_000_000)
        == 0
    )


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for 00:00 UTC on the given date."""
    return lit(datetime.combine(day, time(), timezone.utc))


def month_start(date_col: Column | str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def in_period(date_col: Column, period: Period) -> Column:
    """Check whether a date falls within the period."""
    return (date_col >= period.start) & (date_col < period.end)


def in_months(date_col: str, months: Iterable[date]) -> Column:
    """Check whether a date is in any of the months, using merged ranges for predicate pushdown."""
    month_starts = set(months)
    next_starts = {
        (month + timedelta(days=31)).replace(day=1) for month in month_starts
    }
    predicate = lit(False)
    for start, end in zip(
        sorted(month_starts - next_starts), sorted(next_starts - month_starts)
    ):
        predicate |= in_period(col(date_col), Period(start, end))
    return predicate


def parse_day(text: Column) -> Column:
    """Parse a leading `yyyy-MM-dd` date, returning null if it is missing or invalid.

    A time or offset may follow after a space or `T`, and is ignored.
    """
    return when(
        text.rlike(_DATE_PREFIX_PATTERN), substring(text, 1, 10).try_cast("date")
    )


def parse_instant(text: Column) -> Column:
    """The instant written exactly like `2024-07-01 00:00:00+01:00`, else null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def _to_local_timestamp(ts_col: str, tz_col: str) -> Column:
    """Shift a timestamp so that its UTC value equals the local wall-clock time."""
    local_ts = from_utc_timestamp(ts_col, col(tz_col))
    for tz_name in COMMON_ZONES:
        fast_path = when(col(tz_col) == tz_name, from_utc_timestamp(ts_col, tz_name))
        local_ts = fast_path.otherwise(local_ts)
    return local_ts
