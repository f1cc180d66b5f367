"""Wall-clock arithmetic on TIMESTAMP_NTZ that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, hour, lit, make_dt_interval


class TimeRange(NamedTuple):
    """A time range with inclusive bounds."""

    first: datetime
    last: datetime

    def widened(self, margin: timedelta) -> TimeRange:
        """Return the range extended by ``margin`` on both sides, clamped to ``datetime`` limits."""
        return TimeRange(
            max(self.first, datetime.min + margin) - margin,
            min(self.last, datetime.max - margin) + margin,
        )

    def last_dates_at(self, time_of_day: time) -> list[date]:
        """Return the equivalent of ``last_date_at`` for both bounds, clamped to ``date.min``."""
        offset = _time_since_midnight(time_of_day)
        return [(max(bound, datetime.min + offset) - offset).date() for bound in self]

    def iso(self) -> list[str]:
        """Return both bounds as ISO 8601 strings that sort chronologically."""
        return [bound.isoformat(timespec="microseconds") for bound in self]

    def touches(self, start: Column, end: Column) -> Column:
        """Check whether a row's range overlaps this one. The predicate supports file skipping."""
        first, last = (lit(bound).cast("timestamp_ntz") for bound in self.iso())
        return (start <= last) & (end >= first)


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def timestamp_to_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01, for range frames and time buckets."""
    elapsed_seconds = seconds_between(expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), ts)
    return (elapsed_seconds * 1_000_000).cast("bigint")


def time_bucket(ts: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``ts``."""
    return call_function(
        "div", timestamp_to_micros(ts), lit(duration_to_micros(duration))
    )


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def combine_date_time(day: Column, time_of_day: time) -> Column:
    """Combine a date and a time of day into a timestamp."""
    return day.cast("timestamp_ntz") + lit(_time_since_midnight(time_of_day))


def last_date_at(ts: Column, time_of_day: time) -> Column:
    """Return the date of the latest occurrence of ``time_of_day`` at or before ``ts``."""
    return (ts - lit(_time_since_midnight(time_of_day))).cast("date")


def _time_since_midnight(time_of_day: time) -> timedelta:
    return timedelta(
        hours=time_of_day.hour, minutes=time_of_day.minute, seconds=time_of_day.second
    )
