"""Date-based summaries and filters, and the calendar of nightly roster exports."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Sequence
from datetime import date, time
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, least, lit, when

from tiermail.functions.clock import TimeRange, last_date_at
from tiermail.functions.columns import aggregate_checksum
from tiermail.functions.constants import safe_lit, value_at


class InputSummary(NamedTuple):
    """One date's input row count and a digest of everything its output depends on."""

    rows: int
    digest: str


def summarize_input_by_date(
    df: DataFrame, date_col: str, *context: object
) -> dict[date, InputSummary]:
    """Compute the row count and a digest over all columns for each date.

    ``context`` is anything else that affects the output, such as settings and lookup digests.
    """
    totals = (
        df.groupBy(date_col)
        .agg(F.count("*"), aggregate_checksum(*df.columns))
        .collect()
    )
    return {
        day: InputSummary(
            count, sha256(repr((count, checksum, context)).encode()).hexdigest()[:32]
        )
        for day, count, checksum in totals
    }


def count_rows_by_date(df: DataFrame, date_col: str) -> dict[date, int]:
    """Count rows by date. The collected result is small, with only one entry per date."""
    return dict(df.groupBy(date_col).count().collect())


def get_time_span(df: DataFrame, time_col: str) -> TimeRange | None:
    """Return the range of a time column, or None if there are no rows."""
    first, last = df.agg(F.min(time_col), F.max(time_col)).first()
    return first and TimeRange(first, last)


def filter_by_dates(df: DataFrame, date_col: str, dates: Sequence[date]) -> DataFrame:
    """Filter rows to the given dates. The extra range predicate enables file skipping."""
    if not dates:
        return df.limit(0)
    day = col(date_col)
    date_literals = [safe_lit(d) for d in sorted(dates)]
    return df.filter(
        day.between(date_literals[0], date_literals[-1]) & day.isin(date_literals)
    )


class ExportCalendar:
    """The dates of nightly roster exports, indexed consecutively from 0 regardless of gaps."""

    def __init__(self, dates: Iterable[date]) -> None:
        self.dates = sorted(set(dates))

    def __len__(self) -> int:
        return len(self.dates)

    def covering(self, start_date: date, end_date: date) -> ExportCalendar:
        """Return a calendar of the exports that are the latest as of any date in the range."""
        start_idx = max(bisect(self.dates, start_date) - 1, 0)
        return ExportCalendar(self.dates[start_idx : bisect(self.dates, end_date)])

    def number(self, day: Column) -> Column:
        """Return the index of the latest export on or before a date, or null if there is none."""
        cases = []
        # Within a run of consecutive dates the index is a date offset, so one case per run suffices.
        for _, run in groupby(
            enumerate(self.dates), lambda item: item[1].toordinal() - item[0]
        ):
            (start_idx, start_date), *rest = run
            offset = datediff(day, safe_lit(start_date))
            cases.append(when(offset >= 0, start_idx + least(offset, lit(len(rest)))))
        return coalesce(*reversed(cases), lit(None).cast("int"))

    def in_force(self, ts: Column, sync_time: time) -> Column:
        """Return the index of the latest export that had been synced as of ``ts``."""
        return self.number(last_date_at(ts, sync_time))

    def date_of(self, index: Column) -> Column:
        """Return the export date at an index, or null if the index is out of range."""
        return value_at(self.dates, index, "date")
