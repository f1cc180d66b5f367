"""Nightly tier transitions and SCD Type 2 history of list membership."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from tiermail.functions.constants import typed_array, safe_lit
from tiermail.operators.nights import ExportCalendar


def get_nightly_transitions(rosters: DataFrame, calendar: ExportCalendar) -> DataFrame:
    """Return each address's best tier on a ``night`` (``from_rank``) and the next (``to_rank``).

    Each roster row contributes to the transitions into and out of its night, so a single
    aggregation replaces a full outer self-join. The last night has no outgoing transition.
    """
    indexed = rosters.withColumn("own_night", calendar.number(col("export_date")))
    export_night = col("own_night")
    night = col("night")
    rank = col("tier_rank")
    return (
        indexed.withColumn("night", explode(array(export_night - 1, export_night)))
        .filter(night.between(0, len(calendar) - 2))
        .groupBy("night", "email")
        .agg(
            F.min(when(export_night == night, rank)).alias("from_rank"),
            F.min(when(export_night > night, rank)).alias("to_rank"),
        )
    )


def merge_nights(
    history: DataFrame | None,
    snapshots: DataFrame,
    merge_dates: Sequence[date],
    calendar: ExportCalendar,
) -> DataFrame:
    """Merge the list snapshots for ``merge_dates`` into the history, preserving all other nights.

    ``history`` has ``(email, valid_from, tier, valid_to)`` and ``snapshots`` has ``(export_date,
    email, tier)``. ``calendar`` contains all nights, existing and new. A merge date may be new or
    overwrite one already in the history. Periods that ended before the earliest merge date are
    passed through unchanged.
    """
    members = snapshots.select(
        "email",
        "tier",
        calendar.number(col("export_date")).alias("night"),
        col("export_date").alias("valid_from"),
    )
    if history is None:
        return _collapse_to_periods(members, calendar)

    merge_indices = [calendar.dates.index(merge_date) for merge_date in merge_dates]
    is_unaffected = coalesce(col("valid_to") < safe_lit(min(merge_dates)), lit(False))
    exploded = _explode_periods(
        history.filter(~is_unaffected), calendar, min(merge_indices) - 1
    )
    retained = exploded.filter(~col("night").isin(merge_indices))
    return history.filter(is_unaffected).unionByName(
        _collapse_to_periods(members.unionByName(retained), calendar)
    )


def get_lists_as_of(history: DataFrame, export_dates: Sequence[date]) -> DataFrame:
    """Reconstruct the ``(export_date, email, tier)`` snapshots for the given export dates."""

    def is_valid_on(day: Column) -> Column:
        return (col("valid_from") <= day) & ~(col("valid_to") <= day).eqNullSafe(True)

    valid_dates = F.filter(typed_array(export_dates, "date"), is_valid_on)
    return history.select(explode(valid_dates).alias("export_date"), "email", "tier")


def _explode_periods(
    periods: DataFrame, calendar: ExportCalendar, start_night: int
) -> DataFrame:
    """Explode each period into nightly rows from ``start_night``. The first keeps ``valid_from``."""
    first = greatest(calendar.number(col("valid_from")), lit(start_night))
    last = coalesce(calendar.number(col("valid_to")), lit(len(calendar))) - 1
    exploded = periods.select(
        "*", posexplode(sequence(first, last)).alias("position", "night")
    )
    export_date = when(col("position") > 0, calendar.date_of(col("night")))
    return exploded.select(
        "email",
        "tier",
        "night",
        coalesce(export_date, "valid_from").alias("valid_from"),
    )


def _collapse_to_periods(members: DataFrame, calendar: ExportCalendar) -> DataFrame:
    # Gaps and islands. An address has at most one row per night, which bounds the window size.
    window = Window.partitionBy("email", "tier").orderBy("night")
    return (
        members.withColumn("stretch", col("night") - row_number().over(window))
        .groupBy("email", "tier", "stretch")
        .agg(F.min("valid_from").alias("valid_from"), F.max("night").alias("last"))
        .select(
            "email",
            "valid_from",
            "tier",
            calendar.date_of(col("last") + 1).alias("valid_to"),
        )
    )
