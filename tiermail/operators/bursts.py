"""Sessionization and rolling counts that tolerate skew, such as one sender with a third of all mail."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, stack, when

from tiermail.functions.clock import (
    duration_to_micros,
    time_bucket,
    timestamp_to_micros,
)


def build_partial_sessions(messages: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate messages into one partial session per sender and time bucket of width ``gap``.

    Messages in the same bucket always belong to the same session, so the number of rows that
    ``assign_sessions`` sorts per sender is bounded by the time range, not the message volume.
    """
    partial_sessions = messages.groupBy(
        "sender", time_bucket(col("ts"), gap).alias("slot")
    ).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        count("*").alias("message_count"),
        count_if("malicious").alias("malicious"),
    )
    return partial_sessions.drop("slot")


def assign_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``merged_start``, the start of the session that each partial session belongs to."""
    start = col("session_start")
    sender_window = Window.partitionBy("sender").orderBy(start)
    prev_end = F.max("session_end").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(coalesce(start > prev_end + lit(gap), lit(True)), start)
    marked = partial_sessions.withColumn("merged_start", new_session_start)
    return marked.withColumn("merged_start", F.max("merged_start").over(sender_window))


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Aggregate the output of ``assign_sessions`` into one row per session."""
    return partial_sessions.groupBy(
        "sender", col("merged_start").alias("session_start")
    ).agg(
        F.max("session_end").alias("session_end"),
        F.sum("message_count").alias("message_count"),
        F.sum("malicious").alias("malicious"),
    )


def trailing_counts(
    events: DataFrame, lookback: timedelta, output_col: str
) -> DataFrame:
    """For each distinct ``(sender, ts)``, count the sender's events in ``[ts - lookback, ts]``.

    Both bounds are inclusive. Each event increments a running sum when it occurs and decrements it
    when it expires. A sliding window would buffer a whole burst in one task and re-aggregate it
    for every row. The sum is computed within each second and then across seconds, so both windows
    are bounded by time rather than event volume.
    """
    ts = col("ts")
    arrival = (timestamp_to_micros(ts), ts, lit(1))
    expiry = (
        timestamp_to_micros(ts) + duration_to_micros(lookback) + 1,
        lit(None),
        lit(-1),
    )
    deltas = (
        events.select(
            "sender", stack(lit(2), *arrival, *expiry).alias("tick", "ts", "change")
        )
        .groupBy("sender", "tick")
        .agg(F.max(ts).alias("ts"), F.sum("change").alias("change"))
        .withColumn("second", expr("tick div 1000000"))
    )
    keys = ["sender", "second"]
    sender_window = Window.partitionBy("sender").orderBy("second")
    preceding_sum = F.sum("change").over(sender_window) - col("change")
    per_second = deltas.groupBy(keys).agg(F.sum("change").alias("change"))
    sum_within_second = F.sum("change").over(Window.partitionBy(keys).orderBy("tick"))
    with_offsets = deltas.join(
        per_second.select(*keys, preceding_sum.alias("carried")), keys
    )
    counts = with_offsets.withColumn(output_col, col("carried") + sum_within_second)
    return counts.filter(ts.isNotNull()).select("sender", ts, output_col)
