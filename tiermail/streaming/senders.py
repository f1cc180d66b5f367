"""Streaming jobs for per-sender alerting and sessionisation.

Mail can arrive arbitrarily late, so results are never final. Each batch reads only the stored rows
for its senders near its time range, and upserts those that change.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiermail.operators import bursts
from tiermail.operators.joins import lookup_join
from tiermail.operators.nights import get_time_span
from tiermail.operators.triage import deduplicate_messages, with_sender_entry
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.outputs import Outputs
from tiermail.sources.scratch import cached
from tiermail.streaming.lookups import SenderListLookup
from tiermail.streaming.runner import read_mail_stream, consume, consume_deduplicated

ALERT_THRESHOLD = 3
ALERT_WINDOW = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)


def stream_member_alerts(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Alert when an allowlisted member sends a third malicious message within an hour.

    Malicious messages from members are appended to ``member_strikes``. Those with at least three
    strikes in their trailing one-hour window are upserted into ``member_alerts``.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    lookup = SenderListLookup(inputs, outputs, "stream_member_alerts")
    strikes_table = outputs.table("member_strikes")
    alerts_table = outputs.keyed_table("member_alerts", "message_id")
    alerts_table.create(
        "message_id BIGINT, sender STRING, ts TIMESTAMP_NTZ, strikes BIGINT"
    )

    def upsert_alerts(batch_df: DataFrame, label: str) -> None:
        if not (span := get_time_span(batch_df, "ts")):
            return
        incoming_df = with_sender_entry(batch_df, lookup.listed(batch_df), how="inner")
        strikes_table.append_new(
            deduplicate_messages(incoming_df, "sender", "ts"), "message_id", label, span
        )
        first_new_df = (
            strikes_table.read_last_write()
            .groupBy("sender")
            .agg(F.min("ts").alias("first_new"))
        )
        ts = col("ts")
        scan_span = span.widened(ALERT_WINDOW)
        in_range_df = strikes_table.read_near(scan_span).filter(
            scan_span.touches(ts, ts)
        )
        with cached(
            lookup_join(in_range_df, first_new_df, "sender", "inner")
        ) as strikes_df:
            counts_df = bursts.trailing_counts(strikes_df, ALERT_WINDOW, "strikes")
            # Earlier strikes only contribute to the counts. Their own windows may be incomplete.
            affected_df = strikes_df.filter(ts >= col("first_new"))
            breaches_df = counts_df.filter(col("strikes") >= ALERT_THRESHOLD)
            alerts_df = lookup_join(affected_df, breaches_df, ["sender", "ts"], "inner")
            alerts_table.upsert(
                alerts_df.select("message_id", "sender", "ts", "strikes"), label
            )

    malicious_df = read_mail_stream(inputs).filter(col("inbound") & col("malicious"))
    stream_df = malicious_df.select("message_id", "sender", "ts")
    consume(
        stream_df, upsert_alerts, outputs.progress("stream_member_alerts"), settings
    )
    return alerts_table.read()


def stream_sender_sessions(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sessionise each sender's inbound mail, splitting on gaps longer than 30 minutes.

    Maintains ``sender_sessions``, including open sessions. Late mail can extend or merge sessions.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    lookup = SenderListLookup(inputs, outputs, "stream_sender_sessions")
    table = outputs.keyed_table("sender_sessions", "sender", "session_start")
    table.create(
        "sender STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ,"
        " message_count BIGINT, malicious BIGINT, listed BOOLEAN"
    )

    def upsert_sessions(batch_df: DataFrame, label: str) -> None:
        if not (span := get_time_span(batch_df, "ts")):
            return
        start = col("session_start")
        in_range_df = table.read(
            span.widened(SESSION_GAP).touches(start, col("session_end"))
        )
        affected_df = in_range_df.join(
            batch_df.select("sender").distinct(), "sender", "left_semi"
        )
        incoming_df = bursts.build_partial_sessions(batch_df, SESSION_GAP)
        partial_sessions_df = affected_df.withColumn("stored", lit(True)).unionByName(
            incoming_df, allowMissingColumns=True
        )
        with cached(
            bursts.assign_sessions(partial_sessions_df, SESSION_GAP)
        ) as assigned_df:
            lists_df = lookup.listed(batch_df).withColumnRenamed("email", "sender")
            merged_df = bursts.merge_sessions(assigned_df).join(
                lists_df, "sender", "left"
            )
            sessions_df = merged_df.withColumn("listed", col("tier_rank").isNotNull())
            superseded_df = assigned_df.filter(
                col("stored") & (start != col("merged_start"))
            )
            table.upsert(
                sessions_df.select(in_range_df.columns),
                label,
                superseded_df.select(in_range_df.columns),
            )

    inbound_df = read_mail_stream(inputs).filter(
        col("inbound") & col("sender").isNotNull()
    )
    stream_df = inbound_df.select(
        "message_id", "logged_at", "sender", "ts", "malicious"
    )
    consume_deduplicated(
        stream_df, upsert_sessions, outputs.progress("stream_sender_sessions"), settings
    )
    return table.read()
