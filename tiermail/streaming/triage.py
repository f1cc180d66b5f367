"""Streaming jobs that triage incoming messages."""

from __future__ import annotations

from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiermail.functions import rules
from tiermail.functions.clock import truncate_to_hour
from tiermail.operators import feed, lists
from tiermail.operators.nights import ExportCalendar, filter_by_dates, get_time_span
from tiermail.operators.triage import (
    with_message_facts,
    triage,
    with_outcome,
    with_sender_entry,
    with_tier,
)
from tiermail.plans import views
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.outputs import FEED_QUARANTINE_TABLE, Outputs
from tiermail.sources.stored import (
    DatePartitionedTable,
    find_late_arrival_dates,
    get_processed_dates,
)
from tiermail.streaming.lookups import SenderListLookup, filter_by_batch_senders
from tiermail.streaming.runner import read_mail_stream, consume, consume_deduplicated

_TRIAGE_COLUMNS = (
    "message_id",
    "logged_at",
    "inbound",
    "sender",
    "other_hits",
    "threat",
)


def stream_triage(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append each incoming message's outcome to ``streamed_triage`` exactly once.

    Every batch checks for a new version of the lists, so a sync takes effect without a restart.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    lookup = SenderListLookup(inputs, outputs, "stream_triage")
    table = outputs.table("streamed_triage")
    table.create(
        "message_id BIGINT, tier STRING, banner_title STRING, classification STRING"
    )

    def append_outcomes(batch_df: DataFrame, label: str) -> None:
        if logged_span := get_time_span(batch_df, "logged_at"):
            outcomes_df = triage(batch_df, lookup.listed(batch_df), inputs.tiers)
            output_df = outcomes_df.select(
                "message_id", "tier", "banner_title", "classification"
            )
            table.append_new(output_df, "message_id", label, logged_span)

    stream_df = read_mail_stream(inputs).select(*_TRIAGE_COLUMNS)
    consume(stream_df, append_outcomes, outputs.progress("stream_triage"), settings)
    return table.read()


def stream_triage_list_refresh(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Triage each incoming message against the nightly lists in effect when it was logged.

    When event time passes a night's sync time, that night's lists are published to
    ``nightly_lists``. Outcomes are appended to ``refreshed_triage`` and never updated.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    lists_table = outputs.dated_table("nightly_lists", "list_date")
    table = outputs.table("refreshed_triage")
    table.create(
        "message_id BIGINT, list_date DATE, tier STRING, classification STRING"
    )

    @lru_cache(maxsize=1)
    def refresh_lists(first: date, last: date, exports_version: str) -> ExportCalendar:
        return _publish_nightly_lists(inputs, lists_table, first, last)

    def append_outcomes(batch_df: DataFrame, label: str) -> None:
        if not (logged_span := get_time_span(batch_df, "logged_at")):
            return
        first, last = logged_span.last_dates_at(settings.sync_time)
        calendar = refresh_lists(first, last, inputs.version("roster_rows"))
        list_date = calendar.date_of(
            calendar.in_force(col("logged_at"), settings.sync_time)
        )
        mail_df = batch_df.withColumn("list_date", list_date)
        lists_df = inputs.tiers.ranked(
            filter_by_batch_senders(lists_table.read_dates(calendar.dates), batch_df)
        )
        outcomes_df = triage(mail_df, lists_df, inputs.tiers, "list_date")
        output_df = outcomes_df.select(
            "message_id", "list_date", "tier", "classification"
        )
        table.append_new(output_df, "message_id", label, logged_span)

    stream_df = read_mail_stream(inputs).select(*_TRIAGE_COLUMNS)
    consume(
        stream_df,
        append_outcomes,
        outputs.progress("stream_triage_list_refresh"),
        settings,
    )
    return table.read()


def stream_feed_triage(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Triage the JSON feed into ``feed_triage``, upserting outcomes as new verdicts arrive.

    An older record never overwrites a newer one. Invalid records go to ``feed_quarantine``.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    lookup = SenderListLookup(inputs, outputs, "stream_feed_triage")
    table = outputs.keyed_table("feed_triage", "message_id")
    table.create(
        "message_id BIGINT, feed_seq BIGINT, verdict STRING, tier STRING, classification STRING"
    )

    def upsert_outcomes(batch_df: DataFrame, label: str) -> None:
        outputs.table(FEED_QUARANTINE_TABLE).append_new(
            feed.get_rejected_records(batch_df), "feed_seq"
        )
        facts_df = with_message_facts(
            feed.get_valid_records(batch_df), settings
        ).select("message_id", "feed_seq", "verdict", "inbound", "sender", "threat")
        ranked_df = with_tier(facts_df, lookup.members(facts_df))
        incoming_df = feed.get_latest_per_message(
            ranked_df, "verdict", "tier_rank", "threat"
        )
        # Only stored rows at or above the batch's minimum feed_seq can take precedence. An in-order
        # feed has none, so file statistics let Spark skip the scan.
        (min_feed_seq,) = batch_df.agg(F.min("feed_seq")).first()
        stored_df = table.read(col("feed_seq") >= min_feed_seq).select(
            "message_id", "feed_seq"
        )
        outcomes_df = with_outcome(
            feed.filter_newer_records(incoming_df, stored_df), inputs.tiers
        )
        table.upsert(
            outcomes_df.select(
                "message_id", "feed_seq", "verdict", "tier", "classification"
            ),
            label,
        )

    stream_df = feed.parse_feed(inputs.stream("message_feed"))
    consume(
        stream_df, upsert_outcomes, outputs.progress("stream_feed_triage"), settings
    )
    return table.read()


def stream_hourly_triage_counts(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count inbound mail by hour and outcome to surface a wiped list or an attack immediately.

    Maintains ``hourly_counts``. Late records count towards the hour the mail originally arrived.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    lookup = SenderListLookup(inputs, outputs, "stream_hourly_triage_counts")
    table = outputs.table("hourly_counts")
    table.create("hour_start TIMESTAMP_NTZ, outcome STRING, message_count BIGINT")

    def update_counts(batch_df: DataFrame, label: str) -> None:
        outcome = rules.delivery_outcome(inputs.tiers.attribute("tier"), col("threat"))
        incoming_df = with_sender_entry(batch_df, lookup.members(batch_df)).select(
            truncate_to_hour(col("ts")).alias("hour_start"),
            outcome.alias("outcome"),
            lit(1).alias("message_count"),
        )
        grouped = table.read().unionByName(incoming_df).groupBy("hour_start", "outcome")
        table.replace(grouped.agg(F.sum("message_count").alias("message_count")), label)

    inbound_df = read_mail_stream(inputs).filter("inbound")
    stream_df = inbound_df.select("message_id", "logged_at", "ts", "sender", "threat")
    consume_deduplicated(
        stream_df,
        update_counts,
        outputs.progress("stream_hourly_triage_counts"),
        settings,
    )
    return table.read()


def _publish_nightly_lists(
    inputs: Inputs, lists_table: DatePartitionedTable, first: date, last: date
) -> ExportCalendar:
    """Refresh the nightly lists in effect over the date range and return their export calendar."""
    tiers = inputs.tiers
    version = lists_table.current()
    processed_calendar = ExportCalendar(get_processed_dates(version)).covering(
        first, last
    )
    date_filter = col("export_date") <= last
    if processed_calendar.dates and processed_calendar.dates[0] <= first:
        # Older exports were superseded before the batch starts, so prune them from the scan.
        date_filter &= col("export_date") >= processed_calendar.dates[0]
    input_summaries = views.roster_input_summaries(inputs, date_filter)
    calendar = ExportCalendar([*processed_calendar.dates, *input_summaries]).covering(
        first, last
    )
    late_dates = find_late_arrival_dates(version, input_summaries)

    def build_lists(dates: list[date]) -> DataFrame:
        rosters_df = views.nightly_rosters(inputs).withColumnRenamed(
            "export_date", "list_date"
        )
        if late_dates:
            rosters_df = rosters_df.unionByName(
                tiers.ranked(lists_table.read_dates(late_dates)).drop(lists.HASH_COLUMN)
            )
        best_tier_df = lists.keep_best_tier(
            filter_by_dates(rosters_df, "list_date", dates), "list_date"
        )
        return lists.with_email_hash(tiers.named(best_tier_df)).orderBy(
            "list_date", lists.HASH_COLUMN
        )

    lists_table.refresh(
        {day: input_summaries[day] for day in calendar.dates if day in input_summaries},
        build_lists,
    )
    return calendar
