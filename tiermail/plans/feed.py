"""Ingest the JSON feed into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tiermail.functions import rules
from tiermail.operators import feed
from tiermail.operators.triage import deduplicate_messages
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.outputs import FEED_QUARANTINE_TABLE, Outputs
from tiermail.sources.scratch import cached

_UPDATE_COLUMNS = ("ts", "inbound", "sender_email", "verdict")


def message_feed_ingest(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flatten the feed into typed rows, and return every stored record with its status.

    Valid records are appended to ``feed_records`` and rejected ones, with their raw text, to
    ``feed_quarantine``. Both appends are idempotent on ``feed_seq``.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    with cached(feed.parse_feed(inputs.table("message_feed"))) as records:
        flattened = feed.get_valid_records(records).select(
            "feed_seq",
            "status",
            "message_id",
            "ts",
            "inbound",
            "sender_email",
            "subject",
            "verdict",
            rules.hit_count(col("other_rules")).alias("rule_hits"),
        )
        valid = outputs.table("feed_records").append_new(flattened, "feed_seq")
        rejected = outputs.table(FEED_QUARANTINE_TABLE).append_new(
            feed.get_rejected_records(records), "feed_seq"
        )
    return valid.unionByName(
        rejected.select("feed_seq", "status"), allowMissingColumns=True
    )


def message_feed_upsert(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the feed's new messages and verdicts into ``current_messages``, and return the table.

    The table is initialized from the mail log. Only records newer than the stored version are
    written, so replaying old input is safe. ``change`` marks each message as ``inserted``,
    ``updated`` or ``kept`` (unchanged). Rejected records are appended to ``feed_quarantine``.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    table = outputs.keyed_table("current_messages", "message_id")
    if not table.exists():
        initial_messages = deduplicate_messages(
            inputs.table("messages"), *_UPDATE_COLUMNS
        )
        default_columns = {"feed_seq": lit(None).cast("bigint"), "change": lit("kept")}
        table.replace(initial_messages.withColumns(default_columns))

    existing = table.read()
    change_type = when(col("change") != "inserted", "updated").otherwise("inserted")
    with cached(feed.parse_feed(inputs.table("message_feed"))) as records:
        outputs.table(FEED_QUARANTINE_TABLE).append_new(
            feed.get_rejected_records(records), "feed_seq"
        )
        incoming = feed.get_latest_per_message(
            feed.get_valid_records(records), *_UPDATE_COLUMNS
        )
        updates = feed.filter_newer_records(
            incoming, existing.select("message_id", "feed_seq", "change")
        )
        table.upsert(updates.withColumn("change", change_type).select(existing.columns))
    return table.read()
