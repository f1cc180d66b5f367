"""Parse and deduplicate the rule service's JSON feed of new messages and verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, when

from tiermail.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    parse_iso_timestamp,
)
from tiermail.operators.ordering import get_latest_per_key
from tiermail.sources.schemas import FEED_DOCUMENT_SCHEMA

# Maps each mail log column to its JSON path in a feed document.
_FIELDS = {
    "message_id": "id",
    "inbound": "type.inbound",
    "sender_email": "sender.email.email",
    "subject": "subject",
    "verdict": "ml.attack_score.verdict",
    "other_rules": "triage.flagged_rules",
}


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each record and flatten valid ones into mail log columns.

    The status is ``ok``, ``bad_json``, ``bad_id`` or ``bad_time``. Only invalid records keep
    their raw ``doc``. Malformed documents never fail the job.
    """
    doc = col("doc")
    parsed = feed.withColumn(
        "json", from_json(doc, FEED_DOCUMENT_SCHEMA, STRICT_JSON_OPTIONS)
    )
    timestamped = parsed.withColumn("ts", parse_iso_timestamp(col("json.received")))
    validated = timestamped.withColumn(
        "status",
        when(~is_json_object(doc), "bad_json")
        .when(col("json.id").isNull(), "bad_id")
        .when(col("ts").isNull(), "bad_time")
        .otherwise("ok"),
    )
    is_valid = col("status") == "ok"
    return validated.select(
        "feed_seq",
        "logged_at",
        "status",
        when(~is_valid, doc).alias("doc"),
        when(is_valid, col("ts")).alias("ts"),
        *[
            when(is_valid, col(f"json.{path}")).alias(name)
            for name, path in _FIELDS.items()
        ],
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return records.filter(col("status") == "ok").drop("doc")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that failed validation, with the raw document and the reason."""
    return records.filter(col("status") != "ok").select(
        "feed_seq", "logged_at", "status", "doc"
    )


def get_latest_per_message(valid_records: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the record with the highest ``feed_seq`` for each message."""
    return get_latest_per_key(
        valid_records.select("message_id", "feed_seq", *columns),
        ["message_id"],
        "feed_seq",
    )


def filter_newer_records(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep incoming rows that are new or newer than the stored row, adding its other columns."""
    existing = stored.withColumnRenamed("feed_seq", "stored_seq")
    is_newer = col("stored_seq").isNull() | (col("feed_seq") > col("stored_seq"))
    return (
        incoming.join(existing, "message_id", "left")
        .filter(is_newer)
        .drop("stored_seq")
    )
