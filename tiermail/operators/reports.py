"""Route report mail to tiers, select the latest reports and parse their roster attachments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    lower,
    max_by,
    octet_length,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from tiermail.functions import attachments, csv_text
from tiermail.functions.addresses import normalize
from tiermail.functions.clock import combine_date_time, last_date_at
from tiermail.operators import joins
from tiermail.operators.lists import keep_best_tier, normalize_addresses, exclude_staff
from tiermail.settings import Settings
from tiermail.sources.mime import parse_mail
from tiermail.sources.scratch import materialize
from tiermail.tiers import Tier, Tiers

# A branch sends one roster per tier.
ROSTER_KEY = ["branch_id", "tier_rank"]


def subject_matches_tier(tier: Tier) -> Column:
    """Return whether the subject contains the tier's subject text, ignoring case."""
    return lower("subject").contains(tier.subject.lower())


def is_trusted(settings: Settings) -> Column:
    """Return whether the sender is the report server. Never null."""
    return normalize(col("sender")).eqNullSafe(settings.report_sender.lower())


def has_csv() -> Column:
    """Return whether a parsed message has a CSV part. Never null."""
    return attachments.has_csv_part(col("mime_parts"))


def export_night(settings: Settings) -> Column:
    """Return the start date of the export that a message belongs to."""
    return last_date_at(col("received_at"), settings.export_time)


def is_before_sync(timestamp: Column, settings: Settings) -> Column:
    """Return whether a timestamp is before the sync time on the row's ``night``."""
    return timestamp < combine_date_time(col("night"), settings.sync_time)


def filter_eligible_mail(mail: DataFrame, settings: Settings) -> DataFrame:
    """Filter to the messages that are eligible for a sync."""
    return mail.filter(is_trusted(settings)) if settings.trusted_reports_only else mail


def filter_report_mail(mail: DataFrame, tiers: Tiers) -> DataFrame:
    """Filter to messages whose subject matches any tier, without duplicating rows."""
    return mail.filter(tiers.best_rank(subject_matches_tier).isNotNull())


def route_to_tiers(mail: DataFrame, tiers: Tiers) -> DataFrame:
    """Return one row per message and ``tier_rank`` that its subject matches."""
    return tiers.spread(mail, subject_matches_tier)


def expected_rosters(df: DataFrame, tiers: Tiers) -> DataFrame:
    """Return one row per tier for each distinct ``branch_id`` in the input."""
    return tiers.spread(df.select("branch_id").distinct())


def explode_mime_parts(mail: DataFrame) -> DataFrame:
    """Return one row per message and MIME part, indexed depth-first from 0."""
    parts = mail.select(
        "mail_seq", posexplode("mime_parts").alias("part_index", "part")
    )
    return parts.select("mail_seq", "part_index", "part.*")


def with_attachment(mail: DataFrame) -> DataFrame:
    """Replace the body with ``part_index``, ``filename`` and ``payload`` of its first CSV part.

    The body is either raw ``content`` or ``mime_parts``. The payload is null if and only if there
    is no CSV part.
    """
    parsed = parse_mail(mail) if "content" in mail.columns else mail
    parts = col("mime_parts")
    index = col("part_index")
    # Select each field as its own array so that payloads are pruned when a job doesn't need them.
    fields = parsed.select(
        "*",
        attachments.first_csv_index(parts).alias("part_index"),
        "mime_parts.filename",
        "mime_parts.payload",
    )
    payload = when(index.isNotNull(), coalesce(get("payload", index), lit(b"")))
    attachment_columns = {"filename": get("filename", index), "payload": payload}
    return fields.drop("mime_parts").withColumns(attachment_columns)


def select_latest_reports(
    mail: DataFrame, tiers: Tiers, *group_keys: str, **extra_columns: Column
) -> DataFrame:
    """Return the latest ``mail_seq`` and the ``reports_found`` count per group, branch and tier.

    There is no fallback to an older report if the latest is invalid. To avoid shuffling bodies,
    ``extra_columns`` are computed before aggregating, and the latest message's values are kept.
    """
    return (
        route_to_tiers(mail.withColumns(extra_columns), tiers)
        .groupBy(*group_keys, *ROSTER_KEY)
        .agg(
            F.max("mail_seq").alias("mail_seq"),
            F.count("*").alias("reports_found"),
            *[max_by(name, "mail_seq").alias(name) for name in extra_columns],
        )
    )


def load_attachments(selected: DataFrame, mail: DataFrame) -> DataFrame:
    """Add the attachment for each selected ``mail_seq``. Only those messages are parsed.

    ``selected`` is read twice, so it should be materialized or cached.
    """
    body_column = "content" if "content" in mail.columns else "mime_parts"
    return with_attachment(_join_bodies(selected, mail.select("mail_seq", body_column)))


def load_latest_reports(mail: DataFrame, tiers: Tiers, *group_keys: str) -> DataFrame:
    """Return the result of ``select_latest_reports`` with each report's attachment."""
    return load_attachments(
        materialize(select_latest_reports(mail, tiers, *group_keys), "chosen"), mail
    )


def report_status() -> Column:
    """Return the ``report_status`` of a loaded report."""
    return attachments.report_status(col("payload")).alias("report_status")


def payload_bytes() -> Column:
    """Return the payload size of a loaded report in bytes."""
    return octet_length("payload").cast("bigint").alias("payload_bytes")


def parse_csv_records(reports: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``payload`` into one row per CSV record: ``record_no``, ``raw`` and ``field_count``.

    A missing, empty or undecodable payload yields no rows, or one row of nulls with ``keep_empty``.
    """
    explode = posexplode_outer if keep_empty else posexplode
    records = csv_text.split_records(attachments.decode(col("payload")))
    other_columns = reports.drop("payload").columns
    return reports.select(
        *other_columns, explode(records).alias("position", "record")
    ).select(
        *other_columns,
        (col("position") + 1).cast("bigint").alias("record_no"),
        csv_text.first_field(col("record")).alias("raw"),
        csv_text.field_count(col("record")).alias("field_count"),
    )


def extract_addresses(reports: DataFrame) -> DataFrame:
    """Extract addresses from a report's first column as ``email``, keeping staff and duplicates."""
    return normalize_addresses(parse_csv_records(reports), "raw")


def build_disjoint_lists(
    reports: DataFrame, settings: Settings, *group_keys: str
) -> DataFrame:
    """Build disjoint ``(email, tier_rank)`` lists per group from loaded reports."""
    return keep_best_tier(
        exclude_staff(extract_addresses(reports), settings.staff_domain), *group_keys
    )


def upsert_reports(
    existing: DataFrame | None, incoming: DataFrame, tiers: Tiers
) -> DataFrame:
    """Merge incoming reports with existing ones, keeping the latest per branch and tier.

    The result has the storage schema, which uses tier names as ranks shift when tiers are added.
    """
    updates = incoming.select(
        "branch_id", tiers.attribute("tier"), "mail_seq", "payload"
    )
    if existing is None:
        return updates
    # A rerun supplies reports that are already stored; is_new breaks the tie to avoid duplicates.
    combined = updates.withColumn("is_new", lit(True)).union(
        existing.withColumn("is_new", lit(False))
    )
    latest = F.max(struct("mail_seq", "is_new")).alias("newest")
    selected = (
        combined.groupBy("branch_id", "tier").agg(latest).select("tier", "newest.*")
    )
    return _join_bodies(materialize(selected, "chosen"), combined).select(
        updates.columns
    )


def build_ledger_rows(mail: DataFrame, tiers: Tiers) -> DataFrame:
    """Build one ledger row per report being retired, whether or not it was used."""
    return filter_report_mail(mail, tiers).select(
        "mail_seq", "branch_id", current_timestamp().alias("retired_at")
    )


def _join_bodies(selected: DataFrame, bodies: DataFrame) -> DataFrame:
    """Join the selected rows to their bodies, broadcasting a small selection to avoid a shuffle.

    The range filter lets the scan skip files entirely outside the selected ``mail_seq`` range.
    """
    count, min_seq, max_seq = selected.agg(
        F.count("*"), F.min("mail_seq"), F.max("mail_seq")
    ).first()
    lookup = broadcast(selected) if count <= joins.MAX_BROADCAST_KEYS else selected
    join_keys = [name for name in selected.columns if name in bodies.columns]
    return bodies.filter(col("mail_seq").between(min_seq, max_seq)).join(
        lookup, join_keys
    )
