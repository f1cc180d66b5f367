"""Intermediate DataFrames for each step of the nightly pipeline.

Use these to find the step at which an address was dropped from a list or a message got the wrong
banner. They call the same functions as the jobs and write no output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiermail.functions import addresses, attachments, rules
from tiermail.operators import accounts, feed, lists, reports
from tiermail.operators.joins import lookup_join
from tiermail.operators.ordering import with_row_number
from tiermail.operators.triage import deduplicate_messages, triage, with_sender_entry
from tiermail.plans import views
from tiermail.plans.extract import code_profile
from tiermail.plans.rosters import tier_counts
from tiermail.plans.triage import get_flagged_messages
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs


def account_scan(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the accounts as the jobs read them, from Parquet or from the database."""
    return Inputs(spark, in_dir, settings).table("accounts")


def active_accounts(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the active accounts."""
    return account_scan(spark, in_dir, settings).filter(accounts.is_active(settings))


def tier_code_filter(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each active account once per tier that its card code maps to."""
    inputs = Inputs(spark, in_dir, settings)
    return accounts.assign_account_tiers(
        inputs.table("accounts"), inputs.tier_codes, settings
    )


def account_code_lookup(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the accounts with a known card code, joined to the code's description."""
    inputs = Inputs(spark, in_dir, settings)
    return lookup_join(
        inputs.table("accounts"), inputs.table("account_codes"), "code_id", "inner"
    )


def account_contacts(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Inner join registrations to their accounts."""
    inputs = Inputs(spark, in_dir, settings)
    return accounts.with_account(
        inputs.table("registrations"), inputs.table("accounts")
    )


def account_optional_contacts(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join accounts to their registrations, keeping accounts that have none."""
    inputs = Inputs(spark, in_dir, settings)
    return accounts.left_join_contacts(
        inputs.table("accounts"), inputs.table("registrations")
    )


def accounts_per_code(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active accounts per card code, counting each account once per registration."""
    return code_profile(spark, in_dir, settings).select(
        "code_id", "description", "total_accounts"
    )


def email_coverage(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count and fraction of active accounts with an email address, per card code."""
    coverage = (col("accounts_with_email") / col("total_accounts")).alias("coverage")
    return code_profile(spark, in_dir, settings).select(
        "code_id", "accounts_with_email", coverage
    )


def codes_by_size(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the card codes sorted by active account count, descending."""
    profile = code_profile(spark, in_dir, settings)
    return profile.select("size_rank", "code_id", "total_accounts").orderBy("size_rank")


def email_present(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the registrations with a non-blank email."""
    registrations = Inputs(spark, in_dir, settings).table("registrations")
    return registrations.filter(addresses.is_present(col("email")))


def normalize_extract(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each registered address alongside its normalized export form."""
    normalized_email = addresses.normalize_for_export(col("email"))
    return email_present(spark, in_dir, settings).withColumn(
        "exported", normalized_email
    )


def staff_domain_filter(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the registered addresses, excluding those the export treats as staff addresses."""
    is_staff = addresses.is_staff(col("exported"), settings.staff_domain)
    return normalize_extract(spark, in_dir, settings).filter(~is_staff)


def distinct_addresses(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rosters of all tiers as they would be exported now."""
    return views.exported_rosters(Inputs(spark, in_dir, settings))


def addresses_sorted(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add each address's sort position within its tier's export."""
    return with_row_number(
        distinct_addresses(spark, in_dir, settings), "sort_pos", "email", ["tier"]
    )


def report_parts(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the MIME parts of every archived message, with their sizes."""
    parts = reports.explode_mime_parts(
        Inputs(spark, in_dir, settings).table("report_mail")
    )
    return parts.select("*", reports.payload_bytes()).drop("payload")


def csv_part_filter(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all MIME parts with a CSV content type or filename, not just the first per message."""
    is_csv = attachments.is_csv_part(col("content_type"), col("filename"))
    return report_parts(spark, in_dir, settings).filter(is_csv)


def first_csv_part(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first CSV part of each archived message, which is used as its report."""
    mail = (
        Inputs(spark, in_dir, settings).table("report_mail").filter(reports.has_csv())
    )
    return reports.with_attachment(mail).select("mail_seq", "part_index", "filename")


def latest_report(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest archived report and the report count for each branch and tier."""
    inputs = Inputs(spark, in_dir, settings)
    latest = reports.select_latest_reports(inputs.table("report_mail"), inputs.tiers)
    return latest.select(
        "branch_id", inputs.tiers.attribute("tier"), "mail_seq", "reports_found"
    )


def payload_decode(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode every non-null archived MIME payload. The text is null if it isn't valid UTF-8."""
    parts = reports.explode_mime_parts(
        Inputs(spark, in_dir, settings).table("report_mail")
    )
    text = attachments.decode(col("payload")).alias("text")
    return parts.dropna(subset="payload").select("mail_seq", "part_index", text)


def report_counts(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count archived reports per tier and sum the payload bytes of each branch's latest report."""
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    mail = reports.with_attachment(inputs.table("report_mail"))
    latest = reports.select_latest_reports(
        mail, tiers, payload_bytes=reports.payload_bytes()
    )
    totals = latest.groupBy("tier_rank").agg(
        F.sum("reports_found").alias("reports_found"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )
    return tiers.named(tiers.frame(spark).join(totals, "tier_rank", "left").fillna(0))


def address_shape_filter(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the landed roster rows in email address format, dropping headers, blanks and notes."""
    rows = Inputs(spark, in_dir, settings).table("roster_rows")
    return rows.filter(addresses.is_address(col("raw_email")))


def normalize_ingest(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each landed roster value alongside the normalized form that a sync compares."""
    rows = Inputs(spark, in_dir, settings).table("roster_rows")
    return rows.withColumn("email", addresses.normalize(col("raw_email")))


def tier_union(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each tier, return the union of all higher tiers' latest rosters."""
    return _filter_by_tier_overlap(Inputs(spark, in_dir, settings), col("above"))


def tier_intersect(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each tier, return the addresses in its latest roster that are also in a higher tier."""
    return _filter_by_tier_overlap(
        Inputs(spark, in_dir, settings), col("own") & col("above")
    )


def tier_except(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each tier, return the addresses in its latest roster that are not in a higher tier."""
    return _filter_by_tier_overlap(
        Inputs(spark, in_dir, settings), col("own") & ~col("above")
    )


def overlap_removed(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the memberships removed for overlapping a higher tier, per export date."""
    counts = tier_counts(spark, in_dir, settings)
    return counts.groupBy("export_date").agg(F.sum("removed").alias("removed"))


def message_fields(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the direction, sender and verdict parsed from each valid feed record."""
    records = feed.parse_feed(Inputs(spark, in_dir, settings).table("message_feed"))
    fields = ("feed_seq", "message_id", "inbound", "sender_email", "verdict")
    return feed.get_valid_records(records).select(*fields)


def sender_in_list(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each message once per live list that contains its sender, regardless of direction."""
    inputs = Inputs(spark, in_dir, settings)
    entries = views.live_entries(inputs).select("email", "list_name").distinct()
    mail = views.mail_log(inputs).select("message_id", "sender")
    return deduplicate_messages(
        with_sender_entry(mail, entries, how="inner"), "sender", "list_name"
    )


def sender_not_in_list(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the messages whose sender is not on any tier's live list, regardless of direction."""
    inputs = Inputs(spark, in_dir, settings)
    mail = views.mail_log(inputs).select("message_id", "sender")
    ranked = with_sender_entry(mail, views.live_lists(inputs))
    return deduplicate_messages(ranked.filter(col("tier_rank").isNull()), "sender")


def rule_full(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the messages flagged by the full tier's rule."""
    return rule_hits(Inputs(spark, in_dir, settings), "full")


def rule_digital(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the messages flagged by the digital tier's rule."""
    return rule_hits(Inputs(spark, in_dir, settings), "digital")


def rule_limited(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the messages flagged by the limited tier's rule."""
    return rule_hits(Inputs(spark, in_dir, settings), "limited")


def any_rule_named(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each flagged message and whether its hits include a member rule."""
    return get_flagged_messages(Inputs(spark, in_dir, settings)).drop("hits")


def message_banners(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the messages that get a banner, with the banner text."""
    member_mail = _triage_messages(Inputs(spark, in_dir, settings)).filter(
        col("tier_rank").isNotNull()
    )
    return member_mail.select(
        "message_id", "tier", "banner_title", "banner_body", "severity"
    )


def review_benign(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the messages classified as Benign because the sender is a member."""
    return _filter_by_classification(
        Inputs(spark, in_dir, settings), rules.BENIGN, "inbound"
    )


def review_malicious(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the messages that remediation classifies as Malicious."""
    return _filter_by_classification(
        Inputs(spark, in_dir, settings), rules.MALICIOUS, "threat"
    )


def rule_hits(inputs: Inputs, tier_name: str) -> DataFrame:
    """Return messages flagged by a tier's rule: inbound mail whose sender's highest tier it is."""
    flagged = _triage_messages(inputs).filter(col("tier") == tier_name)
    return flagged.select("message_id", inputs.tiers.attribute("rule_name"))


def _triage_messages(inputs: Inputs, mail_filter: str = "inbound") -> DataFrame:
    return triage(
        views.mail_log(inputs).filter(mail_filter),
        views.live_lists(inputs),
        inputs.tiers,
    )


def _filter_by_classification(
    inputs: Inputs, classification: str, mail_filter: str
) -> DataFrame:
    outcomes = _triage_messages(inputs, mail_filter).filter(
        col("classification") == classification
    )
    return outcomes.select("message_id", "rule_hits", "classification")


def _filter_by_tier_overlap(inputs: Inputs, condition: Column) -> DataFrame:
    """Filter (tier, email) pairs on membership in that tier (``own``) or higher (``above``)."""
    tiers, rank = inputs.tiers, col("tier_rank")
    membership = lists.aggregate_tier_membership(views.latest_rosters(inputs), tiers)
    flags = {"own": lists.is_in_tier(rank), "above": col("best_rank") < rank}
    pairs = tiers.spread(
        membership.withColumnRenamed("tier_rank", "best_rank")
    ).withColumns(flags)
    return pairs.filter(condition).select(tiers.attribute("tier"), "email")
