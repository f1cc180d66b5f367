"""Views over the input tables, shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiermail.operators import accounts, lists
from tiermail.operators.nights import (
    InputSummary,
    ExportCalendar,
    summarize_input_by_date,
    count_rows_by_date,
)
from tiermail.operators.triage import with_message_facts, deduplicate_messages
from tiermail.sources.inputs import Inputs


def registered_addresses(inputs: Inputs) -> DataFrame:
    """Return ``(account_id, email)`` for each list-eligible registration, keeping duplicates."""
    registrations = inputs.table("registrations")
    return lists.clean_addresses(registrations, "email", inputs.settings.staff_domain)


def exported_rosters(inputs: Inputs, *tier_names: str) -> DataFrame:
    """Return the distinct ``(tier, email)`` export rows for the given tiers (default: all)."""
    codes = {
        name: inputs.tier_codes.get(name, [])
        for name in tier_names or inputs.tier_codes
    }
    return accounts.extract_rosters(
        inputs.table("accounts"), inputs.table("registrations"), codes, inputs.settings
    )


def source_rosters(inputs: Inputs) -> DataFrame:
    """Return each tier's addresses from the source tables, with their accounts and branches."""
    members = accounts.assign_account_tiers(
        inputs.table("accounts"), inputs.tier_codes, inputs.settings
    )
    ranked = inputs.tiers.ranked(members).select("account_id", "branch_id", "tier_rank")
    return accounts.with_account(registered_addresses(inputs), ranked)


def nightly_rosters(inputs: Inputs) -> DataFrame:
    """Return landed rosters as cleaned ``(export_date, tier_rank, email)``, keeping duplicates."""
    ranked = inputs.tiers.ranked(inputs.table("roster_rows"))
    cleaned = lists.clean_addresses(ranked, "raw_email", inputs.settings.staff_domain)
    return cleaned.drop("raw_email")


def latest_rosters(inputs: Inputs) -> DataFrame:
    """Return the latest ``nightly_rosters``, using a date literal so the scan prunes the rest."""
    (latest_date,) = inputs.table("roster_rows").agg(F.max("export_date")).first()
    return (
        nightly_rosters(inputs)
        .filter(col("export_date") == latest_date)
        .drop("export_date")
    )


def export_calendar(inputs: Inputs) -> ExportCalendar:
    """Return the calendar of export dates that have at least one landed roster row."""
    return ExportCalendar(
        count_rows_by_date(inputs.table("roster_rows"), "export_date")
    )


def roster_input_summaries(
    inputs: Inputs, condition: Column | None = None
) -> dict[date, InputSummary]:
    """Summarize each export date's inputs: its roster rows, the tiers and the staff domain."""
    rows = inputs.table("roster_rows")
    context = (inputs.tiers.digest(), inputs.settings.staff_domain)
    return summarize_input_by_date(
        rows if condition is None else rows.filter(condition), "export_date", *context
    )


def live_entries(inputs: Inputs) -> DataFrame:
    """Return the non-blank entries of the tiers' live lists, including overlaps and duplicates."""
    entries = lists.get_tier_entries(inputs.table("list_entries"), inputs.tiers)
    return entries.filter(col("email") != "")


def live_lists(inputs: Inputs, key: str = "email") -> DataFrame:
    """Return one row per live list address, in column ``key``, with its best ``tier_rank``."""
    return lists.keep_best_tier(live_entries(inputs)).withColumnRenamed("email", key)


def live_members(inputs: Inputs, key: str = "email") -> DataFrame:
    """Return ``live_lists``, excluding addresses whose tier rule is disabled."""
    return inputs.tiers.with_active_rule(live_lists(inputs, key))


def mail_log(inputs: Inputs) -> DataFrame:
    """Return the mail log enriched by ``with_message_facts``, keeping duplicates."""
    return with_message_facts(inputs.table("messages"), inputs.settings)


def inbound_mail(inputs: Inputs, *columns: Column | str) -> DataFrame:
    """Return deduplicated inbound messages with their ID and the given columns."""
    return deduplicate_messages(mail_log(inputs).filter("inbound"), *columns)


def with_live_tier(per_sender: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``tier_rank`` to rows already aggregated by sender, so the join key is not skewed."""
    return per_sender.join(live_lists(inputs, "sender"), "sender", "left")


def with_member_tier(per_sender: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``tier_rank`` like ``with_live_tier``, leaving it null if the tier rule is disabled."""
    return per_sender.join(live_members(inputs, "sender"), "sender", "left")
