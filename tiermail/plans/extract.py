"""Profile the library system's accounts and export a roster for each tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from tiermail.functions.addresses import is_present
from tiermail.operators import accounts
from tiermail.operators.joins import lookup_join
from tiermail.operators.ordering import with_row_number
from tiermail.plans import views
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.outputs import Outputs
from tiermail.sources.roster_csv import read_rosters, write_rosters
from tiermail.sources.scratch import cached


def code_profile(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active accounts and those with an address per card code, to help assign the tiers.

    An account is counted once per registration, or once if it has none.
    """
    inputs = Inputs(spark, in_dir, settings)
    profile = accounts.profile_codes(
        inputs.table("accounts"),
        inputs.table("account_codes"),
        inputs.table("registrations"),
        settings,
    )
    # An unpartitioned window is safe here: there is only one row per card type.
    size_window = Window.orderBy(desc("total_accounts"), "code_id")
    return profile.withColumn("size_rank", row_number().over(size_window))


def roster_full(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sorted non-staff addresses of active accounts with a full card."""
    return build_sorted_roster(Inputs(spark, in_dir, settings), "full")


def roster_digital(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sorted non-staff addresses of active accounts with a digital-only card."""
    return build_sorted_roster(Inputs(spark, in_dir, settings), "digital")


def roster_limited(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sorted non-staff addresses of active accounts with a limited card."""
    return build_sorted_roster(Inputs(spark, in_dir, settings), "limited")


def roster_csv_export(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export every tier's roster as sorted CSV, and return the exported rows.

    Publishes ``roster_export``, fully replacing the previous export.
    """
    label = settings.run_label("roster_csv_export")
    path = export_rosters(
        Inputs(spark, in_dir, settings), Outputs(spark, out_dir), label
    )
    return read_rosters(spark, path).withColumnRenamed("raw_email", "email")


def source_snapshot_load(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return a denormalized snapshot of accounts, their card types and registrations.

    Overwrites ``source_snapshot``, and ``orphan_registrations`` for rows with no matching account.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    source_accounts = inputs.table("accounts")
    registrations = inputs.table("registrations")
    enriched_accounts = lookup_join(
        source_accounts, inputs.table("account_codes"), "code_id"
    )

    with cached(
        accounts.full_join_contacts(enriched_accounts, registrations)
    ) as contacts:
        orphans = contacts.filter(~col("has_account")).select(registrations.columns)
        outputs.table("orphan_registrations").replace(orphans)
        snapshot = contacts.filter("has_account").select(
            "account_id",
            "branch_id",
            "code_id",
            "description",
            accounts.is_active(settings).alias("active"),
            "registered",
            "email",
            is_present(col("email")).alias("email_present"),
        )
        return outputs.table("source_snapshot").replace(snapshot)


def build_sorted_roster(inputs: Inputs, tier_name: str) -> DataFrame:
    """Build the given tier's roster, with each address's ``sort_pos`` in code point order."""
    roster = views.exported_rosters(inputs, tier_name).select("email")
    return with_row_number(roster, "sort_pos", "email")


def export_rosters(inputs: Inputs, outputs: Outputs, label: str | None) -> str:
    """Publish the CSV export and return its directory."""
    return outputs.files("roster_export").publish(
        lambda path: write_rosters(
            views.exported_rosters(inputs), inputs.tier_codes, path
        ),
        label,
    )
