"""Onboarding job for a new site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiermail.operators import accounts, lists
from tiermail.operators.joins import lookup_join
from tiermail.plans import views
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.outputs import LISTS_TABLE, Outputs


def site_onboarding(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Profile a new site's card codes and publish its initial lists directly from its tables.

    ``Settings.source_names`` maps the site's table and column names; branch data is not required.
    A missing table or column fails the job before anything is written. Overwrites
    ``code_profile`` and ``lists``. Each address includes the lowest card code that qualifies it
    for its tier, so that the site can verify the assignment.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    account_rows = inputs.table("accounts", "account_id", "code_id", "status_id")
    codes = inputs.table("account_codes")
    registrations = inputs.table("registrations")
    tiers = inputs.tiers
    members = tiers.ranked(
        accounts.assign_account_tiers(account_rows, inputs.tier_codes, settings)
    )

    profile = accounts.profile_codes(account_rows, codes, registrations, settings)
    outputs.table("code_profile").replace(profile)

    min_code_id = tiers.in_best_tier(F.min, col("code_id")).alias("code_id")
    addresses = (
        accounts.with_account(views.registered_addresses(inputs), members)
        .groupBy("email")
        .agg(F.min("tier_rank").alias("tier_rank"), min_code_id)
    )
    with_description = lookup_join(addresses, codes, "code_id")
    published = lists.to_published_schema(
        with_description, tiers, "code_id", "description"
    )
    return outputs.table(LISTS_TABLE).replace(published).drop("priority", "list_name")
