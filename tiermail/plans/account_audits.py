"""Audit why accounts are included in or excluded from the lists, and how they are linked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tiermail.functions.addresses import (
    is_address,
    is_staff,
    normalize,
    classify_address_quality,
)
from tiermail.operators import accounts, lists
from tiermail.operators.components import with_group_totals
from tiermail.operators.joins import lookup_join
from tiermail.plans import views
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs


def account_exclusion_reasons(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each account contributes an address to a list, or why it is excluded.

    ``banner_tier`` is the account holder's best tier, which may come from a shared address.
    """
    inputs = Inputs(spark, in_dir, settings)
    email = col("email")
    registrations = inputs.table("registrations").withColumn("email", normalize(email))
    tier_lists = lists.keep_best_tier(views.source_rosters(inputs))
    per_account = (
        lookup_join(registrations, tier_lists, "email")
        .groupBy("account_id")
        .agg(
            count_if(is_address(email)).alias("addresses"),
            count_if(is_staff(email, settings.staff_domain)).alias("staff_addresses"),
            F.min("tier_rank").alias("tier_rank"),
        )
    )
    address_count = col("addresses")
    outcome = (
        when(~accounts.is_active(settings), "inactive")
        .when(
            accounts.best_tier_rank(inputs.tier_codes, inputs.tiers).isNull(), "no_tier"
        )
        .when(address_count.isNull(), "no_registration")
        .when(address_count == 0, "no_address")
        .when(address_count == col("staff_addresses"), "staff_address")
        .otherwise("listed")
    )
    banner_tier = inputs.tiers.attribute("tier").alias("banner_tier")
    joined = inputs.table("accounts").join(per_account, "account_id", "left")
    return joined.select("account_id", outcome.alias("outcome"), banner_tier)


def address_quality_profile(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile address quality per branch: dropped, malformed, repaired or clean."""
    inputs = Inputs(spark, in_dir, settings)
    quality = classify_address_quality(
        col("email"), col("normalized"), settings.staff_domain
    )
    classified = (
        inputs.table("registrations")
        .withColumn("normalized", normalize(col("email")))
        .select("account_id", quality.alias("quality"))
    )
    branches = inputs.table("accounts").select("account_id", "branch_id")
    counts = (
        accounts.with_account(classified, branches)
        .groupBy("branch_id", "quality")
        .agg(count("*").alias("row_count"))
    )
    branch_total = F.sum("row_count").over(Window.partitionBy("branch_id"))
    return counts.withColumn("share", col("row_count") / branch_total)


def shared_addresses(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List addresses shared by active member accounts (families, second cards, placeholders)."""
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    # Aggregate in stages to avoid skew when most accounts share one placeholder address.
    per_account = lists.aggregate_tier_membership(
        views.source_rosters(inputs), tiers, "branch_id", "account_id"
    )
    tier_flags = [
        F.max(lists.is_in_tier(rank).cast("bigint")) for rank in range(len(tiers))
    ]
    per_address = per_account.groupBy("email").agg(
        count("*").alias("account_count"),
        count_distinct("branch_id").alias("branch_count"),
        sum(tier_flags, lit(0).cast("bigint")).alias("tier_count"),
        F.min("tier_rank").alias("tier_rank"),
        F.min("account_id").alias("first_account_id"),
    )
    return tiers.named(per_address.filter(col("account_count") > 1))


def unmapped_code_impact(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the addresses and banners that assigning a tier to each unmapped card code would add.

    Codes are evaluated independently, so an address may be counted under several.
    """
    inputs = Inputs(spark, in_dir, settings)
    active = (
        inputs.table("accounts")
        .filter(accounts.is_active(settings))
        .dropna(subset="code_id")
    )
    is_mapped = accounts.has_tier_code(inputs.tier_codes)
    account_addresses = accounts.with_account(
        views.registered_addresses(inputs), active.select("account_id", "code_id")
    )
    message_counts = (
        views.inbound_mail(inputs, "sender")
        .groupBy(col("sender").alias("email"))
        .count()
    )
    # After distinct(), each window partition has at most one row per card type.
    is_new = ~bool_or(is_mapped).over(Window.partitionBy("email"))
    impact = (
        account_addresses.select("email", "code_id")
        .distinct()
        .withColumn("is_new", is_new)
        .filter(~is_mapped)
        .join(message_counts, "email", "left")
        .groupBy("code_id")
        .agg(
            count("*").alias("addresses"),
            count_if("is_new").alias("new_addresses"),
            F.sum(when(col("is_new"), col("count"))).alias("new_banners"),
        )
    )
    count_columns = ["account_count", "addresses", "new_addresses", "new_banners"]
    return (
        active.filter(~is_mapped)
        .groupBy("code_id")
        .agg(count("*").alias("account_count"))
        .join(impact, "code_id", "left")
        .join(inputs.table("account_codes"), "code_id", "left")
        .select("code_id", "description", *count_columns)
        .fillna(0, count_columns)
    )


def linked_account_groups(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group accounts into connected components by shared address, with each group's best tier.

    Accounts are linked regardless of status, but only active ones determine the group's tier.
    """
    inputs = Inputs(spark, in_dir, settings)
    rank = accounts.best_tier_rank(inputs.tier_codes, inputs.tiers)
    account_ranks = inputs.table("accounts").select(
        "account_id", when(accounts.is_active(settings), rank).alias("own_rank")
    )
    edges = accounts.with_account(
        views.registered_addresses(inputs), account_ranks.select("account_id")
    )
    grouped = with_group_totals(
        account_ranks,
        edges,
        "account_id",
        "email",
        group_id=F.min("account_id"),
        group_size=count("*"),
        tier_rank=F.min("own_rank"),
    )
    group_tier = inputs.tiers.attribute("tier").alias("group_tier")
    return grouped.select("account_id", "group_id", "group_size", group_tier)
