"""Transforms that build rosters from the library system's accounts and registrations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from tiermail.functions.addresses import normalize_for_export, is_present
from tiermail.operators.joins import lookup_join
from tiermail.operators.lists import exclude_staff
from tiermail.settings import Settings
from tiermail.tiers import Tiers

TierCodes = Mapping[str, Sequence[int]]


def is_active(settings: Settings) -> Column:
    """Return whether an account has the active status. Never null."""
    return col("status_id").eqNullSafe(settings.active_status)


def has_tier_code(tier_codes: TierCodes) -> Column:
    """Return whether an account's code maps to any tier, or null if the code is null."""
    return col("code_id").isin(
        sorted({code for codes in tier_codes.values() for code in codes})
    )


def best_tier_rank(tier_codes: TierCodes, tiers: Tiers) -> Column:
    """Return the rank of the best tier that an account's code maps to."""
    return tiers.best_rank(
        lambda tier: col("code_id").isin(*tier_codes.get(tier.tier, ()))
    )


def assign_account_tiers(
    accounts: DataFrame, tier_codes: TierCodes, settings: Settings
) -> DataFrame:
    """Return one row per active account and ``tier`` that its code maps to.

    The codes are literals in the query plan, so the filter is pushed down to the scan. This also
    avoids a skewed shuffle by code, since most library cards may share a single code.
    """
    tier_names = [
        when(col("code_id").isin(*codes), tier) for tier, codes in tier_codes.items()
    ]
    members = accounts.filter(is_active(settings) & has_tier_code(tier_codes))
    member_tiers = members.withColumn(
        "tier", explode(array(*tier_names).cast("array<string>"))
    )
    return member_tiers.filter(col("tier").isNotNull())


def with_account(
    registrations: DataFrame, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join registrations to accounts on ``account_id``."""
    return lookup_join(registrations, accounts, "account_id", how)


def extract_rosters(
    accounts: DataFrame,
    registrations: DataFrame,
    tier_codes: TierCodes,
    settings: Settings,
) -> DataFrame:
    """Return the nightly export's distinct ``(tier, email)`` rows for all tiers in one pass.

    The export only trims spaces and lowercases emails. The sync applies further cleaning.
    """
    with_email = registrations.filter(is_present(col("email")))
    normalized = with_email.withColumn("email", normalize_for_export(col("email")))
    members = assign_account_tiers(accounts, tier_codes, settings).select(
        "account_id", "tier"
    )
    rosters = with_account(exclude_staff(normalized, settings.staff_domain), members)
    return rosters.select("tier", "email").distinct()


def full_join_contacts(accounts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Full outer join registrations and accounts, flagging which sides are present.

    ``has_account`` is false for unmatched registrations, and ``registered`` is false for accounts
    with no registration.
    """
    registered = registrations.withColumn("registered", lit(True))
    joined = with_account(
        registered, accounts.withColumn("has_account", lit(True)), "full"
    )
    return joined.fillna(False, ["registered", "has_account"])


def left_join_contacts(accounts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Left join accounts to registrations, with ``registered`` false for unmatched accounts."""
    columns = dict.fromkeys([*registrations.columns, *accounts.columns, "registered"])
    return (
        full_join_contacts(accounts, registrations)
        .filter("has_account")
        .select(*columns)
    )


def profile_codes(
    accounts: DataFrame,
    account_codes: DataFrame,
    registrations: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Count active accounts, and those with an email, for each known code.

    An account is counted once per registration, or once if it has none.
    """
    account_counts = registrations.groupBy("account_id").agg(
        count("*").alias("rows"), count_if(is_present(col("email"))).alias("with_email")
    )
    code_counts = (
        accounts.filter(is_active(settings))
        .join(account_counts, "account_id", "left")
        .groupBy("code_id")
        .agg(
            F.sum(coalesce("rows", lit(1))).alias("total_accounts"),
            F.sum(zeroifnull("with_email")).alias("accounts_with_email"),
        )
    )
    return account_codes.join(code_counts, "code_id")
