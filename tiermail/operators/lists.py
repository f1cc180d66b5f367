"""Clean and deduplicate raw roster values into disjoint tier lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    when,
    xxhash64,
)

from tiermail.errors import ListNotFoundError
from tiermail.functions.addresses import is_address, is_staff, normalize
from tiermail.tiers import Tiers

SYNC_COUNTS = ("staff_skipped", "cleaned", "removed", "published")
HASH_COLUMN = "email_hash"


def normalize_addresses(df: DataFrame, address_col: str) -> DataFrame:
    """Keep rows where ``address_col`` looks like an address, and add it normalised as ``email``."""
    return df.filter(is_address(col(address_col))).withColumn(
        "email", normalize(col(address_col))
    )


def exclude_staff(df: DataFrame, staff_domain: str) -> DataFrame:
    """Drop the rows whose ``email`` is a staff address."""
    return df.filter(~is_staff(col("email"), staff_domain))


def clean_addresses(df: DataFrame, address_col: str, staff_domain: str) -> DataFrame:
    """Keep rows with a valid, non-staff address, and add it normalised as ``email``."""
    return exclude_staff(normalize_addresses(df, address_col), staff_domain)


def with_email_hash(df: DataFrame) -> DataFrame:
    """Add a hash of ``email``, used to look up rows without exposing addresses in query plans."""
    return df.withColumn(HASH_COLUMN, xxhash64("email"))


def keep_best_tier(rosters: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate ``email`` per group, keeping its best tier. This makes the lists disjoint."""
    return rosters.groupBy(*group_cols, "email").agg(
        F.min("tier_rank").alias("tier_rank")
    )


def aggregate_tier_membership(
    rosters: DataFrame, tiers: Tiers, *group_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Deduplicate like ``keep_best_tier`` and add ``tier_rows``, the address's row counts by rank.

    All tier overlap metrics can be derived from this single shuffle. Keyword arguments add extra
    aggregates.
    """
    return rosters.groupBy(*group_cols, "email").agg(
        F.min("tier_rank").alias("tier_rank"),
        tiers.per_tier(count_if).alias("tier_rows"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )


def is_in_tier(rank: Column | int) -> Column:
    """Return whether ``tier_rows`` places the address in the tier with this rank. Never null."""
    return coalesce(get("tier_rows", rank) > 0, lit(False))


def tier_membership_count() -> Column:
    """Count the tiers that contain the address, based on ``tier_rows``."""
    return array_size(array_remove("tier_rows", 0))


def count_outcomes(
    membership: DataFrame, staff_domain: str, *group_cols: str
) -> DataFrame:
    """Count the source roster rows by outcome, per group and ``tier_rank``.

    ``membership`` is the output of ``aggregate_tier_membership``. It should include staff
    addresses, and invalid addresses as a null ``email``.
    """
    by_tier = membership.select(
        *group_cols,
        is_staff(col("email"), staff_domain).alias("staff"),
        col("tier_rank").alias("best_rank"),
        posexplode("tier_rows").alias("tier_rank", "rows"),
    )
    staff_flag = col("staff")
    row_count = col("rows")
    is_cleaned = ~staff_flag & (row_count > 0)
    is_best_tier = col("tier_rank") == col("best_rank")
    return by_tier.groupBy(*group_cols, "tier_rank").agg(
        F.sum(row_count).alias("raw_rows"),
        F.sum(when(staff_flag.isNull(), row_count).otherwise(0)).alias("not_address"),
        F.sum(when(staff_flag, row_count).otherwise(0)).alias("staff_skipped"),
        F.sum(when(is_cleaned, row_count - 1).otherwise(0)).alias("repeats"),
        count_if(is_cleaned).alias("cleaned"),
        count_if(is_cleaned & ~is_best_tier).alias("removed"),
        count_if(is_cleaned & is_best_tier).alias("published"),
    )


def counts_per_tier(
    membership: DataFrame, tiers: Tiers, staff_domain: str
) -> DataFrame:
    """Return one sync's outcome counts per tier, with zeros for tiers that have no addresses."""
    outcomes = count_outcomes(membership, staff_domain).select(
        "tier_rank", *SYNC_COUNTS
    )
    return (
        tiers.frame(membership.sparkSession)
        .join(outcomes, "tier_rank", "left")
        .fillna(0)
    )


def to_published_schema(
    lists: DataFrame, tiers: Tiers, *extra_cols: Column | str
) -> DataFrame:
    """Project ``(email, tier_rank)`` rows to the published table's schema."""
    return lists.select(
        "email", *map(tiers.attribute, ("tier", "priority", "list_name")), *extra_cols
    )


def to_list_entries(lists: DataFrame, tiers: Tiers) -> DataFrame:
    """Project ``(email, tier_rank)`` rows to the live lists' schema."""
    return lists.select(tiers.attribute("list_name"), col("email").alias("entry"))


def is_tier_list(tiers: Tiers) -> Column:
    """Return whether ``list_name`` exactly matches a tier's list name."""
    return col("list_name").isin(tiers.values("list_name"))


def get_tier_entries(list_entries: DataFrame, tiers: Tiers) -> DataFrame:
    """Return each tier's live entries, with ``tier_rank`` and the entry normalised as ``email``."""
    tier_entries = list_entries.filter(is_tier_list(tiers)).withColumn(
        "email", normalize(col("entry"))
    )
    return tiers.spread(tier_entries, lambda tier: col("list_name") == tier.list_name)


def compare_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of two tables, flagged with ``in_left`` and ``in_right``.

    Union, intersection and both set differences are filters on this single aggregation.
    """
    unioned = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    return unioned.groupBy(*keys).agg(
        bool_or("is_left").alias("in_left"), bool_or(~col("is_left")).alias("in_right")
    )


def find_tier_mismatches(
    expected: DataFrame, actual: DataFrame, surplus: str
) -> DataFrame:
    """Return the addresses whose tier differs between two sets of disjoint lists.

    Adds ``expected_rank`` and ``issue``, which is ``missing``, ``wrong_tier`` or, for an
    unexpected address, the label passed as ``surplus``.
    """
    expected_rank = col("expected_rank")
    actual_rank = col("tier_rank")
    issue = (
        when(actual_rank.isNull(), "missing")
        .when(expected_rank.isNull(), surplus)
        .otherwise("wrong_tier")
    )
    joined = expected.withColumnRenamed("tier_rank", "expected_rank").join(
        actual, "email", "full"
    )
    return joined.filter(~expected_rank.eqNullSafe(actual_rank)).withColumn(
        "issue", issue
    )


def compute_list_changes(live: DataFrame, target: DataFrame, tiers: Tiers) -> DataFrame:
    """Return the entries to ``add`` and ``remove`` so the tiers' live lists match the target."""
    tier_entries = live.filter(is_tier_list(tiers) & col("entry").isNotNull())
    diff = compare_keys(tier_entries, target, live.columns).filter(
        col("in_left") != col("in_right")
    )
    action = when(col("in_right"), "add").otherwise("remove")
    return diff.select(*live.columns, action.alias("action"))


def apply_changes(live: DataFrame, changes: DataFrame, tiers: Tiers) -> DataFrame:
    """Idempotently apply the output of ``compute_list_changes``.

    Also drops null and duplicate entries from the tiers' lists.
    """
    tier_entries = live.filter(is_tier_list(tiers) & col("entry").isNotNull())
    merged = (
        tier_entries.unionByName(changes, allowMissingColumns=True)
        .groupBy("list_name", "entry")
        .agg(count_if(col("action") == "remove").alias("removals"))
    )
    remaining = merged.filter(col("removals") == 0).drop("removals")
    return live.filter(~is_tier_list(tiers)).unionByName(remaining)


def resolve_list_ids(tiers: Tiers, catalog: DataFrame) -> tuple[list[str], list[str]]:
    """Return each tier's target list ID and its source, either ``override`` or ``catalog``.

    Raises ``ListNotFoundError`` if a tier has neither.
    """
    first_ids = (
        catalog.filter(is_tier_list(tiers))
        .groupBy("list_name")
        .agg(min_by("list_id", "catalog_pos"))
    )
    catalog_ids = dict(first_ids.collect())
    ids, sources = [], []
    for tier in tiers:
        override = (tier.list_id_override or "").strip()
        if not override and tier.list_name not in catalog_ids:
            raise ListNotFoundError(
                f"The catalog has no list {tier.list_name!r} and tier {tier.tier!r} has no id set"
            )
        ids.append(override or catalog_ids[tier.list_name])
        sources.append("override" if override else "catalog")
    return ids, sources
