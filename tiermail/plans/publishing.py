"""Jobs that publish lists to the rule service and audit its live lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, bool_or, col, concat_ws, when

from tiermail.functions.addresses import is_address, is_staff
from tiermail.functions.constants import value_at
from tiermail.operators import lists
from tiermail.plans import views
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.list_documents import describe_documents, write_documents
from tiermail.sources.outputs import Outputs
from tiermail.sources.scratch import cached
from tiermail.sources.stored import StoredTable


def list_id_resolve(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the list ID to each tier's live entries, preferring the override to the catalog.

    Raises an error naming the list if a tier has neither.
    """
    inputs = Inputs(spark, in_dir, settings)
    tiers, rank = inputs.tiers, col("tier_rank")
    list_ids, id_sources = lists.resolve_list_ids(tiers, inputs.table("list_catalog"))
    entries = lists.get_tier_entries(
        inputs.table("list_entries").dropna(subset="entry"), tiers
    )
    distinct_entries = entries.select(rank, "entry").distinct()
    return distinct_entries.select(
        tiers.attribute("tier"),
        "entry",
        value_at(list_ids, rank).alias("list_id"),
        value_at(id_sources, rank).alias("id_source"),
    )


def list_payloads(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the latest export's lists as JSON documents, then read back and summarise each one.

    Publishes ``list_documents``. Use ``document_path`` to locate a tier's request body in it.
    """
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    documents = Outputs(spark, out_dir).files("list_documents")
    with cached(lists.keep_best_tier(views.latest_rosters(inputs))) as members:
        documents_dir = documents.publish(
            lambda path: write_documents(members, tiers, path)
        )
    summaries = tiers.ranked(describe_documents(spark, documents_dir))
    return summaries.select(*map(tiers.attribute, ("tier", "list_name")), "*").drop(
        "tier_rank"
    )


def list_overwrite(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the tier lists in ``live_lists`` with the latest export in a single commit.

    Lists not associated with a tier are left unchanged. Returns the full table.
    """
    inputs = Inputs(spark, in_dir, settings)
    table = _get_live_lists_table(inputs, Outputs(spark, out_dir))
    non_tier_entries = table.read().filter(~lists.is_tier_list(inputs.tiers))
    return table.replace(non_tier_entries.unionByName(_get_latest_entries(inputs)))


def list_delta_merge(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply and return the additions and removals that sync ``live_lists`` to the latest export.

    The changes are first written to ``list_changes`` for services that accept incremental updates
    rather than full lists.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    table = _get_live_lists_table(inputs, outputs)
    live_entries = table.read()
    pending_changes = lists.compute_list_changes(
        live_entries, _get_latest_entries(inputs), inputs.tiers
    )
    changes = outputs.table("list_changes").replace(pending_changes)
    table.replace(lists.apply_changes(live_entries, changes, inputs.tiers))
    return changes


def list_integrity_audit(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find overlapping, duplicate, unnormalised, staff or invalid entries in live tier lists."""
    inputs = Inputs(spark, in_dir, settings)
    tiers, email = inputs.tiers, col("email")
    entries = lists.get_tier_entries(
        inputs.table("list_entries").fillna("", "entry"), tiers
    )
    membership = lists.aggregate_tier_membership(
        entries, tiers, altered=bool_or(col("entry") != email)
    )
    tier_name_cols = [
        when(lists.is_in_tier(rank), tier.tier) for rank, tier in enumerate(tiers)
    ]
    flags = {
        "overlapping": lists.tier_membership_count() > 1,
        "repeated": array_max("tier_rows") > 1,
        "not_normalised": col("altered"),
        "staff": is_staff(email, settings.staff_domain),
        "not_address": ~is_address(email),
    }
    violations = membership.withColumns(flags).filter(" OR ".join(flags))
    return violations.select(
        email, concat_ws(",", *tier_name_cols).alias("in_tiers"), *flags
    )


def source_list_reconciliation(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile live lists with source accounts to find missing, stale or wrong-tier addresses."""
    inputs = Inputs(spark, in_dir, settings)
    source_lists = lists.keep_best_tier(views.source_rosters(inputs))
    return lists.find_tier_mismatches(
        source_lists, views.live_lists(inputs), surplus="stale"
    ).select(
        "email",
        inputs.tiers.attribute("tier", "expected_rank").alias("source_tier"),
        inputs.tiers.attribute("tier").alias("list_tier"),
        "issue",
    )


def _get_latest_entries(inputs: Inputs) -> DataFrame:
    return lists.to_list_entries(
        lists.keep_best_tier(views.latest_rosters(inputs)), inputs.tiers
    )


def _get_live_lists_table(inputs: Inputs, outputs: Outputs) -> StoredTable:
    """Return the ``live_lists`` table, seeding it from ``list_entries`` if it does not exist."""
    table = outputs.table("live_lists")
    if not table.exists():
        table.replace(inputs.table("list_entries"))
    return table
