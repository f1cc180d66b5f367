"""End-to-end nightly pipeline: roster export, list sync and mail triage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tiermail.operators import lists
from tiermail.plans.extract import export_rosters
from tiermail.plans.triage import store_triage
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.outputs import LISTS_TABLE, Outputs
from tiermail.sources.roster_csv import read_rosters
from tiermail.sources.scratch import cached

log = logging.getLogger(__name__)


def nightly_run(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the rosters as CSV, sync the lists from those files and triage the mail log.

    Each stage reads the previous stage's committed output and fully overwrites its own:
    ``roster_export``, then ``lists`` and ``list_counts``, then ``triage``. A failure aborts the
    run. Rerunning is always safe, and reusing the same ``Settings.run_id`` skips completed work.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    label = settings.run_label("nightly_run")
    log.info("Exporting the rosters")
    export_dir = export_rosters(inputs, outputs, label)
    log.info("Syncing the lists from %s", export_dir)
    published = sync_from_export(export_dir, inputs, outputs, label)
    log.info("Triaging the mail log")
    members = inputs.tiers.ranked(published.select("email", "tier"))
    outcomes = store_triage(members, inputs, outputs, label)
    return outcomes.select("message_id", "tier", "banner_title", "classification")


def sync_from_export(
    export_dir: str, inputs: Inputs, outputs: Outputs, label: str | None
) -> DataFrame:
    """Publish the lists and their counts from a directory of CSV rosters, and return the lists."""
    tiers, settings = inputs.tiers, inputs.settings
    roster_rows = tiers.ranked(read_rosters(inputs.spark, export_dir))
    with cached(
        lists.aggregate_tier_membership(
            lists.normalize_addresses(roster_rows, "raw_email"), tiers
        )
    ) as membership:
        members = lists.to_published_schema(
            lists.exclude_staff(membership, settings.staff_domain), tiers
        )
        published = outputs.table(LISTS_TABLE).replace(members, label)
        counts = lists.counts_per_tier(membership, tiers, settings.staff_domain)
        outputs.table("list_counts").replace(tiers.named(counts), label)
    return published
