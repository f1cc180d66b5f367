"""Sync jobs that build disjoint lists from rosters and publish them.

Except for the backfill, each sync overwrites the entire ``lists`` table. Triage reads that table
when ``Settings.lists_dir`` points to the sync's output directory.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    date_add,
    explode,
    lit,
    when,
    zeroifnull,
)

from tiermail.errors import ReportError
from tiermail.functions.clock import combine_date_time, last_date_at
from tiermail.functions.constants import typed_array, safe_lit, value_at
from tiermail.operators import lists, reports
from tiermail.operators.nights import summarize_input_by_date, filter_by_dates
from tiermail.operators.reports import ROSTER_KEY
from tiermail.plans import views
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.outputs import LEDGER_TABLE, LISTS_TABLE, Outputs
from tiermail.sources.scratch import cached
from tiermail.sources.stored import StoredTable
from tiermail.tiers import Tiers

log = logging.getLogger(__name__)


class DeliveryStats(NamedTuple):
    """Inbox totals for one tier. All but ``reports_found`` cover only the selected reports."""

    reports_found: int = 0
    payload_bytes: int = 0
    usable: int = 0
    undecodable: int = 0


def list_sync(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the lists from each branch's latest raw report mail, then mark the mail as processed.

    The run fails before writing anything if a list has no ID or a selected report isn't UTF-8.
    ``Settings.on_missing`` sets the policy for branches and tiers without a report. Counts go to
    ``sync_metrics``. Finally, all matching mail, used or not, is recorded in ``retired_mail``. The
    run is a no-op if its ``Settings.run_id`` matches that of the last completed run.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    tiers = inputs.tiers
    ledger = outputs.table(LEDGER_TABLE)
    label = settings.run_label("list_sync")
    if ledger.current().is_labelled(label):
        # This run's reports are already processed, so a rerun would find none and empty the lists.
        return outputs.table(LISTS_TABLE).read().drop("priority")

    list_ids, _ = lists.resolve_list_ids(tiers, inputs.table("list_catalog"))
    inbox = inputs.table("inbox_mail")
    mail_metadata = reports.filter_report_mail(
        reports.filter_eligible_mail(inbox, settings), tiers
    ).drop("content")
    new_mail = ledger.unseen(mail_metadata, "mail_seq")

    with _load_checked_reports(new_mail, inbox, tiers) as (
        selected_reports,
        delivery_stats,
    ):
        _handle_missing_reports(
            delivery_stats, _count_branches(inbox, ledger, settings), tiers, settings
        )
        if settings.on_missing == "keep":
            selected_reports = _fill_from_stored_reports(
                selected_reports, outputs, tiers
            )
        with cached(
            lists.aggregate_tier_membership(
                reports.extract_addresses(selected_reports), tiers
            )
        ) as membership:
            members = lists.exclude_staff(membership, settings.staff_domain)
            list_id = value_at(list_ids, col("tier_rank")).alias("list_id")
            published = outputs.table(LISTS_TABLE).replace(
                lists.to_published_schema(members, tiers, list_id)
            )
            _record_metrics(
                delivery_stats, membership, inputs, outputs.table("sync_metrics")
            )

    try:
        ledger.append(reports.build_ledger_rows(new_mail, tiers), label)
    except Exception:
        # The lists are already published, and the next run can safely reprocess the same mail.
        log.exception("The lists were published, but the reports could not be retired")
    return published.drop("priority")


def list_sync_metrics(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Dry-run a sync of the whole inbox and count what it reads, skips and publishes per tier.

    Appends the counts, which contain no addresses, to ``dry_run_metrics``.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    mail = reports.filter_eligible_mail(inputs.table("inbox_mail"), settings)
    with _load_checked_reports(mail, mail, inputs.tiers) as (
        selected_reports,
        delivery_stats,
    ):
        membership = lists.aggregate_tier_membership(
            reports.extract_addresses(selected_reports), inputs.tiers
        )
        return _record_metrics(
            delivery_stats, membership, inputs, outputs.table("dry_run_metrics")
        )


def direct_list_sync(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the lists directly from the account tables, for sites where Spark can read them."""
    inputs = Inputs(spark, in_dir, settings)
    published = lists.to_published_schema(
        lists.keep_best_tier(views.source_rosters(inputs)), inputs.tiers
    )
    return Outputs(spark, out_dir).table(LISTS_TABLE).replace(published)


def list_sync_keep_last(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the lists from the latest usable archived reports, so a bad one can't empty a roster.

    Each address includes the latest message that assigns it its tier. ``report_fallbacks`` records
    the branches and tiers whose latest report was skipped, and the report used instead.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    tiers = inputs.tiers
    mail = reports.filter_eligible_mail(inputs.table("report_mail"), settings)
    mail_seq = col("mail_seq")
    usable_seq = when(reports.report_status() == "ok", mail_seq)
    selected_reports = (
        reports.route_to_tiers(
            reports.with_attachment(mail).withColumn("usable_seq", usable_seq), tiers
        )
        .groupBy(*ROSTER_KEY)
        .agg(F.max(mail_seq).alias("newest_seq"), F.max("usable_seq").alias("mail_seq"))
    )
    with cached(selected_reports):
        fallbacks = selected_reports.filter(~mail_seq.eqNullSafe(col("newest_seq")))
        outputs.table("report_fallbacks").replace(tiers.named(fallbacks))
        report_addresses = reports.extract_addresses(
            reports.load_attachments(selected_reports, mail)
        )
        source_mail_seq = tiers.in_best_tier(F.max, mail_seq).alias("mail_seq")
        members = (
            lists.exclude_staff(report_addresses, settings.staff_domain)
            .groupBy("email")
            .agg(F.min("tier_rank").alias("tier_rank"), source_mail_seq)
        )
        published = outputs.table(LISTS_TABLE).replace(
            lists.to_published_schema(members, tiers, mail_seq)
        )
    return published.select("email", "tier", mail_seq)


def list_sync_backfill(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill each past sync's lists from the archive. Late reports count toward the next sync.

    Incrementally updates ``lists_by_run``. A stored run date is recomputed if it is listed in
    ``Settings.redo_dates``, or if its mail, its source files, the tiers or the staff domain have
    changed. Change detection does not read attachments.
    """
    inputs = Inputs(spark, in_dir, settings)
    next_sync = date_add(last_date_at(col("received_at"), settings.sync_time), 1)
    mail = reports.filter_eligible_mail(
        inputs.table("report_mail"), settings
    ).withColumn("run_date", next_sync)

    def build_lists(dates: list[date]) -> DataFrame:
        batch = filter_by_dates(mail, "run_date", dates)
        if dates:
            # File skipping needs a filter on a stored column, and run_date is derived.
            first, last = (
                combine_date_time(safe_lit(dates[i]), settings.sync_time)
                for i in (0, -1)
            )
            batch = batch.filter(
                col("received_at").between(first - lit(timedelta(days=1)), last)
            )
        selected_reports = reports.load_latest_reports(batch, inputs.tiers, "run_date")
        return inputs.tiers.named(
            reports.build_disjoint_lists(selected_reports, settings, "run_date")
        )

    table = Outputs(spark, out_dir).dated_table("lists_by_run", "run_date")
    file_version_columns = ["_metadata.file_size", "_metadata.file_modification_time"]
    mail_metadata = mail.select(
        "run_date", "mail_seq", "branch_id", "subject", *file_version_columns
    )
    input_summaries = summarize_input_by_date(
        mail_metadata, "run_date", inputs.tiers.digest(), settings.staff_domain
    )
    table.refresh(input_summaries, build_lists, settings.redo_dates)
    return table.read()


@contextmanager
def _load_checked_reports(
    mail: DataFrame, inbox: DataFrame, tiers: Tiers
) -> Iterator[tuple[DataFrame, list[DeliveryStats]]]:
    """Load, cache and validate the latest reports, and yield them with their stats by tier rank."""
    status = col("report_status")
    columns = [
        *ROSTER_KEY,
        "mail_seq",
        "reports_found",
        "payload",
        reports.report_status(),
    ]
    with (
        cached(reports.select_latest_reports(mail, tiers)) as selected_reports,
        cached(
            reports.load_attachments(selected_reports, inbox).select(columns)
        ) as loaded_reports,
    ):
        totals = loaded_reports.groupBy("tier_rank").agg(
            F.sum("reports_found"),
            F.sum(zeroifnull(reports.payload_bytes())),
            count_if(status == "ok"),
            count_if(status == "bad_encoding"),
        )
        stats_by_rank = {
            rank: DeliveryStats(*counts) for rank, *counts in totals.collect()
        }
        if undecodable := sum(stats.undecodable for stats in stats_by_rank.values()):
            (first,) = (
                loaded_reports.filter(status == "bad_encoding")
                .agg(F.min("mail_seq"))
                .first()
            )
            raise ReportError(
                f"{undecodable} chosen report(s) are not UTF-8, first mail {first}"
            )
        yield loaded_reports, [
            stats_by_rank.get(rank, DeliveryStats()) for rank in range(len(tiers))
        ]


def _count_branches(inbox: DataFrame, ledger: StoredTable, settings: Settings) -> int:
    """Count the branches expected to report, including those with no mail in the inbox."""
    branches = inbox.select("branch_id")
    if settings.branches:
        configured_branches = explode(typed_array(settings.branches, "bigint"))
        branches = branches.union(
            inbox.sparkSession.range(1).select(configured_branches)
        )
    elif ledger.exists():
        branches = branches.union(ledger.read().select("branch_id"))
    return branches.distinct().count()


def _handle_missing_reports(
    delivery_stats: list[DeliveryStats], branches: int, tiers: Tiers, settings: Settings
) -> None:
    missing = ", ".join(
        f"{tier.tier} has one from {stats.usable} of {branches} branches"
        for tier, stats in zip(tiers, delivery_stats)
        if stats.usable < max(branches, 1)
    )
    if missing and settings.on_missing == "fail":
        raise ReportError(f"Usable reports are missing: {missing}")
    if missing:
        log.warning(
            "Usable reports are missing: %s (policy: %s)", missing, settings.on_missing
        )


def _fill_from_stored_reports(
    selected_reports: DataFrame, outputs: Outputs, tiers: Tiers
) -> DataFrame:
    """Upsert usable reports into the stored table and return it, so earlier runs fill any gaps."""
    table = outputs.table("last_usable_reports")
    usable = selected_reports.filter(col("report_status") == "ok")
    return tiers.ranked(
        table.replace(reports.upsert_reports(table.read_if_any(), usable, tiers))
    )


def _record_metrics(
    delivery_stats: list[DeliveryStats],
    membership: DataFrame,
    inputs: Inputs,
    table: StoredTable,
) -> DataFrame:
    run_id = inputs.settings.run_id or uuid4().hex
    rank = col("tier_rank")
    metrics = lists.counts_per_tier(
        membership, inputs.tiers, inputs.settings.staff_domain
    ).select(
        lit(run_id).alias("run_id"),
        current_timestamp().alias("run_at"),
        inputs.tiers.attribute("tier"),
        value_at(
            [stats.reports_found for stats in delivery_stats], rank, "bigint"
        ).alias("reports_found"),
        value_at(
            [stats.payload_bytes for stats in delivery_stats], rank, "bigint"
        ).alias("payload_bytes"),
        *lists.SYNC_COUNTS,
    )
    stored = table.append_new(metrics, "run_id")
    return stored.filter(col("run_id") == run_id).drop("run_id", "run_at")
