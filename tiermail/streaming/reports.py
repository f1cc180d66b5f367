"""Streaming jobs that process incoming report mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_size,
    coalesce,
    col,
    lit,
    when,
    xxhash64,
)

from tiermail.operators import lists, reports
from tiermail.operators.joins import build_key_filter
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.outputs import LISTS_TABLE, Outputs
from tiermail.sources.scratch import cached
from tiermail.streaming.runner import consume

_ROSTER_KEY = ["branch_id", "tier"]
_MEMBERSHIP_COLUMNS = [*_ROSTER_KEY, "email", lists.HASH_COLUMN]


def stream_list_sync(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update ``lists`` as reports arrive, each superseding its branch's previous report.

    ``current_reports`` stores the sequence number of the latest report per branch and tier, and
    ``current_rosters`` stores its addresses. Each batch parses only the reports that supersede
    those, and publishes only the added and removed addresses, in a single commit. Selected reports
    that aren't valid UTF-8 are quarantined in ``undecodable_reports``.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    mail_df = reports.filter_report_mail(
        reports.filter_eligible_mail(inputs.stream("report_mail"), settings),
        inputs.tiers,
    )
    consume(
        mail_df,
        _ListSync(inputs, outputs).take,
        outputs.progress("stream_list_sync"),
        settings,
    )
    return outputs.table(LISTS_TABLE).read().select("email", "tier")


def stream_report_readiness(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track when each branch has delivered a CSV for every tier, so a sync needs no fixed wait.

    Maintains ``report_readiness``. The streaming state schema has one column per tier, so changing
    the tiers requires a new output directory.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    tiers = inputs.tiers
    table = outputs.keyed_table("report_readiness", "night", "branch_id")
    table.create(
        "night DATE, branch_id BIGINT, tiers_seen INT, ready_at TIMESTAMP_NTZ, in_time BOOLEAN"
    )

    first_arrivals = [
        F.min(when(reports.subject_matches_tier(tier), col("received_at")))
        for tier in tiers
    ]
    tiers_seen = array_size("firsts")
    ready_at = when(tiers_seen == len(tiers), array_max("firsts"))
    is_on_time = coalesce(reports.is_before_sync(ready_at, settings), lit(False))
    readiness_df = (
        reports.filter_report_mail(inputs.stream("report_mail"), tiers)
        .filter(reports.has_csv())
        .groupBy(reports.export_night(settings).alias("night"), "branch_id")
        .agg(
            array_compact(array(*first_arrivals).cast("array<timestamp_ntz>")).alias(
                "firsts"
            )
        )
        .withColumns(
            {"tiers_seen": tiers_seen, "ready_at": ready_at, "in_time": is_on_time}
        )
        .drop("firsts")
    )

    def upsert_readiness(updates_df: DataFrame, label: str) -> None:
        # Omit the label so that a replayed batch is written again. The upsert is idempotent, and
        # the aggregation must run to checkpoint its state.
        table.upsert(updates_df)

    consume(
        readiness_df,
        upsert_readiness,
        outputs.progress("stream_report_readiness"),
        settings,
        mode="update",
    )
    return table.read()


class _ListSync:
    """Micro-batch handler for ``stream_list_sync``.

    Each table is written before the table its changes are derived from. A replayed batch therefore
    computes the same changes again, or none if they have all been applied.
    """

    def __init__(self, inputs: Inputs, outputs: Outputs) -> None:
        self.tiers = inputs.tiers
        self.staff_domain = inputs.settings.staff_domain
        self.outputs = outputs
        self.held = outputs.keyed_table("current_reports", *_ROSTER_KEY)
        self.held.create("branch_id BIGINT, tier STRING, mail_seq BIGINT")
        self.rosters = outputs.keyed_table("current_rosters", *_MEMBERSHIP_COLUMNS)
        self.rosters.create(
            f"branch_id BIGINT, tier STRING, email STRING, {lists.HASH_COLUMN} BIGINT"
        )
        self.published = outputs.keyed_table(LISTS_TABLE, "email")
        self.published.create(
            "email STRING, tier STRING, priority INT, list_name STRING"
        )

    def take(self, mail_df: DataFrame, label: str) -> None:
        """Apply the reports in a batch of mail."""
        with cached(self._winners(mail_df)) as latest_df:
            attachments_df = reports.load_attachments(latest_df, mail_df).select(
                *latest_df.columns, "payload"
            )
            undecodable_df = attachments_df.filter(
                reports.report_status() == "bad_encoding"
            )
            self.outputs.table("undecodable_reports").append_new(
                undecodable_df, "mail_seq"
            )
            with cached(self._changes(latest_df, attachments_df)) as changes_df:
                self._apply(changes_df)
            self.held.upsert(latest_df)

    def _winners(self, mail_df: DataFrame) -> DataFrame:
        """Return the batch's latest report per branch and tier, unless a newer one is stored."""
        latest_df = self.tiers.named(reports.select_latest_reports(mail_df, self.tiers))
        stored_df = self.held.read(build_key_filter(mail_df.select("branch_id"))).toDF(
            *_ROSTER_KEY, "held_seq"
        )
        is_stale = (col("mail_seq") < col("held_seq")).eqNullSafe(True)
        return (
            latest_df.join(stored_df, _ROSTER_KEY, "left")
            .filter(~is_stale)
            .select(*_ROSTER_KEY, "mail_seq")
        )

    def _changes(self, latest_df: DataFrame, attachments_df: DataFrame) -> DataFrame:
        """Diff the latest reports against the stored rosters. ``added`` is false for removals."""
        branch_rosters_df = self.rosters.read(
            build_key_filter(latest_df.select("branch_id"))
        )
        roster_hash = xxhash64(*_ROSTER_KEY).alias("roster")
        before_df = build_key_filter(latest_df.select(roster_hash))(
            branch_rosters_df.select("*", roster_hash)
        )
        after_df = lists.with_email_hash(reports.extract_addresses(attachments_df))
        diff_df = lists.compare_keys(after_df, before_df, _MEMBERSHIP_COLUMNS).filter(
            "in_left != in_right"
        )
        return diff_df.select(*_MEMBERSHIP_COLUMNS, col("in_left").alias("added"))

    def _apply(self, changes_df: DataFrame) -> None:
        added_df, removed_df = (
            changes_df.filter(condition).drop("added")
            for condition in ("added", "NOT added")
        )
        config_fingerprint = f"{self.tiers.digest()} {self.staff_domain}"
        if (
            self.outputs.table(LISTS_TABLE).current().notes.get("made_with")
            != config_fingerprint
        ):
            # Full refresh: the lists are new, or were built with other settings or another sync type.
            self.rosters.upsert(added_df, deleted=removed_df)
            self.published.replace(
                self._lists(self.rosters.read()), made_with=config_fingerprint
            )
        elif not changes_df.isEmpty():
            stored_df = self.rosters.read(
                build_key_filter(changes_df.select(lists.HASH_COLUMN))
            )
            updated_df = stored_df.join(
                removed_df, _MEMBERSHIP_COLUMNS, "left_anti"
            ).unionByName(added_df)
            with cached(self._lists(updated_df)) as lists_df:
                delete_candidates_df = (
                    removed_df.select("email")
                    .distinct()
                    .join(lists_df, "email", "left")
                )
                self.published.upsert(
                    lists_df, deleted=delete_candidates_df.filter(col("tier").isNull())
                )
            self.rosters.upsert(added_df, deleted=removed_df)

    def _lists(self, memberships_df: DataFrame) -> DataFrame:
        members_df = lists.exclude_staff(
            self.tiers.ranked(memberships_df), self.staff_domain
        )
        return lists.to_published_schema(lists.keep_best_tier(members_df), self.tiers)
