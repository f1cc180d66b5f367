"""Site and run settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, time

from tiermail.errors import InputError

MISSING_REPORT_POLICIES = ("empty", "keep", "fail")


@dataclass(frozen=True)
class Settings:
    """Job configuration that does not come from input tables.

    Attributes:
        staff_domain: Domain whose addresses are excluded from all lists (exact match).
        active_status: The ``status_id`` of accounts in good standing.
        report_sender: Trusted sender address for reports.
        export_time: Start time of the branches' nightly exports.
        sync_time: Time at which the nightly sync publishes the lists.
        subjects: Report subject by tier. Overrides the subject in the ``tiers`` table.
        list_ids: Target list ID by tier. Takes precedence over the ``tiers`` table's override.
        source_names: Mapping from canonical account table and column names to the site's names,
            such as ``{"accounts": "circ.Cards", "accounts.code_id": "KindNo"}``.
        branches: Branches required to report, in addition to those with mail in the inbox.
            Defaults to all branches that have ever reported.
        on_missing: Sync policy for a branch and tier without a valid report: publish it as
            ``empty``, ``keep`` the report from a previous run, or ``fail``.
        trusted_reports_only: Whether syncs ignore mail that is not from ``report_sender``.
        rules: Custom detection rules, mapping each rule name to a SQL predicate on a message.
        inactive_rules: Tiers whose rule is disabled. Their lists are still published, but their
            members' mail gets no banner or protection.
        require_rule_hit: Whether malicious mail needs a detection rule hit to be quarantined.
        train_before: Cutoff date. Models train on mail before it and score mail on or after it.
        lists_dir: Sync output directory whose lists are read instead of ``list_entries``.
        mail_dir: Directory of raw mail files to read instead of ``inbox_mail``.
        source_dir: Directory of the account tables, if stored separately from the other inputs.
        database_url: JDBC URL from which the account tables are read instead of from Parquet.
        run_id: Identifier of a nightly run, used to skip completed stages on restart.
        redo_dates: Date partitions to rebuild from the current input, even if it is unchanged.
        batch_bytes: Input size limit per micro-batch. A batch always includes at least one file.
        poll_interval: Trigger interval for polling for new files, such as ``"30 seconds"``.
            If unset, a stream stops after processing all available input.
    """

    staff_domain: str = "staff.example"
    active_status: int = 1
    report_sender: str = "reports@ledgerhost.example"
    export_time: time = time(23, 0)
    sync_time: time = time(23, 30)
    subjects: Mapping[str, str] = field(default_factory=dict)
    list_ids: Mapping[str, str] = field(default_factory=dict)
    source_names: Mapping[str, str] = field(default_factory=dict)
    branches: Sequence[int] = ()

    on_missing: str = "empty"
    trusted_reports_only: bool = False
    rules: Mapping[str, str] = field(default_factory=dict)
    inactive_rules: Sequence[str] = ()
    require_rule_hit: bool = True
    train_before: date = date(2025, 3, 13)

    lists_dir: str | None = None
    mail_dir: str | None = None
    source_dir: str | None = None
    database_url: str | None = field(default=None, repr=False)

    run_id: str | None = None
    redo_dates: Sequence[date] = ()
    batch_bytes: int = 64 * 2**30
    poll_interval: str | None = None

    def __post_init__(self) -> None:
        if self.on_missing not in MISSING_REPORT_POLICIES:
            raise InputError(
                f"on_missing must be one of {', '.join(MISSING_REPORT_POLICIES)}"
            )
        if not self.staff_domain or "@" in self.staff_domain:
            raise InputError(
                "staff_domain must be a bare domain, such as staff.example"
            )

    def run_label(self, job_name: str) -> str | None:
        """Return the commit label for this run of a job, or None if there is no run ID."""
        return self.run_id and f"{job_name} {self.run_id}"


DEFAULTS = Settings()
