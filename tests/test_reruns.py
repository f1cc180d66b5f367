"""Tests for the batch jobs' stored outputs and rerun behaviour. All input is synthetic."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pytest

from tests.support import (
    NOON,
    make_report_mail,
    assert_matches_sql,
    assert_rows_equal,
    make_feed_record,
    make_message,
    make_roster_csv,
    rows,
)
from tiermail import Settings, catalog
from tiermail.operators.lists import apply_changes
from tiermail.plans import (
    estimates,
    extract,
    feed,
    learned,
    mailbox,
    rosters,
    sync,
    triage,
)
from tiermail.sources.inputs import Inputs
from tiermail.sources.outputs import Outputs

RUN_DATE = date(2025, 3, 3)


@pytest.mark.parametrize(
    "job",
    ["quarantine_queue", "report_retire", "message_feed_ingest", "list_overwrite"],
)
def test_rerun_ingests_new_input_without_duplicates(spark, site, job):
    site.set(
        "list_entries",
        [("members_digital", "old@x"), ("blocked", None), ("blocked", None)],
    )
    for key in (1, 2):
        site.land("messages", [make_message(key, "zed@x", "malicious", ["Link"])])
        site.land(
            "report_mail", [make_report_mail(key, "Full Export, Digital Export", None)]
        )
        site.land(
            "message_feed", [make_feed_record(key, 7, "clean"), (10 + key, NOON, "{")]
        )
        site.land("roster_rows", [(RUN_DATE + timedelta(key), "full", f"p{key}@x")])
        assert_matches_sql(catalog.JOBS[job](spark, site.input, site.output), site, job)


def test_delta_merge_reaches_target_state_and_is_idempotent(spark, site):
    full_entries = ["ann@x", "ann@x", "Bob@x", "cy@x", None]
    site.set(
        "list_entries",
        [("members_full", entry) for entry in full_entries] + [("blocked", "z")] * 2,
    )
    site.set(
        "roster_rows", [(RUN_DATE, "full", "ann@x"), (RUN_DATE, "limited", "cy@x")]
    )
    target = [("members_full", "ann@x"), ("members_limited", "cy@x")] + [
        ("blocked", "z")
    ] * 2
    for expected_changes in (3, 0):
        changes = catalog.JOBS["list_delta_merge"](spark, site.input, site.output)
        assert changes.count() == expected_changes
        merged = site.stored(spark, "live_lists")
        assert_rows_equal(merged, target)
        assert_rows_equal(
            apply_changes(merged, changes, Inputs(spark, site.input).tiers), target
        )


def test_older_feed_records_do_not_overwrite_newer_ones(spark, site):
    site.set("messages", [make_message(1, "ann@x"), make_message(2, "bob@x")])
    empty_record = (12, NOON, "")
    site.set(
        "message_feed",
        [
            make_feed_record(10, 1, "spam"),
            make_feed_record(11, 3, "spam"),
            empty_record,
        ],
    )
    feed.message_feed_upsert(spark, site.input, site.output)
    site.set(
        "message_feed",
        [make_feed_record(5, 1, "clean"), make_feed_record(20, 3, None), empty_record],
    )

    merged = feed.message_feed_upsert(spark, site.input, site.output)

    assert_rows_equal(
        rows(merged, "message_id", "verdict", "feed_seq", "change"),
        [
            (1, "spam", 10, "updated"),
            (2, "clean", None, "kept"),
            (3, None, 20, "inserted"),
        ],
    )
    assert_rows_equal(
        site.stored(spark, "feed_quarantine"), [(12, NOON, "bad_json", "")]
    )


def test_feed_ingest_keeps_records_with_field_type_mismatches(spark, site):
    # Synthetic JSON documents with deliberately incorrect field types.
    fields = [
        '"type": [1, {"id": 9}]',
        '"type": {"inbound": {"a": []}}',
        '"sender": ""',
        '"ml": 3',
    ]
    fields += [
        '"triage": {"flagged_rules": [5, [], {"name": {}}]}',
        '"_seal": {"a": "b"}',
    ]
    valid_fields = '"id": 3, "received": "2025-03-10T12:00:00"'
    site.set(
        "message_feed",
        [
            (seq, NOON, f"{{{field}, {valid_fields}}}")
            for seq, field in enumerate(fields)
        ],
    )
    ingested = feed.message_feed_ingest(spark, site.input, site.output)
    assert_rows_equal(
        rows(ingested, "feed_seq", "status", "message_id"),
        [(seq, "ok", 3) for seq in range(len(fields))],
    )


def test_history_incrementally_applies_new_late_and_corrected_exports(spark, site):
    rng, exports_by_day = Random(4), {}

    def generate_export(day, size):
        export_date = RUN_DATE + timedelta(day)
        tiers = rng.choices(["full", "full", "full", "digital"], k=size)
        exports_by_day[day] = [
            (export_date, tier, f"p{rng.randrange(25)}@x") for tier in tiers
        ]
        return exports_by_day[day]

    initial = generate_export(1, 30) + generate_export(2, 30) + generate_export(5, 30)
    for batch in (
        initial,
        generate_export(6, 30),
        generate_export(3, 30),
        generate_export(2, 31) + generate_export(0, 9),
    ):
        site.set("roster_rows", batch)
        rosters.membership_history(spark, site.input, site.output)

    site.set(
        "roster_rows",
        [row for export_rows in exports_by_day.values() for row in export_rows],
    )
    history = rosters.membership_history(spark, site.input, site.output)
    assert_matches_sql(history, site, "membership_history")
    assert Outputs(spark, site.output).table("membership_history").current().number == 4


def test_late_rows_merge_into_expired_export_and_full_export_replaces_it(spark, site):
    def make_export(day, *local_parts, tier="digital"):
        return [(RUN_DATE + timedelta(day), tier, f"{name}@x") for name in local_parts]

    def assert_run_matches(input_rows, expected_rows, **settings):
        site.set("roster_rows", input_rows)
        job_args = (spark, site.input, site.output, Settings(**settings))
        history = rosters.membership_history(*job_args)
        sizes = estimates.approx_roster_sizes(*job_args)
        site.set("roster_rows", expected_rows)
        assert_matches_sql(history, site, "membership_history")
        expected_counts = Counter(
            day for day, _ in {(day, email) for day, _, email in expected_rows}
        )
        actual_counts = rows(
            sizes.filter("tier = 'all'"), "export_date", "night_estimate"
        )
        assert_rows_equal(actual_counts, expected_counts.items())

    other_exports = make_export(0, *"abcd") + make_export(2, *"abcd")
    middle_export = make_export(1, *"abcd")
    assert_run_matches(other_exports + middle_export, other_exports + middle_export)
    late_rows = make_export(1, "e") + make_export(1, "a", tier="full")
    assert_run_matches(late_rows[:1], other_exports + middle_export + late_rows[:1])
    assert_run_matches(late_rows[1:], other_exports + middle_export + late_rows)
    assert_run_matches(make_export(1, *"aaaz"), other_exports + make_export(1, *"az"))
    assert_run_matches(
        make_export(1, "b"),
        other_exports + make_export(1, "b"),
        redo_dates=[RUN_DATE + timedelta(1)],
    )


def folders_by_date(spark, site, table):
    parts = Outputs(spark, site.output).table(table).current().parts
    return [part.folder for part in sorted(parts, key=lambda part: part.span)]


def test_summary_rebuilds_one_day_for_late_mail_and_all_days_for_new_lists(spark, site):
    def run():
        summary = triage.triage_daily_summary(spark, site.input, site.output)
        assert_matches_sql(summary, site, "triage_daily_summary")
        return folders_by_date(spark, site, "triage_daily_summary")

    site.set(
        "messages",
        [make_message(1, "ann@x"), make_message(2, "ann@x", ts=NOON + timedelta(1))],
    )
    initial_folders = run()
    site.land("messages", [make_message(3, "ann@x")])
    assert run()[1] == initial_folders[1]
    site.set("list_entries", [("members_full", "ann@x")])
    assert run()[1] != initial_folders[1]


def test_backfill_reprocesses_only_requested_or_changed_run_dates(spark, site):
    def run(expected, **settings):
        rebuilt = sync.list_sync_backfill(
            spark, site.input, site.output, Settings(**settings)
        )
        assert rows(rebuilt.orderBy("run_date"), "email") == list(zip(expected))
        return folders_by_date(spark, site, "lists_by_run")

    next_day = NOON + timedelta(1)
    site.set(
        "report_mail", [make_report_mail(1, "Full Export", make_roster_csv("old@x"))]
    )
    site.land(
        "report_mail",
        [make_report_mail(2, "Full Export", make_roster_csv("b@y"), 1, next_day)],
    )
    initial_folders = run(["old@x", "b@y"])
    rerun_folders = run(["old@x", "b@y"], redo_dates=[next_day.date()])
    assert (
        rerun_folders[0] == initial_folders[0]
        and rerun_folders[1] != initial_folders[1]
    )
    site.set(
        "report_mail", [make_report_mail(1, "Full Export", make_roster_csv("new@x"))]
    )
    assert run(["new@x", "b@y"])[1] == rerun_folders[1]
    run(["new@x"], staff_domain="y")


def test_reconcile_leaves_exactly_the_quarantined_messages_in_queue(spark, site):
    senders = {1: "joined@x", 2: "left@x", 3: "cleared@x", 4: "zed@x"}
    messages = [
        make_message(message_id, sender, "malicious", ["Link"])
        for message_id, sender in senders.items()
    ]
    site.set("messages", [*messages, make_message(5, "zed@x", "clean", ["Link"])])
    site.set("list_entries", [("members_full", "left@x")])
    site.set("roster_rows", [(RUN_DATE, "full", "joined@x")])
    site.set(
        "message_feed",
        [make_feed_record(1, 3, None), make_feed_record(2, 5, "malicious")],
    )
    triage.quarantine_queue(spark, site.input, site.output)

    for revisions, expected_ids in [([], [2, 4, 5])] * 2 + [
        ([make_feed_record(3, 5, "spam")], [2, 4])
    ]:
        site.land("message_feed", revisions)
        actions = triage.quarantine_reconcile(spark, site.input, site.output)
        assert_matches_sql(actions, site, "quarantine_reconcile")
        assert_rows_equal(
            rows(site.stored(spark, "quarantine_queue"), "message_id"),
            zip(expected_ids),
        )


def test_rejected_input_is_quarantined_or_counted(spark, site):
    site.set("accounts", [(1, 1, 1, 1)])
    site.set("registrations", [(1, "ann@x"), (2, "gone@x"), (2, "gone@x")])
    valid_payload = make_roster_csv("ann@x")
    invalid_payload = b"\xff"
    site.set("report_mail", [make_report_mail(1, "Full Export", valid_payload)])
    site.land("report_mail", [make_report_mail(2, "Full Export", invalid_payload)])
    site.set(
        "roster_rows",
        [(RUN_DATE, "full", "A@Staff.Example ")] * 2 + [(RUN_DATE, "trial", "a@x")],
    )

    for job, table, expected in [
        (extract.source_snapshot_load, "orphan_registrations", [(2, "gone@x")] * 2),
        (
            mailbox.report_attachment_decode,
            "undecodable_attachments",
            [(2, 2, "roster.csv", invalid_payload)],
        ),
        (
            mailbox.report_validation,
            "report_findings",
            [(2, None, None, None, "bad_encoding")],
        ),
        (
            rosters.roster_clean,
            "staff_skipped",
            [(RUN_DATE, "full", 2), (RUN_DATE, "trial", 0)],
        ),
    ]:
        job(spark, site.input, site.output)
        assert_rows_equal(site.stored(spark, table), expected)


@pytest.mark.parametrize("addresses", [1, 5_000])
def test_member_filter_is_compact_and_stores_no_plaintext_addresses(
    spark, site, addresses
):
    site.set(
        "list_entries",
        [("members_full", f"p{index}@mail.example") for index in range(addresses)],
    )
    estimates.approx_list_prefilter(spark, site.input, site.output)
    stored_bytes = b"".join(
        file.read_bytes() for file in Path(site.output).rglob("*.parquet")
    )
    assert len(stored_bytes) <= 4 * addresses + 1000
    assert b"mail.example" not in stored_bytes


def test_holdout_labels_affect_auc_but_not_scores(spark, site):
    def generate_messages(holdout_attack_subject):
        subjects = list(enumerate(["Verify your password", "Renewal"] * 10))
        for days, attack_subject in (
            (0, "Verify your password"),
            (5, holdout_attack_subject),
        ):
            for index, subject in subjects:
                verdict = "malicious" if subject == attack_subject else "clean"
                ts = NOON + timedelta(days)
                yield make_message(
                    100 * days + index, "zed@x", verdict, subject=subject, ts=ts
                )

    scores = []
    for holdout_attack_subject in ("Verify your password", "Renewal"):
        site.set("messages", generate_messages(holdout_attack_subject))
        scores.append(
            dict(rows(learned.attack_verdict_model(spark, site.input, site.output)))
        )

    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
    assert_rows_equal(
        rows(site.stored(spark, "verdict_model_quality"), "auc"), [(1.0,), (0.0,)]
    )


@pytest.mark.parametrize("later_verdict", ["clean", "malicious"])
def test_verdict_threshold_is_tuned_without_holdout_data(spark, site, later_verdict):
    # A third of the invoices are attacks. They score below 0.5, but the best threshold flags them.
    daily_samples = (
        [("Invoice", "malicious")] * 10
        + [("Invoice", "clean")] * 20
        + [("Loan", "clean")] * 60
    )
    samples = [(days, *sample) for days in (-4, 1) for sample in daily_samples]
    samples += [(5, "Invoice", later_verdict), (5, "Loan", later_verdict)]
    site.set(
        "messages",
        [
            make_message(
                message_id,
                "zed@x",
                verdict,
                ["Link"],
                subject=subject,
                ts=NOON + timedelta(days),
            )
            for message_id, (days, subject, verdict) in enumerate(samples)
        ],
    )
    classified = learned.learned_verdict_triage(spark, site.input)
    assert_rows_equal(
        classified, [(180, None, True, "Malicious"), (181, None, False, None)]
    )
