"""Tests for job read and shuffle volumes under large-scale settings. All input is synthetic."""

from datetime import timedelta
from random import Random

import pytest

from tests.support import (
    NOON,
    make_report_mail,
    assert_rows_equal,
    make_feed_record,
    capture_metrics,
    make_message,
    make_inbox_mail,
    make_roster_csv,
    rows,
)
from tiermail import Settings, catalog
from tiermail.sources.inputs import Inputs

MEMBERS = [f"p{number}@x" for number in range(5_000)]


@pytest.mark.parametrize("on_missing", ["empty", "keep"])
def test_sync_does_not_shuffle_mail_bodies(large_spark, site, on_missing):
    def make_large_mail(mail_seq):
        csv = make_roster_csv(
            f"p{mail_seq}@x,{Random(mail_seq).randbytes(50_000).hex()}"
        )
        return make_inbox_mail(mail_seq, "Full Export", csv)

    def run_sync():
        settings = Settings(on_missing=on_missing)
        return catalog.JOBS["list_sync"](large_spark, site.input, site.output, settings)

    site.set("inbox_mail", map(make_large_mail, range(5)))
    run_sync()
    site.land("inbox_mail", map(make_large_mail, range(5, 8)))
    with capture_metrics(large_spark) as metrics:
        published_df = run_sync()

    assert metrics.shuffled_bytes < 10_000
    assert_rows_equal(rows(published_df, "email"), [("p7@x",)])


def test_lookalike_shuffle_scales_with_address_count_not_length(large_spark, site):
    addresses = [
        f"{Random(seed).randbytes(20).hex()}@mail.example" for seed in range(1_000)
    ]
    members = addresses[:500]
    non_members = addresses[500:]
    typos = ["x" + members[0], members[1][:-1], members[2].replace("@", "#")]
    site.set("list_entries", [("members_full", address) for address in members])
    site.set(
        "messages",
        [
            make_message(*id_and_sender)
            for id_and_sender in enumerate(non_members + typos)
        ],
    )

    with capture_metrics(large_spark) as metrics:
        actual = rows(
            catalog.JOBS["lookalike_senders"](large_spark, site.input),
            "sender",
            "entry",
        )

    assert_rows_equal(actual, zip(typos, members))
    assert metrics.shuffled_rows < 15 * len(addresses)


def test_backfill_reads_attachments_only_for_reprocessed_date(large_spark, site):
    for day in range(3):
        mail = make_report_mail(
            day, "Full Export", make_roster_csv("a@x"), 1, NOON + timedelta(day)
        )
        site.land("report_mail", [mail])
    backfill = catalog.JOBS["list_sync_backfill"]
    backfill(large_spark, site.input, site.output)

    with capture_metrics(large_spark) as metrics:
        backfill(
            large_spark, site.input, site.output, Settings(redo_dates=[NOON.date()])
        )

    assert any(
        "LessThanOrEqual(received_at" in scan["PushedFilters"] for scan in metrics.scans
    )
    payload_scan_filters = [
        scan["PushedFilters"]
        for scan in metrics.scans
        if "payload" in scan["ReadSchema"]
    ]
    assert payload_scan_filters and all(
        "LessThanOrEqual(mail_seq,0)" in filters for filters in payload_scan_filters
    )


@pytest.mark.parametrize(
    "job, tables",
    [
        ("message_triage", ["messages", "list_entries"]),
        ("source_snapshot_load", ["accounts", "registrations"]),
    ],
)
def test_each_input_is_read_about_once(large_spark, data_dir, job, tables):
    inputs = Inputs(large_spark, data_dir / "sf0.1")
    with capture_metrics(large_spark) as metrics:
        catalog.JOBS[job](large_spark, inputs.folder)
    assert (
        1
        <= metrics.read_rows / sum(inputs.table(name).count() for name in tables)
        < 1.25
    )
