"""Tests for streaming jobs across micro-batches, failures and restarts. All input is synthetic."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOON,
    make_report_mail,
    assert_matches_sql,
    assert_rows_equal,
    make_feed_record,
    make_message,
    on_commit,
    make_roster_csv,
    rows,
    fail_on_commit,
)
from tiermail import Settings, catalog
from tiermail.operators import joins
from tiermail.plans.sync import direct_list_sync
from tiermail.sources import stored
from tiermail.sources.scratch import new_scratch_path
from tiermail.streaming.reports import stream_list_sync
from tiermail.streaming.senders import stream_member_alerts
from tiermail.streaming.triage import (
    stream_hourly_triage_counts,
    stream_triage,
    stream_triage_list_refresh,
)

ONE_FILE_PER_BATCH = Settings(batch_bytes=1)


def make_malicious_message(message_id, minutes):
    return make_message(
        message_id, "ann@x", "malicious", ["Link"], ts=NOON + timedelta(minutes=minutes)
    )


# The second delivery duplicates a message, merges two sessions, increments a stored count, and
# includes late-arriving records and reports that are older than the stored ones.
DELIVERIES = [
    {
        "messages": [
            make_malicious_message(1, 0),
            make_malicious_message(2, 60),
            make_malicious_message(3, 60),
            make_message(4, "zed@x"),
        ],
        "message_feed": [
            make_feed_record(10, 1, "malicious"),
            make_feed_record(11, 2, "clean"),
        ],
        "report_mail": [
            make_report_mail(5, "Full Export", make_roster_csv("ann@x")),
            make_report_mail(6, "Digital Export", make_roster_csv("bob@x")),
        ],
    },
    {
        "messages": [
            make_malicious_message(1, 0),
            make_malicious_message(5, 30),
            make_malicious_message(6, -10),
            make_malicious_message(7, 200),
        ],
        "message_feed": [
            make_feed_record(5, 1, "clean"),
            make_feed_record(12, 2, "malicious"),
        ],
        "report_mail": [
            make_report_mail(1, "Full Export", make_roster_csv("older@x")),
            make_report_mail(7, "Limited Export", make_roster_csv("bob@x", "cy@x")),
        ],
    },
]


@pytest.mark.parametrize(
    "job", ["stream_triage", "stream_member_alerts", "stream_sender_sessions"]
)
def test_out_of_order_batches_match_sql_after_compaction(spark, site, monkeypatch, job):
    monkeypatch.setattr(stored, "PARTS_PER_MERGE", 2)
    rng = Random(5)
    minutes = sorted(rng.choices(range(0, 900, 10), k=60))
    messages = [
        make_malicious_message(message_id, minute)
        for message_id, minute in enumerate(minutes)
    ]
    site.set("list_entries", [("members_full", "ann@x")])
    for start in (40, 0, 20, 10, 30, 0):
        site.land("messages", rng.sample(messages[start : start + 20], 12))

    assert_matches_sql(
        catalog.JOBS[job](spark, site.input, site.output, ONE_FILE_PER_BATCH), site, job
    )


def test_stream_reads_partitioned_message_log(spark, site):
    log_dir = Path(site.input, "messages.parquet")
    for day in (1, 2):
        site.set("messages", [make_message(day, "ann@x")])
        (log_dir / f"day={day}").mkdir()
        (log_dir / "000.parquet").rename(log_dir / f"day={day}" / "000.parquet")
    outcomes = stream_triage(spark, site.input, site.output, ONE_FILE_PER_BATCH)
    assert_rows_equal(rows(outcomes, "message_id"), [(1,), (2,)])


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_running_stream_picks_up_live_list_updates(request, site, session):
    spark = request.getfixturevalue(session)
    site.set("messages", [make_message(1, "ann@x")])
    site.land("messages", [make_message(2, "ann@x")])
    entries = [("members_full", "ann@x")]
    with on_commit("streamed_triage", lambda: site.land("list_entries", entries)):
        outcomes = stream_triage(spark, site.input, site.output, ONE_FILE_PER_BATCH)
    assert_rows_equal(rows(outcomes, "message_id", "tier"), [(1, None), (2, "full")])


def test_export_arriving_mid_stream_affects_only_later_batches(spark, site):
    yesterday = NOON.date() - timedelta(1)
    today = NOON.date()
    tomorrow_noon = NOON + timedelta(1)
    site.set("roster_rows", [(yesterday, "limited", "ann@x")])
    site.set("messages", [make_message(1, "ann@x", logged_at=tomorrow_noon)])
    site.land(
        "messages",
        [make_message(2, "ann@x", logged_at=tomorrow_noon), make_message(3, "ann@x")],
    )
    export_rows = [(today, "full", "ann@x")]

    with on_commit("refreshed_triage", lambda: site.land("roster_rows", export_rows)):
        outcomes = stream_triage_list_refresh(
            spark, site.input, site.output, ONE_FILE_PER_BATCH
        )

    assert_rows_equal(
        rows(outcomes, "message_id", "list_date", "tier"),
        [(1, yesterday, "limited"), (2, today, "full"), (3, yesterday, "limited")],
    )


def test_deduplicates_and_counts_arbitrarily_late_messages(spark, site):
    site.set("messages", [make_message(1, "ann@x")])
    site.land("messages", [make_message(2, "ann@x", ts=NOON + timedelta(400))])
    site.land("messages", [make_message(1, "ann@x"), make_message(3, "ann@x")])
    counts = stream_hourly_triage_counts(
        spark, site.input, site.output, ONE_FILE_PER_BATCH
    )
    assert_rows_equal(
        counts, [(NOON, "untouched", 2), (NOON + timedelta(400), "untouched", 1)]
    )


def test_undecodable_report_clears_roster_and_is_dead_lettered(spark, site):
    site.set(
        "report_mail", [make_report_mail(1, "Full Export", make_roster_csv("ann@x"))]
    )
    site.land("report_mail", [make_report_mail(2, "Full Export", b"\xff")])
    assert_rows_equal(
        stream_list_sync(spark, site.input, site.output, ONE_FILE_PER_BATCH), []
    )
    assert_rows_equal(
        site.stored(spark, "undecodable_reports"), [(1, "full", 2, b"\xff")]
    )


@pytest.mark.parametrize(
    "table, literal_keys", [("lists", 1_000), ("current_rosters", 0)]
)
def test_streamed_lists_apply_tier_changes_and_removals(
    spark, site, monkeypatch, table, literal_keys
):
    def make_report(mail_seq, tier, branch, *names):
        addresses = [f"{name}@x" for name in names]
        return make_report_mail(
            mail_seq, f"{tier} Export", make_roster_csv(*addresses), branch
        )

    monkeypatch.setattr(joins, "MAX_LITERAL_KEYS", literal_keys)
    site.set(
        "report_mail",
        [make_report(1, "Full", 1, *"abcd"), make_report(2, "Full", 2, "a")],
    )
    site.land("report_mail", [make_report(3, "Limited", 1, *"be")])
    stream_list_sync(spark, site.input, site.output)
    site.land("report_mail", [make_report(4, "Full", 1, *"def")])
    with fail_on_commit(table, committed=True), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        stream_list_sync(spark, site.input, site.output)

    published = site.stored(spark, "lists").select("email", "tier")
    assert_matches_sql(published, site, "stream_list_sync")
    site.land("report_mail", [make_report(5, "Full", 2)])
    assert_matches_sql(
        stream_list_sync(spark, site.input, site.output), site, "stream_list_sync"
    )


def test_streamed_lists_are_rebuilt_after_direct_sync(spark, site):
    site.set(
        "report_mail", [make_report_mail(1, "Full Export", make_roster_csv("ann@x"))]
    )
    stream_list_sync(spark, site.input, site.output)
    direct_list_sync(spark, site.input, site.output)
    site.land(
        "report_mail", [make_report_mail(2, "Digital Export", make_roster_csv("bob@x"))]
    )
    assert_matches_sql(
        stream_list_sync(spark, site.input, site.output), site, "stream_list_sync"
    )


def test_member_alerts_clean_up_scratch_files(spark, site):
    scratch_dir = Path(new_scratch_path(spark, "test")).parent
    paths_before = set(scratch_dir.glob("*"))
    site.set("list_entries", [("members_full", "ann@x")])
    site.set("messages", [make_malicious_message(i, i) for i in range(3)])
    assert stream_member_alerts(spark, site.input, site.output).count() == 1
    assert set(scratch_dir.glob("*")) == paths_before
