"""Tests for list syncs across consecutive runs. All mail and addresses are synthetic."""

import pytest

from tests.support import (
    Stop,
    make_report_mail,
    assert_rows_equal,
    make_inbox_mail,
    make_roster_csv,
    rows,
    fail_on_commit,
)
from tiermail import Settings
from tiermail.errors import InputError, ListNotFoundError, ReportError
from tiermail.operators import joins
from tiermail.plans.sync import list_sync, list_sync_keep_last
from tiermail.sources.outputs import Outputs

INBOX = [
    make_inbox_mail(1, "Full Export", make_roster_csv("superseded@x")),
    make_inbox_mail(
        2,
        "Fwd: FULL EXPORT",
        make_roster_csv(" Ann@X", "a@staff.example", "a@staff.example"),
    ),
    make_inbox_mail(
        3, "Digital Export", b'\xef\xbb\xbfann@x\n"bob,b@x",z\n\n,second@x'
    ),
    make_inbox_mail(4, "Limited Export", make_roster_csv("ann@x", "cy@x")),
    make_inbox_mail(5, "Weekly bulletin", make_roster_csv("unrelated@x")),
]
EXPECTED_LISTS = [
    ("ann@x", "full", "members_full", "L-1"),
    ("bob,b@x", "digital", "members_digital", "L-2"),
    ("cy@x", "limited", "members_limited", "L-3"),
]
METRIC_COLUMNS = (
    "tier",
    "reports_found",
    "staff_skipped",
    "cleaned",
    "removed",
    "published",
)


@pytest.fixture
def sync(spark, site):
    site.set("inbox_mail", INBOX)
    return lambda **settings: list_sync(
        spark, site.input, site.output, Settings(**settings)
    )


def output_exists(spark, site, name):
    return Outputs(spark, site.output).table(name).exists()


def test_sync_publishes_lists_and_metrics_and_skips_processed_mail_on_next_run(
    spark, site, sync, caplog
):
    assert_rows_equal(sync(), EXPECTED_LISTS)
    assert_rows_equal(
        rows(site.stored(spark, "sync_metrics"), *METRIC_COLUMNS),
        [
            ("full", 2, 2, 1, 0, 1),
            ("digital", 1, 0, 2, 1, 1),
            ("limited", 1, 0, 2, 1, 1),
        ],
    )
    assert "missing" not in caplog.text

    site.land(
        "inbox_mail",
        [
            make_inbox_mail(6, "Full Export", None),
            make_inbox_mail(7, "Limited Export", make_roster_csv("ann@x")),
        ],
    )
    assert_rows_equal(rows(sync(), "email", "tier"), [("ann@x", "limited")])
    assert "full has one from 0 of 1 branches, digital has one from 0" in caplog.text
    assert_rows_equal(
        rows(site.stored(spark, "retired_mail"), "mail_seq"), zip([1, 2, 3, 4, 6, 7])
    )


def test_keep_policy_falls_back_to_reports_from_previous_runs(site, sync):
    sync(on_missing="keep")
    site.land(
        "inbox_mail",
        [
            make_inbox_mail(6, "Full Export", b""),
            make_inbox_mail(7, "Limited Export", make_roster_csv("dee@x")),
        ],
    )
    assert_rows_equal(
        rows(sync(on_missing="keep"), "email", "tier"),
        [("ann@x", "full"), ("bob,b@x", "digital"), ("dee@x", "limited")],
    )


@pytest.mark.parametrize(
    "table, added, settings, error, text",
    [
        (
            "inbox_mail",
            [make_inbox_mail(9, "Full Export", b"\xffa")],
            {},
            ReportError,
            "first mail 9",
        ),
        (
            "inbox_mail",
            [make_inbox_mail(9, "Hi", None, 2)],
            {"on_missing": "fail"},
            ReportError,
            "1 of 2",
        ),
        ("list_catalog", None, {}, ListNotFoundError, "members_digital"),
    ],
    ids=["not utf-8", "missing report", "no list id"],
)
def test_failed_run_commits_no_output(
    spark, site, sync, table, added, settings, error, text
):
    if added:
        site.land(table, added)
    else:
        site.set(table, [])
    with pytest.raises(error, match=text):
        sync(**settings)
    assert not output_exists(spark, site, "lists") and not output_exists(
        spark, site, "retired_mail"
    )


def test_marking_mail_processed_is_best_effort_after_list_commit(
    spark, site, sync, caplog
):
    with fail_on_commit("lists"), pytest.raises(Stop):
        sync()
    assert not output_exists(spark, site, "retired_mail")

    with fail_on_commit("retired_mail"):
        assert_rows_equal(sync(run_id="night 1"), EXPECTED_LISTS)
    assert "could not be retired" in caplog.text

    for _ in range(2):
        assert_rows_equal(sync(run_id="night 1"), EXPECTED_LISTS)
    assert site.stored(spark, "retired_mail").count() == 4
    assert site.stored(spark, "sync_metrics").count() == 3


def test_sync_from_mail_files_with_custom_settings(sync, tmp_path):
    genuine = make_inbox_mail(
        1, "Rôle complet", make_roster_csv("a@staff.example", "b@Town.Example")
    )
    forged = make_inbox_mail(
        2, "Rôle complet", make_roster_csv("forged@x"), sender="forger@mail.example"
    )
    (tmp_path / "mail" / "1").mkdir(parents=True)
    for mail in (genuine, forged):
        (tmp_path / "mail" / "1" / f"{mail[0]}.eml").write_bytes(mail[-1])

    published = sync(
        mail_dir=str(tmp_path / "mail"),
        staff_domain="TOWN.example",
        subjects={"full": "RÔLE complet"},
        list_ids={"full": "L-9"},
        trusted_reports_only=True,
    )

    assert_rows_equal(published, [("a@staff.example", "full", "members_full", "L-9")])


def test_invalid_mail_filename_fails_sync(spark, site, sync, tmp_path):
    (tmp_path / "mail" / "1").mkdir(parents=True)
    (tmp_path / "mail" / "1" / "report-7.eml").write_bytes(INBOX[0][-1])
    with pytest.raises(InputError, match="report-7.eml"):
        sync(mail_dir=str(tmp_path / "mail"))
    assert not output_exists(spark, site, "lists")


def test_branch_without_mail_is_reported_missing(site, sync):
    with pytest.raises(ReportError, match="1 of 2 branches"):
        sync(on_missing="fail", branches=[1, 2])
    sync(on_missing="fail")

    site.set("inbox_mail", [(mail_seq + 10, 2, *rest) for mail_seq, _, *rest in INBOX])
    with pytest.raises(ReportError, match="1 of 2 branches"):
        sync(on_missing="fail")
    assert_rows_equal(sync(on_missing="fail", branches=[2]), EXPECTED_LISTS)


def test_sync_succeeds_when_selected_reports_exceed_broadcast_limit(sync, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    assert_rows_equal(sync(), EXPECTED_LISTS)


def test_records_fallbacks_to_older_reports(spark, site):
    site.set(
        "report_mail",
        [
            make_report_mail(1, "Full Export", make_roster_csv("ann@x")),
            make_report_mail(2, "Full Export", b"\xff"),
            make_report_mail(3, "Digital Export", None),
            make_report_mail(4, "Limited Export", make_roster_csv("cy@x")),
        ],
    )
    published = list_sync_keep_last(spark, site.input, site.output)
    assert_rows_equal(published, [("ann@x", "full", 1), ("cy@x", "limited", 4)])
    fallbacks = site.stored(spark, "report_fallbacks")
    assert_rows_equal(fallbacks, [(1, "full", 2, 1), (1, "digital", 3, None)])
