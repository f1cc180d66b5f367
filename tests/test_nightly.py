"""End-to-end tests for the nightly pipeline and the CLI, using a small synthetic site."""

from pathlib import Path

import pytest

from tests.support import assert_rows_equal, make_message, rows, fail_on_commit
from tiermail import catalog
from tiermail.cli import main
from tiermail.sources.outputs import Outputs

# Card code, account status and raw email address.
CARDS = [
    (1, 1, "  Ann@Mail.Example "),
    (15, 1, "ann@mail.example"),
    (2, 1, "ANN@mail.example"),
    (15, 1, "bob@mail.example"),
    (2, 1, "bob@mail.example"),
    (2, 1, "cy@mail.example"),
    (1, 2, "cy@mail.example"),
    (7, 1, "cy@mail.example"),
    (1, 1, "dee@Staff.Example"),
    (1, 1, "eve@staff.example\t"),
    (1, 1, "fay@sub.staff.example"),
    (1, 1, None),
    (1, 1, "   "),
    (1, 1, "no-at-sign"),
    (1, 1, "\tann@mail.example"),
]
# Each message with its expected tier and classification.
MESSAGE_CASES = [
    (make_message(1, "ann@mail.example", "malicious"), "full", "Benign"),
    (make_message(2, "bob@mail.example", "suspicious", ["Link"]), "digital", "Benign"),
    (make_message(3, "CY@mail.example ", None, None), "limited", "Benign"),
    (
        make_message(4, "ann@mail.example", "malicious", ["Link"], inbound=False),
        None,
        None,
    ),
    (make_message(5, "zed@mail.example", "malicious", ["Link"]), None, "Malicious"),
    (
        make_message(6, "zed@mail.example", "malicious", subject="Gift cards"),
        None,
        None,
    ),
    (make_message(7, "zed@mail.example", "suspicious", ["Link"]), None, None),
    (make_message(8, None, "malicious", ["Link"]), None, "Malicious"),
    (make_message(9, "zed@mail.example", "malicious", None), None, None),
]
EXPECTED_OUTCOMES = [
    (row[0], tier, classification) for row, tier, classification in MESSAGE_CASES
]


@pytest.fixture
def run(spark, site):
    site.set(
        "accounts",
        [
            (account_id, code, status, 1)
            for account_id, (code, status, _) in enumerate(CARDS)
        ],
    )
    site.set(
        "registrations",
        [(account_id, email) for account_id, (*_, email) in enumerate(CARDS)],
    )
    site.set("messages", [row for row, *_ in MESSAGE_CASES] * 2)
    return lambda job, *extra_args: main(
        [job, "--input", site.input, "--output", site.output, *extra_args]
    )


def read_triage_outcomes(spark, site):
    return rows(site.stored(spark, "triage"), "message_id", "tier", "classification")


def test_interrupted_run_reports_failure_and_resumes_on_restart(spark, site, run):
    with fail_on_commit("list_counts"):
        assert run("nightly_run", "--run-id", "night 1") == 1
    outputs = Outputs(spark, site.output)
    assert not outputs.table("triage").exists()

    assert run("nightly_run", "--run-id", "night 1") == 0

    assert_rows_equal(read_triage_outcomes(spark, site), EXPECTED_OUTCOMES)
    assert_rows_equal(
        site.stored(spark, "list_counts"),
        [("full", 1, 2, 0, 2), ("digital", 0, 2, 1, 1), ("limited", 0, 3, 2, 1)],
    )
    assert outputs.files("roster_export").current().number == 1


def test_jobs_that_share_a_run_id_do_not_skip_each_others_writes(spark, site, run):
    run("nightly_run", "--run-id", "night 1")
    site.set("list_entries", [("members_full", "zed@mail.example")])
    run("message_triage", "--run-id", "night 1")
    assert (5, "full", "Benign") in read_triage_outcomes(spark, site)


def test_next_run_overwrites_outputs_even_with_empty_lists(spark, site, run):
    run("nightly_run")
    run("nightly_run", "--active-status", "2")
    assert_rows_equal(
        rows(site.stored(spark, "lists"), "email", "tier"),
        [("cy@mail.example", "full")],
    )
    assert len(read_triage_outcomes(spark, site)) == len(MESSAGE_CASES)


def test_triage_uses_published_lists_and_custom_rules(spark, site, run):
    def get_quarantined_ids(*options):
        assert run("message_triage", "--lists-dir", site.output, *options) == 0
        return {
            message_id
            for message_id, _, verdict in read_triage_outcomes(spark, site)
            if verdict == "Malicious"
        }

    run("direct_list_sync")
    assert get_quarantined_ids() == {5, 8}
    assert_rows_equal(read_triage_outcomes(spark, site), EXPECTED_OUTCOMES)
    assert get_quarantined_ids("--rule", "Gifts=subject = 'Gift cards'") == {5, 6, 8}
    assert get_quarantined_ids("--no-require-rule-hit") == {5, 6, 8, 9}


def test_report_is_stored_under_job_name(spark, site, run):
    assert run("roster_digital") == 0
    assert_rows_equal(
        site.stored(spark, "roster_digital"),
        [("ann@mail.example", 1), ("bob@mail.example", 2)],
    )


def test_jobs_md_documents_every_job():
    listing = (Path(__file__).parents[1] / "JOBS.md").read_text("utf-8")
    for name in catalog.JOBS:
        output_marker = " *" if catalog.stores_output(name) else ""
        assert (
            f"| `{name}`{output_marker} | {catalog.get_job_description(name).replace('``', '`')} |"
            in listing
        )


def test_invalid_setting_fails_with_clear_error(run, caplog):
    assert run("roster_full", "--staff-domain", "@staff.example") == 1
    assert "bare domain" in caplog.text
