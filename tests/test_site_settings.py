"""Tests for site-specific source name mappings and rule toggles. All input is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import NOON, assert_rows_equal, make_message, rows
from tiermail import Settings, catalog
from tiermail.cli import main
from tiermail.errors import InputError
from tiermail.plans.onboarding import site_onboarding
from tiermail.sources.outputs import Outputs

SITE_TABLES = {
    "desk.Readers": {
        "No": [1, 2, 3, 4],
        "Kind.No": [15, 3, 1, 1],
        "Standing": [0, 0, 0, 1],
    },
    "desk.Mail": {
        "Reader": [1, 2, 3, 4, 1],
        "E-Mail": ["A@x", "a@x ", "b@town", "c@x", "d@x"],
    },
    "desk.Kinds": {"No": [1, 3], "Text": ["Adult", "Senior"]},
}
SOURCE_NAME_MAPPING = {
    "accounts": "desk.Readers",
    "accounts.account_id": "No",
    "accounts.code_id": "Kind.No",
    "accounts.status_id": "STANDING",
    "registrations": "desk.Mail",
    "registrations.account_id": "Reader",
    "registrations.email": "E-Mail",
    "account_codes": "desk.Kinds",
    "account_codes.code_id": "No",
    "account_codes.description": "Text",
}
DIGITAL_OFF = Settings(inactive_rules=["digital"])


@pytest.fixture
def own_tables(site):
    site.land("tier_codes", [(3, "full")])
    for name, columns in SITE_TABLES.items():
        pq.write_table(pa.table(columns), f"{site.input}/{name}.parquet")


def test_onboarding_applies_source_name_mapping(spark, site, own_tables):
    options = [
        f"--source-name={canonical}={source}"
        for canonical, source in SOURCE_NAME_MAPPING.items()
    ]
    options += ["--active-status=0", "--staff-domain=town", "--inactive-rule=digital"]
    assert (
        main(
            [
                "site_onboarding",
                "--input",
                site.input,
                "--output",
                site.output,
                *options,
            ]
        )
        == 0
    )
    assert_rows_equal(
        rows(
            site.stored(spark, "lists"), "email", "list_name", "code_id", "description"
        ),
        [("a@x", "members_full", 3, "Senior"), ("d@x", "members_digital", 15, None)],
    )
    assert_rows_equal(
        site.stored(spark, "code_profile"), [(1, "Adult", 1, 1), (3, "Senior", 1, 1)]
    )


@pytest.mark.parametrize(
    "wrong, named",
    [
        ({"account_codes": "desk.Types"}, "desk.Types"),
        ({"registrations.email": "Post"}, "desk.Mail lacks: Post"),
        ({"accounts.colour": "Hue"}, "accounts.colour"),
    ],
)
def test_invalid_source_name_fails_before_any_write(
    spark, site, own_tables, wrong, named
):
    with pytest.raises(InputError, match=named):
        site_onboarding(
            spark,
            site.input,
            site.output,
            Settings(source_names=SOURCE_NAME_MAPPING | wrong),
        )
    assert not Outputs(spark, site.output).table("code_profile").exists()


@pytest.mark.parametrize(
    "job, columns, expected",
    [
        (
            "message_triage",
            ["tier", "classification"],
            [("full", "Benign"), (None, "Malicious")],
        ),
        (
            "stream_triage",
            ["tier", "classification"],
            [("full", "Benign"), (None, "Malicious")],
        ),
        ("tier_rule_matches", ["rule_digital", "rule_limited"], [(False, False)] * 2),
        ("flagged_rules", ["rule_name"], [("Member: Full",), ("Link",), ("Link",)]),
        ("quarantine_queue", ["sender"], [("bob@x",)]),
        ("benign_overrides", ["sender"], [("ann@x",)]),
        ("triage_daily_summary", ["outcome"], [("all",), ("full",), ("quarantined",)]),
        (
            "stream_hourly_triage_counts",
            [],
            [(NOON, "full", 1), (NOON, "quarantined", 1)],
        ),
    ],
)
def test_inactive_rule_does_not_match_or_fall_back_to_lower_tier(
    spark, site, job, columns, expected
):
    entries = [
        ("full", "ann@x"),
        ("digital", "ann@x"),
        ("digital", "bob@x"),
        ("limited", "bob@x"),
    ]
    site.set(
        "list_entries", [(f"members_{tier}", address) for tier, address in entries]
    )
    senders = enumerate(["ann@x", "bob@x"])
    site.set(
        "messages",
        [
            make_message(message_id, sender, "malicious", ["Link"])
            for message_id, sender in senders
        ],
    )
    result = catalog.JOBS[job](spark, site.input, settings=DIGITAL_OFF)
    assert_rows_equal(rows(result, *columns), expected)
