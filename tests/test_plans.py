"""Tests for the physical plan properties that job performance at scale depends on."""

import re

import pytest

from tests.support import create_large_scale_session, get_physical_plan
from tiermail import catalog
from tiermail.operators import joins
from tiermail.operators.triage import triage
from tiermail.plans import views
from tiermail.sources.inputs import Inputs


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return Inputs(create_large_scale_session(spark), str(data_dir / "sf0.001"))


@pytest.fixture(scope="module")
def plan_of(inputs):
    return lambda job: get_physical_plan(catalog.JOBS[job](inputs.spark, inputs.folder))


def count_operators(plan, operator_pattern):
    return len(re.findall(rf"^\(\d+\) {operator_pattern}\b", plan, re.MULTILINE))


def extract_plan_field(plan, field):
    return " ".join(re.findall(rf"^{field}: (.*)", plan, re.MULTILINE))


def test_triage_prunes_scans_and_uses_hash_based_operators(inputs):
    plan = get_physical_plan(
        triage(views.mail_log(inputs), views.live_lists(inputs), inputs.tiers)
    )
    assert not re.search(
        "subject|link_hosts|attachment|recipient",
        extract_plan_field(plan, "ReadSchema"),
    )
    assert "In(list_name" in extract_plan_field(plan, "PushedFilters")
    assert count_operators(plan, "Scan parquet") == 2
    assert not re.search("Sort|Python|Arrow", plan)


def test_export_pushes_down_account_filters_and_joins_once_for_all_tiers(plan_of):
    plan = plan_of("distinct_addresses")
    assert "EqualNullSafe(status_id,1), In(code_id" in extract_plan_field(
        plan, "PushedFilters"
    )
    assert count_operators(plan, r"\w*Join") == 1


@pytest.mark.parametrize("job", ["priority_dedup", "shadowed_memberships"])
def test_tier_overlap_uses_one_scan_and_one_shuffle(plan_of, job):
    plan = plan_of(job)
    assert (
        count_operators(plan, "Scan parquet"),
        count_operators(plan, "Exchange"),
    ) == (1, 1)
    assert count_operators(plan, "HashAggregate") == 2


def test_csv_is_read_in_the_jvm_without_a_shuffle(plan_of):
    assert not re.search("Exchange|Python|Arrow", plan_of("report_csv_rows"))


@pytest.mark.parametrize(
    "job", ["latest_report", "report_arrival_audit", "first_csv_part"]
)
def test_report_selection_prunes_payload_column(plan_of, job):
    assert "payload" not in extract_plan_field(plan_of(job), "ReadSchema")


@pytest.mark.parametrize(
    "job", ["tier_report_status", "report_counts", "forged_report_impact"]
)
def test_no_payload_is_shuffled_or_sorted(plan_of, job):
    shuffle_and_sort_inputs = re.findall(
        r"^\(\d+\) (?:Exchange|Sort)\nInput.*", plan_of(job), re.MULTILINE
    )
    assert shuffle_and_sort_inputs and not re.search(
        "payload#|mime_parts#", " ".join(shuffle_and_sort_inputs)
    )


def test_verdict_and_inbound_filters_are_pushed_down(plan_of):
    assert "verdict,malicious" in extract_plan_field(
        plan_of("review_malicious"), "PushedFilters"
    )
    assert "inbound,true" in extract_plan_field(
        plan_of("message_banners"), "PushedFilters"
    )


def test_salting_preserves_filter_pushdown_and_column_pruning(plan_of, monkeypatch):
    monkeypatch.setattr(joins, "PROBED_ROWS_PER_TASK", 10_000)
    plan = plan_of("sender_account_links")
    assert "monotonically_increasing_id" in plan
    assert "EqualTo(inbound,true)" in extract_plan_field(plan, "PushedFilters")
    assert "subject" not in extract_plan_field(plan, "ReadSchema")


def test_latest_export_date_filter_is_pushed_down(plan_of):
    assert "EqualTo(export_date" in extract_plan_field(
        plan_of("tier_except"), "PushedFilters"
    )


def test_top_senders_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_senders_per_tier"))


def test_mail_is_aggregated_by_sender_before_join_even_for_small_lists(spark, data_dir):
    plan = get_physical_plan(
        catalog.JOBS["unknown_senders"](spark, str(data_dir / "sf0.001"))
    )
    assert plan.index("partial_count(1)") < plan.index("Join type:")


@pytest.mark.parametrize(
    "job",
    ["triage_as_of", "tier_report_status", "tier_overlap_matrix", "lookalike_senders"],
)
def test_range_grid_and_fuzzy_match_jobs_avoid_nested_loop_joins(plan_of, job):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(job))
