"""Compare every job's result with a SQL or Python reference implementation on three datasets.

``sample`` is realistic data. ``awkward`` covers edge cases and uses the same query plans as large
data: no broadcasts, salted joins, several partitions and one streaming batch per file. In ``empty``
only the settings tables have rows.
"""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from inspect import signature
from math import ceil, floor, isfinite

import pytest

from tests import by_hand
from tests.awkward_site import build_edge_case_site
from tests.support import (
    Site,
    create_large_scale_session,
    assert_rows_equal,
    query_duckdb,
    rows,
    view,
)
from tiermail import catalog
from tiermail.operators import joins

DATASETS = ["sample", "awkward", "empty"]
JOBS_WITH_SQL = [name for name in catalog.JOBS if catalog.get_expected_sql(name)]
JOBS_WITH_PYTHON_REFERENCE = [name for name in catalog.JOBS if hasattr(by_hand, name)]


def parametrize_datasets(*jobs, datasets=DATASETS):
    return pytest.mark.parametrize(
        "dataset, job", [(dataset, job) for dataset in datasets for job in jobs]
    )


def parametrize_sample(job):
    return parametrize_datasets(job, datasets=["sample"])


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": build_edge_case_site(tmp_path_factory.mktemp("awkward")).input,
        "empty": Site(tmp_path_factory.mktemp("empty")).input,
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the jobs for all selected tests concurrently, since a small job leaves most cores idle."""
    sessions = {
        "sample": spark,
        "awkward": create_large_scale_session(spark),
        "empty": spark,
    }
    batch_pool = ThreadPoolExecutor(5)
    stream_pool = ThreadPoolExecutor(1)

    def run_job(dataset, job):
        defaults = signature(catalog.JOBS[job]).parameters["settings"].default
        settings = replace(defaults, batch_bytes=1)
        return catalog.JOBS[job](
            sessions[dataset], folders[dataset], settings=settings
        ).toArrow()

    def submit_job(dataset, job):
        return (stream_pool if job.startswith("stream") else batch_pool).submit(
            run_job, dataset, job
        )

    callspecs = [
        item.callspec for item in request.session.items if "runs" in item.fixturenames
    ]
    run_keys = dict.fromkeys(
        (spec.params["dataset"], spec.params["job"]) for spec in callspecs
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "SAMPLE_FRACTION", 1.0)
        patch.setattr(joins, "PROBED_ROWS_PER_TASK", 10_000)
        yield {key: submit_job(*key) for key in run_keys}
        for pool in (batch_pool, stream_pool):
            pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, dataset, job):
    return runs[dataset, job].result()


@pytest.fixture
def in_dir(folders, dataset):
    return folders[dataset]


def compute_roc_auc(scores_and_labels):
    positives = [score for score, is_positive in scores_and_labels if is_positive]
    negatives = [score for score, is_positive in scores_and_labels if not is_positive]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def assert_close_counts(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    for key, count in exact_counts.items():
        assert abs(estimates[key] - count) <= max(0.05 * count, 2), key


@parametrize_datasets(*JOBS_WITH_SQL)
def test_job_matches_sql_reference(result, in_dir, job):
    expected = query_duckdb(in_dir, catalog.get_expected_sql(job))
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_rows_equal(result, rows(expected))


@parametrize_datasets(*JOBS_WITH_PYTHON_REFERENCE)
def test_job_matches_python_reference(result, in_dir, job):
    assert_rows_equal(result, getattr(by_hand, job)(in_dir))


@parametrize_datasets("list_payloads")
def test_list_payloads_match_latest_lists(result, in_dir):
    expected_sql = """
        SELECT tier, list_name, count(email), coalesce(sum(length(email)), 0),
            min(email), max(email)
        FROM tiers LEFT JOIN latest_lists USING (tier, list_name) GROUP BY ALL"""
    assert_rows_equal(result.drop_columns("payload_bytes"), view(in_dir, expected_sql))


@parametrize_datasets("approx_roster_sizes")
def test_roster_size_estimates_are_within_tolerance(result, in_dir):
    for column, lookback_days in (("night_estimate", 0), ("week_estimate", 6)):
        exact_counts_sql = f"""
            WITH twice AS (SELECT export_date, unnest([tier, 'all']) AS tier, email FROM rosters)
            SELECT n.export_date, tier, count(DISTINCT email)
            FROM (SELECT DISTINCT export_date, tier FROM twice) n JOIN twice b USING (tier)
            WHERE n.export_date - b.export_date BETWEEN 0 AND {lookback_days} GROUP BY ALL"""
        assert_close_counts(
            {row[:2]: row[2] for row in rows(result, "export_date", "tier", column)},
            {row[:2]: row[2] for row in view(in_dir, exact_counts_sql)},
        )


@parametrize_datasets("approx_distinct_senders")
def test_distinct_sender_estimates_are_within_tolerance(result, in_dir):
    senders = defaultdict(set)
    for recipient, tier, sender in view(
        in_dir, "SELECT recipient_email, tier, sender FROM inbound_mail"
    ):
        if sender and recipient and recipient.strip():
            senders[recipient.strip().lower(), tier or "none"].add(sender)
    exact_counts = {
        key: len(distinct_senders) for key, distinct_senders in senders.items()
    }
    assert_close_counts({row[:2]: row[2] for row in rows(result)}, exact_counts)


@parametrize_datasets("approx_list_prefilter")
def test_prefilter_has_no_false_negatives_and_few_false_positives(result, in_dir):
    senders = view(
        in_dir,
        "SELECT sender, count(*), max(tier) FROM inbound_mail WHERE sender <> '' GROUP BY 1",
    )
    assert_rows_equal(
        rows(result, "sender", "message_count"), [row[:2] for row in senders]
    )
    maybe_member = dict(rows(result, "sender", "maybe_member"))
    assert all(maybe_member[sender] for sender, _, tier in senders if tier)
    non_member_flags = [maybe_member[sender] for sender, _, tier in senders if not tier]
    assert sum(non_member_flags) <= 0.01 * len(non_member_flags) + 5


@parametrize_datasets("approx_heavy_senders")
def test_heavy_hitters_are_reported_with_counts_within_tolerance(result, in_dir):
    exact_counts, total = defaultdict(int), 0
    for (sender,) in view(
        in_dir,
        "SELECT sender_email FROM messages WHERE inbound AND sender_email LIKE '%@%'",
    ):
        total += 1
        exact_counts["sender", sender.strip().lower()] += 1
        exact_counts["domain", sender.strip().lower().rpartition("@")[2]] += 1
    reported = {(kind, item): count for kind, item, count in rows(result)}
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= reported.keys()
    for key, count in reported.items():
        assert exact_counts[key] >= 0.001 * total
        assert abs(count - exact_counts[key]) <= 0.001 * total


@parametrize_datasets("approx_log_delay_quantiles")
def test_delay_quantiles_are_within_their_rank_error(result, in_dir):
    delays_by_day = defaultdict(list)
    for day, ts, logged_at in view(
        in_dir, "SELECT mail_date, ts, logged_at FROM inbound_mail"
    ):
        delays_by_day[day].append((logged_at - ts).total_seconds())
    assert_rows_equal(
        rows(result, "mail_date", "message_count", "over_five_minutes"),
        [
            (day, len(delays), sum(delay > 300 for delay in delays))
            for day, delays in delays_by_day.items()
        ],
    )
    for day, count, _, *estimates in rows(result):
        sorted_delays = sorted(delays_by_day[day])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(floor((quantile - 0.002) * count), 1)
            max_rank = min(ceil((quantile + 0.002) * count + 1), count)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


@parametrize_datasets("attack_verdict_model")
def test_every_holdout_message_is_scored(result, in_dir):
    holdout_ids = view(
        in_dir, "SELECT message_id FROM inbound_mail WHERE ts >= '2025-03-13'"
    )
    assert_rows_equal(rows(result, "message_id"), holdout_ids)
    assert all(0 <= score <= 1 for (score,) in rows(result, "score"))


@parametrize_sample("attack_verdict_model")
def test_verdict_model_meets_minimum_holdout_auc(result, in_dir):
    labels = dict(
        view(in_dir, "SELECT message_id, is_malicious FROM mail WHERE verdict <> ''")
    )
    scores_and_labels = [
        (score, labels[message_id])
        for message_id, score in rows(result)
        if message_id in labels
    ]
    assert compute_roc_auc(scores_and_labels) >= 0.85


@parametrize_datasets("learned_verdict_triage")
def test_predicted_verdict_replaces_logged_verdict(result, in_dir):
    predicted = dict(rows(result, "message_id", "predicted_malicious"))
    assert None not in predicted.values()
    holdout_sql = (
        "SELECT message_id, tier, other_hits FROM inbound_mail WHERE ts >= '2025-03-13'"
    )
    assert_rows_equal(
        rows(result, "message_id", "tier", "classification"),
        [
            (
                message_id,
                tier,
                (
                    "Benign"
                    if tier
                    else "Malicious" if hits and predicted[message_id] else None
                ),
            )
            for message_id, tier, hits in view(in_dir, holdout_sql)
        ],
    )


@parametrize_sample("learned_verdict_triage")
def test_predicted_verdict_meets_minimum_precision_and_recall(result, in_dir):
    flagged_sql = """SELECT message_id, is_malicious FROM inbound_mail
        WHERE ts >= '2025-03-13' AND tier IS NULL AND other_hits > 0 AND verdict IS NOT NULL"""
    labels = dict(view(in_dir, flagged_sql))
    predicted = dict(rows(result, "message_id", "predicted_malicious"))
    quarantined_labels = [
        is_malicious
        for message_id, is_malicious in labels.items()
        if predicted[message_id]
    ]
    assert sum(quarantined_labels) / len(quarantined_labels) >= 0.65
    assert sum(quarantined_labels) / sum(labels.values()) >= 0.75


@parametrize_datasets("compromised_member_anomalies")
def test_every_member_day_has_a_finite_score(result, in_dir):
    member_days_sql = "SELECT sender, mail_date, count(*) FROM inbound_mail WHERE tier <> '' GROUP BY ALL"
    assert_rows_equal(
        result.drop_columns("anomaly_score"), view(in_dir, member_days_sql)
    )
    assert all(isfinite(score) for (score,) in rows(result, "anomaly_score"))


@parametrize_sample("compromised_member_anomalies")
def test_anomaly_scores_rank_compromised_days_highest(result, in_dir):
    active_days_sql = """SELECT sender, mail_date, avg(is_malicious::INT) > 0.5 FROM inbound_mail
        WHERE tier IS NOT NULL GROUP BY ALL HAVING count(*) >= 3"""
    scores = {row[:2]: row[3] for row in rows(result)}
    assert (
        compute_roc_auc(
            [(scores[row[:2]], row[2]) for row in view(in_dir, active_days_sql)]
        )
        >= 0.95
    )


@parametrize_datasets("member_mail_content_screening")
def test_member_mail_is_benign_unless_withheld(result, in_dir):
    member_mail_sql = (
        "SELECT message_id, sender, tier FROM inbound_mail WHERE tier IS NOT NULL"
    )
    assert_rows_equal(
        rows(result, "message_id", "sender", "tier"), view(in_dir, member_mail_sql)
    )
    executables_sql = """SELECT message_id, coalesce(bool_or(lower(name) LIKE '%.exe'), false)
        FROM (SELECT *, unnest(list_append(attachment_names, '')) AS name FROM inbound_mail)
        WHERE tier IS NOT NULL GROUP BY message_id"""
    assert_rows_equal(
        rows(result, "message_id", "executable"), view(in_dir, executables_sql)
    )
    screened_rows = rows(result, "risk", "executable", "withheld", "classification")
    for risk, executable, *decision in screened_rows:
        assert 0 <= risk <= 1
        assert decision == (
            [True, None] if risk > 0.5 or executable else [False, "Benign"]
        )


@parametrize_sample("member_mail_content_screening")
def test_screening_meets_recall_and_false_positive_rate_targets(result, in_dir):
    verdicts = dict(view(in_dir, "SELECT message_id, verdict FROM mail"))
    withheld_by_verdict = defaultdict(list)
    for message_id, is_withheld in rows(result, "message_id", "withheld"):
        withheld_by_verdict[verdicts[message_id]].append(is_withheld)
    assert sum(withheld_by_verdict["malicious"]) >= 0.5 * len(
        withheld_by_verdict["malicious"]
    )
    assert sum(withheld_by_verdict["clean"]) <= 0.02 * len(withheld_by_verdict["clean"])
