"""Tests for the operators designed for large data, using inputs that exercise their scaling logic."""

from datetime import date, timedelta
from itertools import accumulate, product
from os.path import commonprefix
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    format_string,
    levenshtein,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from tests import by_hand
from tests.support import assert_rows_equal, frame, get_physical_plan, rows, tier
from tiermail.operators import components, joins, lists, matching, verdict_model
from tiermail.operators.joins import lookup_join
from tiermail.operators.matching import find_one_edit_matches
from tiermail.operators.nights import ExportCalendar
from tiermail.operators.ordering import (
    with_row_number,
    with_running_max,
    with_running_sum,
)
from tiermail.sources.scratch import materialize
from tiermail.tiers import Tier, Tiers


@pytest.mark.parametrize("hot_key, in_one_file", [(7, False), (None, False), (7, True)])
def test_lookup_join_balances_hot_key_with_duplicate_rows(
    large_spark, hot_key, in_one_file
):
    large_spark.conf.set("spark.sql.shuffle.partitions", "8")
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id")).alias("key")
    facts = large_spark.range(120_000, numPartitions=32).select(key)
    if in_one_file:
        facts = materialize(facts.coalesce(1), "test")
    lookup = large_spark.range(0, 60_000).select(
        col("id").alias("key"), lit(1).alias("found")
    )

    joined = lookup_join(facts, lookup, "key")

    partition_counts = rows(
        joined.groupBy(spark_partition_id()).agg(count("*"), count("found"))
    )
    assert sum(size for _, size, _ in partition_counts) == 120_000
    assert sum(matched for _, _, matched in partition_counts) == 30_000 + (
        60_000 if hot_key else 0
    )
    assert max(size for _, size, _ in partition_counts) < 30_000


def test_full_outer_lookup_join_returns_each_unmatched_row_once(large_spark):
    keys = [(7,)] * 300 + [(1,), (None,)]
    facts = materialize(frame(large_spark, "key INT", keys).coalesce(1), "test")
    lookup = frame(large_spark, "key INT, name STRING", [(7, "hot"), (2, "unused")])
    expected = [(7, "hot")] * 300 + [(1, None), (None, None), (2, "unused")]
    assert_rows_equal(lookup_join(facts, lookup, "key", "full"), expected)


@pytest.mark.parametrize(
    "literal, broadcast, method",
    [(3, 3, "In(id"), (2, 3, "BroadcastHash"), (2, 2, "SortMerge")],
)
def test_key_filter_chooses_pushdown_or_join_by_key_count(
    large_spark, monkeypatch, literal, broadcast, method
):
    monkeypatch.setattr(joins, "MAX_LITERAL_KEYS", literal)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast)
    key_filter = joins.build_key_filter(
        frame(large_spark, "id BIGINT", [(3,), (3,), (5,), (500,)])
    )
    filtered = key_filter(materialize(large_spark.range(100), "test"))
    assert method in get_physical_plan(filtered)
    assert_rows_equal(filtered, [(3,), (5,)])


def test_lookup_join_strategy_depends_on_size_thresholds(large_spark, monkeypatch):
    lookup = materialize(large_spark.range(5_000), "test").groupBy("id").count()
    facts = large_spark.range(1_000_000)
    large_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(facts, lookup, "id"))
    large_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert "ShuffledHashJoin" in get_physical_plan(lookup_join(facts, lookup, "id"))
    monkeypatch.setattr(joins, "HASH_BYTES_PER_TASK", 1000)
    assert "SortMergeJoin" in get_physical_plan(lookup_join(facts, lookup, "id"))


def test_row_numbers_and_running_aggregates_span_partitions(large_spark):
    large_spark.conf.set("spark.sql.shuffle.partitions", "7")
    rng = Random(1)
    keys = rng.sample(range(10**6), 600)
    data = [(rng.choice("aaab"), key, rng.choice([None] * 30 + [key])) for key in keys]
    df = frame(large_spark, "kind STRING, key INT, value INT", data)

    expected_row_numbers = []
    expected_sums = []
    expected_maxima = []
    for kind in "ab":
        ordered = sorted(row for row in data if row[0] == kind)
        values = [value for *_, value in ordered]
        running_maxima = accumulate(
            values, lambda acc, value: acc if value is None else value
        )
        expected_row_numbers += [
            (*row, number) for number, row in enumerate(reversed(ordered), 1)
        ]
        expected_maxima += [
            (*row, running_max) for row, running_max in zip(ordered, running_maxima)
        ]
        running_sums = accumulate(key for _, key, _ in ordered)
        expected_sums += [
            (*row, running_sum) for row, running_sum in zip(ordered, running_sums)
        ]
    assert_rows_equal(
        with_row_number(df, "n", desc("key"), ["kind"]), expected_row_numbers
    )
    assert_rows_equal(
        with_running_sum(df, "sum", col("key"), "key", ["kind"]), expected_sums
    )
    assert_rows_equal(
        with_running_max(df, "max", col("value"), "key", ["kind"]), expected_maxima
    )
    assert_rows_equal(
        with_row_number(df.select("key"), "n", "key"), zip(sorted(keys), range(1, 601))
    )


def test_connected_components_merge_long_chains_and_hubs_across_tasks(
    large_spark, monkeypatch
):
    monkeypatch.setattr(components, "CHUNK_EDGES", 300)
    large_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    rng = Random(2)
    chain_edges = [
        (member, f"chain {member + step}") for member in range(1500) for step in (0, 1)
    ]
    hub_edges = [(member, "hub") for member in range(2000, 3000)]
    random_edges = [
        (rng.randrange(2990, 3500), f"loose {rng.randrange(400)}") for _ in range(600)
    ]
    edges = frame(
        large_spark, "member INT, via STRING", chain_edges + hub_edges + random_edges
    )

    connected_groups = components.find_connected_groups(edges, "member", "via")

    members = connected_groups.groupBy("group").agg(
        sort_array(collect_list("member")).alias("members")
    )
    expected = by_hand.groups(range(3500), chain_edges + hub_edges + random_edges)
    assert sorted(group for (group,) in rows(members, "members")) == sorted(
        sorted(group) for group in expected if len(group) > 1
    )


def test_one_edit_matches_are_all_pairs_at_distance_one(spark):
    def is_one_edit_apart(left, right):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:]
        right = right[prefix_length:]
        return left != right and (left[1:] in (right, right[1:]) or left == right[1:])

    texts = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("ab📚", repeat=size)
    ]
    padding = "x" * 50_000 + "yz" * 25_000
    senders = [*texts[::2], padding + "a" + padding]
    entries = [
        *texts[::3],
        padding + padding,
        padding + "x" + padding,
        padding + "aaa" + padding,
    ]

    matches = find_one_edit_matches(
        frame(spark, "sender STRING", zip(senders)),
        frame(spark, "entry STRING", zip(entries)),
    )

    assert_rows_equal(
        matches,
        [pair for pair in product(senders, entries) if is_one_edit_apart(*pair)],
    )


@pytest.mark.parametrize("group_chars, batch_rows", [(1, 7), (60, 1)])
def test_one_edit_matches_are_complete_when_groups_and_batches_are_split(
    large_spark, monkeypatch, group_chars, batch_rows
):
    monkeypatch.setattr(matching, "MAX_GROUP_CHARS", group_chars)
    large_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    texts = [
        "".join(letters)
        for size in range(6)
        for letters in product("aé📚", repeat=size)
    ]
    senders = frame(large_spark, "sender STRING", zip(texts[::2]))
    entries = frame(large_spark, "entry STRING", zip(texts[::5]))

    expected = senders.crossJoin(entries).filter(levenshtein("sender", "entry") == 1)
    assert_rows_equal(find_one_edit_matches(senders, entries), rows(expected))


def test_shared_long_domain_does_not_cause_group_skew(large_spark, monkeypatch):
    monkeypatch.setattr(matching, "MAX_GROUP_CHARS", 1_000)
    address = format_string("%04d@one-long-domain.example", "id").alias("sender")
    windows = matching._build_initial_windows(
        large_spark.range(3_000).select(address), "sender"
    )

    groups = matching._split_large_groups(windows).groupBy("group")
    row_counts, char_counts = zip(
        *rows(groups.agg(count("*"), F.sum("width")).drop("group"))
    )

    assert max(char_counts) <= 1_000 and sum(row_counts) <= 10 * 3_000


def test_tier_membership_matches_chained_set_differences_for_many_tiers(spark):
    rng = Random(3)
    tiers = Tiers(
        Tier(*tier(f"t{priority}", priority)) for priority in range(70, 0, -1)
    )
    rosters = {
        tier_config.tier: {f"p{rng.randrange(300)}@x" for _ in range(9)}
        for tier_config in tiers
    }
    data = [(name, email) for name, roster in rosters.items() for email in roster] * 2

    memberships = lists.aggregate_tier_membership(
        tiers.ranked(frame(spark, "tier STRING, email STRING", data)), tiers
    )

    expected, assigned_emails = [], set()
    for name, roster in rosters.items():
        tier_counts = {
            email: sum(email in other for other in rosters.values()) for email in roster
        }
        expected += [
            (email, name, tier_counts[email]) for email in roster - assigned_emails
        ]
        assigned_emails |= roster
    assert_rows_equal(
        memberships.select(
            "email", tiers.attribute("tier"), lists.tier_membership_count()
        ),
        expected,
    )


def test_calendar_finds_latest_export_on_or_before_each_date(spark):
    days = [date(2025, 2, 20) + timedelta(offset) for offset in range(20)]
    calendar = ExportCalendar([days[offset] for offset in (2, 3, 4, 8, 11, 12)])
    latest_export_date = calendar.date_of(calendar.number(col("day")))
    assert_rows_equal(
        frame(spark, "day DATE", zip(days)).select("day", latest_export_date),
        [
            (
                day,
                max(
                    (export for export in calendar.dates if export <= day), default=None
                ),
            )
            for day in days
        ],
    )


def test_auc_counts_ties_as_half_and_skips_unlabelled_rows(spark):
    data = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.7, None)]
    scored = frame(spark, "score DOUBLE, label BOOLEAN", data)
    assert_rows_equal(verdict_model.evaluate_auc(scored), [(2, 2, 3.5 / 4)])
