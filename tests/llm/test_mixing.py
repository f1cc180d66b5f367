"""Test source mixing against a sequential reference implementation that uses exact fractions."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    stored,
    split_words,
)
from tests.support import assert_rows_equal, frame, rows
from tiermail.errors import InputError
from tiermail.llm import jobs
from tiermail.llm.mixing import MixConfig, mix, plan_mix, word_count


def reference_targets(docs):
    sizes = Counter()
    for _, text, _, source, _ in docs:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets, remaining = {}, Fraction(3, 2) * sizes.total()
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return sizes, targets | shares
        targets |= capped
        remaining -= sum(capped.values())
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def test_samples_in_hash_order_up_to_exact_source_budgets(
    spark, large_spark, sample_dir
):
    docs = stored(sample_dir, "documents")
    sizes, targets = reference_targets(docs)
    docs_df = jobs.read_table(spark, sample_dir, "documents")
    sort_keys = dict(rows(docs_df.select("doc_id", xxhash64(lit(0), "doc_id"))))
    budgets = {name: int(target + Fraction(1, 2)) for name, target in targets.items()}
    remaining = {name: budgets[name] % sizes[name] for name in sizes}
    expected = []
    for doc_id, text, _, source, _ in sorted(docs, key=lambda row: sort_keys[row[0]]):
        size = len(split_words(text))
        partial_epoch_words = min(size, remaining[source])
        remaining[source] -= partial_epoch_words
        sampled_words = budgets[source] // sizes[source] * size + partial_epoch_words
        expected.append(
            (doc_id, size, sizes[source], float(targets[source]), sampled_words)
        )

    for session in (spark, large_spark):
        result = jobs.source_mix(session, sample_dir)
        assert_native_plan(result)
        assert_rows_equal(result, expected)


def test_plan_and_mix_meet_exact_word_budgets_on_edge_case_rows(odd_docs):
    sizes, targets = reference_targets(EDGE_CASE_DOCUMENTS)
    budgets = {name: int(target + Fraction(1, 2)) for name, target in targets.items()}

    plan = rows(plan_mix(odd_docs, jobs.RECIPE, word_count(col("text"))))
    assert_rows_equal(
        [row[:4] for row in plan],
        [
            (doc_id, len(split_words(text)), sizes[src], float(targets[src]))
            for doc_id, text, _, src, _ in EDGE_CASE_DOCUMENTS
        ],
    )
    assert all(0 <= sampled_words <= 2 * size for _, size, *_, sampled_words in plan)
    assert sum(row[-1] for row in plan) == sum(budgets.values())

    mixed_df = mix(odd_docs, jobs.RECIPE)
    sampled_words = Counter()
    assert sorted(mixed_df.columns) == sorted(odd_docs.columns)
    for doc_id, text, source, size in rows(
        mixed_df, "doc_id", "text", "source", "size"
    ):
        assert size == "extra"
        assert any(
            row[0] == doc_id and (row[1] or "").startswith(text)
            for row in EDGE_CASE_DOCUMENTS
        )
        sampled_words[source] += len(split_words(text))
    assert sampled_words == budgets


def test_plan_respects_source_weights_max_epochs_and_seed(spark):
    sources = ["big"] * 90 + ["small"] * 5 + [None] * 3 + ["unwanted"] * 2
    docs = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "", "en", name, 10) for doc_id, name in enumerate(sources)],
    )
    config = MixConfig(
        {"big": 1, "small": 1, None: 0.01, "absent": 9}, 0.68, max_epochs=3.5
    )

    def get_allocations(config):
        return dict(rows(plan_mix(docs, config, col("n_chars")), "doc_id", "taken"))

    default_plan = get_allocations(config)
    reseeded_plan = get_allocations(replace(config, seed=1))
    assert default_plan != reseeded_plan
    for plan in (default_plan, reseeded_plan):
        assert Counter(
            (sources[doc_id], tokens) for doc_id, tokens in plan.items()
        ) == {
            ("big", 10): 50,
            ("big", 0): 40,
            ("small", 40): 2,
            ("small", 35): 1,
            ("small", 30): 2,
            (None, 5): 1,
            (None, 0): 2,
            ("unwanted", 0): 2,
        }
    assert set(
        get_allocations(MixConfig([1], total_ratio=9, max_epochs=2)).values()
    ) == {20}


def test_handles_empty_input_and_blank_documents(spark, no_docs):
    size = word_count(col("text"))
    assert rows(plan_mix(no_docs, jobs.RECIPE, size)) == []
    blank_docs = frame(spark, DOCUMENTS_SCHEMA, [(1, " ", "en", "a", 1)])
    assert rows(plan_mix(blank_docs, jobs.RECIPE, size)) == [(1, 0, 0, 0.0, 0)]


def test_mix_config_rejects_empty_or_negative_weights():
    for weights in ([], [1, -1]):
        with pytest.raises(InputError):
            MixConfig(weights)
