"""Tests for the toxicity model: FTRL updates, classification quality, and data leakage."""

from collections import Counter
from math import exp, log, sqrt
from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    stored,
)
from tests.support import assert_rows_equal, frame, get_physical_plan, rows
from tiermail.llm import jobs, toxicity
from tiermail.llm.ftrl import PRIOR_LOG_ODDS, FtrlConfig

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


def test_update_matches_ftrl_proximal_reference():
    ftrl = FtrlConfig(alpha=0.5, beta=1, l1=0.8, l2=0.1)
    rng = Random(0)
    z = np.zeros(6)
    n = np.zeros(6)
    ref_z = [0.0] * 6
    ref_n = [0.0] * 6

    def reference_weight(i):
        soft_thresholded = max(abs(ref_z[i]) - 0.8, 0) * (1 if ref_z[i] < 0 else -1)
        return soft_thresholded / ((1 + sqrt(ref_n[i])) / 0.5 + 0.1)

    for _ in range(200):
        example = {i: rng.random() for i in rng.sample(range(6), 3)}
        label, weights = int(0 in example), {i: reference_weight(i) for i in example}
        margin = PRIOR_LOG_ODDS + sum(weights[i] * x for i, x in example.items())
        error = 1 / (1 + exp(-margin)) - label
        for i, x in example.items():
            sigma = (sqrt(ref_n[i] + (error * x) ** 2) - sqrt(ref_n[i])) / 0.5
            ref_z[i] += error * x - sigma * weights[i]
            ref_n[i] += (error * x) ** 2
        ftrl.step(z, n, np.array([*example]), np.array([*example.values()]), label)
    assert ftrl.weights(z, n) == pytest.approx([reference_weight(i) for i in range(6)])


def test_classifies_held_out_documents(spark, data_dir):
    in_dir = str(data_dir / "sf0.1")
    scores_df = jobs.toxicity_scores(spark, in_dir)
    assert "Exchange" not in get_physical_plan(scores_df)
    scored_rows = rows(scores_df)
    labels = dict(stored(in_dir, "labels", "doc_id", "toxic"))
    assert_rows_equal(
        [row[:1] for row in scored_rows], stored(in_dir, "documents", "doc_id")
    )
    assert all(
        held_out == is_held_out(n) and 0 <= score <= 1 and predicted == (score >= 0.5)
        for n, held_out, score, predicted in scored_rows
    )
    confusion_matrix = Counter(
        (labels.get(n), predicted)
        for n, held_out, _, predicted in scored_rows
        if held_out
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_and_other_columns_do_not_affect_scores(
    spark, sample_dir, tmp_path
):
    labels = stored(sample_dir, "labels", "doc_id", "toxic")
    flipped_labels = [
        (n, int(not toxic) if is_held_out(n) else toxic) for n, toxic in labels
    ]
    frame(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    texts_df = jobs.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    texts_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    expected = rows(jobs.toxicity_scores(spark, sample_dir))
    assert_rows_equal(jobs.toxicity_scores(spark, tmp_path), expected)


def test_sharded_training_learns_skip_gram_and_sparse_model_round_trips(
    large_spark, tmp_path
):
    # The stand-in toxic phrase is "you <any word> turnip". Clean texts reverse the word order.
    def make_text(n):
        phrase = f"you w{n} turnip" if n % 2 else f"turnip w{n} you"
        return f"{generate_text(n, 10)} a{n} b{n} {phrase} c{n} d{n}"

    docs_df = make_documents_df(large_spark, map(make_text, range(1_400)))
    labels_df = frame(large_spark, LABELS_SCHEMA, [(n, n % 2) for n in range(1_200)])
    model = toxicity.train(
        docs_df, labels_df, max_rows=900, optimiser=FtrlConfig(shard_rows=300)
    )
    assert 0 < len(model.indices) < 100

    toxicity.save_model(large_spark, model, str(tmp_path / "model"))
    loaded_model = toxicity.load_model(large_spark, str(tmp_path / "model"))
    assert_rows_equal(
        toxicity.drop_toxic(docs_df, loaded_model).select("doc_id"),
        zip(range(0, 1_400, 2)),
    )


def test_log_ratios_use_smoothed_class_frequencies(spark):
    rng = Random(0)
    examples = [
        (int(n < 10), rng.sample(range(0, 400_000, 10_000), 6)) for n in range(98)
    ]
    clean_counts, toxic_counts = (
        Counter(i for y, features in examples if y == label for i in features)
        for label in (0, 1)
    )
    frequent_features = sorted(
        i
        for i in toxic_counts + clean_counts
        if toxic_counts[i] >= 2 or clean_counts[i] * 0.11 / 0.89 >= 2
    )
    log_ratios = {
        i: log((toxic_counts[i] / 0.11 + 1) / (clean_counts[i] / 0.89 + 1))
        for i in frequent_features
    }

    actual = toxicity.compute_log_ratios(
        frame(spark, "label INT, features ARRAY<INT>", examples)
    )

    assert dict(zip(*actual)) == pytest.approx(
        {i: r for i, r in log_ratios.items() if abs(r) >= 0.3}
    )


def test_handles_edge_case_documents_and_labels(large_spark, odd_docs):
    edge_case_labels = [(n, n % 2) for n in range(-2, 15)] + [
        (None, 1),
        (3, None),
        (4, 1),
        (5, 7),
    ]
    model = toxicity.train(
        odd_docs,
        frame(large_spark, LABELS_SCHEMA, edge_case_labels),
        optimiser=FtrlConfig(l1=0.1),
    )
    scored_rows = rows(toxicity.score(odd_docs, model), "doc_id", "text", "score")
    assert_rows_equal(
        [row[:2] for row in scored_rows], [row[:2] for row in EDGE_CASE_DOCUMENTS]
    )
    assert all(0 <= score <= 1 for *_, score in scored_rows)
    assert len({score for _, text, score in scored_rows if not text}) == 1
    non_toxic_rows = rows(
        toxicity.drop_toxic(odd_docs, model), "doc_id", "text", "score"
    )
    assert_rows_equal(
        non_toxic_rows,
        [(n, text, "extra") for n, text, score in scored_rows if score < 0.5],
    )


def test_model_trained_without_labels_drops_no_documents(spark, no_docs):
    model = toxicity.train(no_docs, frame(spark, LABELS_SCHEMA, []))
    assert rows(toxicity.score(no_docs, model)) == []
    assert rows(
        toxicity.drop_toxic(make_documents_df(spark, ["a", None]), model), "doc_id"
    ) == [(0,), (1,)]
