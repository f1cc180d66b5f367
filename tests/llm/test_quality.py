"""Tests for the quality rules, using a pure Python reference and synthetic low-quality text."""

import re
from collections import Counter
from math import log2, sqrt

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    FUNCTION_WORDS,
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    generate_text,
    stored,
    split_words,
)
from tests.support import assert_rows_equal, frame, rows
from tiermail.llm import jobs
from tiermail.llm.quality import BASE_COLUMNS, jensen_shannon_distance, quality_report

BASE_REPORT_COLUMNS = ["doc_id", *BASE_COLUMNS, "base_failed"]


def reference_base_metrics(doc_id, text, *_):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    counts = (
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (doc_id, len(words), *counts, failed)


def test_sample_report_matches_reference_metrics_and_labels(spark, sample_dir):
    report_df = jobs.document_quality(spark, sample_dir)
    assert_native_plan(report_df)
    assert_rows_equal(
        report_df.select(BASE_REPORT_COLUMNS),
        [reference_base_metrics(*row) for row in stored(sample_dir, "documents")],
    )
    kept_by_id = dict(rows(report_df.filter("NOT base_failed"), "doc_id", "kept"))
    labels = stored(sample_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, kept_by_id[doc_id]) for doc_id, label in labels if doc_id in kept_by_id
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_edge_case_metrics_match_reference(odd_docs):
    report = quality_report(odd_docs).toArrow()
    assert_rows_equal(
        report.select(BASE_REPORT_COLUMNS),
        [reference_base_metrics(*row) for row in EDGE_CASE_DOCUMENTS],
    )
    assert all(failed != kept for failed, kept in rows(report, "base_failed", "kept"))


def test_rejects_divergent_documents_even_in_majority_unless_exempt(spark):
    normal_text = generate_text(99, 400)
    keywords = " ".join(
        word for word in normal_text.split() if word.lower() not in FUNCTION_WORDS
    )
    eight_words = "one two three four five six seven eight "
    cases = {
        "plain": (normal_text, "en", True),
        "shouting": (normal_text.upper(), "en", False),
        "symbols": (normal_text.replace(" ", " ### "), "en", False),
        "keywords": (keywords, "en", False),
        "too few keywords to tell": (" ".join(keywords.split()[:40]), "en", True),
        "no reference": (normal_text.upper(), "xx", True),
        "repeats at the limit": (
            f"{eight_words}nine {generate_text(5, 42)} {eight_words}nine",
            "en",
            True,
        ),
        "repeats over it": (
            f"{eight_words}nine {generate_text(5, 41)} {eight_words}nine",
            "en",
            False,
        ),
    }
    corpus = [(text, lang) for text, lang, _ in cases.values()]
    corpus += [(generate_text(seed, 300), "en") for seed in range(40)] + [
        (normal_text.upper(), "en")
    ] * 200
    docs_df = frame(
        spark, DOCUMENTS_SCHEMA, [(n, *row, "a", None) for n, row in enumerate(corpus)]
    )

    report = quality_report(docs_df).orderBy("doc_id").toArrow().to_pylist()

    report_by_case = dict(zip(cases, report))
    assert {name: row["kept"] for name, row in report_by_case.items()} == {
        name: kept for name, (*_, kept) in cases.items()
    }
    assert all(row["kept"] for row in report[len(cases) :][:40])
    assert (
        report_by_case["keywords"]["char_distance"]
        < 0.1
        < report_by_case["keywords"]["word_distance"]
    )
    assert report_by_case["too few keywords to tell"]["word_distance"] is None
    assert report_by_case["no reference"]["char_distance"] is None


def test_jensen_shannon_distance(spark):
    def entropy(*probabilities):
        return -sum(p * log2(p) for p in probabilities)

    expected_distance = sqrt(entropy(3 / 8, 5 / 8) - (entropy(1 / 4, 3 / 4) + 1) / 2)
    pairs = [
        ([1, 2], [3, 6]),
        ([5, 0], [0, 1]),
        ([1, 3], [2, 2]),
        ([0, 0], [1, 1]),
        (None, [1]),
    ]
    pairs_df = frame(spark, "a ARRAY<INT>, b ARRAY<INT>", pairs)
    actual = [
        value
        for (value,) in rows(
            pairs_df.select(jensen_shannon_distance(col("a"), col("b")))
        )
    ]
    assert actual == pytest.approx([0, 1, expected_distance, None, None])


def test_empty_input_returns_no_rows(no_docs):
    assert rows(quality_report(no_docs)) == []
