"""Tests for winnowing against a naive reference that hashes each k-gram and scans each window."""

import re
from functools import reduce
from operator import xor

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, frame, get_physical_plan, rows
from tiermail.llm.winnowing import (
    UNSPACED_SCRIPT_PATTERN,
    find_matches,
    jaccard_similarity,
    winnow,
    with_fingerprints,
)


def reference_fingerprints(text, k, window):
    def hash_kgram(kgram):
        rotated = (
            value << k - 1 - n | value >> 64 - (k - 1 - n)
            for n, value in enumerate(kgram)
        )
        return ((reduce(xor, rotated) + 2**63) % 2**64 - 2**63) & -64

    def get_window_starts(items, width):
        return range(max(len(items) - width + 1, bool(items)))

    normalized_text = re.sub(UNSPACED_SCRIPT_PATTERN, r" \g<0> ", (text or "").lower())
    token_hashes = [
        xxh64_intdigest(word.encode(), 42) for word in split_words(normalized_text)
    ]
    kgram_hashes = list(
        enumerate(
            hash_kgram(token_hashes[i : i + k])
            for i in get_window_starts(token_hashes, k)
        )
    )
    windows = (
        kgram_hashes[i : i + window] for i in get_window_starts(kgram_hashes, window)
    )
    return tuple(
        sorted(
            {
                min(candidates, key=lambda pair: (pair[1], -pair[0]))
                for candidates in windows
            }
        )
    )


@pytest.mark.parametrize("k, window", [(5, 4), (1, 1), (3, 20)])
def test_edge_case_fingerprints_match_reference(odd_docs, k, window):
    result_df = with_fingerprints(odd_docs, k, window)
    assert result_df.columns == odd_docs.columns
    actual = rows(result_df, "doc_id", "fingerprints")
    assert_rows_equal(
        [
            (doc_id, tuple(tuple(fp.values()) for fp in fingerprints))
            for doc_id, fingerprints in actual
        ],
        [
            (doc_id, reference_fingerprints(text, k, window))
            for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
        ],
    )


def test_selects_rightmost_hash_on_ties(spark):
    result_df = with_fingerprints(make_documents_df(spark, ["a " * 10]), k=2, window=4)
    assert rows(result_df.select("fingerprints.position")) == [([3, 4, 5, 6, 7, 8],)]


def test_finds_source_position_of_every_passage_at_guarantee_threshold(large_spark):
    source_words = generate_text(0, 300).split()
    overlapping_texts = [
        " ".join(
            [f"x{n}"] * n + [" ".join(source_words[7 * n : 7 * n + 8]).upper(), f"y{n}"]
        )
        for n in range(1, 40)
    ]
    matches = rows(
        find_matches(
            make_documents_df(
                large_spark, [" ".join(source_words), *overlapping_texts, None]
            )
        )
    )
    assert {doc_id for doc_id, *_ in matches} == set(range(1, 40))
    for n, position, source_id, source_position in matches:
        assert (source_id, source_position - 7 * n) == (0, position - n)


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(0, 3_000)
    half_overlap = f"{text[: len(text) // 2]} {generate_text(1, 1_500)}"
    pairs = [
        (text, text.upper()),
        (text, half_overlap),
        (text, generate_text(2, 3_000)),
        ("", " "),
        ("", "a"),
    ]
    pairs_df = frame(spark, "a STRING, b STRING", pairs)
    actual = rows(
        pairs_df.select(jaccard_similarity(winnow(col("a")), winnow(col("b"))))
    )
    assert [value for (value,) in actual] == pytest.approx(
        [1, 1 / 3, 0, 1, 0], abs=0.03
    )


def test_fingerprinting_avoids_python_udfs_and_shuffles(spark, sample_dir):
    result_df = with_fingerprints(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    assert_native_plan(result_df)
    assert "Exchange" not in get_physical_plan(result_df)


def test_empty_input_returns_no_rows(no_docs):
    assert rows(with_fingerprints(no_docs)) == rows(find_matches(no_docs)) == []
