"""Tests for SimHash grouping and pivot search against a brute-force all-pairs reference."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    stored,
    split_words,
)
from tests.support import assert_rows_equal, frame, get_physical_plan, rows
from tiermail.llm import jobs, pivots, simhash


def reference_fingerprint(text, width=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42)
        for i in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_close_pairs(fingerprints, radius):
    candidates = np.array(fingerprints, np.int64)
    neighbour_arrays = (
        candidates[np.bitwise_count((candidates ^ a).view(np.uint64)) <= radius]
        for a in fingerprints
    )
    return {
        (a, int(b))
        for a, neighbours in zip(fingerprints, neighbour_arrays)
        for b in neighbours
        if a < b
    }


def reference_groups(docs, radius=2):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in docs]
    for doc_id, fingerprint in fingerprints:
        visited, frontier = set(), {fingerprint}
        while frontier:
            visited |= frontier
            neighbours = {
                p
                for _, p in fingerprints
                for q in frontier
                if (p ^ q).bit_count() <= radius
            }
            frontier = neighbours - visited
        member_ids = [
            other_id
            for other_id, value in fingerprints
            if value in visited and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def collect_unsigned_fingerprints(df):
    return [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in rows(df)
    ]


def generate_clustered_fingerprints(seed):
    """Generate small scattered clusters, plus a dense cluster about a third of their total size."""
    rng = Random(seed)

    def flip_random_bits(value, num_flips, bit_width):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(800))]
    fingerprints = {
        flip_random_bits(centre, num_flips, 64)
        for centre in centres
        for num_flips in range(5)
    }
    fingerprints |= {
        flip_random_bits(centres[2], rng.randrange(7), 14) for _ in range(5_000)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    "radius, cell_rows", [(0, 500), (1, 500), (2, 100_000), (3, 700)]
)
def test_pivot_search_matches_brute_force(large_spark, radius, cell_rows):
    fingerprints = generate_clustered_fingerprints(radius)
    fingerprints_df = frame(
        large_spark, "fingerprint BIGINT", [(value,) for value in fingerprints]
    )
    pairs_df = pivots.find_close_pairs(fingerprints_df, radius, cell_rows)
    assert set(rows(pairs_df)) == brute_force_close_pairs(fingerprints, radius)


def test_tiling_oversized_cell_preserves_all_pairs(large_spark, monkeypatch):
    monkeypatch.setattr(pivots, "_cuts_for", lambda *_: 1)
    fingerprints = generate_clustered_fingerprints(5)
    fingerprints_df = frame(
        large_spark, "fingerprint BIGINT", [(value,) for value in fingerprints]
    )
    assert set(
        rows(pivots.find_close_pairs(fingerprints_df, 2, 600))
    ) == brute_force_close_pairs(fingerprints, 2)


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = list(reference_groups(stored(sample_dir, "documents")))
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert_rows_equal(jobs.simhash_groups(spark, sample_dir), expected_hex)


def test_groups_and_deduplicates_edge_case_documents(odd_docs):
    expected = list(reference_groups(EDGE_CASE_DOCUMENTS))
    assert_rows_equal(
        collect_unsigned_fingerprints(simhash.find_near_duplicates(odd_docs)), expected
    )
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert get_physical_plan(deduplicated_df).count(") Exchange") == 2
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(group_id,) for _, group_id in {row[1:] for row in expected}],
    )


def test_groups_small_edits_transitively_alongside_many_exact_duplicates(large_spark):
    source_words = generate_text(7, 4_200).split()
    texts = [
        " ".join(source_words[start : start + 4_000]) for start in range(0, 120, 4)
    ]
    expected = list(reference_groups(enumerate(texts)))
    intra_group_distances = [
        (a ^ b).bit_count()
        for _, a, group_a in expected
        for _, b, group_b in expected
        if group_a == group_b
    ]
    assert max(intra_group_distances) > 2
    expected_duplicates = [
        (doc_id, reference_fingerprint("much copied"), 30)
        for doc_id in range(30, 1_030)
    ]
    docs_df = make_documents_df(large_spark, texts + ["much copied"] * 1_000)
    assert_rows_equal(
        collect_unsigned_fingerprints(simhash.find_near_duplicates(docs_df)),
        expected + expected_duplicates,
    )


def test_multi_chunk_fingerprint_matches_reference():
    text = "a b " * 40_000 + "c d e " * 20_000
    assert simhash.compute_fingerprint(text.encode(), 5) == reference_fingerprint(
        text, 5
    )


def test_empty_input_returns_no_rows(no_docs):
    assert rows(simhash.find_near_duplicates(no_docs)) == []
