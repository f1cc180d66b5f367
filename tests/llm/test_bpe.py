"""Test BPE encoding, decoding and token counting against the reference ``tokenizers`` library."""

import os
from hashlib import sha256
from itertools import product
from pathlib import Path
from struct import pack

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    stored,
)
from tests.support import assert_rows_equal, frame, get_physical_plan, rows
from tiermail.errors import InputError
from tiermail.llm import bpe, jobs, workers
from tiermail.llm.token_counts import count_tokens, build_token_length_table
from tiermail.llm.tokenizer import DEFAULT_FILE, ByteBpe, read_tokenizer_json

# Fragments that affect pre-token boundaries or BPE merges in adjacent text.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "re",
    "ll",
    "!",
    "a",
    "aa",
    "=",
    "0",
    "é",
    "日",
    "😀",
    "the",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|endo",
    "ftext|>",
    "a" * 300,
    " " * 150,
    "ab" * 200,
    "0" * 301,
]


@pytest.fixture(scope="module")
def codec(spark):
    return bpe.Codec(read_tokenizer_json(spark))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=120), st.data())
def test_chunked_encoding_matches_reference_for_any_split(
    codec, library, fragments, data
):
    text = generate_text(0, 50) + "".join(fragments) + generate_text(1, 50)
    offsets = sorted(
        data.draw(st.lists(st.integers(0, len(text)), min_size=1, max_size=7))
    )
    encoded_chunks = codec.encode(
        [text[start:stop] for start, stop in zip([0, *offsets], [*offsets, len(text)])]
    )
    assert codec.concatenate(encoded_chunks).tolist() == reference_token_ids(
        library, text
    )


def test_batched_short_texts_tokenize_independently_and_match_reference(codec, library):
    fragments = [" ", "\n", "'", "s", "l", "re", "1", "!", "é", "<|endoftext|>"]
    texts = [
        "".join(combination)
        for size in range(5)
        for combination in product(fragments, repeat=size)
    ]
    texts += ["<|endo", "ftext|>", "we've i'm he'd don't 'VE"]
    batch_pretokens = ByteBpe(library.to_str()).pretokens(texts).to_pylist()
    for text, pretokens, ids in zip(
        texts, batch_pretokens, codec.encode(texts), strict=True
    ):
        assert ids.tolist() == reference_token_ids(library, text)
        if "<|endoftext|>" not in text:
            expected_splits = library.pre_tokenizer.pre_tokenize_str(text)
            assert pretokens == [
                text[start:stop] for _, (start, stop) in expected_splits
            ]


def test_join_expands_window_to_cover_long_range_merges(codec, library):
    left = "x " * 100 + "a" * 3
    right = "a" * 4_000 + " x" * 100
    joined = codec.join(*codec.encode([left, right]))
    assert joined.tolist() == reference_token_ids(library, left + right)


def test_letters_and_digits_match_reference_across_unicode_versions(codec, library):
    for start in [
        *range(0, 0xD800, 0x800),
        *range(0xE000, 0x20000, 0x800),
        0x2E800,
        0x32000,
    ]:
        text = "".join(
            f"{chr(code_point)}'s " for code_point in range(start, start + 0x800, 3)
        )
        assert codec.encode([text])[0].tolist() == reference_token_ids(library, text)


@pytest.mark.parametrize("leaf_chars", [37, bpe.LEAF_CHARS])
def test_edge_case_rows_match_reference_and_round_trip(odd_docs, library, leaf_chars):
    result = rows(bpe.decode(bpe.encode(odd_docs, leaf_chars=leaf_chars, decoded=True)))
    assert all(
        decoded_inline == decoded_separately
        for *_, decoded_inline, decoded_separately in result
    )
    assert_rows_equal(
        [(doc_id, tuple(ids), text) for doc_id, ids, _, text in result],
        [
            (doc_id, tuple(reference_token_ids(library, text)), text or "")
            for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
        ],
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, library):
    sequences = [
        [],
        [50256, 15496],
        [15496, 60_000],
        reference_token_ids(library, "日😀")[1:-1],
        [158, 64, 222],
    ]
    encoded_df = frame(
        spark, "ids ARRAY<INT>", [(ids,) for ids in [*sequences, None, [None, -1, 64]]]
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences] + [
        "",
        "a",
    ]
    assert rows(bpe.decode(encoded_df), "text") == [(text,) for text in expected]


def test_jobs_match_reference_on_sample(spark, sample_dir, library):
    texts = stored(sample_dir, "documents", "doc_id", "text")
    encoded = [
        (doc_id, (text or "").encode(), reference_token_ids(library, text))
        for doc_id, text in texts
    ]
    assert_rows_equal(
        jobs.bpe_round_trip(spark, sample_dir),
        [
            (
                doc_id,
                len(ids),
                sha256(pack(f"<{len(ids)}I", *ids)).hexdigest(),
                sha256(text).hexdigest(),
            )
            for doc_id, text, ids in encoded
        ],
    )
    counts_df = jobs.token_counts(spark, sample_dir)
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len(text), len(ids), len(ids) > 512)
            for doc_id, text, ids in encoded
        ],
    )
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("table", [None, {}])
def test_count_tokens_is_exact_with_any_lookup_table_and_preserves_columns(
    odd_docs, library, table
):
    counts_df = count_tokens(odd_docs, table=table)
    assert counts_df.columns == odd_docs.columns
    expected = [
        (doc_id, len(reference_token_ids(library, text)))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)


def test_lookup_table_contains_frequent_pretokens_and_takes_precedence(spark, library):
    docs = make_documents_df(
        spark, [generate_text(seed, 300) for seed in range(100)]
    ).repartition(20)
    table = build_token_length_table(docs, entries=30)
    assert len(table) <= 30 and {" the", " of", "."} <= table.keys()
    assert all(
        length == len(reference_token_ids(library, pretoken))
        for pretoken, length in table.items()
    )
    assert rows(
        count_tokens(make_documents_df(spark, ["a b"]), table={" b": 7}), "n_tokens"
    ) == [(8,)]


def test_worker_cache_stays_bounded(monkeypatch):
    monkeypatch.setattr(workers, "CACHE_ENTRIES", 10)
    cache = workers.BoundedCache(len)
    assert [cache["x" * size] for size in range(200)] == list(range(200))
    assert len(cache) <= 10 and max(map(len, cache)) <= workers.MAX_CACHE_KEY_CHARS


def test_empty_input_returns_no_rows(no_docs):
    assert rows(bpe.decode(bpe.encode(no_docs))) == rows(count_tokens(no_docs)) == []


def test_reads_tokenizer_from_uri_and_rejects_unsupported_types(spark):
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    assert read_tokenizer_json(
        spark, (tokenizer_dir / DEFAULT_FILE).as_uri()
    ) == read_tokenizer_json(spark)
    with pytest.raises(InputError):
        read_tokenizer_json(spark, tokenizer_dir / "word_bpe_49k.json")
