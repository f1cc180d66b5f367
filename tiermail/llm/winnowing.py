"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each k-gram of words gets a rolling hash. The minimum of every ``window`` consecutive hashes is
kept with its position, with ties going to the rightmost. Selection depends only on the window's
contents, so two texts that share ``window + k - 1`` consecutive words are guaranteed to share
a fingerprint within that passage. About ``2 / (window + 1)`` of the hashes are kept.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    count,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tiermail.errors import InputError
from tiermail.functions.columns import named
from tiermail.llm.columns import index_range, let, text_or_empty, split_words
from tiermail.operators.joins import lookup_join
from tiermail.sources.scratch import materialize

NGRAM_SIZE = 5
WINDOW_SIZE = 4

# Thai, Lao, kana and Han are written without spaces, so each character is treated as a word.
UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF]"
# Appending copies the array, so rolling hashes are computed in chunks of this size.
RUN = 16
# Number of low-order hash bits reserved for breaking ties within a window.
TIE_BREAK_BITS = 6


def with_fingerprints(
    docs: DataFrame,
    k: int = NGRAM_SIZE,
    window: int = WINDOW_SIZE,
    text_column: str = "text",
    output_column: str = "fingerprints",
) -> DataFrame:
    """Add or replace ``output_column`` with each full text's ``(position, hash)`` fingerprints.

    Positions are zero-based word offsets. Case and whitespace type are ignored. A text shorter
    than one k-gram or one window has a single fingerprint; null text or text with no words has
    none. Preserves all rows, including duplicates, and other columns. Does not shuffle.
    """
    return docs.withColumn(output_column, winnow(text_or_empty(text_column), k, window))


def find_matches(
    docs: DataFrame,
    k: int = NGRAM_SIZE,
    window: int = WINDOW_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each shared fingerprint to the lowest-id document that contains it.

    Returns the id column, ``position``, ``source_id`` and ``source_position``. A passage shared by
    many documents produces rows per document, not per pair. Rows with a null id are dropped, and
    duplicate rows produce duplicate matches.
    """
    fingerprints = inline_outer(winnow(text_or_empty(text_column), k, window))
    index = materialize(
        docs.select(named(id_column).alias("id"), fingerprints).dropna(), "winnowed"
    )
    shared_hashes = (
        index.groupBy("hash")
        .agg(F.min(struct("id", "position")).alias("source"), count("*").alias("count"))
        .filter("count > 1")
    )
    joined = lookup_join(
        index, materialize(shared_hashes, "shared"), "hash", "inner", counted_in="count"
    )
    matches = joined.filter("id != source.id").select("id", "position", "source.*")
    return matches.toDF(id_column, "position", "source_id", "source_position")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprint arrays by hash, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def winnow(text: Column, k: int = NGRAM_SIZE, window: int = WINDOW_SIZE) -> Column:
    """Return a text's fingerprints, ordered by position."""
    if not (0 < k < 64 and 0 < window <= 2**TIE_BREAK_BITS):
        raise InputError(
            f"k must be from 1 to 63, and window from 1 to {2**TIE_BREAK_BITS}"
        )

    def select_fingerprints(hashes: Column) -> Column:
        return transform(
            array_distinct(_rightmost_minima(hashes, window)),
            lambda position: struct(
                position.alias("position"), hashes[position].alias("hash")
            ),
        )

    word_hashes = transform(
        split_words(let(lower(text), _pad_unspaced_chars)), lambda word: xxhash64(word)
    )
    ngram_hashes = let(word_hashes, lambda hashes: _rolling_hashes(hashes, k))
    return let(
        transform(ngram_hashes, lambda value: value.bitwiseAND(-(2**TIE_BREAK_BITS))),
        select_fingerprints,
    )


def _pad_unspaced_chars(text: Column) -> Column:
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, text).otherwise(
        regexp_replace(text, UNSPACED_SCRIPT_PATTERN, " $0 ")
    )


def _rolling_hashes(word_hashes: Column, k: int) -> Column:
    """Compute each k-gram's cyclic polynomial hash: rotate, drop the oldest word, add the next."""
    num_ngrams = _window_count(size(word_hashes), k)

    def hash_ngram(start: Column) -> Column:
        terms = (zeroifnull(get(word_hashes, start + offset)) for offset in range(k))
        return reduce(
            lambda acc, x: acc.bitwiseXOR(x),
            map(_rotate_left, terms, reversed(range(k))),
        )

    def hash_chunk(chunk_index: Column) -> Column:
        start = chunk_index * RUN

        def append_next_hash(hashes: Column, step: Column) -> Column:
            delta = _rotate_left(word_hashes[start + step], k).bitwiseXOR(
                word_hashes[start + step + k]
            )
            return array_append(hashes, _rotate_left(hashes[step], 1).bitwiseXOR(delta))

        steps = index_range(least(num_ngrams - start, lit(RUN)) - 1)
        return aggregate(steps, array(hash_ngram(start)), append_next_hash)

    return flatten(
        transform(index_range(ceil(num_ngrams / RUN).cast("int")), hash_chunk)
    )


def _rightmost_minima(hashes: Column, window: int) -> Column:
    """Return the position of the minimum hash in each sliding window.

    Each window's minimum is computed from two narrower windows. A hash stores its distance from
    the window's end in its tie-break bits, so ties resolve to the rightmost hash.
    """

    def widen_windows(minima: Column, step: int) -> Column:
        shifted = F.slice(minima, step + 1, size(minima))
        return zip_with(minima, shifted, lambda left, right: least(left + step, right))

    def decode_position(minimum: Column, start: Column) -> Column:
        return (
            start + (window - 1) - minimum.bitwiseAND(2**TIE_BREAK_BITS - 1).cast("int")
        )

    minima, width = hashes, 1
    while step := min(width, window - width):
        minima, width = let(minima, partial(widen_windows, step=step)), width + step
    return transform(
        F.slice(minima, 1, _window_count(size(hashes), window)), decode_position
    )


def _window_count(num_items: Column, width: int) -> Column:
    """Return the number of sliding windows. Non-empty input shorter than ``width`` has one."""
    return greatest(num_items - (width - 1), least(num_items, lit(1)))


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
