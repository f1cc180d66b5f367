"""BPE encoding by tree concatenation, and decoding.

Long texts are repeatedly halved into short leaves, ignoring word boundaries. The leaves are encoded
in parallel and then merged pairwise, level by level. Each merge re-encodes a window of tokens
around the boundary, doubling it until the outer half on each side is unchanged.

The result is exact. A token sequence is the BPE encoding of its bytes if every adjacent pair is
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Each pair in a merged sequence
comes from one of the two inputs or from the window, far enough from their edges to be
pre-tokenized the same way as in the full text.
"""

from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    format_string,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
)

from tiermail.errors import InputError
from tiermail.functions.columns import named
from tiermail.llm.columns import valid_utf8_text
from tiermail.llm.tokenizer import ByteBpe, lookup_pretokens, read_tokenizer_json
from tiermail.llm.workers import BoundedCache, WorkerSingleton, iter_slices

LEAF_CHARS = 32_768

_ID_TYPE = np.dtype("<i4")


def encode(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    leaf_chars: int = LEAF_CHARS,
    packed: bool = False,
    decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row's full text and return the id column with the token ``ids``.

    Texts of up to ``leaf_chars`` code points form a single leaf and are not shuffled. The ids
    don't depend on that setting. Special tokens in the text are recognized, but none are added.

    ``packed`` returns the ids as binary little-endian 32-bit integers instead of an array.
    ``decoded`` adds a ``decoded`` column with the output of ``decode``, avoiding the memory
    overhead of a second Python worker per task.

    Null or empty text produces no ids. Each input row produces one output row, even with a null
    or duplicate id; empty input produces no rows. Other columns are ignored.
    """
    if leaf_chars < 1:
        raise InputError("leaf_chars must be positive")
    spark = docs.sparkSession
    codec = WorkerSingleton(spark, Codec, read_tokenizer_json(spark, tokenizer_file))
    schema = f"ids {'binary' if packed else 'array<int>'}{', decoded string' if decoded else ''}"

    def build_result(ids: list[np.ndarray]) -> pa.Array:
        columns = {"ids": _to_binary_array(ids) if packed else _to_list_array(ids)}
        if decoded:
            columns["decoded"] = pa.array(
                codec.get().decode(_to_list_array(ids)), pa.string()
            )
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf(schema)
    def encode_full_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches, pc.binary_length):
            yield build_result(codec.get().encode(texts.to_pylist()))

    @arrow_udf("binary")
    def encode_leaf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches, pc.binary_length):
            yield _to_binary_array(codec.get().encode(texts.to_pylist()))

    @arrow_udf(schema)
    def merge_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tree in chain.from_iterable(batches):
            leaves = [np.frombuffer(leaf, _ID_TYPE) for leaf in tree.as_py()]
            yield build_result([codec.get().concatenate(leaves)])

    texts = docs.select(named(id_column), valid_utf8_text(text_column)).toDF(
        "id", "text"
    )
    is_long = length("text") > leaf_chars
    # Mark the UDF nondeterministic, or Spark re-evaluates it for each downstream use of its result.
    short_df = texts.filter(~is_long).select(
        "id", encode_full_text.asNondeterministic()("text")
    )

    indexed_leaves = posexplode(_split_into_leaves(col("text"), leaf_chars)).alias(
        "place", "leaf"
    )
    ordered_leaves = sort_array(collect_list(struct("place", "ids")))["ids"]
    long_df = (
        texts.filter(is_long)
        .withColumn("digest", sha2("text", 256))
        .select("id", "digest", indexed_leaves)
        # This shuffle distributes the leaves across tasks and deduplicates rows before encoding.
        .groupBy("id", "digest", "place", "leaf")
        .agg(count("*").alias("copies"))
        .select("id", "digest", "copies", "place", encode_leaf("leaf").alias("ids"))
        .groupBy("id", "digest", "copies")
        .agg(ordered_leaves.alias("tree"))
        .withColumn("result", merge_leaves.asNondeterministic()("tree"))
        .withColumn("copy", explode(F.sequence(lit(1), "copies")))
        .select("id", "result")
    )
    return long_df.union(short_df).select(col("id").alias(id_column), "result.*")


def decode(
    encoded: DataFrame,
    tokenizer_file: str | None = None,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each row's token ids into ``text_column``, replacing that column if it exists.

    Special tokens are included in the text, unknown and null ids are skipped, and invalid UTF-8
    becomes U+FFFD. A null or empty array decodes to an empty string. The row count is unchanged.
    """
    spark = encoded.sparkSession
    codec = WorkerSingleton(spark, Codec, read_tokenizer_json(spark, tokenizer_file))

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in iter_slices(batches, pc.list_value_length):
            yield pa.array(codec.get().decode(id_lists), pa.string())

    return encoded.withColumn(text_column, decode_ids(named(ids_column)))


class Codec:
    """Worker-side BPE codec that encodes, decodes and merges token sequences."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = ByteBpe(tokenizer_json)
        self._packed = BoundedCache(
            lambda pretoken: array("i", tokenizer.ids(pretoken)).tobytes()
        )
        # The last entry is the placeholder for out-of-vocabulary ids.
        self._bytes = pa.array([*tokenizer.token_bytes(), b""], pa.large_binary())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Encode each text to token ids without splitting it into leaves."""
        packed = lookup_pretokens(
            self._tokenizer.pretokens(texts), self._packed, pa.large_binary()
        )
        return [np.frombuffer(ids, np.int32) for ids in _concat_binary_lists(packed)]

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._bytes) - 1
        tokens = self._bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        end_offsets = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        token_lists = pa.LargeListArray.from_arrays(np.append(0, end_offsets), tokens)
        return [
            text.decode(errors="replace") for text in _concat_binary_lists(token_lists)
        ]

    def concatenate(self, leaves: list[np.ndarray]) -> np.ndarray:
        """Recursively merge the token ids of consecutive leaves into those of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self.join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two adjacent texts by re-encoding a window around the boundary.

        A side that is fully covered by the window doesn't need to match its original tokens.
        """
        # Each token is at least one byte, so this margin exceeds the pre-tokenizer's context.
        margin = self._tokenizer.reach + 1
        while True:
            start = max(len(left) - 2 * margin, 0)
            stop = min(2 * margin, len(right))
            while start > 0 and self._starts_inside_character(left[start]):
                start -= 1
            while stop < len(right) and self._starts_inside_character(right[stop]):
                stop += 1
            boundary_ids = _to_list_array(
                [np.concatenate([left[start:], right[:stop]])]
            )
            [window] = self.encode(self.decode(boundary_ids))
            left_matches = np.array_equal(window[:margin], left[start:][:margin])
            right_matches = np.array_equal(window[-margin:], right[:stop][-margin:])
            if (left_matches or start == 0) and (right_matches or stop == len(right)):
                return np.concatenate([left[:start], window, right[stop:]])
            margin *= 2

    def _starts_inside_character(self, token_id: int) -> bool:
        return self._bytes[token_id].as_py()[0] & 0xC0 == 0x80


def _split_into_leaves(text: Column, leaf_chars: int) -> Column:
    """Split text into leaves, halving the leaf size until it is at most ``leaf_chars``."""
    depth = ceil(log2(length(text) / leaf_chars))
    leaf_size = ceil(length(text) / F.pow(lit(2), depth))
    return regexp_extract_all(text, format_string("(?s).{1,%d}+", leaf_size), 0)


def _to_list_array(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int32), *ids])
    )


def _to_binary_array(ids: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [sequence.astype(_ID_TYPE).tobytes() for sequence in ids], pa.binary()
    )


def _concat_binary_lists(lists: pa.Array) -> list[bytes]:
    return pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).to_pylist()
