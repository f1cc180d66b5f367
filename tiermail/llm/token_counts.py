"""Exact token counts using a map-side, two-tier lookup.

A text's token count is the sum of the token lengths of its pre-tokens. The first tier is a
broadcast hash table of lengths for the corpus's most frequent pre-tokens. Misses are encoded and
stored in a worker-local cache. Neither building the table nor counting requires a shuffle.
"""

from collections.abc import Iterator, Mapping
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tiermail.errors import InputError
from tiermail.llm.columns import valid_utf8_text
from tiermail.llm.tokenizer import ByteBpe, lookup_pretokens, read_tokenizer_json
from tiermail.llm.workers import (
    MAX_CACHE_KEY_CHARS,
    BoundedCache,
    WorkerSingleton,
    iter_slices,
)

TABLE_ENTRIES = 32_768
MAX_TABLE_ENTRIES = 1_000_000
# Maximum number of tasks that can emit the same pre-token as a lookup table candidate.
CANDIDATE_TASKS = 8


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    table: Mapping[str, int] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each untruncated text.

    Special tokens in the text are counted, but none are added. ``table`` is the output of
    ``build_token_length_table`` for the same tokenizer. Passing it saves a scan of the documents.
    It can be built from any corpus, since it affects only performance, not the counts.

    Null or empty text has 0 tokens. Preserves all rows, including duplicates, and other columns.
    """
    spark = docs.sparkSession
    if table is None:
        table = build_token_length_table(docs, tokenizer_file, text_column=text_column)
    if len(table) > MAX_TABLE_ENTRIES:
        raise InputError(
            f"A table of over {MAX_TABLE_ENTRIES:,} pre-tokens is not broadcast"
        )
    lookup = WorkerSingleton(
        spark,
        _TokenLengthLookup,
        read_tokenizer_json(spark, tokenizer_file),
        dict(table),
    )

    @arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches, pc.binary_length):
            yield pa.array(lookup.get().count(texts.to_pylist()))

    return docs.withColumn("n_tokens", token_count(valid_utf8_text(text_column)))


def build_token_length_table(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    entries: int = TABLE_ENTRIES,
    text_column: str = "text",
) -> dict[str, int]:
    """Return the token lengths of up to ``entries`` short, frequent pre-tokens in a corpus.

    Each task keeps a bounded frequency summary of its texts. Pre-tokens are hashed into buckets,
    and each task emits only the top candidates in its assigned bucket, so about
    ``CANDIDATE_TASKS * entries`` rows are collected regardless of the number of tasks. An empty
    corpus produces an empty table.
    """
    spark = docs.sparkSession
    tokenizer = WorkerSingleton(
        spark, ByteBpe, read_tokenizer_json(spark, tokenizer_file)
    )
    texts = docs.select(valid_utf8_text(text_column))
    num_buckets = max(1, ceil(texts.rdd.getNumPartitions() / CANDIDATE_TASKS))
    entries_per_task = ceil(entries / num_buckets)

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer.get()
        bucket = TaskContext.get().partitionId() % num_buckets
        summary = _count_frequent_pretokens(
            bpe, (batch.column(0) for batch in batches), entries
        ).to_pylist()
        cacheable_rows = (
            row for row in summary if len(row["piece"]) <= MAX_CACHE_KEY_CHARS
        )
        bucket_rows = [
            row
            for row in cacheable_rows
            if crc32(row["piece"].encode()) % num_buckets == bucket
        ]
        rows = [
            {"length": len(bpe.ids(row["piece"])), **row}
            for row in bucket_rows[:entries_per_task]
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    candidates = texts.mapInArrow(
        select_candidates, "length bigint, piece string, count bigint"
    ).toArrow()
    top_pretokens = _top_k_by_count(candidates, entries)
    return dict(
        zip(top_pretokens["piece"].to_pylist(), top_pretokens["length"].to_pylist())
    )


class _TokenLengthLookup(dict):
    """Broadcast lookup table that falls back to a worker-local cache on a miss."""

    def __init__(self, tokenizer_json: str, table: dict[str, int]) -> None:
        super().__init__(table)
        self._tokenizer = tokenizer = ByteBpe(tokenizer_json)
        self._cache = BoundedCache(lambda piece: len(tokenizer.ids(piece)))

    def __missing__(self, piece: str) -> int:
        return self._cache[piece]

    def count(self, texts: list[str]) -> np.ndarray:
        lengths = lookup_pretokens(self._tokenizer.pretokens(texts), self, pa.int64())
        prefix_sums = np.append(0, np.cumsum(lengths.values.to_numpy()))
        return np.diff(prefix_sums[lengths.offsets.to_numpy()])


def _count_frequent_pretokens(
    bpe: ByteBpe, batches: Iterator[pa.Array], entries: int
) -> pa.Table:
    """Return the top ``(piece, count)`` rows, counting a piece only in slices where it repeats."""
    summary = pa.schema({"piece": pa.large_string(), "count": pa.int64()}).empty_table()
    for texts in iter_slices(batches, pc.binary_length):
        value_counts = bpe.pretokens(texts.to_pylist()).values.value_counts().flatten()
        slice_counts = pa.table(value_counts, schema=summary.schema)
        summary = pa.concat_tables(
            [summary, slice_counts.filter(pc.greater(slice_counts["count"], 1))]
        )
        if summary.num_rows > 8 * entries:
            summary = _top_k_by_count(summary, 2 * entries)
    return _top_k_by_count(summary, entries)


def _top_k_by_count(counts: pa.Table, entries: int) -> pa.Table:
    """Sum the last column, ``count``, grouped by the others, and keep the top ``entries`` rows."""
    keys = counts.column_names[:-1]
    totals = counts.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    top_k = totals.sort_by([("count_sum", "descending")]).slice(0, entries)
    return top_k.select([*keys, "count_sum"]).rename_columns(counts.column_names)
