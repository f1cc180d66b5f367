"""Fuzzy matching of senders to list entries, using equi-joins and grouping."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    shiftright,
    struct,
    substr,
    xxhash64,
)

from tiermail.functions.addresses import split_address_tokens, strip_plus_tag
from tiermail.operators.joins import MAX_BROADCAST_KEYS, lookup_join
from tiermail.sources.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Strings that match outside a window are compared as one group. This caps its total window width.
MAX_GROUP_CHARS = 250_000
# Base of the polynomial hash. Any large odd number works.
_HASH_BASE = 0x9E3779B97F4A7C15


def find_alias_matches(senders: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each ``sender`` to every ``entry`` containing the same mailbox, ignoring plus tags."""
    tokens = entries.withColumn("piece", explode(split_address_tokens(col("entry"))))
    entry_mailboxes = tokens.withColumn("mailbox", strip_plus_tag(col("piece"))).drop(
        "piece"
    )
    sender_mailboxes = senders.withColumn("mailbox", strip_plus_tag(col("sender")))
    return lookup_join(
        sender_mailboxes, entry_mailboxes.distinct(), "mailbox", "inner"
    ).drop("mailbox")


def find_one_edit_matches(senders: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each distinct ``sender`` to every distinct ``entry`` at an edit distance of exactly 1.

    Two strings are one edit apart only if they become equal after deleting a character from one,
    or from both at the same position. Shuffling these deletion variants would take one row per
    character. Since an edit in one half of a string leaves the other unchanged, the halves are
    shuffled instead, with the rest of the string as the blocking key, and variants are generated
    within each task. Variants are compared by hash, and the few candidate pairs are then verified
    against the strings. Both inputs are read several times.
    """
    windows = _build_initial_windows(senders, "sender").union(
        _build_initial_windows(entries, "entry")
    )
    window_text = substr(
        "text", col("head") + 1, col("width") - col("shorter").cast("int")
    )
    schema = ", ".join(
        f"{name}_hash BIGINT, {name}_first BIGINT, {name}_last BIGINT"
        for name in ("sender", "entry")
    )
    same_position = greatest("sender_first", "entry_first") <= least(
        "sender_last", "entry_last"
    )
    either_unmodified = least("sender_first", "entry_first") == 0
    candidates = (
        _split_large_groups(windows)
        .select(
            "group", "is_sender", "owner", "shorter", "head", window_text.alias("text")
        )
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(_match_variants, schema)
        .filter(same_position | either_unmodified)
    )
    return (
        candidates.join(
            senders.withColumn("sender_hash", xxhash64("sender")), "sender_hash"
        )
        .join(entries.withColumn("entry_hash", xxhash64("entry")), "entry_hash")
        .filter(
            (_matched_variant("sender") == _matched_variant("entry"))
            & (col("sender") != col("entry"))
        )
        .select(*senders.columns, *entries.columns)
        # An edit in a run of repeated characters matches in every window that overlaps the run.
        .dropDuplicates(["sender", "entry"])
    )


def _matched_variant(name: str) -> Column:
    """Rebuild the matched variant. Comparing variants is linear; ``levenshtein`` is quadratic."""
    position = col(f"{name}_first").cast("int")
    return concat(left(name, position - 1), substr(name, position + 1))


def _build_initial_windows(df: DataFrame, name: str) -> DataFrame:
    """Represent each string as a window of ``width`` characters, ``head`` before, ``tail`` after.

    Each string is emitted twice: once to have a character deleted, and once as the ``shorter`` of
    a pair, with a window one character wider.
    """
    texts = df.select(
        lit(name == "sender").alias("is_sender"),
        xxhash64(name).alias("owner"),
        col(name).alias("text"),
        explode(lit([False, True])).alias("shorter"),
    )
    width = length("text") + col("shorter").cast("int")
    return texts.withColumns({"head": lit(0), "width": width, "tail": lit(0)})


def _split_large_groups(windows: DataFrame) -> DataFrame:
    """Bisect all windows, then keep bisecting those in oversized groups, such as a common domain's.

    Single-character windows need no splitting: their groups have at most one string per character.
    """
    completed = []
    while True:
        windows = _bisect_windows(windows)
        sizes = (
            windows.filter("width > 1")
            .groupBy("group")
            .agg(F.sum("width").alias("chars"))
        )
        oversized = materialize(sizes.filter(col("chars") > MAX_GROUP_CHARS), "crowded")
        if not (num_oversized := oversized.count()):
            return reduce(DataFrame.unionByName, completed, windows)
        right = (
            broadcast(oversized) if num_oversized <= MAX_BROADCAST_KEYS else oversized
        )
        completed.append(windows.join(right, "group", "left_anti"))
        windows = windows.join(right, "group", "left_semi")


def _bisect_windows(windows: DataFrame) -> DataFrame:
    """Split each window in half. Strings that are identical outside a half share its ``group``."""
    head = col("head")
    width = col("width")
    tail = col("tail")
    left_width = shiftright(width, 1)
    right_width = width - left_width
    halves = array(
        struct(head, left_width.alias("width"), (tail + right_width).alias("tail")),
        struct((head + left_width).alias("head"), right_width.alias("width"), tail),
    )
    return (
        windows.select("is_sender", "owner", "text", "shorter", inline(halves))
        .filter(width > 0)
        .withColumn(
            "group", xxhash64(head, width, left("text", head), F.right("text", tail))
        )
    )


def _match_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the sender and entry pairs in each group that share a variant hash."""
    for windows in _rebatch_by_group(batches):
        groups = windows["group"].to_numpy()
        is_sender = windows["is_sender"].to_numpy()
        has_both_sides = np.isin(
            groups, np.intersect1d(groups[is_sender], groups[~is_sender])
        )
        sender_keys, senders = _hash_variants(
            windows.filter(has_both_sides & is_sender), "sender"
        )
        entry_keys, entries = _hash_variants(
            windows.filter(has_both_sides & ~is_sender), "entry"
        )
        sort_idx = entry_keys.argsort()
        entry_keys = entry_keys[sort_idx]
        sender_idx = np.arange(len(sender_keys))
        cursors = entry_keys.searchsorted(sender_keys)
        # Emit one match per variant per iteration, so batches stay small however many there are.
        while len(sender_idx := sender_idx[cursors[sender_idx] < len(entry_keys)]):
            sender_idx = sender_idx[
                entry_keys[cursors[sender_idx]] == sender_keys[sender_idx]
            ]
            columns = (
                senders.take(sender_idx).columns
                + entries.take(sort_idx[cursors[sender_idx]]).columns
            )
            yield pa.record_batch(columns, senders.schema.names + entries.schema.names)
            cursors[sender_idx] += 1


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``group`` so that no group spans a batch boundary."""
    buffer = []
    for batch in filter(len, batches):
        groups = batch["group"].to_numpy()
        if last_group_start := groups.searchsorted(groups[-1]):
            buffer.append(batch[:last_group_start])
        if buffer and buffer[-1]["group"][-1].as_py() != groups[-1]:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _hash_variants(windows: pa.Table, name: str) -> tuple[np.ndarray, pa.RecordBatch]:
    """Hash each window's single-deletion variants, or the unmodified window if it is ``shorter``.

    Deleting any character in a run of repeated characters gives the same variant, so each run
    yields one hash, and one row with the source string's hash and the run's ``first`` and ``last``
    position in that string. Positions are 1-based, and 0 means no deletion. Prefix sums hash all
    variants of a window in linear time; building substrings would be quadratic.
    """
    texts = windows["text"].to_pylist()
    groups, source_hashes, heads, is_shorter = (
        windows[column].to_numpy() for column in ("group", "owner", "head", "shorter")
    )
    lengths = np.fromiter(map(len, texts), np.int64)
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    ends = lengths.cumsum()
    char_to_text = np.repeat(np.arange(len(texts)), lengths)
    starts = ends - lengths
    positions = np.arange(len(chars)) - starts[char_to_text] + 1

    # All arithmetic wraps around at 2**64.
    powers = np.full(lengths.max(initial=0) + 1, _HASH_BASE, np.uint64).cumprod()
    sums = np.insert(((chars + 1) * powers[positions]).cumsum(), 0, 0)
    shorter_idx = np.flatnonzero(is_shorter)
    full_hashes = (sums[ends[shorter_idx]] - sums[starts[shorter_idx]]) * _HASH_BASE
    zeros = np.zeros_like(shorter_idx)

    run_starts = np.flatnonzero((positions == 1) | (chars != np.roll(chars, 1)))
    is_deletable = ~is_shorter[char_to_text[run_starts]]
    del_idx = run_starts[is_deletable]
    run_lengths = np.diff(run_starts, append=len(chars))[is_deletable]
    text_idx = char_to_text[del_idx]
    first_positions = heads[text_idx] + positions[del_idx]
    # Characters after the deletion shift left by one, so they have one less factor of the base.
    variant_hashes = (sums[del_idx] - sums[starts[text_idx]]) * _HASH_BASE + (
        sums[ends[text_idx]] - sums[del_idx + 1]
    )

    window_idx = np.append(shorter_idx, text_idx)
    metadata = {
        f"{name}_hash": source_hashes[window_idx],
        f"{name}_first": np.append(zeros, first_positions),
        f"{name}_last": np.append(zeros, first_positions + run_lengths - 1),
    }
    return np.append(full_hashes, variant_hashes).view(np.int64) + groups[
        window_idx
    ], pa.record_batch(metadata)
