"""Find all pairs of 64-bit fingerprints within a Hamming distance using pivot filtering.

Each fingerprint is mapped to its distances from fixed reference fingerprints, the pivots. By the
triangle inequality, two fingerprints within ``r`` bits differ by at most ``r`` in each of these
coordinates. Pairs with a larger difference are pruned; the remaining candidates are verified.

Nearly all pairs are pruned without being generated. Splitting a coordinate into low and high sides
that overlap by ``r`` never separates a matching pair. Spark splits on the first coordinates to
partition the table into cells, and each task keeps splitting until only small blocks remain. For
``r = 2`` a fifth of the rows fall on both sides of a split, so the work grows as ``n ** 1.36``.
"""

from collections.abc import Iterator
from hashlib import sha256
from math import ceil, comb, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from tiermail.errors import InputError
from tiermail.llm.columns import index_range
from tiermail.operators.joins import lookup_join, get_shuffle_partitions
from tiermail.sources.scratch import materialize

BITS = 64
MAX_DISTANCE = 4
# The pivots are rows of a Hadamard matrix, so the coordinates are uncorrelated. Arbitrary bits are
# inverted to keep the coordinates centred for fingerprints with few set bits.
_INVERSION_MASK = int.from_bytes(sha256(b"pivots").digest()[:8])
PIVOTS = np.array(
    [
        _INVERSION_MASK ^ sum((row & bit).bit_count() % 2 << bit for bit in range(BITS))
        for row in range(48)
    ],
    np.uint64,
)

# A task holds at most about twice this many fingerprints. Larger cells are compared in tiles.
CELL_ROWS = 100_000
# Blocks with at most this many pairs are compared without further splitting.
BLOCK_PAIRS = 2**16


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return the pairs ``a < b`` of ``fingerprint`` values within ``max_distance`` bits.

    The values must be distinct and non-null, and are scanned three times. The output may contain
    duplicate pairs. The distance bounds the number of matches per fingerprint: 2,080 for 2 bits.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise InputError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    num_splits = _cuts_for(fingerprints, max_distance, cell_rows)
    cells = _assign_cells(col("fingerprint"), num_splits, max_distance)
    assignments = fingerprints.select("fingerprint", explode(cells).alias("cell"))

    def find_tile_pairs(key: tuple, tile: pa.Table) -> pa.Table:
        values = tile["fingerprint"].to_numpy().view(np.uint64)
        sides = [values[tile["slice"].to_numpy() == salt.as_py()] for salt in key[1:]]
        pairs = np.hstack(
            [np.empty((2, 0), np.uint64), *iter_matching_pairs(*sides, max_distance)]
        )
        a, b = np.unique(np.sort(pairs.view(np.int64), axis=0), axis=1)
        return pa.table({"a": a, "b": b})

    tiles = _salt_skewed_cells(assignments, cell_rows).groupBy(
        "cell", "first", "second"
    )
    return tiles.applyInArrow(find_tile_pairs, "a bigint, b bigint")


def iter_matching_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield unequal (left, right) pairs within ``radius`` bits, as arrays of shape ``(2, n)``."""
    left_table = pivot_distances(left)
    right_table = pivot_distances(right)
    stack = [(np.arange(len(left)), np.arange(len(right)), len(PIVOTS))]
    while stack:
        left_idx, right_idx, unused_pivots = stack.pop()
        if not len(left_idx) or not len(right_idx):
            continue
        if unused_pivots and len(left_idx) * len(right_idx) > BLOCK_PAIRS:
            # Cells were split on the first coordinates, so the last ones are the most selective.
            masks = _split_at_mean(
                left_table[unused_pivots - 1, left_idx],
                right_table[unused_pivots - 1, right_idx],
                radius,
            )
            stack += [
                (left_idx[left_mask], right_idx[right_mask], unused_pivots - 1)
                for left_mask, right_mask in masks
            ]
            continue
        right_block = right_table[:, right_idx]
        for block_idx in np.array_split(
            left_idx, ceil(len(left_idx) * len(right_idx) / BLOCK_PAIRS / 16)
        ):
            rows, columns = _find_candidate_pairs(
                left_table[:, block_idx], right_block, radius
            )
            pairs = np.stack([left[block_idx[rows]], right[right_idx[columns]]])
            distances = np.bitwise_count(pairs[0] ^ pairs[1])
            yield pairs[:, (distances > 0) & (distances <= radius)]


def pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix, with a row per pivot and a column per fingerprint."""
    return np.stack([np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS]).view(
        np.int8
    )


def _split_at_mean(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple]:
    """Return mask pairs that split at the larger side's mean, padding the other by ``radius``."""
    if len(left) < len(right):
        return [masks[::-1] for masks in _split_at_mean(right, left, radius)]
    threshold = int(left.mean())
    return [
        (left <= threshold, right <= threshold + radius),
        (left > threshold, right > threshold - radius),
    ]


def _find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs whose largest coordinate difference is within the radius."""
    # The middle coordinates are split on last, so as a prefilter they leave few pairs to check.
    middle = len(PIVOTS) // 2
    max_diff = np.zeros((left.shape[1], right.shape[1]), np.int8)
    for pivot in range(middle, middle + 8):
        np.maximum(max_diff, np.abs(left[pivot, :, None] - right[pivot]), out=max_diff)
    rows, columns = np.nonzero(max_diff <= radius)
    within_radius = np.abs(left[:, rows] - right[:, columns]).max(axis=0) <= radius
    return rows[within_radius], columns[within_radius]


def _cuts_for(fingerprints: DataFrame, radius: int, cell_rows: int) -> int:
    """Return the split count needed for cells of half the size limit and several cells per task."""
    side_fraction = (
        sum(
            comb(BITS, distance)
            for distance in range(_split_threshold(radius) + 1, BITS + 1)
        )
        / 2**BITS
    )
    splits_for_size = log(max(1, 2 * fingerprints.count() / cell_rows)) / -log(
        side_fraction
    )
    return min(
        ceil(max(splits_for_size, log2(4 * get_shuffle_partitions(fingerprints)))),
        len(PIVOTS),
    )


def _split_threshold(radius: int) -> int:
    """Return the high side's exclusive lower bound; the low side extends ``radius`` beyond it."""
    return (BITS - 1 - radius) // 2


def _assign_cells(fingerprint: Column, num_splits: int, radius: int) -> Column:
    """Return a fingerprint's cell ids, in which each bit encodes the side of one split."""

    def split_cells(cells: Column, distance: Column) -> Column:
        low = transform(cells, lambda c: 2 * c)
        high = transform(cells, lambda c: 2 * c + 1)
        return (
            when(distance <= _split_threshold(radius), low)
            .when(distance > _split_threshold(radius) + radius, high)
            .otherwise(concat(low, high))
        )

    pivots = PIVOTS[:num_splits].view(np.int64).tolist()
    distances = array(*[bit_count(fingerprint.bitwiseXOR(pivot)) for pivot in pivots])
    return aggregate(distances, array(lit(0).cast("bigint")), split_cells)


def _salt_skewed_cells(assignments: DataFrame, cell_rows: int) -> DataFrame:
    """Salt oversized cells by hash and replicate each row to every salt pair that has its salt."""
    skewed_cells = assignments.groupBy("cell").count().filter(col("count") > cell_rows)
    with_counts = lookup_join(
        assignments, materialize(skewed_cells, "crowded"), "cell", counted_in="count"
    )
    num_salts = coalesce(F.ceil(col("count") / cell_rows), lit(1))
    salt = pmod(xxhash64("fingerprint"), num_salts).alias("slice")
    replicated = with_counts.select(
        "fingerprint", "cell", salt, explode(index_range(num_salts)).alias("other")
    )
    tile_keys = {"first": least("slice", "other"), "second": greatest("slice", "other")}
    return replicated.withColumns(tile_keys).drop("other")
