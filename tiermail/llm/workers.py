"""Bounded batches and caches for the Python workers on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Built = TypeVar("Built")

SLICE_SIZE = 2**21
CACHE_ENTRIES = 250_000
MAX_CACHE_KEY_CHARS = 64


class WorkerSingleton(Generic[Built]):
    """An object built lazily from broadcast data, once per worker process.

    The instance is cached in the worker's copy of the broadcast, so it is reused across tasks.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[..., Built], *data: Any
    ) -> None:
        self._build = build
        self._broadcast = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Built:
        """Return this worker's instance, building it on first use."""
        state = self._broadcast.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]


class BoundedCache(dict):
    """Memoization cache for short string keys that is cleared when it reaches capacity."""

    def __init__(self, compute: Callable[[str], Any]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> Any:
        value = self._compute(key)
        if len(key) <= MAX_CACHE_KEY_CHARS:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


def iter_slices(
    arrays: Iterable[pa.Array], size_fn: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.Array]:
    """Split batches into slices whose total size is at most ``SLICE_SIZE`` plus one row."""
    for array in arrays:
        cumulative_sizes = np.cumsum(
            size_fn(array).fill_null(0).to_numpy(), dtype=np.int64
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(cumulative_sizes // SLICE_SIZE)) + 1),
            len(array),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield array.slice(start, stop - start)
