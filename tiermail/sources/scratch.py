"""Scratch storage for intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiermail.errors import InputError

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    base_dir = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise InputError(
                f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors can reach"
            )
        base_dir = _local_temp_dir()
    return f"{base_dir.rstrip('/')}/tiermail/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage, gives downstream readers a stable snapshot and provides the optimizer
    with size statistics.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for a ``with`` block, keeping lineage to recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tiermail-")
