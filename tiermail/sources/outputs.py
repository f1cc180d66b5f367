"""Access to the tables and files in a job's output directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tiermail.sources.scratch import new_scratch_path
from tiermail.sources.stored import (
    DatePartitionedTable,
    KeyedTable,
    StoredTable,
    VersionedOutput,
)

# All sync jobs publish under this name, so triage can read the output of any of them.
LISTS_TABLE = "lists"
# Mail already processed by a sync.
LEDGER_TABLE = "retired_mail"
# Feed records that no job could process.
FEED_QUARANTINE_TABLE = "feed_quarantine"


class Outputs:
    """Named outputs under one directory, which multiple jobs may share."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def progress(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return self.path(f"_progress/{job_name}")

    def files(self, name: str) -> VersionedOutput:
        """Return a versioned non-table output, such as CSV files or a model."""
        return VersionedOutput(self.spark, self.path(name))

    def table(self, name: str) -> StoredTable:
        """Return a table that supports overwrites and appends."""
        return StoredTable(self.spark, self.path(name))

    def keyed_table(self, name: str, *keys: str) -> KeyedTable:
        """Return a table that supports upserts on the given key columns."""
        return KeyedTable(self.spark, self.path(name), keys)

    def dated_table(self, name: str, date_column: str) -> DatePartitionedTable:
        """Return a table whose date partitions are rebuilt independently."""
        return DatePartitionedTable(self.spark, self.path(name), date_column)
