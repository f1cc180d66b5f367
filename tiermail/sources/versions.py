"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes before it writes, so a concurrent read or a crash can expose empty
lists. Here every write goes to a new directory of plain files, and a small JSON manifest in
``_versions`` then records which directories are current. Nothing is modified in place or deleted,
so failed writes are never visible and running readers keep a consistent snapshot. Each output
supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession

from tiermail.errors import StorageError
from tiermail.sources.files import Folder


@dataclass(frozen=True)
class Part:
    """One data directory of an output.

    Attributes:
        folder: Path relative to the output root.
        span: Minimum and maximum timestamp or date of its rows, in ISO format, if known.
        merges: Number of times its rows have been compacted with other parts.
    """

    folder: str
    span: list[str] | None = None
    merges: int = 0


@dataclass(frozen=True)
class Version:
    """A committed snapshot of an output. Version 0 means nothing has been committed yet.

    A write may carry a label, such as a run or batch ID, as an idempotency key. A write whose
    label matches the current version's is already committed and is skipped, so retries are safe.
    """

    number: int = 0
    parts: list[Part] = field(default_factory=list)
    schema: dict | None = None
    label: str | None = None
    notes: dict = field(default_factory=dict)

    def is_labelled(self, label: str | None) -> bool:
        """Return whether this version was committed with the given label."""
        return label is not None and label == self.label

    def next_folder(self) -> str:
        """Generate a unique directory name for the next version."""
        return f"v{self.number + 1:010d}-{uuid4().hex[:8]}"


class VersionedOutput:
    """A versioned output in any file format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = Folder(spark, f"{self.path}/_versions")

    def current(self) -> Version:
        """Return the latest committed version."""
        # Streaming commits are unbounded, so use exponential search instead of listing manifests.
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return Version()
        latest = (
            bisect(range(upper_bound), False, upper_bound // 2 + 1, key=self._is_free)
            - 1
        )
        manifest = json.loads(self._versions.read_text(_version_filename(latest)))
        return Version(
            **{**manifest, "parts": [Part(**part) for part in manifest["parts"]]}
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return not self._is_free(1)

    def location(self) -> str:
        """Return the path of the most recently committed directory."""
        return self._paths(self.current())[-1]

    def publish(self, write_fn: Callable[[str], None], label: str | None = None) -> str:
        """Replace the output with a new directory written by ``write_fn`` and return its path."""
        version = self.current()
        if not version.is_labelled(label):
            folder = version.next_folder()
            write_fn(f"{self.path}/{folder}")
            version = self._commit(
                Version(version.number + 1, [Part(folder)], label=label)
            )
        return self._paths(version)[-1]

    def superseded(self) -> list[str]:
        """List directories that are neither current nor being written, for retention cleanup."""
        version = self.current()
        active_dirs = {part.folder.partition("/")[0] for part in version.parts}
        next_prefix = version.next_folder().partition("-")[0]
        names = Folder(self.spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name not in active_dirs and name < next_prefix
        ]

    def _paths(self, version: Version) -> list[str]:
        if not version.number:
            raise StorageError(f"Nothing has been published to {self.path}")
        return [f"{self.path}/{part.folder}" for part in version.parts]

    def _is_free(self, version_number: int) -> bool:
        return not self._versions.has(_version_filename(version_number))

    def _commit(self, version: Version) -> Version:
        self._versions.create_text(
            _version_filename(version.number), json.dumps(asdict(version))
        )
        return version


def _version_filename(version_number: int) -> str:
    return f"{version_number:010d}.json"
