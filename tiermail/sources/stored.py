"""Versioned Parquet tables supporting overwrite, append, upsert and date partition rebuilds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tiermail.functions.clock import TimeRange
from tiermail.operators.nights import InputSummary
from tiermail.sources.files import Folder
from tiermail.sources.versions import Part, Version, VersionedOutput

# Number of parts compacted into one, which keeps reads efficient as appends accumulate.
PARTS_PER_MERGE = 16
# Maximum date partitions per commit, so that a long rebuild can be resumed.
DATES_PER_COMMIT = 31


class StoredTable(VersionedOutput):
    """A versioned Parquet table. Each write returns the updated table contents."""

    def create(self, schema: str, notes: dict | None = None) -> None:
        """Create an empty table if it does not exist, so it can be read immediately."""
        if not self.exists():
            self._commit(
                Version(
                    1, [], StructType.fromDDL(schema).jsonValue(), notes=notes or {}
                )
            )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the current snapshot (merged for a ``KeyedTable``) or a given version's raw rows."""
        if version is None:
            version = self.current()
            if keys := version.notes.get("keys"):
                return KeyedTable(self.spark, self.path, keys).read()
        paths = self._paths(version)
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def read_if_any(self) -> DataFrame | None:
        """Read the current version, or return None if nothing has been committed."""
        version = self.current()
        return self.read(version) if version.number else None

    def read_near(self, span: TimeRange) -> DataFrame:
        """Read the parts that may overlap ``span``, pruning the rest before file listing."""
        return self.read(_prune_parts(self.current(), span))

    def read_last_write(self) -> DataFrame:
        """Read the most recently written part."""
        version = self.current()
        return self.read(replace(version, parts=version.parts[-1:]))

    def replace(
        self, df: DataFrame, label: str | None = None, notes: dict | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``, even if ``df`` is empty."""
        version = self.current()
        if not version.is_labelled(label):
            version = self._add(
                df, Version(version.number, label=label, notes=notes or {})
            )
        return self.read(version)

    def append(
        self, df: DataFrame, label: str | None = None, span: TimeRange | None = None
    ) -> DataFrame:
        """Append rows. ``span`` is their time range, which ``read_near`` uses for pruning."""
        version = self.current()
        if not version.is_labelled(label):
            base = replace(self._merge_small_parts(version), label=label)
            version = self._add(df, base, span=span and span.iso())
        return self.read(version)

    def append_new(
        self,
        df: DataFrame,
        key: str,
        label: str | None = None,
        span: TimeRange | None = None,
    ) -> DataFrame:
        """Append only the rows whose key is not already in the table."""
        return self.append(self.unseen(df, key, span), label, span)

    def unseen(
        self, df: DataFrame, key: str, span: TimeRange | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        If each key always has the same timestamp, pass the rows' ``span`` to prune the lookup.
        """
        version = _prune_parts(self.current(), span) if span else self.current()
        if not version.parts:
            return df
        return df.join(self.read(version).select(key), key, "left_anti").select(
            df.columns
        )

    def _add(self, df: DataFrame, base: Version, **part_metadata) -> Version:
        part = Part(base.next_folder(), **part_metadata)
        df.write.parquet(f"{self.path}/{part.folder}")
        parts = [*base.parts, part]
        schema = df.schema.jsonValue()
        return self._commit(
            replace(base, number=base.number + 1, parts=parts, schema=schema)
        )

    def _merge_small_parts(self, version: Version) -> Version:
        """Compact only parts at the same compaction level, so a row is rewritten O(log n) times.

        The first part, usually the initial bulk load, is excluded.
        """
        while True:
            retained, tail = (
                version.parts[:-PARTS_PER_MERGE],
                version.parts[-PARTS_PER_MERGE:],
            )
            if not retained or tail[0].merges != tail[-1].merges:
                return version
            spans = [part.span for part in tail]
            span = [min(map(min, spans)), max(map(max, spans))] if all(spans) else None
            df = self.read(replace(version, parts=tail))
            base = replace(version, parts=retained)
            version = self._add(df, base, span=span, merges=tail[0].merges + 1)


class KeyedTable:
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Reads merge the changes into the base part with an anti join, which avoids shuffling the base
    while the changes are small. Once the changes outgrow the base, the table is fully compacted.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self._writes = StoredTable(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._writes.exists()

    def create(self, schema: str) -> None:
        """Create an empty table if it does not exist, so it can be read immediately."""
        self._writes.create(
            f"{schema}, _deleted BOOLEAN, _revision INT", {"keys": self.keys}
        )

    def read(self, row_filter: Column | Callable | None = None) -> DataFrame:
        """Read the current snapshot.

        ``row_filter``, a predicate or a DataFrame filter function, is applied to the scan before
        changes are merged. If it matches a row, it must match every later revision of that key.
        """
        return self._current_writes(row_filter).drop("_revision", "_deleted")

    def replace(self, df: DataFrame, **notes: str) -> None:
        """Overwrite the table with ``df``. The ``notes`` persist until the next overwrite."""
        metadata_columns = {"_deleted": lit(False), "_revision": lit(0)}
        self._writes.replace(
            df.withColumns(metadata_columns), notes={**notes, "keys": self.keys}
        )

    def upsert(
        self, df: DataFrame, label: str | None = None, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the rows in ``deleted``. Keys must be unique across both."""
        version = self._writes.current()
        changes_df = df.withColumn("_deleted", lit(False))
        if deleted is not None:
            changes_df = changes_df.unionByName(
                deleted.withColumn("_deleted", lit(True))
            )
        changes_df = changes_df.withColumn("_revision", lit(version.number))
        if self._is_mostly_changes(version):
            self._writes.replace(
                self._apply(changes_df, self._current_writes()), label, version.notes
            )
        else:
            self._writes.append(changes_df, label)

    def _is_mostly_changes(self, version: Version) -> bool:
        if len(version.parts) < PARTS_PER_MERGE:
            return False
        spark = self._writes.spark
        path = self._writes.path
        base_size, *change_sizes = (
            Folder(spark, f"{path}/{part.folder}").size() for part in version.parts
        )
        return sum(change_sizes) >= base_size

    def _current_writes(self, row_filter: Column | Callable | None = None) -> DataFrame:
        version = self._writes.current()

        def read_parts(parts: list[Part]) -> DataFrame:
            df = self._writes.read(replace(version, parts=parts))
            if isinstance(row_filter, Column):
                return df.filter(row_filter)
            return row_filter(df) if row_filter else df

        base_df = read_parts(version.parts[:1]).filter(~col("_deleted"))
        if len(version.parts) <= 1:
            return base_df
        changes_df = read_parts(version.parts[1:])
        if len(version.parts) > 2 or version.parts[1].merges:
            row_num = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("_revision"))
            )
            changes_df = (
                changes_df.withColumn("_age", row_num)
                .filter(col("_age") == 1)
                .drop("_age")
            )
        return self._apply(changes_df, base_df)

    def _apply(self, changes_df: DataFrame, base_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(
            changes_df.select(self.keys), self.keys, "left_anti"
        )
        return unchanged_df.select(base_df.columns).unionByName(
            changes_df.filter(~col("_deleted"))
        )


class DatePartitionedTable(StoredTable):
    """A date-partitioned table whose partitions are rebuilt independently."""

    def __init__(self, spark: SparkSession, path: str, column: str) -> None:
        super().__init__(spark, path)
        self.column = column

    def refresh(
        self,
        summaries: Mapping[date, InputSummary],
        build_partitions: Callable[[list[date]], DataFrame],
        redo: Sequence[date] = (),
    ) -> None:
        """Overwrite only the stale date partitions, even if their rebuilt result is empty.

        ``summaries`` describes the input by date. ``build_partitions`` returns the rows for the
        given dates.
        """
        version = self.current()
        stale_dates = find_stale_dates(version, summaries, redo)
        while stale_dates or not version.number:
            dates = stale_dates[:DATES_PER_COMMIT]
            stale_dates = stale_dates[DATES_PER_COMMIT:]
            notes = build_date_metadata(version, summaries, dates, redo)
            version = self._replace_dates(
                version, dates, build_partitions(dates), notes
            )

    def read_dates(self, dates: Iterable[date]) -> DataFrame:
        """Read the partitions for the given dates."""
        version = self.current()
        requested_dates = set(map(date.isoformat, dates))
        parts = [part for part in version.parts if part.span[0] in requested_dates]
        return self.read(replace(version, parts=parts))

    def _replace_dates(
        self, version: Version, dates: list[date], df: DataFrame, notes: dict
    ) -> Version:
        folder = version.next_folder()
        target_path = f"{self.path}/{folder}"
        df.withColumn("date", col(self.column)).write.partitionBy("date").parquet(
            target_path
        )
        rebuilt_dates = set(map(date.isoformat, dates))
        parts = [part for part in version.parts if part.span[0] not in rebuilt_dates]
        for name in Folder(self.spark, target_path).names():
            parts.append(Part(f"{folder}/{name}", [name.removeprefix("date=")] * 2))
        schema = df.schema.jsonValue()
        return self._commit(Version(version.number + 1, parts, schema, notes=notes))


def find_stale_dates(
    version: Version, summaries: Mapping[date, InputSummary], redo: Sequence[date] = ()
) -> list[date]:
    """Return the input dates that are new or changed since ``version``, or listed in ``redo``."""
    changed_dates = (
        day
        for day, summary in summaries.items()
        if _get_recorded_summary(version, day).digest != summary.digest
    )
    return sorted({*changed_dates, *(day for day in redo if day in summaries)})


def find_late_arrival_dates(
    version: Version, summaries: Mapping[date, InputSummary], redo: Sequence[date] = ()
) -> list[date]:
    """Return the dates whose input contains only late-arriving rows to add to existing data.

    A date with more than half its recorded row count is treated as a full, possibly corrected,
    export instead, as is any date in ``redo``.
    """
    late_dates = (
        day
        for day, summary in summaries.items()
        if 2 * summary.rows <= _get_recorded_summary(version, day).rows
    )
    return sorted({*late_dates} - {*redo})


def build_date_metadata(
    version: Version,
    summaries: Mapping[date, InputSummary],
    dates: Iterable[date],
    redo: Sequence[date],
) -> dict:
    """Build the next version's ``notes``, recording the input for ``dates`` as processed."""
    notes = dict(version.notes)
    late_dates = find_late_arrival_dates(version, summaries, redo)
    for day in dates:
        full_summary = (
            _get_recorded_summary(version, day) if day in late_dates else summaries[day]
        )
        notes[day.isoformat()] = [full_summary.rows, summaries[day].digest]
    return notes


def get_processed_dates(version: Version) -> list[date]:
    """Return the sorted dates whose input has been processed as of ``version``."""
    return sorted(map(date.fromisoformat, version.notes))


def _get_recorded_summary(version: Version, day: date) -> InputSummary:
    entry = version.notes.get(day.isoformat(), 0)
    # Legacy metadata stores only the row count.
    return InputSummary(entry, "") if isinstance(entry, int) else InputSummary(*entry)


def _prune_parts(version: Version, span: TimeRange) -> Version:
    start, end = span.iso()
    parts = [
        part
        for part in version.parts
        if not part.span or (part.span[0] <= end and start <= part.span[1])
    ]
    return replace(version, parts=parts)
