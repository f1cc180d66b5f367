"""Batch and streaming readers for a job's input tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tiermail.errors import InputError
from tiermail.functions.columns import aggregate_checksum, named
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources import schemas
from tiermail.sources.database import read_database_table
from tiermail.sources.files import Folder
from tiermail.sources.mime import read_mail_files
from tiermail.sources.outputs import LISTS_TABLE, Outputs
from tiermail.sources.stored import StoredTable
from tiermail.tiers import Tier, Tiers

# ``tiers`` and ``tier_codes`` are maintained manually and compiled into expressions. A table over
# this limit cannot be a real config table, so it is rejected rather than truncated.
MAX_SETTINGS_ROWS = 50_000
# By default, a file stream ignores files a week older than the latest, such as a restored backlog.
MAX_FILE_AGE = "3650000d"

log = logging.getLogger(__name__)


class Inputs:
    """Reader for input tables, each stored as a ``<name>.parquet`` file or directory."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.settings = settings

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read a table's current data from its configured source, using its declared schema.

        If ``columns`` are given, only those are required and returned.
        """
        settings = self.settings
        schema = _get_declared_schema(name, columns)
        if name == "list_entries" and settings.lists_dir:
            published_df = self._published().read().withColumnRenamed("email", "entry")
            return published_df.select(schema.names)
        if name == "inbox_mail" and settings.mail_dir:
            return read_mail_files(self.spark, settings.mail_dir).select(schema.names)
        if name in schemas.DATABASE_TABLES and (
            settings.database_url or settings.source_dir or settings.source_names
        ):
            return self._site_table(name, schema)
        df = self.spark.read.schema(schema).parquet(
            self._checked_files(name, schema).path
        )
        # Spark puts partition columns last, so restore the declared column order.
        return df if df.columns == schema.names else df.select(schema.names)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming file source."""
        schema = _get_declared_schema(name)
        source = self._checked_files(name, schema)
        reader = self.spark.readStream.schema(schema).options(
            maxBytesPerTrigger=self.settings.batch_bytes, maxFileAge=MAX_FILE_AGE
        )
        # The file source only accepts a single file if its path is a glob pattern.
        glob_pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.parquet(glob_pattern if source.is_file() else source.path)

    def version(self, name: str) -> str:
        """Return a fingerprint that changes when a table's files do, without opening them."""
        if name == "list_entries" and self.settings.lists_dir:
            return f"{self.settings.lists_dir} {self._published().current().number}"
        files_df = self.spark.read.load(
            self._files(name).path, "binaryFile", recursiveFileLookup=True
        )
        (checksum,) = files_df.agg(
            aggregate_checksum("path", "length", "modificationTime")
        ).first()
        return checksum

    @cached_property
    def tiers(self) -> Tiers:
        """The tiers, with subject, list ID and inactive rule overrides applied from settings."""
        base_tiers = [Tier(**row.asDict()) for row in self._settings_rows("tiers")]
        subjects = self.settings.subjects
        list_ids = self.settings.list_ids
        inactive = self.settings.inactive_rules
        tier_names = {tier.tier for tier in base_tiers}
        if unknown := {*subjects, *list_ids} - tier_names:
            raise InputError(
                f"The settings name unknown tiers: {', '.join(sorted(unknown))}"
            )
        if unknown := {*inactive} - tier_names:
            log.warning(
                "There is no rule to switch off for: %s", ", ".join(sorted(unknown))
            )
        return Tiers(
            replace(
                tier,
                subject=subjects.get(tier.tier, tier.subject),
                list_id_override=list_ids.get(tier.tier, tier.list_id_override),
                rule_active=tier.tier not in inactive,
            )
            for tier in base_tiers
        )

    @cached_property
    def tier_codes(self) -> dict[str, list[int]]:
        """Card codes from the ``tier_codes`` table, grouped by tier."""
        codes_by_tier: dict[str, list[int]] = {}
        for code_id, tier in sorted(self._settings_rows("tier_codes")):
            codes_by_tier.setdefault(tier, []).append(code_id)
        return codes_by_tier

    def _settings_rows(self, name: str) -> set[Row]:
        rows = self.table(name).take(MAX_SETTINGS_ROWS + 1)
        if len(rows) > MAX_SETTINGS_ROWS:
            raise InputError(
                f"The settings table {name} has over {MAX_SETTINGS_ROWS} rows"
            )
        return set(rows)

    def _published(self) -> StoredTable:
        return Outputs(self.spark, self.settings.lists_dir).table(LISTS_TABLE)

    def _site_table(self, name: str, schema: StructType) -> DataFrame:
        """Read a site's account table, renaming and casting columns to the declared schema."""
        settings = self.settings
        name_map = self.settings.source_names
        known = {*schemas.DATABASE_TABLES}
        known |= {
            f"{table}.{column}"
            for table in known
            for column in _get_declared_schema(table).names
        }
        if unknown := sorted({*name_map} - known):
            raise InputError(
                f"There is no account table or column {', '.join(unknown)} to rename"
            )

        table = name_map.get(name, name)
        columns = [name_map.get(f"{name}.{column}", column) for column in schema.names]
        if settings.database_url:
            source_df = read_database_table(
                self.spark, settings.database_url, table, columns
            )
        else:
            source_df = self.spark.read.parquet(
                self._files(table, settings.source_dir).path
            )
            schemas.require_columns(table, columns, source_df.columns)
        cast_exprs = [
            named(column).cast(field.dataType) for column, field in zip(columns, schema)
        ]
        return source_df.select(cast_exprs).toDF(*schema.names)

    def _files(self, name: str, folder: str | None = None) -> Folder:
        source = Folder(self.spark, f"{folder or self.folder}/{name}.parquet")
        if not source.exists():
            raise InputError(f"There is no table at {source.path}")
        return source

    def _checked_files(self, name: str, schema: StructType) -> Folder:
        """Return the table's location after validating that the required columns exist.

        Spark reads a missing column as nulls, which would silently empty the lists.
        """
        source = self._files(name)
        if source_columns := source.parquet_columns():
            schemas.require_columns(name, schema.names, source_columns)
        return source


def _get_declared_schema(name: str, columns: Sequence[str] = ()) -> StructType:
    schema = StructType.fromDDL(schemas.TABLE_SCHEMAS[name])
    return StructType([schema[column] for column in columns]) if columns else schema
