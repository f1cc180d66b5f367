"""Generic column helpers that are independent of data type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, xxhash64


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it to handle dots and backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def aggregate_checksum(*columns: str) -> Column:
    """Return an aggregate checksum of the given columns that is independent of row order."""
    # xxhash64 skips nulls, so hash null flags too to detect a value shifting between columns.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return concat_ws("", F.sum(row_hash.cast("decimal(20, 0)")))
