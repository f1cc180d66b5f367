"""Column expressions for finding and decoding an email's CSV attachment."""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    is_valid_utf8,
    lit,
    lower,
    nullifzero,
    substr,
    substring,
    try_validate_utf8,
    when,
    zip_with,
)


def is_csv_part(content_type: Column, filename: Column) -> Column:
    """Check whether a MIME part has a CSV content type or file extension. Never returns null."""
    has_csv_extension = lower(filename).endswith(".csv")
    return coalesce((content_type == "text/csv") | has_csv_extension, lit(False))


def has_csv_part(parts: Column) -> Column:
    """Check whether any MIME part is CSV. Never returns null."""
    return array_contains(_csv_flags(parts), True).eqNullSafe(True)


def first_csv_index(parts: Column) -> Column:
    """Return the zero-based index of the first CSV part, or null if there is none."""
    return (nullifzero(array_position(_csv_flags(parts), True)) - 1).cast("int")


def has_bom(payload: Column) -> Column:
    """Check whether the payload starts with a UTF-8 byte order mark (BOM)."""
    return substring(payload, 1, len(BOM_UTF8)) == lit(BOM_UTF8)


def is_utf8(payload: Column) -> Column:
    """Check whether the entire payload is valid UTF-8."""
    return is_valid_utf8(payload.cast("string"))


def decode(payload: Column) -> Column:
    """Decode the payload as strict UTF-8, stripping one leading BOM. Returns null if invalid."""
    start = when(has_bom(payload), len(BOM_UTF8) + 1).otherwise(1)
    return try_validate_utf8(substr(payload, start).cast("string"))


def report_status(payload: Column) -> Column:
    """Return ``ok`` for a valid report, otherwise its first validation failure."""
    return (
        when(payload.isNull(), "no_csv")
        .when(~is_utf8(payload), "bad_encoding")
        .when(payload.isin(b"", BOM_UTF8), "empty_csv")
        .otherwise("ok")
    )


def _csv_flags(parts: Column) -> Column:
    # Extract each field separately so nested schema pruning can skip reading the payloads.
    return zip_with(parts["content_type"], parts["filename"], is_csv_part)
