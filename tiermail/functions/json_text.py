"""Strict JSON validation that Spark's lenient parsers do not provide."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    length,
    lit,
    substr,
    to_json,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def is_json_object(doc: Column) -> Column:
    """Return whether a string is exactly one complete JSON object. Never null.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the
    string is wrapped in an array, followed by a sentinel derived from its own hash. The sentinel
    parses as the second and last element only if the string was a single complete value.
    """
    sentinel = xxhash64(doc)
    wrapped = concat(
        lit("["), doc, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(wrapped, "ARRAY<STRUCT<_seal: BIGINT>>", STRICT_JSON_OPTIONS)[
        "_seal"
    ]
    is_single_value = F.slice(parsed, 2, 2) == array(sentinel)
    return coalesce(doc.rlike(r"^[ \t\r\n]*+\{") & is_single_value, lit(False))


def parse_iso_timestamp(text: Column) -> Column:
    """A real time written like ``2025-03-17T08:00:00``; null for anything else."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def to_json_string(value: Column) -> Column:
    """Serialize a string as a quoted and escaped JSON literal."""
    json_array = to_json(array(value))
    return substr(json_array, lit(2), length(json_array) - 2)
