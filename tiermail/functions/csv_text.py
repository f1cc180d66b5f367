"""Column expressions for parsing CSV text stored in a column.

Spark's CSV reader takes files and ``from_csv`` takes a single record, so neither can split a string
with quoted line breaks into records. This module uses regular expressions instead. All quantifiers
are possessive, so matching runs in linear time and constant stack space for any field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    when,
)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
# A quote is special only at the start of a field. An unclosed quote consumes the rest of the input.
_QUOTED = rf'"{_INSIDE_QUOTES}"?+'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, preserving order and skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_field(record: Column) -> Column:
    """Return the first field of a record, unquoted and otherwise unchanged."""
    inside_quotes = regexp_extract(record, rf'^"({_INSIDE_QUOTES})', 1)
    after_quotes = regexp_extract(record, rf"^{_QUOTED}([^,]*+)", 1)
    unquoted = concat(replace(inside_quotes, lit('""'), lit('"')), after_quotes)
    return when(record.startswith('"'), unquoted).otherwise(
        substring_index(record, ",", 1)
    )


def field_count(record: Column) -> Column:
    """Count the fields in a record."""
    num_fields = regexp_count(concat(lit(","), record), lit(f",{_FIELD}"))
    return when(record.contains(","), num_fields).when(record.isNotNull(), 1)
