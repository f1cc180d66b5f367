"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    when,
)

from tiermail.functions.columns import named

# Words are separated by ASCII whitespace: space, and tab through carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return coalesce(named(name), lit(""))


def valid_utf8_text(name: str) -> Column:
    """Like ``text_or_empty``, but replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(text_or_empty(name))


def null_safe_key(value: Column) -> Column:
    """Wrap a value in a struct to build a join key on which nulls match each other."""
    return struct(value.alias("value"))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(named, df.columns)).alias("row")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving order."""
    # Splitting on a single literal character is twice as fast as splitting on a regex.
    return array_remove(split(regexp_replace(text, r"[\t\n\x0B\f\r]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once and pass it to ``body``.

    Otherwise, an expression referenced inside a ``transform`` or ``filter`` lambda is
    re-evaluated for every element, making the cost quadratic in the text length.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` isn't positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return aggregate(values, lit(0).cast(data_type), lambda total, value: total + value)
