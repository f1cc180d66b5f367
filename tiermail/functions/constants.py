"""Python values as constants in a plan."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array, get, lit


def safe_lit(value: object) -> Column:
    """``lit``, but also right for the very early dates that stand for "unknown" in logs."""
    return (
        lit(value.isoformat()).cast("date") if isinstance(value, date) else lit(value)
    )


def typed_array(values: Iterable, data_type: str = "string") -> Column:
    """A constant array that has its type even if it is empty."""
    return array(*map(safe_lit, values)).cast(f"array<{data_type}>")


def value_at(values: Iterable, index: Column, data_type: str = "string") -> Column:
    """Look an index, from 0, up in a list; null if it is null or out of range."""
    return get(typed_array(values, data_type), index)
