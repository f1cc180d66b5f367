"""Row numbers and running aggregates that scale to groups of any size.

A window function sends a whole group to one task. These operators range-partition the rows into
sorted slices and propagate only a summary of each slice to the following slices. They require a
total ordering: no two rows in a group may tie.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tiermail.functions.constants import value_at
from tiermail.sources.scratch import materialize

MIN_SLICE_ROWS = 1_000
MAX_SLICES = 100_000


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Column | str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, or across the whole table if ungrouped."""
    sliced = _sort_into_slices(df, group_cols, order_by)
    slice_stats = sliced.groupBy(*group_cols, "_slice").agg(
        count("*").alias("size"), F.min("_row").alias("first")
    )
    if group_cols:
        preceding_rows = zeroifnull(
            F.sum("size").over(_preceding_slices_window(group_cols))
        )
        offset = (preceding_rows + 1 - col("first")).alias("_shift")
        with_offsets = sliced.join(
            slice_stats.select(*group_cols, "_slice", offset), [*group_cols, "_slice"]
        )
    else:
        with_offsets = sliced.withColumn("_shift", _literal_offsets(slice_stats))
    return with_offsets.select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col)
    )


def with_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Column | str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row."""
    running = _with_running_aggregate(df, F.sum, value, order_by, group_cols)
    return running.select(
        *df.columns, (col("_own") + zeroifnull("_carried")).alias(output_col)
    )


def with_running_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Column | str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Add the running maximum of ``value`` within each group; null until the first non-null value."""
    running = _with_running_aggregate(df, F.max, value, order_by, group_cols)
    return running.select(*df.columns, greatest("_own", "_carried").alias(output_col))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the row with the highest sequence number per key, using map-side aggregation."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), sequence_col).alias("_winner")
    )
    return latest.select(*keys, "_winner.*")


def _literal_offsets(slice_stats: DataFrame) -> Column:
    """Inline slice offsets to avoid a join. Ungrouped data has only one per sort partition."""
    offsets, preceding_rows = {}, 0
    for slice_id, row_count, first_row_id in sorted(slice_stats.collect()):
        offsets[slice_id] = preceding_rows + 1 - first_row_id
        preceding_rows += row_count
    return value_at(
        map(offsets.get, range(max(offsets, default=0) + 1)), col("_slice"), "bigint"
    )


def _with_running_aggregate(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value: Column,
    order_by: Column | str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Add the running aggregate within each slice (``_own``) and over prior ones (``_carried``)."""
    sliced = _sort_into_slices(df, group_cols, order_by)
    keys = [*group_cols, "_slice"]
    # The window needs a hash shuffle, which balances many small slices better than a few large ones.
    rows_per_slice = max(MIN_SLICE_ROWS, sliced.count() // MAX_SLICES)
    slice_id = call_function("div", col("_row"), lit(rows_per_slice))
    resliced = sliced.withColumns({"_slice": slice_id, "_value": value})
    slice_totals = resliced.groupBy(*keys).agg(agg_func("_value").alias("total"))
    preceding_agg = (
        agg_func("total").over(_preceding_slices_window(group_cols)).alias("_carried")
    )
    local_agg = agg_func("_value").over(Window.partitionBy(*keys).orderBy("_row"))
    return resliced.join(slice_totals.select(*keys, preceding_agg), keys).withColumn(
        "_own", local_agg
    )


def _sort_into_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    # Range partition boundaries are sampled, so materialize the slices to keep them stable.
    position_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    return materialize(
        df.orderBy(*group_cols, order_by).withColumns(position_cols), "sorted"
    )


def _preceding_slices_window(group_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
