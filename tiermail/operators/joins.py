"""Join helpers that mitigate key skew or avoid a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Hot keys are detected by probing the first rows of at most this many of a table's files.
MAX_SAMPLED_FILES = 16
PROBED_ROWS_PER_TASK = 128
# DataFrames that aren't direct file scans are randomly sampled instead.
SAMPLE_FRACTION = 0.01
# Minimum row count for a hot key, in a probe or sample and in the full data respectively.
MIN_SAMPLED_ROWS = 20
MIN_HOT_ROWS = 200
MAX_HOT_KEYS = 1024
SALT_BUCKETS = 1024
# Maximum lookup input size per task for a shuffle hash join; above it, use a sort-merge join.
HASH_BYTES_PER_TASK = 16 * 2**20
# Limits on the keys inlined into a scan filter and on the narrow numeric rows to broadcast.
MAX_LITERAL_KEYS = 1_000
MAX_BROADCAST_KEYS = 2_000_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    counted_in: str | None = None,
) -> DataFrame:
    """Join facts (``left``, ``inner`` or ``full``) to a lookup with one or a few rows per key.

    The lookup is broadcast if its input files are within the session's broadcast threshold.
    Otherwise hot keys are salted: their fact rows are spread across many tasks and their lookup
    rows replicated to each. Hot keys are read from the lookup if ``counted_in`` names its column
    of fact counts per key, and are otherwise estimated from a sample of the facts.

    All other keys get a single salt. This forces a plain shuffle on both sides, so AQE can split
    an undetected hot key, which it can't do directly above an aggregation.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if how != "full" and fits_broadcast(lookup):
        return facts.join(broadcast(lookup), join_keys, how)

    key_hash = xxhash64(*join_keys)
    if counted_in:
        key_counts = lookup.select(key_hash, counted_in).filter(
            col(counted_in) >= MIN_HOT_ROWS
        )
    else:
        key_counts = _sample_frequent_values(facts, key_hash)
    hot_keys = (
        key_counts.toDF("hash", "count")
        .orderBy(desc("count"), "hash")
        .take(MAX_HOT_KEYS)
    )
    is_hot = key_hash.isin([row.hash for row in hot_keys])

    key_salt = pmod(key_hash, lit(SALT_BUCKETS))
    row_salt = pmod(_deterministic_salt(facts), lit(SALT_BUCKETS))
    salt = when(is_hot, row_salt).otherwise(key_salt)
    salted_facts = facts.withColumns({"_salt": salt, "_fact": lit(True)})
    salts = when(is_hot, sequence(lit(0), lit(SALT_BUCKETS - 1))).otherwise(
        array(key_salt)
    )
    salted_lookup = lookup.withColumn("_salt", explode(salts))
    bytes_per_task = _input_bytes(lookup) / get_shuffle_partitions(facts)
    join_hint = "shuffle_hash" if bytes_per_task <= HASH_BYTES_PER_TASK else "merge"
    joined = salted_facts.join(
        salted_lookup.hint(join_hint), [*join_keys, "_salt"], how
    )
    if how == "full":
        # A hot key always has facts, so its unmatched lookup replicas are only salting artifacts.
        joined = joined.filter(col("_fact").isNotNull() | ~is_hot)
    return joined.drop("_salt", "_fact")


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to ``keys``, given as a single integer column.

    Small key sets become an ``IN`` predicate that allows file skipping, and larger ones use a
    broadcast semi join. Rows are shuffled only if there are too many keys to broadcast.
    """
    (key_col,) = keys.columns
    distinct_keys = keys.distinct()
    if len(key_rows := distinct_keys.take(MAX_LITERAL_KEYS + 1)) <= MAX_LITERAL_KEYS:
        predicate = col(key_col).isin([key for (key,) in key_rows])
        return lambda df: df.filter(predicate)
    right = (
        broadcast(distinct_keys)
        if distinct_keys.count() <= MAX_BROADCAST_KEYS
        else distinct_keys
    )
    return lambda df: df.join(right, key_col, "left_semi").select(df.columns)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the session's broadcast threshold."""
    return _input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _input_bytes(df: DataFrame) -> int:
    """Return a DataFrame's total input size in bytes. Sources of unknown size count as very large.

    The planner's output size estimate is unsuitable because it multiplies sizes at every join.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a per-row salt that is stable across task retries.

    Files are always read in the same order, so scans can hash the row position, which also
    separates exact duplicates. Row order can change after a shuffle, where only the partition ID
    and column values are stable.
    """
    if _get_source_type(df) in ("files", "stream batch"):
        return F.hash(monotonically_increasing_id())
    hashable_cols = [name for name, data_type in df.dtypes if "map<" not in data_type]
    return F.hash(spark_partition_id(), *hashable_cols)


def _get_source_type(df: DataFrame) -> str | None:
    """Return ``files`` (Parquet) or ``stream batch`` for a row-wise plan over either, else None."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "Generate"):
        plan = plan.child()
    if plan.nodeName() == "LogicalRDD":
        is_deterministic = str(plan.rdd().outputDeterministicLevel()) == "DETERMINATE"
        return "stream batch" if is_deterministic else None
    is_relation = plan.nodeName() == "LogicalRelation"
    return (
        "files" if is_relation and str(plan.relation()).lower() == "parquet" else None
    )


def _sample_frequent_values(df: DataFrame, value: Column) -> DataFrame:
    """Return the frequent values in a sample of the rows, with their counts in that sample."""
    # Keep the file listing in the JVM: fetching a million names one by one would take minutes.
    if _get_source_type(df) == "files" and (
        num_files := len(files := df._jdf.inputFiles())
    ):
        sampled_files = [
            files[i] for i in range(0, num_files, ceil(num_files / MAX_SAMPLED_FILES))
        ]
        rows_per_file = ceil(
            PROBED_ROWS_PER_TASK * get_shuffle_partitions(df) / len(sampled_files)
        )
        # Filtering on the file name prunes the listing, so no other file is opened.
        file_name = df.metadataColumn("_metadata")["file_name"]
        scans = (
            df.filter(file_name == path.rpartition("/")[2]) for path in sampled_files
        )
        sample = reduce(
            DataFrame.union, (scan.select(value).limit(rows_per_file) for scan in scans)
        )
    else:
        sample = df.filter(rand(seed=0) < SAMPLE_FRACTION).select(value)
    return (
        sample.toDF("value")
        .groupBy("value")
        .count()
        .filter(col("count") >= MIN_SAMPLED_ROWS)
    )
