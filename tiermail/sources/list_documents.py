"""Serialize lists as JSON documents for the rule service: ``{"entries": [...]}``.

A list may be too large to fit in one row or to sort in one task, so it is sorted and encoded in
parallel into ordered part files with one entry per line. A single executor then streams the parts
into one file under ``tier=<name>``.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    from_json,
    get,
    length,
    octet_length,
    raise_error,
    when,
    zeroifnull,
)

from tiermail.functions.constants import value_at
from tiermail.functions.json_text import STRICT_JSON_OPTIONS, to_json_string
from tiermail.sources.files import Folder
from tiermail.sources.scratch import new_scratch_path
from tiermail.tiers import Tiers

_OPEN, _CLOSE = '{"entries":[', "]}"


def write_documents(lists_df: DataFrame, tiers: Tiers, path: str) -> None:
    """Write one JSON document per tier from distinct ``(email, tier_rank)`` rows."""
    spark = lists_df.sparkSession
    staging_path = new_scratch_path(spark, "document-parts")
    _build_document_lines(lists_df, tiers).write.partitionBy("tier_rank").text(
        staging_path
    )
    for rank, tier in enumerate(tiers):
        folder = Folder(spark, f"{staging_path}/tier_rank={rank}")
        # A directory scan orders files by size, so read each separately to preserve sort order.
        part_dfs = [spark.read.text(f"{folder.path}/{name}") for name in folder.names()]
        merged_df = reduce(DataFrame.union, part_dfs).coalesce(1)
        target_path = _tier_folder(path, tier.tier)
        merged_df.write.option("maxRecordsPerFile", 0).text(
            target_path, compression="none"
        )
        Folder(spark, target_path).name_text_files(".json")


def document_path(spark: SparkSession, path: str, tier: str) -> str:
    """Return the path of a tier's JSON document."""
    folder = Folder(spark, _tier_folder(path, tier))
    (filename,) = folder.names()
    return f"{folder.path}/{filename}"


def describe_documents(spark: SparkSession, path: str) -> DataFrame:
    """Parse documents in parallel into one summary row per file, failing on malformed input."""
    line = col("value")
    is_first = line.startswith(_OPEN)
    is_last = line.endswith(_CLOSE)
    # Wrap each line as a standalone JSON document, adding a null after any trailing comma.
    line_json = concat_ws(
        "", when(~is_first, _OPEN), line, when(~is_last, f"null{_CLOSE}")
    )
    parsed = from_json(
        line_json, "entries ARRAY<STRING>", {**STRICT_JSON_OPTIONS, "mode": "FAILFAST"}
    )
    lines_df = spark.read.schema("value STRING, tier STRING").text(path)
    entries_df = lines_df.select(
        "*", "_metadata.file_path", get(parsed["entries"], 0).alias("entry")
    )
    is_complete = (count_if(is_first) == 1) & (count_if(is_last) == 1)
    size_bytes = when(is_complete, F.sum(octet_length(line) + 1))
    summary_df = entries_df.groupBy("tier", "file_path").agg(
        count("entry").alias("entry_count"),
        F.sum(zeroifnull(length("entry"))).alias("entry_chars"),
        F.min("entry").alias("first_entry"),
        F.max("entry").alias("last_entry"),
        size_bytes.otherwise(raise_error("A list document is incomplete")).alias(
            "payload_bytes"
        ),
    )
    return summary_df.drop("file_path")


def _build_document_lines(lists_df: DataFrame, tiers: Tiers) -> DataFrame:
    """Return the ``tier_rank`` and text of each document line, sorted by rank and email."""
    email, rank = col("email"), col("tier_rank")
    first_emails = [None] * len(tiers)
    last_emails = [None] * len(tiers)
    for index, *bounds in (
        lists_df.groupBy(rank).agg(F.min(email), F.max(email)).collect()
    ):
        first_emails[index], last_emails[index] = bounds

    first_email = value_at(first_emails, rank)
    last_email = value_at(last_emails, rank)
    empty_tiers_df = tiers.frame(lists_df.sparkSession).filter(first_email.isNull())
    line = concat_ws(
        "",
        when(email.eqNullSafe(first_email), _OPEN),
        when(email.isNotNull(), to_json_string(email)),
        when(email.eqNullSafe(last_email), _CLOSE).otherwise(","),
    )
    all_lists_df = lists_df.unionByName(empty_tiers_df, allowMissingColumns=True)
    return all_lists_df.orderBy(rank, email).select(rank, line)


def _tier_folder(path: str, tier: str) -> str:
    # Escape only ASCII characters, as Spark does for partition directory names.
    escaped = "".join(quote(char, safe="") if char.isascii() else char for char in tier)
    return f"{path}/tier={escaped}"
