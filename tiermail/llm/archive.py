"""A content-addressed archive of WARC records.

An archive is a folder with two tables. ``payloads`` stores deduplicated payloads, keyed by their
SHA-256 in ``address``. ``heads`` stores the exact bytes that precede each record's payload, along
with the payload address. Records are reconstructed by joining the two tables.

Addresses are verified on write and on read: payloads with the same address must also match on an
independent checksum, and every payload read is rehashed. Payloads are shuffled once, on write,
after map-side deduplication. They are bucketed by address, so reads shuffle only the heads.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    first,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    sha2,
    substr,
    unhex,
    when,
    xxhash64,
)

from tiermail.errors import StorageError
from tiermail.functions.columns import named
from tiermail.llm import warc
from tiermail.llm.columns import text_or_empty
from tiermail.operators.joins import (
    MAX_HOT_KEYS,
    MIN_HOT_ROWS,
    lookup_join,
    get_shuffle_partitions,
)
from tiermail.sources.files import Folder
from tiermail.sources.scratch import materialize

MANIFEST = "_archive.json"
HEADS_SCHEMA = "head BINARY, address BINARY, holds_payload BOOLEAN"
PAYLOADS_SCHEMA = "address BINARY, payload BINARY, records BIGINT"
PAGE_URN = "urn:page:"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def archive_records(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new archive, preserving each record byte for byte.

    Duplicate and malformed records are preserved too. Nulls are skipped.
    """
    records_df = records.select(
        "record", warc.head_length(col("record")).alias("at")
    ).dropna()
    head = substr("record", lit(1), "at").alias("head")
    payload = substr("record", col("at") + 1).alias("payload")
    heads = records_df.select(head, _address(payload), lit(True).alias("holds_payload"))
    _write_archive(heads, records_df.select(payload), path)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per row to a new archive, with the UTF-8 HTML as its payload.

    Among duplicate payloads of at least ``min_revisit_bytes``, the row with the smallest id is the
    response record and the others are revisit records that refer to it. All rows with that
    smallest id are responses.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. A null id is written
    as an empty id and sorts last. Empty input produces an empty archive. Other columns are ignored.
    """
    payload = text_or_empty(html_column).cast("binary").alias("payload")
    metadata = pages.select(
        named(id_column).alias("id"),
        coalesce(named(url_column), lit("about:blank")).alias("url"),
        length(payload).alias("bytes"),
        warc.sha1_base32(payload).alias("digest"),
        _address(payload),
    )
    metadata = materialize(metadata, "pages")
    counts = metadata.groupBy("address").agg(
        F.min("id").alias("first"), count("*").alias("n")
    )
    duplicates = materialize(counts.filter("n > 1"), "copied")
    joined = lookup_join(metadata, duplicates, "address", counted_in="n")

    canonical_id = col("first")
    is_duplicate = canonical_id.isNotNull() & ~canonical_id.eqNullSafe(col("id"))
    is_revisit = is_duplicate & (col("bytes") >= min_revisit_bytes)
    fields = {
        "WARC-Record-ID": _record_id(col("id")),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Refers-To": when(is_revisit, _record_id(canonical_id)),
    }
    head = warc.build_response_head(fields, col("bytes"), is_revisit).alias("head")
    heads = joined.select(head, "address", (~is_revisit).alias("holds_payload"))
    _write_archive(heads, pages.select(payload), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` as written, with its ``payload`` resolved even for revisit records.

    Fails if the archive is incomplete, or if a payload is missing or doesn't match its address.
    """
    folder = Folder(spark, path)
    if not folder.has(MANIFEST):
        raise StorageError(f"There is no finished archive at {folder.path}")
    num_buckets = int(json.loads(folder.read_text(MANIFEST))["buckets"])
    with _temp_table_name(spark) as name:
        location = re.sub(r"(['\\])", r"\\\1", f"{folder.url()}/payloads")
        spark.sql(
            f"CREATE TABLE {name} ({PAYLOADS_SCHEMA}) USING parquet"
            f" CLUSTERED BY (address) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        payloads = spark.table(name)
    heads = spark.read.schema(HEADS_SCHEMA).parquet(f"{folder.path}/heads")

    # Join heavily duplicated payloads separately, since their heads would skew a single bucket.
    frequent = payloads.filter(col("records") >= MIN_HOT_ROWS).orderBy(desc("records"))
    hot_keys = [
        lit(row.address) for row in frequent.select("address").take(MAX_HOT_KEYS)
    ]
    is_hot = col("address").isin(hot_keys)
    joined = heads.filter(~is_hot).join(_verify_payloads(payloads), "address", "left")
    if hot_keys:
        hot_payloads = materialize(
            _verify_payloads(payloads.filter(is_hot)), "payloads"
        )
        joined = joined.unionByName(
            lookup_join(heads.filter(is_hot), hot_payloads, "address")
        )

    payload = coalesce(
        "payload", raise_error("The archive lacks the payload of a record")
    )
    record = when(col("holds_payload"), concat("head", payload)).otherwise(col("head"))
    return joined.select(record.alias("record"), payload.alias("payload"))


def extract_page_id(record_id: Column) -> Column:
    """Return the page id string from a record id written by ``archive_pages``, otherwise null."""
    return nullif(regexp_extract(record_id, f"^<{PAGE_URN}(.*)>$", 1), lit(""))


def _write_archive(heads: DataFrame, payloads: DataFrame, path: str) -> None:
    spark = heads.sparkSession
    num_buckets = get_shuffle_partitions(heads)
    folder = Folder(spark, path)
    if folder.names():
        raise StorageError(
            f"An archive needs a new folder, and {folder.path} is in use"
        )
    collision = raise_error("Different payloads have the same address")
    payload = when(F.min("check") == F.max("check"), first("payload")).otherwise(
        collision
    )
    deduplicated = (
        payloads.select(
            "payload", _address(col("payload")), xxhash64("payload").alias("check")
        )
        .groupBy("address")
        .agg(payload.alias("payload"), count("*").alias("records"))
    )
    with _temp_table_name(spark) as name:
        options = {"path": f"{folder.url()}/payloads", "compression": "zstd"}
        deduplicated.write.bucketBy(num_buckets, "address").saveAsTable(
            name, "parquet", **options
        )
    heads.write.parquet(f"{folder.path}/heads", compression="zstd")
    folder.create_text(MANIFEST, json.dumps({"buckets": num_buckets}))


def _verify_payloads(payloads: DataFrame) -> DataFrame:
    hash_matches = _address(col("payload")) == col("address")
    mismatch_error = raise_error("A payload of the archive doesn't match its address")
    payload = when(hash_matches, col("payload")).otherwise(mismatch_error)
    return payloads.select("address", payload.alias("payload"))


def _address(payload: Column) -> Column:
    return unhex(sha2(payload, 256)).alias("address")


def _record_id(page_id: Column) -> Column:
    return concat_ws("", lit(f"<{PAGE_URN}"), page_id.cast("string"), lit(">"))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit, leaving its files in place.

    Spark tracks bucketing only through the catalog, so bucketed reads and writes need a table.
    """
    name = f"archive_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
