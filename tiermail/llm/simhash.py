"""Near-duplicate document detection with SimHash (Charikar, 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component is a cluster. Fingerprints are deduplicated first, so the cost of a cluster depends on its
distinct fingerprints rather than on its document count.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct, xxhash64
from xxhash import xxh64_intdigest

from tiermail.errors import InputError
from tiermail.functions.columns import named
from tiermail.llm.columns import text_or_empty, pack_row
from tiermail.llm.pivots import find_close_pairs
from tiermail.operators.components import find_connected_components
from tiermail.operators.joins import lookup_join
from tiermail.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Number of shingles per chunk when counting set bits.
CHUNK_SHINGLES = 2**15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Text that is null or has no words gets fingerprint 0 and is matched as usual. Returns one row
    per input row. ``component_id`` is null only if all ids in the cluster are null, and rows with
    the same id are linked only by their texts. Other columns are ignored.
    """
    fingerprints = _materialize_fingerprints(
        docs, named(id_column), shingle_words, text_column
    )
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    labelled = lookup_join(
        fingerprints, clusters.drop("id"), "fingerprint", counted_in="copies"
    )
    return labelled.select("id", "fingerprint", "first").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster, preserving all columns.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, an
    arbitrary one is kept. Texts without words form a single cluster.
    """
    doc_id = named(id_column)
    text = text_or_empty(text_column)
    sort_key = struct(
        doc_id.isNull().alias("last"), doc_id.alias("id"), xxhash64(text).alias("by")
    )
    fingerprints = _materialize_fingerprints(docs, sort_key, shingle_words, text_column)
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    canonical_ids = clusters.filter(col("id") == col("first")).select(
        col("id").cast("string")
    )
    # Duplicates are reduced map-side before the only shuffle of the texts. The join reuses that
    # shuffle because the plain string key needs no cast to match the materialized one.
    rows = docs.select(
        sort_key.cast("string").alias("id"), pack_row(docs)
    ).dropDuplicates(["id"])
    return rows.join(canonical_ids, "id", "left_semi").select("row.*")


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Apply ``compute_fingerprint`` to a text column, returning signed longs (0 for null)."""
    if shingle_words < 1:
        raise InputError("shingle_words must be positive")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [
            compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Duplicate shingles are counted. Only A-Z are lowercased, and words are split on ASCII
    whitespace. A text shorter than the shingle size is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK_SHINGLES):
        bits = np.unpackbits(hashes[start : start + CHUNK_SHINGLES].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def _materialize_fingerprints(
    docs: DataFrame, doc_id: Column, shingle_words: int, text_column: str
) -> DataFrame:
    fingerprint = fingerprint_column(named(text_column), shingle_words).alias(
        "fingerprint"
    )
    return materialize(docs.select(doc_id.alias("id"), fingerprint), "fingerprints")


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each ``fingerprint`` with its ``copies``, min ``id`` and cluster min id ``first``."""
    counts = fingerprints.groupBy("fingerprint").agg(F.min("id"), count("*"))
    distinct = materialize(counts.toDF("fingerprint", "id", "copies"), "distinct")
    components = find_connected_components(
        find_close_pairs(distinct, max_distance)
    ).toDF("fingerprint", "group")
    members = distinct.join(components, "fingerprint")
    canonical_ids = members.groupBy("group").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    labels = lookup_join(
        components, materialize(canonical_ids, "firsts"), "group", counted_in="size"
    )
    clusters = distinct.join(labels, "fingerprint", "left").select(
        "fingerprint", "id", "copies", coalesce("first", "id").alias("first")
    )
    return materialize(clusters, "groups")
