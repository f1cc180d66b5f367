"""Toxicity scoring with a sparse linear model over hashed word n-grams and skip-grams.

The features are a text's distinct lowercase unigrams, bigrams and skip-bigrams with a one-word
gap. Scores depend only on the text.

Most insults are rare, so the L1 penalty would zero their weights before those of common words.
Training therefore scales each feature by its strength: its log-count ratio between toxic and clean
texts (Wang and Manning, "Baselines and bigrams", 2012). That scale is folded into the final
weights. Uninformative features are pruned first to keep the optimiser's shards small.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, count_if, xxhash64
from xxhash import xxh3_64_intdigest

from tiermail.errors import InputError
from tiermail.functions.columns import named
from tiermail.llm import ftrl
from tiermail.llm.columns import valid_utf8_text, pack_row
from tiermail.llm.ftrl import FtrlConfig, SparseWeights
from tiermail.llm.workers import WorkerSingleton, iter_slices
from tiermail.sources.scratch import materialize

# Words and pairs use separate index ranges, so the many rare pairs can't collide with words.
HASH_BITS = 21
PAIR_FEATURE_OFFSET = 2**HASH_BITS
INTERCEPT_INDEX = 2 * PAIR_FEATURE_OFFSET
DIMENSION = INTERCEPT_INDEX + 1
PAIR_DISTANCES = (1, 2)
# Pairs are down-weighted relative to words, so they need more evidence to overcome the L1 penalty.
PAIR_VALUE = 0.3
# Minimum support for a feature: its number of toxic examples, observed or expected by chance.
MIN_TOXIC_EXAMPLES = 2
# Minimum absolute log ratio for a feature. Also the strength of features that indicate clean text.
MIN_STRENGTH = 0.3
BLOCK_FEATURES = 2**16

THRESHOLD = 0.5
TRAINING_ROWS = 40_000
MAX_TRAINING_ROWS = 10_000_000

_WORD = re.compile(r"\w+")
# 2**64 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = TRAINING_ROWS,
    optimiser: FtrlConfig = FtrlConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> SparseWeights:
    """Fit a model on the full texts of up to ``max_rows`` labelled ids, sampled by hash.

    Only the sampled labels are broadcast and only their documents are read into Python. Labels
    other than 0 and 1, null ids and labels with no matching document are ignored. An id with
    conflicting labels is treated as toxic, and texts are deduplicated per label. With no training
    examples, the model classifies no text as toxic.
    """
    if not 0 < max_rows <= MAX_TRAINING_ROWS:
        raise InputError(f"max_rows must be between 1 and {MAX_TRAINING_ROWS:,}")
    sampled_labels = (
        labels.select(
            named(id_column).alias("id"), named(label_column).cast("int").alias("label")
        )
        .filter(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )

    @arrow_udf("array<int>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches, pc.binary_length):
            yield pa.array(
                map(extract_features, texts.to_pylist()), pa.list_(pa.int32())
            )

    texts = docs.select(named(id_column), valid_utf8_text(text_column)).toDF(
        "id", "text"
    )
    labelled = (
        texts.join(broadcast(sampled_labels), "id").select("text", "label").distinct()
    )
    examples = labelled.select(
        xxhash64("text").alias("key"), "label", featurize("text").alias("features")
    )
    return _fit(materialize(examples, "examples"), optimiser)


def score(
    docs: DataFrame, model: SparseWeights, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability from 0 to 1 that a text is toxic.

    Null or empty text is scored on the intercept alone. Preserves all rows, including duplicates,
    and other columns. Does not shuffle.
    """
    dense_weights = WorkerSingleton(docs.sparkSession, _to_dense, *model)

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        weights = dense_weights.get()
        features = (extract_features(text.as_py()) for text in texts)
        margins = np.fromiter(
            (
                (weights[indices] * feature_values(indices)).sum()
                for indices in features
            ),
            float,
        )
        return pa.array(ftrl.sigmoid(margins))

    return docs.withColumn("score", predict_toxicity(valid_utf8_text(text_column)))


def drop_toxic(
    docs: DataFrame,
    model: SparseWeights,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    scored = score(docs.select(pack_row(docs), named(text_column).alias("text")), model)
    return scored.filter(col("score") < threshold).select("row.*")


def save_model(spark: SparkSession, model: SparseWeights, path: str) -> None:
    """Write a model to a new Parquet directory."""
    weights = spark.createDataFrame(
        pa.table(model._asdict()), "indices int, values double"
    )
    weights.coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> SparseWeights:
    """Load a model written by ``save_model``."""
    weights = spark.read.parquet(path).toArrow().sort_by("indices")
    return SparseWeights(*(weights[name].to_numpy() for name in SparseWeights._fields))


def extract_features(text: str) -> np.ndarray:
    """Return the distinct feature indices of a text in ascending order."""
    encoded_words = map(str.encode, _WORD.findall(text.lower()))
    word_hashes = np.fromiter(map(xxh3_64_intdigest, encoded_words), np.uint64)
    pair_hashes = [
        ((word_hashes[:-d] + d) * _HASH_MULTIPLIER + word_hashes[d:]) * _HASH_MULTIPLIER
        for d in PAIR_DISTANCES
    ]
    indices = (np.concatenate([word_hashes, *pair_hashes]) >> (64 - HASH_BITS)).astype(
        np.int32
    )
    indices[len(word_hashes) :] += PAIR_FEATURE_OFFSET
    indices = np.append(np.sort(indices), np.int32(INTERCEPT_INDEX))
    return indices[np.append(True, indices[1:] != indices[:-1])]


def feature_values(indices: np.ndarray) -> np.ndarray:
    """Return each feature's value when present: ``PAIR_VALUE`` for pairs, otherwise 1."""
    return np.where(
        (indices >= PAIR_FEATURE_OFFSET) & (indices != INTERCEPT_INDEX),
        np.float32(PAIR_VALUE),
        np.float32(1),
    )


def compute_log_ratios(examples: DataFrame) -> SparseWeights:
    """Return the discriminative features with the log ratios of their smoothed frequencies.

    Each task computes partial counts, which are then aggregated by block of feature indices. The
    result has fewer than ``DIMENSION`` entries.
    """
    n_toxic, n_total = examples.agg(count_if(col("label") == 1), count("*")).first()
    toxic_prior = (n_toxic + 1) / (n_total + 2)

    def compute_block_ratios(key: tuple, block: pa.Table) -> pa.Table:
        start = key[0].as_py() * BLOCK_FEATURES
        codes, counts = (
            pc.list_flatten(block[name]).to_numpy() for name in ("codes", "counts")
        )
        totals = np.bincount(codes - 2 * start, counts, 2 * BLOCK_FEATURES)
        clean_counts = totals[0::2]
        toxic_counts = totals[1::2]
        ratios = np.log(
            (toxic_counts / toxic_prior + 1) / (clean_counts / (1 - toxic_prior) + 1)
        )
        is_frequent = (
            np.maximum(toxic_counts, clean_counts * toxic_prior / (1 - toxic_prior))
            >= MIN_TOXIC_EXAMPLES
        )
        indices = np.flatnonzero(is_frequent & (np.abs(ratios) >= MIN_STRENGTH))
        return pa.table(
            {"index": (start + indices).astype(np.int32), "ratio": ratios[indices]}
        )

    partial_counts = examples.mapInArrow(
        _count_features, "block int, codes array<int>, counts array<int>"
    )
    ratios = (
        partial_counts.groupBy("block")
        .applyInArrow(compute_block_ratios, "index int, ratio double")
        .toArrow()
    )
    return SparseWeights(
        *(column.to_numpy() for column in ratios.sort_by("index").columns)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of ``codes`` per ``block``, where a code is ``2 * index + label``."""
    examples = (batch.to_struct_array() for batch in batches)
    for chunk in iter_slices(
        examples, lambda rows: rows.field("features").value_lengths()
    ):
        features = chunk.field("features")
        labels = np.repeat(
            chunk.field("label").to_numpy(), features.value_lengths().to_numpy()
        )
        codes, counts = np.unique(
            2 * features.flatten().to_numpy() + labels, return_counts=True
        )
        blocks, starts = np.unique(codes // (2 * BLOCK_FEATURES), return_index=True)
        offsets = np.append(starts, len(codes))
        list_columns = [
            pa.ListArray.from_arrays(offsets, array.astype(np.int32))
            for array in (codes, counts)
        ]
        yield pa.record_batch([blocks, *list_columns], ["block", "codes", "counts"])


def _fit(examples: DataFrame, optimiser: FtrlConfig) -> SparseWeights:
    log_ratios = compute_log_ratios(examples)
    strengths = WorkerSingleton(
        examples.sparkSession, _compute_feature_strengths, *log_ratios
    )

    @arrow_udf("array<int>")
    def prune_features(features: pa.Array) -> pa.Array:
        index_arrays = (row.values.to_numpy() for row in features)
        return pa.array(
            [indices[strengths.get()[indices] > 0] for indices in index_arrays],
            pa.list_(pa.int32()),
        )

    def scale_features(feature_indices: np.ndarray) -> np.ndarray:
        return feature_values(feature_indices) * strengths.get()[feature_indices]

    pruned = materialize(
        examples.withColumn("features", prune_features("features")), "pruned-examples"
    )
    indices, weights = ftrl.fit(pruned, DIMENSION, scale_features, optimiser)
    return SparseWeights(
        indices, weights * _compute_feature_strengths(*log_ratios)[indices]
    )


def _compute_feature_strengths(indices: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    strengths = _to_dense(indices, ratios.clip(MIN_STRENGTH))
    strengths[INTERCEPT_INDEX] = 1
    return strengths


def _to_dense(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    weights = np.zeros(DIMENSION, np.float32)
    weights[indices] = values
    return weights
