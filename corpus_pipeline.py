"""Pipeline that turns raw documents into a tokenised training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. Stage outputs are checkpointed to Parquet, so losing an executor recomputes at most
part of one stage. All stages but the last return only the columns of ``documents``.
Each stage handles nulls, empty texts, duplicate rows and empty tables as its operator documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from tiermail.llm import bpe, jobs, mixing, simhash, toxicity
from tiermail.llm.boilerplate import drop_boilerplate
from tiermail.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return toxicity.drop_toxic(
        docs.select(DOCUMENT_COLUMNS), jobs.train_toxicity_model(spark, sf_dir)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that are frequent within a source. The next stage handles duplicate documents."""
    return _recompute_n_chars(
        drop_boilerplate(
            docs.select(DOCUMENT_COLUMNS), col("source"), count_copies=False
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents to meet each source's target. IDs may be duplicated."""
    return _recompute_n_chars(mixing.mix(docs.select(DOCUMENT_COLUMNS), jobs.RECIPE))


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, token count and SHA-256 of the decoded text."""
    return bpe.encode(docs, decoded=True).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result under ``spark.checkpoint.dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )
