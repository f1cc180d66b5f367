"""Jobs that run the operators with production settings on a folder of corpus tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and
``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    zeroifnull,
)

from tiermail.llm import archive, bpe, mixing, quality, simhash, toxicity, warc, web
from tiermail.llm.boilerplate import drop_boilerplate
from tiermail.llm.ftrl import SparseWeights
from tiermail.llm.token_counts import count_tokens
from tiermail.sources.scratch import new_scratch_path

RECIPE = mixing.MixConfig(weights=(5, 2, 1), total_ratio=1.5, max_epochs=2)
CONTEXT_TOKENS = 512
FOLDS = 5


def simhash_groups(spark: SparkSession, in_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near-duplicates."""
    groups = simhash.find_near_duplicates(read_table(spark, in_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, in_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filters."""
    return quality.quality_report(read_table(spark, in_dir, "documents"))


def archived_pages(
    spark: SparkSession, in_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the pages as WARC records, read them back and return each record's metadata."""
    path = out_dir or new_scratch_path(spark, "archive")
    archive.archive_pages(read_table(spark, in_dir, "pages"), path)
    records = archive.read_archive(spark, path)
    header = col("header")
    return records.withColumn("header", warc.extract_header(col("record"))).select(
        archive.extract_page_id(warc.field(header, "WARC-Record-ID"))
        .cast("bigint")
        .alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        warc.sha1_base32(col("payload")).alias("payload_digest"),
        warc.field(header, "WARC-Type").alias("record_type"),
        archive.extract_page_id(warc.field(header, "WARC-Refers-To"))
        .cast("bigint")
        .alias("refers_to"),
        warc.field(header, "WARC-Target-URI").alias("url"),
    )


def source_mix(spark: SparkSession, in_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, including repeats."""
    documents = read_table(spark, in_dir, "documents")
    return mixing.plan_mix(documents, RECIPE, mixing.word_count(col("text")))


def bpe_round_trip(spark: SparkSession, in_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, in_dir, "documents"), packed=True, decoded=True
    )
    return encoded.select(
        "doc_id",
        expr("length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, in_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out fold."""
    scored = toxicity.score(
        read_table(spark, in_dir, "documents"), train_toxicity_model(spark, in_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def pages_without_boilerplate(spark: SparkSession, in_dir: str) -> DataFrame:
    """Extract each page's visible text and remove its host's boilerplate lines."""
    pages = read_table(spark, in_dir, "pages").select(
        "page_id",
        web.extract_host(col("url")).alias("host"),
        web.extract_visible_text(col("html")).alias("text"),
    )
    return drop_boilerplate(pages, col("host"))


def token_counts(spark: SparkSession, in_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    return count_tokens(read_table(spark, in_dir, "documents")).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def train_toxicity_model(spark: SparkSession, in_dir: str) -> SparseWeights:
    """Train on the labelled documents that are not held out."""
    labels = read_table(spark, in_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_table(spark, in_dir, "documents"), labels)


def read_table(spark: SparkSession, in_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from Parquet."""
    return spark.read.parquet(f"{str(in_dir).rstrip('/')}/{name}.parquet")


def get_expected_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, the DuckDB query for part of a job's expected result."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % FOLDS == 0
