"""End-to-end tests for the corpus pipeline, feeding each stage's output into the next."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, split_words
from tests.support import assert_rows_equal, frame, rows
from tiermail.sources.scratch import materialize

CLEAN = range(0, 200)
TOXIC = range(200, 260)
COPIES = range(260, 320)


@pytest.fixture(scope="module")
def in_dir(spark, tmp_path_factory):
    """Write a corpus with "turnip" as a stand-in toxic word and a menu header on every document."""
    texts = {n: generate_text(n, 60) for n in CLEAN}
    texts |= {n: f"{generate_text(n, 60)} turnip" for n in TOXIC}
    texts |= {n: generate_text(0, 60) for n in COPIES}
    docs = [
        (n, f"Home | About\n{text}", "en", "abc"[n % 3], None)
        for n, text in texts.items()
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    frame(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels_df = frame(
        spark, "doc_id BIGINT, toxic INT", [(n, int(n in TOXIC)) for n in texts]
    )
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def iter_stage_outputs(docs_df, in_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(docs_df.sparkSession, docs_df, in_dir), "test")
        yield docs_df


def test_each_stage_produces_expected_output(spark, in_dir, library):
    *stage_dfs, encoded_df = iter_stage_outputs(
        spark.read.parquet(f"{in_dir}/documents.parquet"), in_dir
    )
    assert all(
        df.dtypes == frame(spark, DOCUMENTS_SCHEMA, []).dtypes for df in stage_dfs
    )
    non_toxic, cleaned, deduplicated, mixed = map(rows, stage_dfs)

    assert sorted(row[0] for row in non_toxic) == [*CLEAN, *COPIES]
    assert {row[:2] for row in cleaned} == {
        (n, text.split("\n")[1]) for n, text, *_ in non_toxic
    }
    assert sorted(row[0] for row in deduplicated) == [*CLEAN]
    words_per_source = Counter(
        source for _, text, _, source, _ in mixed for _ in split_words(text)
    )
    assert words_per_source == {"a": 8_040, "b": 6_640, "c": 3_320}
    assert all(n_chars == len(text) for _, text, *_, n_chars in cleaned + mixed)

    expected = [
        (n, tuple(library.encode(text).ids), sha256(text.encode()).hexdigest())
        for n, text, *_ in mixed
    ]
    for result_df in (encoded_df, corpus_pipeline.run(spark, in_dir)):
        assert_rows_equal(
            [(n, tuple(ids), digest) for n, ids, _, digest in rows(result_df)], expected
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    large_spark, odd_docs, no_docs, in_dir, name, stage
):
    # Deliberately add a document whose text is invalid UTF-8.
    corrupt_df = odd_docs.filter("doc_id = 1").withColumn(
        "text", lit(b"a \xff b").cast("string")
    )
    assert stage(large_spark, odd_docs.union(corrupt_df), in_dir).toArrow().num_rows
    assert not rows(stage(no_docs.sparkSession, no_docs, in_dir))
