"""Small test corpora. All texts, pages and chat turns in these tests are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import frame, get_physical_plan, rows

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

FUNCTION_WORDS = "the of and to a in is that it was for on as with by at".split()
SYLLABLES = "ba de ki lo mu na po ri sa tu ve wo".split()

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id ids row key site size range taken epoch score n_tokens n_lines kept fingerprint first"
    " fingerprints hash number depth payload address count language _salt"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with English function words."""
    rng = Random(seed)
    weights = [1 / rank for rank in range(1, len(FUNCTION_WORDS) + 1)]

    def generate_word(position: int) -> str:
        function_word = rng.choices(FUNCTION_WORDS, weights)[0]
        word = (
            function_word
            if rng.random() < 0.4
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        return {0: word.title(), 11: f"{word}."}.get(position % 12, word)

    return " ".join(map(generate_word, range(n_words)))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two WORDS",
    "two words",
    "ÉCOLE école İstanbul ΟΔΟΣ ß no break space \x1c\x85 nul\x00byte",
    "日本語の文章には空白がありません。" * 30,
    "😀 a😀b 👩‍👩‍👧 " * 40,
    "it's they're!'s I'LL 'd '' <|endoftext|>after<|endoftext|><|endoftext| 12,345.6  \n\n x   ",
    "same line\nsame line\n\n\n \n \nsame line\r\nother | line #1\n",
    "a" * 5_000,
    "again " * 3_000,
    generate_text(1, 60),
    generate_text(1, 60),
    generate_text(2, 30_000),
]
EDGE_CASE_DOCUMENTS = [
    (doc_id, text, [None, "en"][doc_id % 2], [None, "b", "a", "É"][doc_id % 4], None)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS, -2)
]
# Add duplicate rows (one long, one short), a duplicate ID with different text, and null IDs.
EDGE_CASE_DOCUMENTS += [
    EDGE_CASE_DOCUMENTS[-1],
    EDGE_CASE_DOCUMENTS[-2],
    (12, generate_text(3, 80), "en", "a", 1),
]
EDGE_CASE_DOCUMENTS += [
    (None, generate_text(4, 70), None, None, None),
    (None, None, None, None, None),
]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], source: str = "a"
) -> DataFrame:
    """Create a DataFrame of English documents from one source, with IDs starting at 0."""
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", source, None) for doc_id, text in enumerate(texts)],
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator columns, one that needs quoting and an unhashable map."""
    extra_columns = [
        lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b`c"]
    ]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("pairs"))


def stored(in_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the rows of a sample table from Parquet."""
    return rows(pq.read_table(f"{in_dir}/{table}.parquet"), *columns)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|CartesianProduct|NestedLoop", get_physical_plan(df)
    )
