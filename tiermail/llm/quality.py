"""Quality rules: length, repetition, and divergence from how the language is usually written.

A document is summed up in two histograms: its characters by class, and its words by which of the
language's commonest they are. Each is compared with the language's reference by Jensen-Shannon
distance. Symbol soup and shouting stand out in the first, keyword lists in the second.

The references come from the corpus itself. Each bin takes the median share among the language's
distinct documents, so neither junk nor copies can pull it their way. The texts are read twice,
for the common words and for the histograms; all later steps see a few numbers per document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    percentile,
    posexplode,
    regexp_count,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tiermail.functions.columns import named
from tiermail.llm.columns import (
    WORD_PATTERN,
    array_sum,
    null_safe_key,
    index_range,
    let,
    text_or_empty,
    split_words,
)
from tiermail.operators.joins import lookup_join
from tiermail.sources.scratch import materialize

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8

# Characters are lower-case or caseless letters, white space, one of these classes, or other.
PLAIN_CHARACTERS = r"[\x20\x09-\x0D\p{Ll}\p{Lm}\p{Lo}\p{M}]++"
CHARACTER_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"[.,;:。，、]",
    r"[\p{P}&&[^.,;:。，、#*%&]]",
)
COMMON_WORDS = 16
# The commonest words of a language are short, so only those are candidates.
COMMON_WORD_CHARS = 6
PLAIN_WORD = r"^[\p{L}\p{M}]++\z"
# Shares are rounded to this many steps, which bounds the values behind an exact median.
SHARE_STEPS = 10_000

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityThresholds:
    """The limits that a document must keep.

    Attributes:
        min_words, max_repeat_percent: The base rules, on length and on words in repeated windows.
        max_char_distance, max_word_distance: How far a long document may be from the references.
        noise: A short text strays by chance, so ``noise * bins / n_words`` is added to the square
            of those limits. Chance alone gives about 0.18 for that factor on average.
        min_chars_compared, min_words_compared: A smaller histogram is not compared at all.
        min_reference_docs: A language with fewer distinct histograms has no reference.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.15
    max_word_distance: float = 0.2
    noise: float = 0.3
    min_chars_compared: int = 100
    min_words_compared: int = 50
    min_reference_docs: int = 10


def quality_report(
    docs: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Measure and judge each whole text.

    The result has the id column and:

    - ``n_words``, ``word_chars`` (their code points) and ``n_symbols``;
    - ``n_dup_lines``, the lines with a word that equal an earlier line;
    - ``n_repeat_words``, the words in any 8-word window that occurs more than once;
    - ``base_failed``, and ``kept`` if neither that nor a distance rejects the document;
    - ``char_distance`` and ``word_distance``, from 0 to 1, or null where a guard applies.

    A null text is empty, and so fails the base rules. Null is a language like any other, and
    words that are equally common rank by code point. Every input row gives one row, also with a
    null or repeated id; an empty table gives none. Other columns are ignored.
    """
    texts = docs.select(
        named(id_column).alias("id"),
        null_safe_key(named(language_column)).alias("language"),
        text_or_empty(text_column).alias("text"),
    )
    common = materialize(_find_common_words(texts), "common-words")
    described = _profile_texts(
        lookup_join(texts, common, "language", counted_in="docs"), rules
    )
    profiles = materialize(described, "profiles")
    references = materialize(
        _build_reference_distributions(profiles, rules), "references"
    )

    def too_far(kind: str, limit: float) -> Column:
        chance = rules.noise * size(kind) / greatest("n_words", lit(1))
        return (col(f"{kind}_distance") > sqrt(limit**2 + chance)).eqNullSafe(True)

    distances = {
        f"{kind}_distance": jensen_shannon_distance(col(kind), col("references")[kind])
        for kind in ("char", "word")
    }
    diverges = too_far("char", rules.max_char_distance) | too_far(
        "word", rules.max_word_distance
    )
    return (
        lookup_join(profiles, references, "language", counted_in="docs")
        .withColumns(distances)
        .withColumn("kept", ~col("base_failed") & ~diverges)
        .select(
            col("id").alias(id_column), *BASE_COLUMNS, "base_failed", "kept", *distances
        )
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """The distance, from 0 to 1, between two histograms; null if one is null or all zero."""

    def shares(counts: Column) -> Column:
        total = array_sum(counts, "double")
        return let(
            total, lambda whole: transform(counts, lambda n: try_divide(n, whole))
        )

    def bits(own: Column, other: Column) -> Column:
        return when(own == 0, 0.0).otherwise(own * log2(2 * own / (own + other)))

    terms = zip_with(shares(left), shares(right), lambda p, q: bits(p, q) + bits(q, p))
    return sqrt(F.abs(array_sum(terms, "double")) / 2)


def count_repeated_words(all_words: Column) -> Column:
    """How many of the words lie in a window of eight that occurs more than once."""
    starts = index_range(size(all_words) - (WINDOW_WORDS - 1))

    def doubled(runs: Column, width: int) -> Column:
        following = F.slice(runs, width + 1, size(runs))
        return zip_with(runs, following, lambda first, second: xxhash64(first, second))

    def spelled(start: Column) -> Column:
        text = concat_ws(
            " ", *[all_words[start + offset] for offset in range(WINDOW_WORDS)]
        )
        return struct(text.alias("text"), start.alias("at"))

    def repeated(ordered: Column) -> Column:
        def has_twin(one: Column, place: Column) -> Column:
            return one["text"].isin(
                *[get(ordered, place + step)["text"] for step in (-1, 1)]
            )

        return sort_array(F.filter(ordered, has_twin)["at"])

    def covered(places: Column) -> Column:
        gaps = transform(places, lambda at, place: at - get(places, place - 1))
        return array_sum(transform(gaps, lambda gap: least(gap, lit(WINDOW_WORDS))))

    # Distinct hashes prove the usual case. Only otherwise are the windows spelled out and sorted.
    exact = let(let(sort_array(transform(starts, spelled)), repeated), covered)
    hashes = all_words
    for width in (1, 2, 4):
        hashes = let(hashes, partial(doubled, width=width))
    return when(size(array_distinct(hashes)) < size(all_words), exact).otherwise(0)


def _find_common_words(texts: DataFrame) -> DataFrame:
    """For each language the ``common`` words, those that most of its documents hold."""
    candidates = array_distinct(
        _short_words(split_words(col("text")), lit(COMMON_WORD_CHARS))
    )
    found = texts.select("language", explode_outer(candidates).alias("word"))
    place = row_number().over(
        Window.partitionBy("language").orderBy(desc("count"), "word")
    )
    return (
        found.groupBy("language", "word")
        .agg(when(col("word").rlike(PLAIN_WORD), count("*")).alias("count"))
        .dropna()
        .withColumn("place", place)
        .filter(col("place") <= COMMON_WORDS)
        .groupBy("language")
        .agg(
            sort_array(collect_list("word")).alias("common"),
            F.max(length("word")).alias("longest"),
            F.max("count").alias("docs"),
        )
    )


def _profile_texts(texts: DataFrame, rules: QualityThresholds) -> DataFrame:
    """The base counts of each text, and its ``char`` and ``word`` histograms if long enough."""
    text, common = col("text"), col("common")

    def of_words(all_words: Column) -> Column:
        return struct(
            size(all_words).alias("n_words"),
            length(array_join(all_words, "")).alias("word_chars"),
            count_repeated_words(all_words).alias("n_repeat_words"),
            let(_short_words(all_words, col("longest")), of_short_words).alias(
                "common_counts"
            ),
        )

    def of_short_words(short: Column) -> Column:
        return transform(
            common, lambda word: size(short) - size(array_remove(short, word))
        )

    def of_marks(marks: Column) -> Column:
        classes = array(*[regexp_count(marks, lit(one)) for one in CHARACTER_CLASSES])
        return struct(
            regexp_count(marks, lit(SYMBOLS)).alias("n_symbols"),
            let(
                classes, lambda counts: _append_remainder_bin(counts, length(marks))
            ).alias("mark_counts"),
        )

    # A simple pattern takes out most of the text before the slow Unicode classes are tried.
    marks = regexp_replace(regexp_replace(text, "[a-z ]++", ""), PLAIN_CHARACTERS, "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measures = struct(
        let(split_words(text), of_words).alias("words"),
        let(marks, of_marks).alias("marks"),
        let(lines, lambda all: size(all) - size(array_distinct(all))).alias(
            "n_dup_lines"
        ),
        length(text).alias("n_chars"),
    )
    # A generator is evaluated once, however many of its columns are used.
    measured = texts.select("id", "language", inline(array(measures)))
    n_words = col("n_words").cast("bigint")
    n_chars = col("n_chars")
    repeats = (
        100 * col("n_repeat_words").cast("bigint") > rules.max_repeat_percent * n_words
    )
    by_class = _append_remainder_bin(
        array_append("mark_counts", n_chars - col("word_chars")), n_chars
    )
    by_word = _append_remainder_bin(col("common_counts"), col("n_words"))
    return measured.select("*", "words.*", "marks.*").select(
        "id",
        "language",
        *[col(name).cast("bigint") for name in BASE_COLUMNS],
        ((n_words < rules.min_words) | repeats).alias("base_failed"),
        when(n_chars >= max(rules.min_chars_compared, 1), by_class).alias("char"),
        when(n_words >= max(rules.min_words_compared, 1), by_word).alias("word"),
    )


def _short_words(all_words: Column, max_chars: Column) -> Column:
    short = F.filter(all_words, lambda word: length(word) <= max_chars)
    return transform(short, lambda word: lower(word))


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    return array_append(counts, total - array_sum(counts, "int"))


def _build_reference_distributions(
    profiles: DataFrame, rules: QualityThresholds
) -> DataFrame:
    """For each language its ``references``, a map from the kind of histogram to its shares."""
    histograms = (
        profiles.filter(~col("base_failed"))
        .select("language", "char", "word")
        .distinct()
        .unpivot("language", ["char", "word"], "kind", "counts")
        .withColumn("total", array_sum(col("counts")))
    )
    share = F.round(SHARE_STEPS * (col("n") / col("total"))).alias("share")
    return (
        histograms.select(
            "language", "kind", "total", posexplode("counts").alias("bin", "n")
        )
        .groupBy("language", "kind", "bin", share)
        .count()
        .groupBy("language", "kind", "bin")
        .agg(
            percentile("share", 0.5, col("count")).alias("median"),
            F.sum("count").alias("n"),
        )
        .filter(col("n") >= rules.min_reference_docs)
        .groupBy("language", "kind", "n")
        .agg(
            sort_array(collect_list(struct("bin", "median")))["median"].alias("shares")
        )
        .groupBy("language")
        .agg(map_from_entries(collect_list(struct("kind", "shares"))), F.max("n"))
        .toDF("language", "references", "docs")
    )
