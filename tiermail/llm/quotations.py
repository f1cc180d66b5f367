"""Reconstruct conversation threads from quoted text in emails and forum posts.

Each message is split by ``>`` quote level into passages, which are normalised and hashed. A quoted
passage is joined to the latest earlier message that contains it unquoted. These links form reply
trees, which are sorted and formatted with the quotes removed.

Only hashes and numbers are shuffled until the order is known; the texts are joined back at the end.
Skew is handled for passages, parents and conversations: hot passages are matched with a range sort,
roots are found by pointer doubling, and long chats are split into parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tiermail.functions.columns import named
from tiermail.llm.columns import WHITESPACE_PATTERN, let, text_or_empty
from tiermail.operators.joins import lookup_join
from tiermail.operators.ordering import with_row_number, with_running_max
from tiermail.sources.scratch import materialize

# Suffixes of the attribution line that email clients insert before a quote.
ATTRIBUTION_SUFFIXES = ("wrote:", "writes:", "schrieb:", "a écrit :", "escribió:")
# Shorter sentences are too common to identify their source, unless they form a whole paragraph.
MIN_SENTENCE_CHARS = 20
# Passages whose frequency, estimated from a sample, reaches the threshold are spread across tasks.
SAMPLE_ONE_IN = 100
HOT_PASSAGE_THRESHOLD = 10_000
PART_TURNS = 256
# ChatML template for one turn, formatted with the role and the text.
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
DEFAULT_ROLE = "user"


def link_replies(
    messages: DataFrame,
    scope: Column | None = None,
    id_column: str = "message_id",
    sent_column: str = "sent",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Thread messages into conversations by matching quoted text.

    Returns ``conversation`` (a numeric id), ``position`` (1-based), ``depth``, ``message_id``,
    ``reply_to``, ``role`` and the ``text`` without quotes. A conversation is ordered by depth and
    then by sent time, so every reply follows its parent. Only messages with the same ``scope``,
    such as a mailing list, are linked.

    A message's parent is the one it quotes the most, at the outermost quote level with a match;
    ties go to the latest. A message whose quotes match no earlier message starts a conversation.

    Null timestamps sort first, with ties broken by id and then by content. Null text is treated as
    empty; null ids and roles stay null. Rows identical in all these columns are deduplicated, while
    differing rows with the same id stay separate. Empty input gives empty output. Other columns
    are ignored.
    """
    columns = [
        *map(named, (sent_column, id_column, role_column)),
        text_or_empty(text_column),
    ]
    inputs = messages.select(*columns, lit(scope))
    inputs = inputs.toDF("sent", "message_id", "role", "raw", "scope")
    parsed_fields = inline(array(parse_message(col("raw"), col("scope"))))
    parsed = inputs.select("sent", "message_id", "role", parsed_fields).withColumns(
        {
            "content": xxhash64("role", "text", "passages"),
            "row": monotonically_increasing_id(),
        }
    )
    materialized = materialize(parsed, "messages")
    deduplicated = materialized.groupBy("sent", "message_id", "content").agg(
        F.min("row").alias("row")
    )
    numbered = with_row_number(
        deduplicated, "number", struct("sent", "message_id", "content")
    )
    parent_ids = numbered.select("number", "message_id").toDF("parent", "reply_to")
    replies = lookup_join(
        _resolve_roots(_find_parents(_resolve_quotes(materialized, numbered))),
        parent_ids,
        "parent",
    )

    threaded = numbered.join(replies, "number", "left").select(
        "row",
        "number",
        coalesce("root", "number").alias("conversation"),
        zeroifnull("depth").alias("depth"),
        "reply_to",
    )
    ordered = with_row_number(
        threaded, "position", struct("depth", "number"), ["conversation"]
    )
    return ordered.join(materialized, "row").select(
        "conversation", "position", "depth", "message_id", "reply_to", "role", "text"
    )


def format_chats(
    turns: DataFrame, template: str = TURN_TEMPLATE, part_turns: int = PART_TURNS
) -> DataFrame:
    """Format the conversations from ``link_replies`` in parts of at most ``part_turns`` turns.

    Returns ``conversation``, ``part`` (0-based), ``n_turns``, ``message_ids`` and the ``chat``.
    Every turn is in exactly one part. Null roles default to ``DEFAULT_ROLE``.
    """
    formatted = format_string(template, coalesce("role", lit(DEFAULT_ROLE)), "text")
    turn = struct("position", "message_id", formatted.alias("written"))
    part = floor((col("position") - 1) / part_turns).alias("part")
    parts = turns.groupBy("conversation", part).agg(
        sort_array(collect_list(turn)).alias("all")
    )
    return parts.select(
        "conversation",
        "part",
        size("all").alias("n_turns"),
        col("all.message_id").alias("message_ids"),
        array_join("all.written", "").alias("chat"),
    )


def parse_message(text: Column, scope: Column | None = None) -> Column:
    """Return a struct of the unquoted ``text`` and the ``passages``, each ``(level, hash, chars)``.

    Level 0 is unquoted text. Passages are paragraphs and their sentences, lowercased and with
    whitespace collapsed, so a quote still matches after being rewrapped or trimmed.
    """

    def build_message(lines: Column) -> Column:
        unquoted = array_join(
            F.filter(lines, lambda line: line["level"] == 0)["raw"], "\n"
        )
        passages = transform(
            _group_paragraphs(lines),
            lambda paragraph: _extract_passages(paragraph, scope),
        )
        return struct(
            btrim(unquoted, lit("\n")).alias("text"),
            flatten(passages).alias("passages"),
        )

    lines = transform(split(text, r"\r\n?|\n"), _parse_line)
    return let(let(lines, _drop_attributions), build_message)


def _parse_line(raw: Column) -> Column:
    def build_line(body: Column) -> Column:
        quote_prefix = left(raw, octet_length(raw) - octet_length(body))
        level = length(translate(quote_prefix, " \t", ""))
        return struct(level.alias("level"), rtrim(body).alias("body"), raw.alias("raw"))

    return let(ltrim(raw, lit("> \t")), build_line)


def _drop_attributions(lines: Column) -> Column:
    def is_attribution(line: Column, i: Column) -> Column:
        lookahead_level = greatest(
            *[get(lines, i + offset)["level"] for offset in (1, 2)]
        )
        has_suffix = greatest(
            *[line["body"].endswith(suffix) for suffix in ATTRIBUTION_SUFFIXES]
        )
        return ((lookahead_level > line["level"]) & has_suffix).eqNullSafe(True)

    return F.filter(lines, lambda line, i: ~is_attribution(line, i))


def _group_paragraphs(lines: Column) -> Column:
    """Group consecutive non-blank lines of the same quote level into ``[level, text]`` arrays."""

    def prepend_separator(line: Column, i: Column) -> Column:
        previous = get(lines, i - 1)
        is_continuation = (previous["level"] == line["level"]) & (
            previous["body"] != ""
        )
        paragraph_prefix = concat(lit("\n"), line["level"].cast("string"), lit(" "))
        separator = when(is_continuation, " ").otherwise(paragraph_prefix)
        return when(line["body"] != "", concat(separator, line["body"]))

    paragraphs = array_remove(
        split(array_join(transform(lines, prepend_separator), ""), "\n"), ""
    )
    return transform(paragraphs, lambda paragraph: split(paragraph, " ", 2))


def _extract_passages(paragraph: Column, scope: Column | None) -> Column:
    def split_passages(text: Column) -> Column:
        sentences = split(text, r"(?<=[.!?]) ")
        long_sentences = F.filter(
            sentences, lambda sentence: length(sentence) >= MIN_SENTENCE_CHARS
        )
        # Deduplicate while the passages are still strings, as Spark compares structs pairwise.
        return array_remove(array_union(long_sentences, array(text)), "")

    def build_passage(passage: Column) -> Column:
        return struct(
            paragraph[0].cast("int").alias("level"),
            xxhash64(lit(scope), passage).alias("hash"),
            length(passage).alias("chars"),
        )

    normalized = trim(
        regexp_replace(lower(paragraph[1]), rf"[{WHITESPACE_PATTERN}\xA0]+", " ")
    )
    return transform(let(normalized, split_passages), build_passage)


def _resolve_quotes(parsed: DataFrame, numbered: DataFrame) -> DataFrame:
    """Return quotes that have an ``original``: the latest earlier message with them unquoted."""
    messages = parsed.join(numbered.select("row", "number"), "row")
    passages = messages.select("number", inline("passages"))
    with_counts = lookup_join(
        passages, _find_hot_passages(parsed), "hash", counted_in="uses"
    )
    source_number = when(col("level") == 0, col("number"))
    # Sort a message's quotes before its unquoted text so that it can't match itself.
    sort_key = 2 * col("number") + (col("level") == 0).cast("int")
    window = (
        Window.partitionBy("hash")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    non_skewed = with_counts.filter("uses IS NULL").withColumn(
        "original", F.max(source_number).over(window)
    )
    skewed = with_running_max(
        with_counts.filter("uses IS NOT NULL"),
        "original",
        source_number,
        sort_key,
        ["hash"],
    )
    return non_skewed.unionByName(skewed).filter("level > 0 AND original IS NOT NULL")


def _find_hot_passages(messages: DataFrame) -> DataFrame:
    """Find hashes with too many ``uses`` for one task. The estimate only affects the query plan."""
    passages = messages.select("row", explode("passages.hash").alias("hash"))
    sampled = passages.filter(xxhash64("row", "hash") % SAMPLE_ONE_IN == 0)
    estimated_counts = sampled.groupBy("hash").agg(
        (SAMPLE_ONE_IN * count("*")).alias("uses")
    )
    return materialize(
        estimated_counts.filter(col("uses") >= HOT_PASSAGE_THRESHOLD), "common-passages"
    )


def _find_parents(quotes: DataFrame) -> DataFrame:
    """Return each reply's message ``number`` and the number of its ``parent``."""
    return (
        quotes.groupBy("number", "level", "original")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("number")
        .agg(
            F.max(struct(-col("level"), "chars", "original"))["original"].alias(
                "parent"
            )
        )
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Add each reply's ``depth`` and thread ``root`` using pointer doubling."""
    initial = parents.withColumns(
        {"root": col("parent"), "depth": lit(1).cast("bigint"), "arrived": lit(False)}
    )
    replies = materialize(initial, "replies")
    while not (unresolved := replies.filter(~col("arrived"))).isEmpty():
        ancestors = replies.select(
            col("number").alias("root"),
            struct("root", "depth", "arrived").alias("above"),
        )
        updated = lookup_join(unresolved, ancestors, "root").withColumns(
            {
                "root": coalesce("above.root", "root"),
                "depth": col("depth") + zeroifnull("above.depth"),
                "arrived": coalesce("above.arrived", lit(True)),
            }
        )
        replies = materialize(
            replies.filter("arrived").unionByName(updated.drop("above")), "replies"
        )
    return replies
