"""Tests for threading messages by their quoted text. All messages are synthetic."""

from random import Random

from pyspark.sql.functions import col, size

from tests.llm.corpus import assert_native_plan, generate_text, add_conflicting_columns
from tests.support import assert_rows_equal, frame, rows
from tiermail.llm.quotations import (
    HOT_PASSAGE_THRESHOLD,
    format_chats,
    link_replies,
    parse_message,
)

MESSAGES_SCHEMA = "message_id STRING, sent INT, role STRING, text STRING"
QUESTION = "How do I renew a library card? Mine ran out in the spring."
ANSWER = "Bring it to the front desk."


def test_links_nested_rewrapped_and_trimmed_quotes_into_one_chat(spark):
    rewrapped_quote = (
        "> how do I  renew a\r\n> library card? Mine ran\r\n> out in the spring."
    )
    nested_quote = f"On Monday, Bo wrote:\n\n> {ANSWER}\n> Al wrote:\n> > {QUESTION}"
    messages = [
        ("d", 3, "user", f"Thanks!\n\n{nested_quote}"),
        ("a", 1, "user", QUESTION),
        ("b", 2, "assistant", f"{rewrapped_quote}\r\n\r\n{ANSWER}"),
        (
            "c",
            4,
            "assistant",
            "First,\n>Mine ran out in the spring.\n  that is fine, as 2 > 1.",
        ),
        ("e", 5, "user", f"Me too.\n> A reply that has been lost.\n>> {ANSWER}"),
        ("f", 6, None, "> Nobody here has said this.\nShakespeare wrote:\nSonnets."),
    ]
    turns_df = link_replies(frame(spark, MESSAGES_SCHEMA, messages))
    assert_native_plan(turns_df)
    assert_rows_equal(
        turns_df,
        [
            (1, 1, 0, "a", None, "user", QUESTION),
            (1, 2, 1, "b", "a", "assistant", ANSWER),
            (1, 3, 1, "c", "a", "assistant", "First,\n  that is fine, as 2 > 1."),
            (1, 4, 2, "d", "b", "user", "Thanks!"),
            (1, 5, 2, "e", "b", "user", "Me too."),
            (6, 1, 0, "f", None, None, "Shakespeare wrote:\nSonnets."),
        ],
    )
    assert sorted(rows(format_chats(turns_df, "%s: %s|", part_turns=2))) == [
        (1, 0, 2, ["a", "b"], f"user: {QUESTION}|assistant: {ANSWER}|"),
        (
            1,
            1,
            2,
            ["c", "d"],
            "assistant: First,\n  that is fine, as 2 > 1.|user: Thanks!|",
        ),
        (1, 2, 1, ["e"], "user: Me too.|"),
        (6, 0, 1, ["f"], "user: Shakespeare wrote:\nSonnets.|"),
    ]


def test_reconstructs_threads_with_deep_chain_and_high_fan_out(large_spark):
    rng = Random(0)
    parents = [None, *range(20), None] + [21] * 300
    parents += [rng.choice([None, *range(0, n, 9)]) for n in range(len(parents), 600)]
    paths, messages = [], []
    for n, parent in enumerate(parents):
        paths.append([n] if parent is None else [n, *paths[parent]])
        lines = [
            ">" * level + generate_text(source_id, 15)
            for level, source_id in enumerate(paths[n][:3])
        ]
        messages.append((str(n), n, "user", "\n".join(lines)))

    turns_df = link_replies(
        frame(large_spark, MESSAGES_SCHEMA, rng.sample(messages, len(messages)))
    )

    sorted_turns = sorted((path[-1], len(path) - 1, n) for n, path in enumerate(paths))
    thread_offsets = {
        root: index for index, (root, depth, _) in enumerate(sorted_turns) if not depth
    }
    assert_rows_equal(
        turns_df.drop("role"),
        [
            (
                root + 1,
                index - thread_offsets[root] + 1,
                depth,
                str(n),
                reply_to,
                generate_text(n, 15),
            )
            for index, (root, depth, n) in enumerate(sorted_turns)
            for reply_to in [str(parents[n]) if depth else None]
        ],
    )


def test_hot_passage_links_to_latest_source_message(large_spark):
    # Each group of four messages has the same question, two answers, and a reply to the second.
    def make_text(n):
        return [
            QUESTION,
            f"> {QUESTION}",
            f"> {QUESTION}\nDesk {n}",
            f"> Desk {n - 1}",
        ][n % 4]

    message_ids = range(2 * HOT_PASSAGE_THRESHOLD)
    messages_df = frame(
        large_spark,
        MESSAGES_SCHEMA,
        [(str(n), n, "user", make_text(n)) for n in message_ids],
    )
    assert_rows_equal(
        link_replies(messages_df).select("message_id", "reply_to"),
        [
            (str(n), [None, str(n - 1), str(n - 2), str(n - 1)][n % 4])
            for n in message_ids
        ],
    )


def test_handles_edge_cases_ties_and_scopes(spark):
    long_text = generate_text(1, 30_000)
    messages = [
        ("early", 0, "user", f"> {QUESTION}"),
        ("first", 1, "user", QUESTION),
        ("again", 2, "user", QUESTION),
        ("again", 2, "user", QUESTION),
        ("reply", 2, "user", f"> {QUESTION}"),
        ("elsewhere", 3, "user", f"> {QUESTION}\nOther list."),
        ("self", 4, "user", f"{ANSWER}\n> {ANSWER}"),
        ("self", 4, "user", ""),
        (None, None, None, None),
        ("long", None, "user", long_text),
        (None, 5, "user", "> " + long_text.replace(". ", ".\n> ") + "\nToo long."),
        ("marks", 6, "user", ">\n>>\n> \x0b"),
    ]
    messages_df = add_conflicting_columns(frame(spark, MESSAGES_SCHEMA, messages))
    turns_df = link_replies(
        messages_df, scope=col("message_id").eqNullSafe("elsewhere")
    )
    assert_rows_equal(
        turns_df.select("message_id", "reply_to", "text"),
        [
            ("early", None, ""),
            ("first", None, QUESTION),
            ("again", None, QUESTION),
            ("reply", "again", ""),
            ("elsewhere", None, "Other list."),
            ("self", None, ANSWER),
            ("self", None, ""),
            (None, None, ""),
            ("long", None, long_text),
            (None, "long", "Too long."),
            ("marks", None, ""),
        ],
    )


def test_parses_long_message_in_linear_time(spark):
    long_text = " ".join(f"This is sentence number {n}." for n in range(100_000))
    parsed_df = frame(spark, "text STRING", [(long_text,)]).select(
        parse_message(col("text")).alias("it")
    )
    assert rows(parsed_df.select(size("it.passages"))) == [(100_001,)]


def test_empty_input_returns_no_rows(spark):
    assert rows(format_chats(link_replies(frame(spark, MESSAGES_SCHEMA, [])))) == []
