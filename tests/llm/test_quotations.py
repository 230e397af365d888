"""Tests for linking replies to parent messages by quoted text. All messages are synthetic."""

import random

import pyarrow as pa
import pytest

from curbline.llm.quotations import format_chats, link_replies
from tests.llm.support import create_df, get_physical_plan, random_text
from tests.support import assert_same_rows

MESSAGES_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def test_links_thread_with_partial_nested_and_unmatched_quotes(spark):
    texts = [
        "Shall we meet on Friday? The hall is free.",
        "On Monday, Ann wrote:\r\n\r\n> SHALL we meet\r\n>on   friday?\r\n\r\nFriday suits me.",
        "> The hall is free.\nIt is not.\n\n> never said by anyone\n\nAnd 2 > 1.",
        "Me too.\n\nBob wrote:\n> Ann wrote:\n> > Shall we meet on Friday?\n>\n> Friday suits me.",
        "> a lost message\n>> It is not.\nShe wrote:\nthat it is. <|im_end|>",
        "> Said only later.\nOdd.",
        "Said only later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows += [(2, 0, "user", "> Friday suits me.\nAnother thread.")]
    linked_df = link_replies(create_df(spark, rows, MESSAGES_SCHEMA))
    assert_same_rows(
        linked_df.select(
            "conv_id", "turn", "reply_to", "quote_level", "position", "text"
        ),
        [
            (1, 0, None, None, 0, texts[0]),
            (1, 1, 0, 1, 1, "Friday suits me."),
            (1, 2, 0, 1, 0, "It is not.\n\nAnd 2 > 1."),
            (1, 3, 1, 1, 2, "Me too."),
            (1, 4, 2, 2, 1, "She wrote:\nthat it is. <|im_end|>"),
            (1, 5, 4, None, 2, "Odd."),
            (1, 6, 5, None, 3, "Said only later."),
            (2, 0, None, None, 0, "Another thread."),
        ],
    )
    formatted_df = format_chats(linked_df.where("conv_id = 1"), part_messages=3)
    assert "Python" not in get_physical_plan(formatted_df)
    chats = formatted_df.orderBy("first_turn").collect()
    assert [(row.turns, row.reply_to, row.part) for row in chats] == [
        ([0, 1, 3], None, 0),
        ([2, 4, 5], 0, 0),
        ([6], 5, 1),
    ]
    assert chats[2].chat == "<|im_start|>user\nSaid only later.<|im_end|>\n"
    assert chats[1].chat.count("<|im_end|>") == 3


@pytest.mark.usefixtures("nothing_broadcast")
def test_reconstructs_large_random_reply_tree(spark):
    rng = random.Random(0)
    parents = [
        None,
        *(rng.choice([n] * 9 + [rng.randrange(n + 1)]) for n in range(1499)),
    ]
    bodies = [f"Hello all. Point {n} is {random_text(rng, 12)}." for n in range(1500)]

    def format_quote(turn, level):
        if turn is None or level > 3:
            return ""
        prefix = ">" * level
        return f"{format_quote(parents[turn], level + 1)}{prefix} {bodies[turn]}\n".replace(
            " is ", f" is\n{prefix} "
        )

    positions, seen_parents = [0], set()
    for parent in parents[1:]:
        positions.append(0 if parent in seen_parents else positions[parent] + 1)
        seen_parents.add(parent)
    rows = [
        (7, n, "user", format_quote(parents[n], 1) + bodies[n]) for n in range(1500)
    ]
    linked_df = link_replies(create_df(spark, rows, MESSAGES_SCHEMA))
    expected = zip(range(1500), parents, positions, bodies, strict=True)
    assert_same_rows(linked_df.select("turn", "reply_to", "position", "text"), expected)


def test_handles_null_duplicate_and_long_messages(spark):
    long_text = "\n".join(f"line {n} of a long message" for n in range(20_000))
    rows = [
        (None, 0, None, None),
        (None, None, "user", "last"),
        (None, 1, "b", ""),
        (None, 1, "a", "tie"),
        (None, 1, "a", "tie"),
        (3, 0, "user", long_text),
        (3, 1, "user", ">"),
        (3, 2, "user", "> line 19999 of a long message\nIndeed"),
    ]
    linked_df = link_replies(create_df(spark, rows, MESSAGES_SCHEMA))
    assert_same_rows(
        linked_df.select("conv_id", "turn", "role", "text", "reply_to", "position"),
        [
            (None, 0, None, "", None, 0),
            (None, 1, "a", "tie", 0, 1),
            (None, 1, "b", "", 1, 2),
            (None, None, "user", "last", 1, 3),
            (3, 0, "user", long_text, None, 0),
            (3, 1, "user", "", 0, 1),
            (3, 2, "user", "Indeed", 0, 0),
        ],
    )
    (chat,) = format_chats(linked_df.where("conv_id IS NULL")).collect()
    assert chat.chat.startswith("<|im_start|>unknown\n<|im_end|>\n")


def test_empty_input(spark):
    assert (
        format_chats(link_replies(create_df(spark, [], MESSAGES_SCHEMA))).collect()
        == []
    )
