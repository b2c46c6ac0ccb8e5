"""Test chat formatting with handwritten expectations and exact round trips. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ratecast.llm.chat import ChatTemplate, digest_conversations, format_conversations
from tests.support import make_df, collect_sorted_tuples

TEMPLATE = ChatTemplate()
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, part int, turns int, conversation int"


def collect_formatted_chats(spark, rows, **options):
    parts_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows).repartition(3), **options
    )
    parsed_columns = {
        "turns": TEMPLATE.turns(F.col("text")),
        "trained": TEMPLATE.trained_text(F.col("text"), F.col("loss_spans")),
    }
    return parts_df.withColumns(parsed_columns).orderBy("conv_id", "part").collect()


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "d</s>"),
        (1, 0, "user", "a😀"),
        (1, 1, "user", "b"),
        (1, 2, "assistant", "c\\"),
    ]
    (row,) = collect_formatted_chats(spark, rows)
    assert row.text == (
        "<s><|role|>user<|text|>a😀<|more|>b<|end|><|role|>assistant<|text|>c\\\\<|more|>d<\\/s><|end|></s>"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "c\\\\",
        "d<\\/s>",
    ]
    assert (row.n_messages, row.trained) == (2, "c\\d</s>")


def test_control_strings_in_text_round_trip_without_injection(spark):
    rng = random.Random(5)
    fragments = [
        *TEMPLATE.controls,
        "\\",
        "\\\\",
        "<",
        "|>",
        "<|end",
        "<\\/s>",
        "$1",
        "\n",
        "\r",
        " ",
        "é😀",
    ]
    roles = ["user", "assistant", "assistant", "<|text|>\n"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for conv_id in range(80)
        for turn in range(rng.randint(1, 9))
    ]
    actual = collect_formatted_chats(spark, rows)
    assert len(actual) == 80
    for row in actual:
        expected_turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == row.conv_id
        ]
        assert list(map(tuple, row.turns)) == expected_turns
        assert row.trained == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert (
            row.text.count("</s>"),
            row.text.count("<|end|>"),
            row.text.count("[INST]"),
        ) == (1, row.n_messages, 0)


def test_splits_long_conversation_with_duplicate_turn_numbers(spark):
    rows = [
        (None, n // 20, ("user", "assistant")[n // 10 % 2 == 0], f"{n:03}")
        for n in range(95)
    ]
    *parts, short_chat = collect_formatted_chats(
        spark, [*rows, (2, 5000, "user", "short")], turns_per_part=10
    )
    (unsplit,) = collect_formatted_chats(spark, rows)
    assert [(row.part, row.n_parts) for row in parts] == [(n, 10) for n in range(10)]
    assert [sum(map(str.isdigit, row.text)) // 3 for row in parts] == [10] * 9 + [5]
    assert "".join(row.text for row in parts) == unsplit.text
    assert [turn.text for turn in unsplit.turns] == [text for *_, text in rows]
    assert (short_chat.conv_id, short_chat.part, short_chat.n_parts) == (2, 0, 1)


@pytest.mark.parametrize("turns_per_part", [1, 4])
def test_messages_merge_across_parts_and_digests_match_input_turns(
    spark, turns_per_part
):
    rng, sizes = random.Random(7), [1, 4, 5, 8, 23]
    rows = [
        (size, n, rng.choice(["user", "assistant", ""]), f"é\\{n}</s>")
        for size in sizes
        for n in range(size)
    ]
    all_parts = collect_formatted_chats(spark, rows, turns_per_part=turns_per_part)
    expected = []
    for chat in collect_formatted_chats(spark, rows):
        parts = [row for row in all_parts if row.conv_id == chat.conv_id]
        assert ("".join(p.text for p in parts), sum(p.n_messages for p in parts)) == (
            chat.text,
            chat.n_messages,
        )
        turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == chat.conv_id
        ]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_turns, assistant_text)
        ]
        expected.append(
            (
                chat.conv_id,
                len(turns),
                digests[0],
                len(assistant_text),
                digests[1],
                len(chat.text),
            )
        )
    parts_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), turns_per_part=turns_per_part
    )
    assert collect_sorted_tuples(digest_conversations(parts_df)) == expected


def test_handles_edge_case_rows(spark):
    long_text = "long </s> " * 200_000
    rows = [
        (1, None, "user", "z"),
        (1, 0, None, None),
        (1, 1, "assistant", long_text),
        *[(1, 2, "user", "twice")] * 2,
    ]
    (row,) = collect_formatted_chats(spark, rows)
    expected = [
        ("", ""),
        ("assistant", long_text),
        ("user", "twice"),
        ("user", "twice"),
        ("user", "z"),
    ]
    assert list(map(tuple, row.turns)) == expected and row.trained == long_text
    assert collect_formatted_chats(spark, []) == []


@pytest.mark.parametrize("marker", ["", "#", "##", "<\\>", "<|end|>", "<s>x", "x<s>"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(joiner=marker)
