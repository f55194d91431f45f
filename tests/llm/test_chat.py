"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.errors import SettingsError
from shelfcast.llm.chat import (
    ChatTemplate,
    format_conversations,
    format_parts,
    extract_loss_text,
    parse_turns,
)
from tests.support import collect_by_key, get_executed_plan, frame

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(df, template=ChatTemplate()):
    text = col("formatted")
    parsed_df = df.withColumns(
        {
            "turns": parse_turns(text, template),
            "loss": extract_loss_text(text, col("loss_spans")),
        }
    )
    return {
        row.conv_id: (list(map(tuple, row.turns)), row.loss)
        for row in parsed_df.collect()
    }


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    spark,
):
    rows = [
        (1, 3, "assistant", "ok"),
        (1, 0, "user", "😀"),
        (1, 2, "assistant", "Yes"),
        (1, 1, "user", "there?"),
    ]
    result_df = format_conversations(frame(spark, TURNS_SCHEMA, rows))
    (row,) = result_df.collect()
    assert (
        row.formatted
        == "<|role|>user<|text|>😀<|more|>there?</s><|role|>assistant<|text|>Yes<|more|>ok</s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["Yes", "ok"]
    assert not any(
        engine in get_executed_plan(result_df)
        for engine in ("Python", "Arrow", "Pandas")
    )


def test_control_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "|",
        "<|te",
        "xt|>",
        "</",
        "s>",
        "$1",
        "\n",
        "é😀",
        "",
        "[",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def generate_turn():
        return (
            rng.choice(["user", "assistant", "assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )

    chats = {
        conv_id: [generate_turn() for _ in range(conv_id % 7 + 1)]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_conversations(
        frame(spark, TURNS_SCHEMA, rows[::-1]), turns_per_part=3
    )
    assert parse_formatted_chats(formatted_df) == {
        conv_id: (chat, "".join(text for role, text in chat if role == "assistant"))
        for conv_id, chat in chats.items()
    }
    assert not any(
        token in row.formatted
        for row in formatted_df.collect()
        for token in template.reserved
    )


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
        (1, 1, "assistant", "x"),
        (1, 1, "assistant", "x"),
        (None, 5000, "assistant", None),
        (None, -5000, "user", "first"),
    ]
    df = frame(
        spark,
        f"{TURNS_SCHEMA}, turns string, part string, key string, formatted string",
        rows,
    )
    assert parse_formatted_chats(format_conversations(df)) == {
        1: (
            [
                ("", ""),
                ("user", "a"),
                ("user", "b"),
                ("assistant", "x"),
                ("assistant", "x"),
                ("user", "last"),
            ],
            "xx",
        ),
        None: ([("user", "first"), ("assistant", "")], ""),
    }
    assert format_conversations(frame(spark, TURNS_SCHEMA, [])).collect() == []


def test_long_conversation_is_formatted_in_bounded_parts(spark):
    chat = [(("user", "assistant")[turn % 2], f"t{turn}") for turn in range(5000)] + [
        ("assistant", "é" * 2_000_000)
    ]
    df = frame(
        spark, TURNS_SCHEMA, [(7, turn, *message) for turn, message in enumerate(chat)]
    )
    parts_df = format_parts(df).withColumn(
        "turns", F.size(parse_turns(col("formatted")))
    )
    assert collect_by_key(parts_df, "part", "turns") == {
        0: 1024,
        1: 1024,
        2: 1024,
        3: 1024,
        4: 905,
    }
    assistant_text = "".join(text for role, text in chat if role == "assistant")
    assert parse_formatted_chats(format_conversations(df)) == {
        7: (chat, assistant_text)
    }


def test_output_is_independent_of_part_size_and_turn_number_gaps(spark):
    roles = ["user"] * 5 + ["assistant", "user", "assistant", "assistant", "assistant"]
    dense_df = frame(
        spark,
        TURNS_SCHEMA,
        [
            (size, turn, roles[turn], f"t{turn}")
            for size in range(11)
            for turn in range(size)
        ],
    )
    sparse_df = dense_df.withColumn("turn", col("turn") * 10**9)
    expected = sorted(format_conversations(dense_df).collect())
    assert expected[-1].formatted.count("<|role|>") == 4
    assert (
        sorted(format_conversations(sparse_df, turns_per_part=2).collect()) == expected
    )


def test_rows_with_same_turn_number_are_split_into_bounded_parts(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "cast(null as long) conv_id", "0 turn", "'assistant' role", "'é😀' text"
    )
    part_sizes = collect_by_key(
        format_parts(skewed_df).withColumn("turns", F.size("loss_spans")),
        "part",
        "turns",
    )
    assert part_sizes == {**dict.fromkeys(range(58), 1024), 58: 608}
    assert parse_formatted_chats(format_conversations(skewed_df)) == {
        None: ([("assistant", "é😀")] * 60_000, "é😀" * 60_000)
    }


def test_supports_custom_templates_and_rejects_ambiguous_ones(spark):
    template = ChatTemplate(
        "{who}", "{says}", "{and}", "{.}", reserved=(), loss_roles=("bot",)
    )
    df = frame(spark, TURNS_SCHEMA, [(1, 0, "bot", "{.}{who}")])
    assert parse_formatted_chats(format_conversations(df, template), template) == {
        1: ([("bot", "{.}{who}")], "{.}{who}")
    }
    for kwargs in (
        {"end_mark": "\n"},
        {"end_mark": "<a<b>"},
        {"end_mark": "<|text|>!"},
        {"more_mark": "</s>"},
    ):
        with pytest.raises(SettingsError):
            ChatTemplate(**kwargs)
