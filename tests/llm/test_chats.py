"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows, get_physical_plan, read_source_rows
from weirhouse.llm.__main__ import main
from weirhouse.llm.chats import ChatTemplate, format_chats
from weirhouse.sources.schemas import create_literal_table

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
SIMPLE_TEMPLATE = ChatTemplate(before_role="[", after_role="]", after_text=";")


def create_turns_df(spark, rows):
    return create_literal_table(spark, rows, TURN_SCHEMA).repartition(3)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_drops_duplicate_and_prefix_conversations(request, session):
    rng = random.Random(1)
    messages = [(role, text) for role in ("user", "assistant") for text in "ab"]
    chats = [rng.choices(messages, k=rng.randint(1, 5)) for _ in range(150)]
    long_chat = [("user", str(i)) for i in range(250)]
    chats += [long_chat[:200], long_chat, long_chat[:199] + long_chat[200:]]
    rows = [
        (conv_id, 3 * i + conv_id, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    expected = [
        (
            conv_id,
            start // 100,
            "".join(f"[{role}]{text};" for role, text in chat[start : start + 100]),
        )
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
        for start in range(0, len(chat), 100)
    ]
    chats_df = format_chats(
        create_turns_df(request.getfixturevalue(session), rows + rows[::7]),
        SIMPLE_TEMPLATE,
        part_turns=100,
    )
    assert_rows(chats_df.select("conv_id", "part", "text"), expected)


def test_trained_spans_cover_assistant_replies_and_end_markers(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "😀?"),
        ("assistant", "Jé"),
        ("user", ""),
        ("assistant", "No"),
    ]
    chat = format_chats(
        create_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(messages)])
    ).first()
    assert chat.text.startswith(
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n😀?"
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "Jé<|im_end|>\n",
        "No<|im_end|>\n",
    ]


def test_handles_nulls_ties_and_duplicates_deterministically(spark):
    long_text = "x" * 500_000
    rows = [
        (1, 0, "assistant", "tied"),
        (1, 0, "user", "tied"),
        (1, 0, "user", "tied"),
        (1, None, None, "unnumbered"),
        (1, 1, "user", None),
        (1, 2, "user", None),
        (None, 0, "user", "stray"),
        (2, 0, "user", long_text),
    ]
    chats_df = format_chats(
        add_conflicting_columns(
            create_turns_df(spark, rows), "position part digest turns"
        ),
        SIMPLE_TEMPLATE,
    )
    expected = [
        (1, 5, "[unknown]unnumbered;[user]tied;[assistant]tied;[user];[user];"),
        (2, 1, f"[user]{long_text};"),
    ]
    assert_rows(chats_df.select("conv_id", "n_turns", "text"), expected)


def test_cli_renders_sample_conversations(spark, sample_dir, tmp_path):
    expected = defaultdict(str)
    for turn in sorted(
        read_source_rows(sample_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        expected[turn["conv_id"]] += "<|im_start|>{role}\n{text}<|im_end|>\n".format(
            **turn
        )
    main(["chat_texts", sample_dir, str(tmp_path / "chats")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "chats")).select("conv_id", "text"),
        list(expected.items()),
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_turns_df(spark, [])).collect() == []


def test_plan_has_no_python_udfs(spark):
    plan = get_physical_plan(
        format_chats(create_turns_df(spark, [(1, 0, "user", "hi")]))
    )
    assert "Python" not in plan and "Arrow" not in plan
