"""Tests for the role state machine, loss masking and escaping. All conversations are synthetic."""

import random
import re
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, executed_plan, rows
from tickwarden.llm import chat

SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def make_turns_df(spark, records):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, record)) for record in records], SCHEMA
    )
    return spark.createDataFrame(table).withColumn("position", F.lit("mine"))


def render_and_parse(formatted_df, template=chat.DEFAULT_TEMPLATE):
    parsed_col = chat.parse(F.col("text"), template)
    loss_text_col = chat.loss_text(F.col("segments"), template)
    examples = rows(
        chat.render(formatted_df).select("conv_id", parsed_col, loss_text_col)
    )
    return {
        conv_id: ([tuple(turn.values()) for turn in turns], text)
        for conv_id, turns, text in examples
    }


def test_role_state_machine_matches_reference_regex(spark):
    role_sequences = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product(ROLES, repeat=size)
    ]
    records = [
        (conv_id, turn, ROLES[letter], "")
        for conv_id, roles in enumerate(role_sequences)
        for turn, letter in enumerate(roles)
    ]
    is_complete = re.compile("s?ua(ua|t+a)*").fullmatch
    expected = [
        (
            conv_id,
            any(is_complete(roles + suffix) for suffix in ("", "a", "ua")),
            bool(is_complete(roles)),
        )
        for conv_id, roles in enumerate(role_sequences)
    ]
    examples_df = chat.render(chat.format_turns(make_turns_df(spark, records)))
    assert_same_rows(rows(examples_df, "conv_id", "in_order", "accepting"), expected)
    assert not re.search("Python|Arrow|Pandas", executed_plan(examples_df))


@pytest.mark.parametrize(
    "template",
    [
        chat.DEFAULT_TEMPLATE,
        chat.ChatTemplate("<|start|>", "[say]", "<|end|>", "%", ("<pad>",)),
    ],
    ids=["default", "custom"],
)
def test_escaping_prevents_marker_injection(spark, template):
    rng = random.Random(0)
    markers = [
        template.turn_start,
        template.role_end,
        template.turn_end,
        *template.reserved,
    ]
    fragments = [
        *markers,
        *(marker[:3] for marker in markers),
        *(marker[3:] for marker in markers),
    ]
    fragments += [template.escape] * 4 + [*"0123\n🙂"]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(4)
        ]
        for conv_id in range(300)
    }
    records = [
        (conv_id, turn, *msg)
        for conv_id, messages in conversations.items()
        for turn, msg in enumerate(messages)
    ]
    actual = render_and_parse(
        chat.format_turns(make_turns_df(spark, records), template), template
    )
    for conv_id, messages in conversations.items():
        assert actual[conv_id] == (
            messages,
            "".join(text for role, text in messages if role == "assistant"),
        )


def test_loss_mask_covers_assistant_text_and_end_marker_with_loss_on_end(spark):
    turns_df = make_turns_df(
        spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "a</turn>")]
    )
    formatted_df = chat.format_turns(turns_df, chat.ChatTemplate(loss_on_end=True))
    ((text, segments),) = rows(chat.render(formatted_df), "text", "segments")
    assert text == "<turn>user<text>Hi</turn><turn>assistant<text>a\\3</turn>"
    assert [segment["text"] for segment in segments if segment["loss"]] == [
        "a\\3",
        "</turn>",
    ]


def test_handles_nulls_ties_duplicates_and_skew(any_scale):
    long_conversation = [
        ("user" if turn % 2 == 0 else "assistant", str(turn)) for turn in range(600)
    ]
    edge_cases = [
        (None, "user", "z"),
        (1, "user", "b"),
        (1, "user", "a"),
        (0, None, None),
        (1, "user", "a"),
    ]
    records = [(1, turn, *msg) for turn, msg in enumerate(long_conversation)] + [
        (None, *row) for row in edge_cases
    ]
    records.append((2, 0, "assistant", "x" * 1_000_000))
    formatted_df = chat.format_turns(
        make_turns_df(any_scale, random.Random(1).sample(records, len(records)))
    )
    actual = render_and_parse(formatted_df)
    assert actual[1][0] == long_conversation and len(actual[2][1]) == 1_000_000
    assert actual[None][0] == [("", ""), *(("user", text) for text in "aabz")]
    parts_df = chat.render(formatted_df.where("conv_id = 1"), turns_per_row=250)
    assert sorted(rows(parts_df, "part", "accepting")) == [
        (0, True),
        (1, True),
        (2, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert render_and_parse(chat.format_turns(make_turns_df(spark, []))) == {}


@pytest.mark.parametrize(
    "changes",
    [
        {"turn_end": "##"},
        {"role_end": "<turn>"},
        {"escape": "<"},
        {"reserved": ("1x",)},
    ],
)
def test_rejects_template_that_allows_marker_injection(changes):
    with pytest.raises(ValueError):
        chat.ChatTemplate(**changes)
