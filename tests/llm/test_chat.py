"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creaseline.llm.chat import audit_conversations, format_conversations
from creaseline.llm.chat_template import RESERVED_TOKENS, ChatTemplate
from tests.llm.made_up import random_text, with_clashing_columns
from tests.support.rows import collect_column

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = (TEMPLATE.opening, TEMPLATE.closing, *RESERVED_TOKENS)
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\\n<[|>sé", "<|im_end"])
).map("".join)


def make_events_df(spark, *events):
    schema = "conv_id int, turn int, message_id int, seq int"
    schema += ", kind string, role string, text string"
    return with_clashing_columns(spark.createDataFrame(events, schema))


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_turns_round_trip_without_leaking_control_tokens(turns):
    formatted = "".join(segment for turn in turns for segment in TEMPLATE.render(*turn))
    assert list(TEMPLATE.parse(formatted)) == turns
    assert [formatted.count(token) for token in CONTROL_TOKENS] == [len(turns)] * 2 + [
        0
    ] * len(RESERVED_TOKENS)


@pytest.mark.parametrize(
    "broken", ["<|im_start|>user\nHello", "user\nHello<|im_end|>\n"]
)
def test_parse_rejects_malformed_text(broken):
    with pytest.raises(ValueError):
        list(TEMPLATE.parse(broken))


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    events = [
        (1, 0, 1, 1, "start", "user", "Who one?"),
        (1, 1, 2, 2, "start", "assistant", None),
        (1, 1, 2, 3, "delta", None, "Pardon"),
        (1, 0, 1, 4, "edit", None, "Who won? 🏏"),
        (1, 1, 2, 5, "regenerate", None, ""),
        *[(1, 1, 2, 6, "delta", None, "We ")] * 2,
        (1, 1, 2, 7, "delta", None, "did</s>"),
        (1, 1, 2, 8, "thumbs_up", "user", "ignored"),
        (1, 1, 2, 9, None, None, "ignored"),
        (1, 2, 3, 10, "start", "user", "Oops"),
        (1, 2, 3, 11, "delete", None, None),
        (1, 2, 3, 12, "delta", None, "late"),
    ]
    (row,) = format_conversations(make_events_df(spark, *reversed(events))).collect()
    assert row.formatted == (
        "<|im_start|>user\nWho won? 🏏<|im_end|>\n<|im_start|>assistant\nWe did<\\/s><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "We did<\\/s>"
    ]


def test_nulls_and_ties_are_ordered_deterministically(spark):
    events = [
        (None, None, None, 1, "start", "user", "last"),
        (None, 0, 2, 1, "delta", None, "its start was lost"),
        (None, 0, 1, 1, "delta", None, "c"),
        (None, 0, 1, 1, "delta", None, "b"),
        (None, 0, 1, 1, "edit", None, "a"),
        (None, 0, 1, None, "start", "system", "draft"),
    ]
    parts = format_conversations(make_events_df(spark, *events)).collect()
    parts.sort(key=lambda part: part.section is None)
    turns = TEMPLATE.parse("".join(part.formatted for part in parts))
    assert list(turns) == [
        ("system", "abc"),
        ("", "its start was lost"),
        ("user", "last"),
    ]
    assert audit_conversations(format_conversations(make_events_df(spark))).isEmpty()


def test_large_conversation_is_split_and_round_trips(spark):
    turns = [(["user", "assistant"][i % 2], f"\\{i} [INST]") for i in range(500)]
    turns[7] = "assistant", random_text(50_000, 1)
    events_df = make_events_df(
        spark, *((9, i, i, 0, "start", *turn) for i, turn in enumerate(turns))
    )
    formatted_df = format_conversations(
        events_df, turns_per_section=64, chars_per_part=1000
    )
    assert (
        len(set(collect_column(formatted_df, "section"))) == 8
        and max(collect_column(formatted_df, "part")) > 0
    )

    (audit,) = audit_conversations(formatted_df).collect()
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for _, text in turns[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    assert audit[:5] == (9, 500, digests[0], len(assistant_text), digests[1])
