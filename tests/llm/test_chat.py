"""Tests for chat formatting and parsing. All chat turns are synthetic."""

from itertools import groupby
from pathlib import Path

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.llm import queries
from pricelens.llm.chat import (
    BRACKET_TEMPLATE,
    ChatTemplate,
    Message,
    format_conversations,
    locate_turns,
    parse_conversations,
)
from pricelens.llm.queries import read_table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from([*BRACKET_TEMPLATE.control_strings, "/s>", *"\\[<01\n😀"])
).map("".join)
ROLE_STRATEGY = (
    st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT_STRATEGY
)


def forgetful(messages):
    """Render messages, stripping the reasoning from all but the last turn."""
    texts = [text.rpartition("</think>")[2] for _, text in messages[:-1]] + [
        messages[-1].text
    ]
    return "".join(
        f"<|{role}|>{text}<|end|>" for (role, _), text in zip(messages, texts)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(ROLE_STRATEGY, ADVERSARIAL_TEXT_STRATEGY), min_size=1, max_size=6
    )
)
def test_adversarial_text_round_trips_with_correct_spans(turns):
    messages = [Message(*map(BRACKET_TEMPLATE.escape, turn)) for turn in turns]
    assert not any(
        control in text
        for _, text in messages
        for control in BRACKET_TEMPLATE.control_strings
    )
    output, rewrites_history, spans = locate_turns(BRACKET_TEMPLATE.render, messages)
    assert not rewrites_history
    assert "".join(output[start:end] for start, end, _, _ in spans) == output
    assert [
        BRACKET_TEMPLATE.unescape(output[start:end]) for _, _, start, end in spans
    ] == [text for _, text in turns]
    assert [
        tuple(map(BRACKET_TEMPLATE.unescape, message))
        for message in BRACKET_TEMPLATE.parse(output)
    ] == turns


def test_locates_turns_when_template_strips_whitespace():
    def render_stripped(messages):
        return "".join(f"{role}: {text.strip()}\n" for role, text in messages)

    output, _, spans = locate_turns(
        render_stripped, [Message("user", "  user "), Message("bot", "bot: hi\n")]
    )
    assert [output[start:end] for _, _, start, end in spans] == ["user", "bot: hi"]


def test_detects_history_rewrite_and_keeps_loss_mask_aligned(table):
    rows = [
        (1, 0, "assistant", "hm</think>yes"),
        (1, 1, "user", "sure?"),
        (1, 2, "assistant", "oh</think>no"),
    ]
    template = ChatTemplate(forgetful, ("<|",))
    formatted_df = format_conversations(
        table([*rows, (2, 0, "user", "")], TURN_SCHEMA), template
    )
    actual = {row.conv_id: row for row in formatted_df.collect()}
    assert actual[1].rewrites_history and not actual[2].rewrites_history
    loss_texts = [
        actual[1].formatted[span.text_start : span.text_end]
        for span in actual[1].spans
        if span.in_loss
    ]
    assert loss_texts == ["yes", "oh</think>no"]


def test_handles_nulls_duplicates_and_long_text(table):
    long_text = "é</s>" * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, "b"),
        (1, 0, None, "a"),
        (1, 1, "assistant", None),
    ]
    rows += [
        (None, 0, "assistant", "again"),
        (None, 0, "assistant", "again"),
        (2, 0, "assistant", long_text),
    ]
    parsed_df = parse_conversations(format_conversations(table(rows, TURN_SCHEMA)))
    actual = {row.conv_id: (row.turns, row.loss_text) for row in parsed_df.collect()}
    assert actual == {
        1: ([("", "a"), ("", "b"), ("assistant", ""), ("user", "last")], ""),
        None: ([("assistant", "again")] * 2, "againagain"),
        2: ([("assistant", long_text)], long_text),
    }


@pytest.mark.parametrize(("conv_id", "step"), [(1, 1000), (None, 0)])
def test_splits_long_conversation_into_parts(table, conv_id, step):
    rows = [(conv_id, step * i, "assistant", f"{i:04},") for i in range(1200)]
    parts = (
        parse_conversations(format_conversations(table(rows, TURN_SCHEMA)))
        .orderBy("part")
        .collect()
    )
    assert [len(part.turns) for part in parts] == [512, 512, 176]
    assert "".join(part.loss_text for part in parts) == "".join(
        text for *_, text in rows
    )


def make_long_conversation(n_exchanges):
    roles = ["system", *["user", "assistant"] * n_exchanges]
    return [Message(role, f"hm</think>{i}") for i, role in enumerate(roles)]


@pytest.mark.parametrize("n_exchanges", [256, 600])
def test_parts_split_at_user_turns_and_concatenate_to_full_rendering(
    table, n_exchanges
):
    messages = make_long_conversation(n_exchanges)
    parts = sorted(
        format_conversations(
            table([(1, i, *turn) for i, turn in enumerate(messages)], TURN_SCHEMA)
        ).collect()
    )
    assert {part.spans[0].role for part in parts[1:]} == {"user"}
    assert "".join(part.formatted for part in parts) == BRACKET_TEMPLATE.render(
        messages
    )
    actual = [
        (span.role, part.formatted[span.text_start : span.text_end])
        for part in parts
        for span in part.spans
    ]
    assert actual == messages


def alternating(messages):
    """Render messages, requiring alternating roles and appending the system prompt to every assistant turn."""
    system_prompt = messages[0].text if messages[0].role == "system" else ""
    turns = messages[bool(system_prompt) :]
    assert all((role == "user") == (i % 2 == 0) for i, (role, _) in enumerate(turns))
    return "".join(
        f"<|{role}|>{text}{system_prompt * (role == 'assistant')}"
        for role, text in messages
    )


def test_renders_later_parts_with_original_history(table):
    conversations = {1: make_long_conversation(257), 2: make_long_conversation(257)[1:]}
    rows = [
        (conv_id, i, *turn)
        for conv_id, messages in conversations.items()
        for i, turn in enumerate(messages)
    ]
    template = ChatTemplate(alternating, ("<|",), independent_turns=True)
    parts = sorted(format_conversations(table(rows, TURN_SCHEMA), template).collect())
    assert [row[:2] for row in parts] == [(1, 0), (1, 1), (2, 0), (2, 1)]
    for first, second in (parts[:2], parts[2:]):
        full_text, _, spans = locate_turns(alternating, conversations[first.conv_id])
        shifted_spans = [
            tuple(offset + len(first.formatted) for offset in span[1:5])
            for span in second.spans
        ]
        assert (
            first.formatted + second.formatted == full_text
            and [span[1:5] for span in first.spans] + shifted_spans == spans
        )


def test_flags_history_rewrite_across_part_boundary(table):
    rows = [(1, i, "user", "hm</think>" * (i == 3) + str(i)) for i in range(6)]
    template = ChatTemplate(forgetful, ("<|",), independent_turns=True)
    parts_df = format_conversations(
        table(rows, TURN_SCHEMA), template, part_turns=4
    ).select("part", "rewrites_history")
    assert sorted(parts_df.collect()) == [(0, False), (1, True)]


def test_conversation_digests_match_reference_sql(spark, table, corpus_folder):
    long_conv_df = table(
        [(-1, i, *turn) for i, turn in enumerate(make_long_conversation(300))],
        TURN_SCHEMA,
    )
    supplied_df = read_table(spark, corpus_folder, "conversations")
    turns_df = supplied_df.union(long_conv_df.select(supplied_df.columns))
    with duckdb.connect() as conn:
        conn.register("conversations", turns_df.toArrow())
        expected = conn.sql(
            Path(queries.__file__).with_name("conversation_digests.sql").read_text()
        ).fetchall()
    assert sorted(
        row[:5] for row in queries.conversation_digests(turns_df).collect()
    ) == sorted(expected)


def test_context_dependent_template_receives_full_conversation(table):
    messages = make_long_conversation(300)
    turns_df = table([(1, i, *turn) for i, turn in enumerate(messages)], TURN_SCHEMA)
    (conversation,) = format_conversations(
        turns_df, ChatTemplate(forgetful, ("<|",))
    ).collect()
    assert conversation.rewrites_history and conversation.formatted == forgetful(
        messages
    )


def test_empty_input_returns_no_rows(table):
    assert (
        parse_conversations(format_conversations(table([], TURN_SCHEMA))).count() == 0
    )


def test_supplied_conversations_round_trip(spark, corpus_folder):
    turns_df = read_table(spark, corpus_folder, "conversations")
    actual = {
        row.conv_id: row
        for row in parse_conversations(format_conversations(turns_df)).collect()
    }
    for conv_id, rows in groupby(
        sorted(turns_df.collect()), key=lambda row: row.conv_id
    ):
        expected, row = [(row.role, row.text) for row in rows], actual.pop(conv_id)
        assert row.turns == expected
        assert row.loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )
    assert not actual
