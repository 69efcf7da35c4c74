"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swelter.llm.chat import (
    CONTROL_STRINGS,
    ChatTemplate,
    escape,
    format_chats,
    concat_with_loss_mask,
    unescape,
)
from swelter.llm.chat_audit import audit_chats
from swelter.llm.queries import read_corpus
from tests.compare import assert_same_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tests.rows import make_dataframe
from tests.settings import sql_settings

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    *CONTROL_STRINGS,
    "\\",
    "<",
    "turn>",
    "/",
    "\n",
    " ",
    "é",
    "\U0001f321",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def template() -> ChatTemplate:
    return ChatTemplate.from_file()


def expected_digests(rows) -> list[tuple]:
    digests = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        formatted = "".join(
            f"<turn>{escape(role)}<say>{escape(text)}</turn>"
            for *_, role, text in turns
        )
        transcript_hash, assistant_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        digests.append(
            (
                conv_id,
                len(turns),
                transcript_hash,
                len(assistant_text),
                assistant_hash,
                len(formatted),
            )
        )
    return digests


@settings(deadline=None, database=None)
@given(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)
def test_escaping_prevents_control_token_injection(template, role, text):
    assert unescape(escape(text)) == text and not any(
        control in escape(text) for control in CONTROL_STRINGS
    )
    ids, mask = concat_with_loss_mask(
        template.segments(role, text) + template.segments("assistant", text)
    )
    assert (
        template.read_turns(ids) == [(role, text), ("assistant", text)]
        and template.content(ids[mask]) == text
    )


def test_loss_mask_can_include_end_of_turn_token():
    template = ChatTemplate.from_file(learn_to_stop=True)
    ids, mask = concat_with_loss_mask(
        template.segments("user", "hi") + template.segments("assistant", "a </turn> b")
    )
    assert template.render(ids[mask]) == r"a <\/turn> b</turn>"


def test_chunked_tokenization_matches_single_pass(template):
    text = prose(20_000, 1).replace("7 ", "7  \n ")
    assert template.segments("user", text)[1][0] == template.encoding.encode_ordinary(
        text
    )


@pytest.mark.parametrize(("block_turns", "part_tokens"), [(256, 131_072), (4, 30)])
def test_edge_case_conversations_round_trip_across_chunk_sizes(
    spark, template, block_turns, part_tokens
):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], prose(3, turn))
        for turn in range(-9, 600)
    ]
    rows += [
        (2, 0, None, None),
        (2, None, "assistant", "last\\"),
        *[(2, 1, "assistant", "same")] * 2,
        (2, 1, "a", ""),
    ]
    rows += [
        (None, 0, "assistant", "no id"),
        (3, 5, "assistant", prose(100_000, 1) + " " * 50_000 + "x" * 50_000),
    ]
    rows += [(4, turn, "assistant", prose(20, turn)) for turn in range(3)] + [
        (None, 999, "user", "no id either")
    ]
    turns_df = with_conflicting_columns(
        make_dataframe(spark, rows[::-1], TURNS_SCHEMA)
    ).repartition(3)
    examples_df = format_chats(turns_df, template, block_turns, part_tokens)
    assert_same_rows(
        audit_chats(examples_df, template).collect(), expected_digests(rows)
    )
    assert (
        examples_df.filter("conv_id = 1").select("block").distinct().count()
        >= 600 // block_turns
    )


def test_each_sample_conversation_round_trips_as_one_example(
    spark, template, medium_warehouse
):
    turns_df = read_corpus(spark, medium_warehouse, "conversations")
    examples_df = format_chats(turns_df, template)
    expected = expected_digests(turns_df.collect())
    assert_same_rows(audit_chats(examples_df, template).collect(), expected)
    assert examples_df.groupBy("whole").count().collect() == [(True, len(expected))]


def test_skewed_conversation_is_split_across_tasks_with_one_text_shuffle(
    spark, template, capsys
):
    turns_df = spark.range(20_000).selectExpr(
        "id DIV 19000 AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    with sql_settings(
        spark, {"autoBroadcastJoinThreshold": "-1", "adaptive.enabled": "false"}
    ):
        examples_df = format_chats(turns_df, template)
        examples_df.explain()
        rows_per_task = Counter(
            row.task
            for row in examples_df.select(
                F.spark_partition_id().alias("task")
            ).collect()
        )
    # The second exchange shuffles only the ids of long conversations.
    assert (
        max(rows_per_task.values()) < rows_per_task.total() / 3
        and capsys.readouterr().out.count("Exchange") == 2
    )


def test_empty_input_returns_no_rows(spark, template):
    assert (
        audit_chats(
            format_chats(make_dataframe(spark, [], TURNS_SCHEMA), template), template
        ).collect()
        == []
    )
