"""Tests for conversation formatting and parsing, using synthetic turns."""

from hashlib import sha256
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from lotflow.llm import chat
from tests.llm.corpora import LONG_TEXT

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, segment string, messages string"
)
SHORT_TEMPLATE = chat.ChatTemplate(
    "<B>", "<R>", "<T>", "<E>", reserved=("</s>", "[INST]")
)
FRAGMENTS = [
    *SHORT_TEMPLATE.controls,
    "&",
    "&;",
    "&0;",
    ";",
    "<",
    "E>",
    "\n",
    "😀",
    "é",
    "\\",
    " ",
    "ok",
]


def format_and_parse_turns(turns_df, template=SHORT_TEMPLATE, **options):
    formatted_df = chat.format_conversations(turns_df, template, **options)
    text_col = col("text")
    return formatted_df.select(
        "*",
        chat.parse_turns(text_col, template).alias("turns"),
        chat.extract_span_text(text_col, col("loss_spans"), template).alias("learnt"),
    ).collect()


def test_merges_consecutive_turns_with_same_role(frame):
    turns = [
        ("user", "hi"),
        ("user", "😀 & </s>"),
        ("assistant", "yes"),
        ("assistant", "<E>"),
    ]
    turns_df = frame(
        [(1, turn_number, *turn) for turn_number, turn in enumerate(turns)][::-1],
        TURNS_SCHEMA,
    )
    (row,) = chat.format_conversations(turns_df, SHORT_TEMPLATE).collect()
    assert row.text == "<B>user<R>hi<T>😀 &; &4;<E><B>assistant<R>yes<T>&3;<E>"
    assert [row.text[start:][:length] for start, length in row.loss_spans] == [
        "yes",
        "&3;",
    ]

    segments = sorted(
        chat.format_segments(turns_df, SHORT_TEMPLATE, turns_per_segment=3).collect()
    )
    assert segments[1] == (1, 1, 0, "<B>assistant<R>&3;<E>", [(15, 3)])


@pytest.mark.parametrize("turns_per_segment", [1, 3, 128])
def test_arbitrary_text_round_trips_without_marker_injection(
    frame, small_tasks, turns_per_segment
):
    rng = Random(turns_per_segment)
    roles = ["user", "assistant", "assistant", "<E>&", ""]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=rng.randrange(9))))
            for _ in range(num_turns)
        ]
        for num_turns in [700, *range(1, 25)]
    ]
    rows = [
        (conv_id, turn_number, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_number, turn in enumerate(turns, start=-5)
    ]
    rng.shuffle(rows)
    actual = sorted(
        format_and_parse_turns(
            frame(rows, TURNS_SCHEMA), turns_per_segment=turns_per_segment
        )
    )
    assert [row.turns for row in actual] == conversations
    for row, turns in zip(actual, conversations):
        assert row.learnt == "".join(
            text for role, text in turns if role == "assistant"
        )
        num_messages = len(list(groupby(role for role, _ in turns)))
        expected = [
            num_messages,
            num_messages,
            len(turns) - num_messages,
            num_messages,
            0,
            0,
        ]
        assert [
            row.text.count(control) for control in SHORT_TEMPLATE.controls
        ] == expected


def test_handles_edge_case_rows_and_empty_input(frame):
    turns = [
        (None, "user", "last"),
        (1, "user", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
    ]
    turns += [(1, "assistant", LONG_TEXT), (0, None, None)]
    rows = [(1, *turn, "x", "y") for turn in turns] + [(None, 0, "user", "no id")]
    (row,) = format_and_parse_turns(frame(rows, TURNS_SCHEMA), chat.ChatTemplate())
    user_turns = [("user", text) for text in ("a", "a", "b", "last")]
    assert row.turns == [("", ""), ("assistant", LONG_TEXT), *user_turns]
    assert row.learnt == LONG_TEXT
    assert format_and_parse_turns(frame([], TURNS_SCHEMA)) == []


def make_tied_turns(count):
    rng = Random(count)
    turns = (
        (rng.choice(["user", "assistant"]), rng.choice(FRAGMENTS)) for _ in range(count)
    )
    return [
        (rng.choice([1, 1, 1, 2]), rng.choice([None, 0, 0, 900]), *turn)
        for turn in turns
    ]


def test_segment_size_is_bounded_with_duplicate_or_null_turn_numbers(
    frame, small_tasks
):
    segments_df = chat.format_segments(
        frame(make_tied_turns(3000), TURNS_SCHEMA), SHORT_TEMPLATE, turns_per_segment=20
    )
    sizes_df = segments_df.select(
        size(chat.parse_turns(col("text"), SHORT_TEMPLATE)).alias("turns")
    )
    assert sizes_df.agg(F.max("turns"), F.sum("turns")).first() == (20, 3000)


def test_digests_match_sorted_turns(frame):
    rows = [
        *make_tied_turns(16_000),
        (3, 1, "assistant", "</s>"),
        (3, 0, "user", "[INST]"),
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, *row[2:]))
    expected = []
    for conv_id in (1, 2, 3):
        turns = [row[2:] for row in sorted_rows if row[0] == conv_id]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    result_df = chat.compute_conversation_digests(
        chat.format_conversations(frame(rows, TURNS_SCHEMA))
    )
    assert sorted(result_df.drop("formatted_chars").collect()) == expected


def test_long_conversation_is_rendered_before_final_shuffle(frame, shuffled_columns):
    turns_df = frame(
        [(1, turn_number, "user", "hi") for turn_number in range(9)], TURNS_SCHEMA
    )
    shuffles = shuffled_columns(
        chat.format_conversations(turns_df, turns_per_segment=2)
    )
    assert any("loss_spans" in columns for columns in shuffles)
    assert not any("messages" in columns for columns in shuffles)


def test_plan_has_no_python_udfs(frame, capsys):
    chat.compute_conversation_digests(
        chat.format_conversations(frame([(1, 0)], TURNS_SCHEMA))
    ).explain()
    plan = capsys.readouterr().out
    assert not [
        operator for operator in ("Python", "Pandas", "InArrow") if operator in plan
    ]


@pytest.mark.parametrize("end", ["", "&x", "12", "<|im_sep|>", "|>x", "##"])
def test_rejects_ambiguous_markers(end):
    with pytest.raises(ValueError):
        chat.ChatTemplate(end=end)
