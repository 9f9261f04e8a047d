"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest

from orecart.llm import queries
from orecart.llm.chat import ChatTemplate, format_conversations
from orecart.llm.corpus import read_table
from orecart.session import create_local_df
from tests.llm.support import collect_by_id, generate_text, with_clashing_columns
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("[", "]", ".")


def reference_render_chats(rows):
    logs = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        logs[conv_id].append((role, text))

    def is_prefix_duplicate(n):
        return any(
            log[: len(logs[n])] == logs[n] and (len(log), -m) > (len(logs[n]), -n)
            for m, log in logs.items()
        )

    retained_ids = [n for n in logs if not is_prefix_duplicate(n)]
    return {
        n: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in logs[n])
        for n in retained_ids
    }


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    """Parametrize over a session that splits no conversations across tasks and one that splits the larger ones."""
    return request.getfixturevalue(request.param)


def test_drops_conversations_that_are_prefixes_of_others(session):
    rng = random.Random(0)
    rows = [
        (
            conv_id,
            2 * turn + conv_id % 3,
            ("user", "assistant")[turn % 2],
            rng.choice(["yes", "no"]) if turn else "hi",
        )
        for conv_id in range(150)
        for turn in range(rng.randint(1, 8))
    ]
    formatted = format_conversations(
        with_clashing_columns(create_local_df(session, rows + rows[:40], TURNS_SCHEMA))
    )
    assert collect_by_id(formatted, "text", key="conv_id") == reference_render_chats(
        rows
    )


def test_deduplication_respects_turn_order_and_roles(spark):
    logs = [("ua", "ub"), ("ub", "ua"), ("ua", "xb"), ("uab",), ("ua", "ua"), ("ua",)]
    rows = [
        (n, turn, message[0], message[1:])
        for n, log in enumerate(logs)
        for turn, message in enumerate(log)
    ]
    assert collect_sorted_rows(
        format_conversations(create_local_df(spark, rows, TURNS_SCHEMA)), "conv_id"
    ) == [(0,), (1,), (2,), (3,), (4,)]


def test_nulls_and_ties_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 0, None, "tie"),
        (None, 0, "user", "lost"),
    ]
    formatted = format_conversations(
        create_local_df(spark, rows, TURNS_SCHEMA), PLAIN_TEMPLATE
    )
    assert collect_sorted_rows(formatted, "text") == [
        ("[unknown]tie.[user].[user]last.",)
    ]


def test_long_conversation_is_chunked_with_chunk_relative_spans(session):
    texts = [
        "é🙂",
        "",
        *(generate_text(n, 3) for n in range(97)),
        generate_text(0, 100_000),
    ]
    rows = [(1, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)]
    prefix_rows = [(0, *row[1:]) for row in rows[:70]]
    chunks = sorted(
        format_conversations(
            create_local_df(session, rows + prefix_rows, TURNS_SCHEMA),
            PLAIN_TEMPLATE,
            turns_per_row=30,
        ).collect()
    )
    assert [row[:3] for row in chunks] == [
        (1, 0, 30),
        (1, 1, 30),
        (1, 2, 30),
        (1, 3, 10),
    ]
    assert "".join(row.text for row in chunks) == "".join(
        f"[{role}]{text}." for _, _, role, text in rows
    )
    assert [
        row.text[start:end] for row in chunks for start, end in row.learned_spans
    ] == [f"{t}." for t in texts[1::2]]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_local_df(spark, [], TURNS_SCHEMA)).isEmpty()


def test_query_matches_reference_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    expected = reference_render_chats(
        read_table(spark, sample_dir, "conversations").collect()
    )
    assert (
        collect_by_id(queries.chat_formatting(spark, sample_dir), "text", key="conv_id")
        == expected
    )
