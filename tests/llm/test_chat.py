"""Tests for chat deduplication and rendering. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table
from thresher.llm.chat import render_maximal_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_turns(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def run(spark, rows, **options) -> dict:
    turns_df = table(spark, rows, SCHEMA).withColumns(
        {name: F.lit("extra") for name in ("chat", "part", "high")}
    )
    rendered = defaultdict(str)
    for row in (
        render_maximal_conversations(turns_df, **options).orderBy("part").collect()
    ):
        rendered[row.conv_id, row.n_turns, row.n_copies] += row.text
    return rendered


@pytest.mark.parametrize("turns_per_part", [3, 4096])
def test_keeps_only_maximal_conversations(spark, turns_per_part):
    rng = random.Random(5)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", "bye")]
    chats = [
        tuple(rng.choices(messages, [6, 2, 1], k=rng.randint(1, 6))) for _ in range(150)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in zip(sorted(rng.sample(range(-4, 12), len(chat))), chat)
    ]
    rng.shuffle(rows)
    maximal_chats = {
        a for a in chats if not any(len(b) > len(a) and b[: len(a)] == a for b in chats)
    }
    assert (
        len(maximal_chats) < len(set(chats))
        and max(map(chats.count, maximal_chats)) > 1
    )
    expected = {
        (chats.index(chat), len(chat), chats.count(chat)): render_turns(chat)
        for chat in maximal_chats
    }
    assert run(spark, rows + rows[:40], turns_per_part=turns_per_part) == expected


def test_handles_nulls_ties_and_long_texts(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 0, None, None),
        (1, None, "user", "first"),
        (None, 0, "user", long_text),
        (2, 5, "user", "first"),
    ]
    rows += [
        (3, 0, "user", "a"),
        (3, 0, "user", "b"),
        (4, 1, "user", "b"),
        (4, 1, "user", "a"),
    ]
    actual = run(spark, rows)
    assert actual.pop((3, 2, 2)) in (
        render_turns([("user", x), ("user", y)]) for x, y in ("ab", "ba")
    )
    assert actual.pop((None, 1, 1)) == render_turns([("user", long_text)])
    assert actual == {(1, 2, 1): render_turns([("user", "first"), ("unknown", "")])}


def test_empty_input_returns_no_rows(spark):
    assert run(spark, []) == {}
