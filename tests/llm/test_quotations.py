"""Threads from quoted replies. The messages are made up."""

from __future__ import annotations

import random
import textwrap

from salesmart.llm.quotations import link_quotations


def test_replies_follow_what_they_quote(spark):
    rows = [
        (1, 0, "user", "How do I bake bread?"),
        (1, 1, "user", "And is it cold outside?"),
        (1, 2, "assistant", "> how do I  bake bread\nWith flour."),
        (1, 3, "assistant", ">And is it cold outside?\nYes."),
        (1, 4, "user", ">> How do I bake bread?\n> With flour.\nHow much?"),
        (2, 0, "user", "> With flour.\nUnknown quote"),
        (2, 1, None, None),
        (2, 1, None, None),
        (None, 3, "user", "> x\ny"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = link_quotations(messages)
    linked = {(r.conv_id, r.turn): (r.thread, r.answers, r.text) for r in found.collect()}
    assert found.count() == len(rows)
    assert linked[1, 2] == (0, 0, "With flour.")
    assert linked[1, 3] == (1, 1, "Yes.")
    assert linked[1, 4] == (0, 2, "How much?")
    assert linked[2, 0] == (0, None, "Unknown quote")
    assert linked[2, 1] == (1, None, None)
    assert linked[None, 3] == (3, None, "y")
    assert link_quotations(messages.limit(0)).count() == 0


def test_long_and_short_chains_end_at_their_first_message(spark):
    rows = [(conv, turn, "user", f"> part {turn - 1}\npart {turn}") for conv, turns in ((1, 2), (2, 23), (3, 5)) for turn in range(turns)]
    found = link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.turn, r.thread, r.answers) for r in found) == [(conv, turn, 0, turn - 1 if turn else None) for conv, turn, _, _ in rows]


def test_quotes_with_new_line_breaks_find_their_message(spark):
    """Random threads in which every reply quotes an earlier message, with its lines broken anew, and what that one quoted."""
    chance, rows, expected = random.Random(3), [], {}
    for conv in range(12):
        own, answers = [], []
        for turn in range(12):
            sentences = [" ".join(chance.choices(["rain", "tea", "Brot", "\u00e4ther", "lamp", "nine"], k=9)) + chance.choice(".!?") for _ in range(3)]
            own.append(" ".join(sentences))
            answers.append(chance.randrange(turn) if turn and chance.random() < 0.9 else None)
            quotes, back, marks = [], answers[turn], "> "
            while back is not None:
                quotes.insert(0, textwrap.fill(own[back], chance.randint(20, 60), initial_indent=marks, subsequent_indent=marks))
                back, marks = answers[back], ">" + marks
            rows.append((conv, turn, "user", "\n".join([*quotes, textwrap.fill(own[turn], 70)])))
            start = turn
            while answers[start] is not None:
                start = answers[start]
            expected[conv, turn] = (start, answers[turn], textwrap.fill(own[turn], 70))
    found = link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn): (r.thread, r.answers, r.text) for r in found} == expected


def test_very_long_message(spark):
    long = "\n".join(f"part {i} of a long text" for i in range(50_000))
    rows = [(1, 0, "user", long), (1, 1, "user", "> " + long.replace("\n", "\n> ") + "\nAll read."), (1, 2, "user", "")]
    found = link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.turn, r.thread, r.answers, len(r.text)) for r in found) == [(0, 0, None, len(long)), (1, 0, 0, 9), (2, 2, None, 0)]
