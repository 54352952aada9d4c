"""Turns recovered from transcripts in several notations."""

from __future__ import annotations

import itertools
import math
import random

from pitwall.llm import chat
from pitwall.llm.chat import decode_turns, format_chats, format_messages, render

# Made-up conversations.
TURNS = [("system", "Be brief."), ("user", "What is this?\nNote: a list\nof lines"),
         ("assistant", "A test."), ("user", "Thanks")]
STYLES = ["{Role}: {text}", "### {Role}:\n{text}", "<|im_start|>{role}\n{text}<|im_end|>",
          "[{Role}] {text}", "<|{role}|>\n{text}\n<|end|>", "**{Role}:** {text}"]


def test_roles_in_every_notation():
    for style in STYLES:
        raw = "\n".join(style.format(role=r, Role=r.title(), text=t) for r, t in TURNS)
        assert [(t["role"], t["text"]) for t in decode_turns(raw)] == TURNS, style


def test_unknown_names_alternate():
    turns = decode_turns("Ana: hello\nBen: good day\nAna: a question\nBen: an answer")
    assert [t["role"] for t in turns] == ["user", "assistant"] * 2
    assert decode_turns(render(turns)) == turns


def test_turns_without_markers():
    # A made-up talk in which only the first turn names its speaker.
    turns = decode_turns("Ana: hello there\nhow are you?\nI am fine, thanks.\nWhat is Spark?\nSpark is an engine.")
    assert [(t["role"], t["text"]) for t in turns] == [
        ("user", "hello there\nhow are you?"), ("assistant", "I am fine, thanks."),
        ("user", "What is Spark?"), ("assistant", "Spark is an engine.")]


def test_words_that_look_like_markers():
    # Made-up: a pasted list within a message, then the same words as speakers' names.
    listed = "User: my notes say\nanswer: 42\nquestion: why\nso much for them\nAssistant: I see."
    assert [t["role"] for t in decode_turns(listed)] == ["user", "assistant"]
    named = "question: what is it?\nanswer: a list\nquestion: is it long?\nanswer: no"
    assert [t["text"] for t in decode_turns(named)] == ["what is it?", "a list", "is it long?", "no"]


def test_best_of_all_paths():
    pick = random.Random(3)
    # Made-up lines, with and without markers.
    lines = ["User: Why?", "Bot: Yes", "answer: 4", "Ana: hm", "Is it?", "It is.", "- an item", "", "### User:"]
    for _ in range(25):
        seen = [chat.observed(line) for line in pick.choices(lines, k=4)]

        def score(way, path):
            if not path[0][1]:
                return -math.inf
            total = math.log(chat.WAYS[way] * chat.FIRST[path[0][0]]) + chat.emits(way, seen[0])[path[0]]
            for old, new, was, now in zip(path, path[1:], seen, seen[1:]):
                if not new[1] and new[0] != old[0]:
                    return -math.inf
                total += chat.moves(chat.asks(was))[old[0], new[0] if new[1] else None]
                total += chat.emits(way, now)[new]
            return total

        best = max(score(way, path) for way in chat.WAYS for path in itertools.product(chat.STATES, repeat=4))
        assert abs(max(score(way, chat.best_states(seen)) for way in chat.WAYS) - best) < 1e-9


def test_odd_messages(spark):
    # Made-up messages with nulls, blanks, repeats, a very long one and clashing names.
    rows = [(1, 0, None, "x"), (2, 0, "User: hm", "x"), (2, 0, "User: hm", "x"), (2, None, " ", "x"),
            (3, 1, "Bot: " + "word " * 100_000, "x"), (None, None, None, "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, text string, role string")
    got = format_messages(frame).collect()
    assert {r.conv_id for r in got} == {None, 1, 2, 3}
    assert [r.text.count("word") for r in got if r.conv_id == 3] == [100_000]
    assert sum(r.text == "hm" for r in got) == 2
    assert format_messages(frame.limit(0)).count() == 0


def test_odd_transcripts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, " \n", "x"), (None, "no marker at all", "x"),
            (3, "User: " + "word\n" * 20_000, "x")]
    frame = spark.createDataFrame(rows, "conv_id long, transcript string, chat string")
    got = format_chats(frame).collect()
    assert sorted(r.n_turns for r in got) == [0, 0, 0, 1, 1]
    assert format_chats(frame.limit(0)).count() == 0


def test_segments_read_as_one_transcript(spark, monkeypatch):
    """Cut into many segments, conversations have the turns of their joined text."""
    monkeypatch.setattr(chat, "SEGMENT_CHARS", 40)
    # Made-up messages; some begin no turn, so that turns run over the cuts.
    said = ["User: a question", "which goes on\nfor some lines", "Bot: an answer", "Ana: hm", "more of it"]
    talks = {None: 60, 1: 1, 2: 7, 3: 200}
    rows = [(c, i, f"{said[i * i % 5]} {i}") for c, n in talks.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, text string").repartition(5)
    got = {c: [] for c in talks}
    for r in format_messages(frame).orderBy("conv_id", "turn").collect():
        got[r.conv_id].append((r.turn, r.role, r.text, r.chat))
    for c in talks:
        turns = decode_turns("\n".join(t for k, _, t in rows if k == c))
        assert got[c] == [(i, t["role"], t["text"], render([t])) for i, t in enumerate(turns, 1)]
