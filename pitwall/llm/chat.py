"""Chat formatting: speaker roles recovered from raw transcripts.

Transcripts mark their speakers in many ways, and lines of a message can look like
markers. A hidden Markov model reads a transcript line by line. Its states say who speaks
and whether the line begins a turn; what it sees is the kind of marker and the form of the
line: a question, a reply, a statement or the middle of something. A turn is likelier to end
with a question. Some transcripts mark nearly every turn and others hardly any, so both ways
of marking are tried. The most likely states, found by Viterbi's algorithm, give the turns,
which are rendered in one canonical form.

Conversations that come as one row per message can be longer than a single value may be.
They are cut into segments. For either way of marking, every role before a segment and every
role at its end, the best path's score is found on its own; these scores, chained per
conversation, settle the roles at the cuts, and each segment is then read by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.storage import send_small_batches, stored

ROLES = ("system", "user", "assistant")
# Names that transcripts give each role.
SPEAKERS = {
    "system": "system instruction instructions context",
    "user": "user human question q customer prompter you",
    "assistant": "assistant ai bot answer a model response agent gpt",
}
#: Names that, in lower case before a plain colon, may as well be part of a message.
COMMON_WORDS = frozenset("context instruction instructions question q you customer answer a model "
                         "response agent".split())
_ROLE_OF = {name: role for role, names in SPEAKERS.items() for name in names.split()}
# "Name:", "### Name:", "[Name]", "<|Name|>", "<|im_start|>name", "**Name:**" and the like.
_MARKER = re.compile(r"\s*(?:###\s*|\*\*|<\|im_start\|>|<\||\[|<)?([^\W\d_][\w.-]{0,19})"
                     r"(?::\*\*|\|>|\]:?|>:?|:)?(?:\s+|$)")
_OPENS = re.compile(r"\s*(?:###\s*\w+:|\*\*\w+:\*\*|<\|im_start\|>\w+|<\|\w+\|>|\[\w+\]|<\w+>|"
                    r"\w[\w.-]{0,19}:)(?:\s|$)")
_PLAIN = re.compile(r"\s*([a-z]+):")
# Words that replies tend to begin with.
_REPLY = re.compile(r"(?:yes|no|sure|certainly|of course|here (?:is|are)|i am|i'm|it is|it's|you can)\b", re.I)
_CLOSES = re.compile(r"\s*(?:<\|im_end\|>|<\|end\|>|</s>)\s*$")

#: How likely a turn of each role starts a transcript, and follows a turn of another.
FIRST = {"system": 0.3, "user": 0.6, "assistant": 0.1}
NEXT = {"system": {"system": 0.02, "user": 0.9, "assistant": 0.08},
        "user": {"system": 0.02, "user": 0.08, "assistant": 0.9},
        "assistant": {"system": 0.02, "user": 0.9, "assistant": 0.08}}
#: How likely a new turn begins after a line, and after a question.
NEW_TURN, NEW_AFTER_QUESTION = 0.3, 0.6
#: A segment of a conversation ends with the message that takes it past this many characters.
SEGMENT_CHARS = 1 << 18
#: How likely a transcript marks its turns in each way, and likelihood of each marker on the first
#: line of a turn then: own role's name, another role's, a word that may be its name, an unknown
#: name, none.
WAYS = {"marked": 0.8, "loose": 0.2}
MARKED_FIRST = {"marked": {"own": 0.8, "other": 0.002, "maybe": 0.02, "name": 0.15, "none": 0.028},
                "loose": {"own": 0.3, "other": 0.002, "maybe": 0.02, "name": 0.15, "none": 0.528}}
#: The same on a later line.
MARKED_LATER = {"own": 0.002, "other": 0.002, "maybe": 0.01, "name": 0.02, "none": 0.966}
#: Likelihood of each form of line for a role's first line of a turn and later ones.
FORMS = {
    ("system", True): {"asks": 0.02, "goes on to ask": 0.01, "replies": 0.03, "states": 0.84, "goes on": 0.1},
    ("system", False): {"asks": 0.02, "goes on to ask": 0.02, "replies": 0.05, "states": 0.42, "goes on": 0.49},
    ("user", True): {"asks": 0.45, "goes on to ask": 0.07, "replies": 0.05, "states": 0.35, "goes on": 0.08},
    ("user", False): {"asks": 0.05, "goes on to ask": 0.08, "replies": 0.05, "states": 0.35, "goes on": 0.47},
    ("assistant", True): {"asks": 0.04, "goes on to ask": 0.01, "replies": 0.4, "states": 0.49, "goes on": 0.06},
    ("assistant", False): {"asks": 0.02, "goes on to ask": 0.02, "replies": 0.08, "states": 0.4, "goes on": 0.48}}
STATES = tuple(FORMS)
#: What may stand before a segment: nothing, or a role whose last line is no question or one.
BEFORE = (None, *((r, asked) for r in ROLES for asked in (False, True)))


def marker(line: str) -> tuple[str | None, int]:
    """(role, "?" for an unknown name or None without a marker; length of the marker). A role
    that a common word may stand for ends with "?"."""
    if _CLOSES.fullmatch(line) or not _OPENS.match(line):
        return None, 0
    found = _MARKER.match(line)
    if not found:
        return None, 0
    plain = _PLAIN.match(line)
    unsure = "?" if plain and plain[1] in COMMON_WORDS else ""
    return _ROLE_OF.get(found[1].lower(), "?") + unsure, found.end()


def observed(line: str) -> tuple[str | None, str | None]:
    """(marker, form) of a line. Behind a marker, only questions and replies and what begins with
    a capital letter have a form."""
    mark, length = marker(line)
    text = _CLOSES.sub("", line[length:]).strip()
    begins = text[:1].isupper()
    if text.endswith("?"):
        return mark, "asks" if begins or mark else "goes on to ask"
    if _REPLY.match(text):
        return mark, "replies"
    return mark, "states" if begins else None if mark else "goes on"


def asks(seen: tuple[str | None, str | None]) -> bool:
    return seen[1] in ("asks", "goes on to ask")


@lru_cache(maxsize=None)
def emits(way: str, seen: tuple[str | None, str | None]) -> dict[tuple[str, bool], float]:
    """The log-likelihood of what is seen of a line, in every state."""
    mark, form = seen
    scores = {}
    for role, first in STATES:
        kind = {None: "none", "?": "name", role: "own", f"{role}?": "maybe"}.get(mark, "other")
        if not first and kind == "other" and mark.endswith("?"):
            kind = "maybe"  # within a message, a common word is no role's name
        scores[role, first] = (log((MARKED_FIRST[way] if first else MARKED_LATER)[kind])
                               + (log(FORMS[role, first][form]) if form else 0.0))
    return scores


@lru_cache(maxsize=None)
def moves(asked: bool) -> dict[tuple[str, str | None], float]:
    """The log-likelihood that a role's line is followed by a new turn of another role, or (None)
    by more of the same turn."""
    new = NEW_AFTER_QUESTION if asked else NEW_TURN
    return {(r, n): log(new * NEXT[r][n]) if n else log(1 - new) for r in ROLES for n in (*ROLES, None)}


def _follow(seen: list[tuple], before: tuple[str, bool] | None, way: str) -> tuple[dict, list[dict]]:
    """The score of the best path to each last state, and the steps back from it.
    ``before`` is the role that spoke just before the lines and whether its last line asked,
    None at a transcript's start."""
    if before is None:
        best = {(r, True): log(WAYS[way] * FIRST[r]) for r in ROLES}
    else:
        role, asked = before
        best = {(r, True): moves(asked)[role, r] for r in ROLES}
        best[role, False] = moves(asked)[role, None]
    likely = emits(way, seen[0])
    best = {s: p + likely[s] for s, p in best.items()}
    back = []
    for was, now in zip(seen, seen[1:]):
        move, likely = moves(asks(was)), emits(way, now)
        spoke = {}  # the better state of each role
        for state, score in best.items():
            if state[0] not in spoke or score > best[spoke[state[0]]]:
                spoke[state[0]] = state
        best_of, best, came = best, {}, {}
        for role in ROLES:
            last = max(spoke.values(), key=lambda s: best_of[s] + move[s[0], role])
            came[role, True] = last
            best[role, True] = best_of[last] + move[last[0], role] + likely[role, True]
            if role in spoke:
                came[role, False] = spoke[role]
                best[role, False] = best_of[spoke[role]] + move[role, None] + likely[role, False]
        back.append(came)
    return best, back


def _path(best: dict, back: list[dict], last: str | None) -> list[tuple[str, bool]]:
    """The states of the best path, of those that end with role ``last`` if it is given."""
    path = [max((s for s in best if last in (None, s[0])), key=best.get)]
    for came in reversed(back):
        path.append(came[path[-1]])
    return path[::-1]


def best_states(seen: list[tuple]) -> list[tuple[str, bool]]:
    """The most likely states of a whole transcript, in the likelier way of marking."""
    return _path(*max((_follow(seen, None, way) for way in WAYS), key=lambda f: max(f[0].values())), None)


def read_lines(text: str, cut: tuple | None = None) -> list[tuple]:
    """(begins, role, lines) of each turn in a text. For a segment, ``cut`` holds the way of
    marking, what stands before and the last role; its first turn may have begun earlier."""
    lines = text.split("\n")
    seen = [observed(line) for line in lines]
    states = _path(*_follow(seen, cut[1], cut[0]), cut[2]) if cut else best_states(seen)
    turns = []
    for line, (role, first) in zip(lines, states):
        length = marker(line)[1] if first else 0
        text = _CLOSES.sub("", line[length:])
        if first:
            turns.append((True, role, [text] if text or not length else []))
        elif turns:
            turns[-1][2].append(text)
        else:
            turns.append((False, role, [text]))
    return turns


def decode_turns(transcript: str) -> list[dict]:
    """The turns (role, text) of the most likely reading of a transcript."""
    if not transcript.strip():
        return []
    return [{"role": role, "text": "\n".join(text).strip()} for _, role, text in read_lines(transcript)]


def render(turns: list[dict]) -> str:
    """The canonical form: every turn between its role and an end mark."""
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def parsed(transcript: Column) -> Column:
    """(turns, chat) of a transcript column: its turns and their canonical form."""
    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])

    @F.arrow_udf(T.StructType([T.StructField("turns", T.ArrayType(turn)),
                               T.StructField("chat", T.StringType())]))
    def read(column: pa.Array) -> pa.Array:
        turns = [decode_turns(t.as_py() or "") for t in column]
        return pa.array([{"turns": t, "chat": render(t)} for t in turns],
                        pa.struct([("turns", _TURNS), ("chat", pa.string())]))

    return read(transcript)


def format_chats(transcripts: DataFrame) -> DataFrame:
    """One row (conv_id, n_turns, turns, chat) per transcript. Null and blank transcripts
    have no turns. Repeated rows stay; other columns are not read."""
    return (transcripts.select("conv_id", parsed(F.col("transcript")).alias("parsed"))
            .select("conv_id", F.size("parsed.turns").alias("n_turns"), "parsed.turns", "parsed.chat"))


def segments(messages: DataFrame) -> DataFrame:
    """The messages (conv_id, turn, text) as rows (segment, conv_id, text, whole), with
    segments numbered in order. ``whole`` ones surely hold their entire conversation."""
    order = ["conv_id", "turn", "mixed", "row"]
    rows = (messages.select("conv_id", "turn", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("mixed", F.xxhash64("text")).withColumn("row", F.monotonically_increasing_id())
            .repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "text"))
    schema = T.StructType([rows.schema["conv_id"], T.StructField("text", T.StringType()),
                           T.StructField("whole", T.BooleanType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first and last conversation of a partition may go on in the next one.
        key, texts, chars, starts = None, [], 0, False
        for batch in batches:
            done = []
            for conv, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text"))):
                if texts and (conv != key or chars > SEGMENT_CHARS):
                    done.append((key, "\n".join(texts), starts and conv != key))
                    texts, chars, starts = [], 0, conv != key
                key = conv
                texts.append(text)
                chars += len(text)
            kind = batch.schema.field("conv_id").type
            yield _segment_rows(done, kind)
        if texts:
            yield _segment_rows([(key, "\n".join(texts), False)], kind)

    return stored(rows.mapInArrow(cut, schema).withColumn("segment", F.monotonically_increasing_id()),
                  "chat-segments")


def _rows_of(**fields: str | T.DataType) -> T.ArrayType:
    row = T.StructType()
    for name, kind in fields.items():
        row.add(name, kind)
    return T.ArrayType(row)


def _segment_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (kind, pa.string(), pa.bool_()))],
                           ["conv_id", "text", "whole"])


#: The paths through a segment that are scored: way of marking, what stands before, last role.
CELLS = tuple((way, before, last) for way in WAYS for before in BEFORE for last in ROLES)


@F.arrow_udf(T.StructType([T.StructField("asked", T.BooleanType()),
                           T.StructField("cells", _rows_of(score="double", turns="long"))]))
def path_scores(column: pa.Array) -> pa.Array:
    """Whether a segment's last line asks, and score and number of turns of the best path for
    each of ``CELLS``."""
    found = []
    for text in column:
        seen = [observed(line) for line in text.as_py().split("\n")]
        followed = {(way, before): _follow(seen, before, way) for way in WAYS for before in BEFORE}
        cells = []
        for way, before, last in CELLS:
            best, back = followed[way, before]
            path = _path(best, back, last)
            cells.append({"score": best[path[-1]], "turns": sum(first for _, first in path)})
        found.append({"asked": asks(seen[-1]), "cells": cells})
    return pa.array(found, pa.struct([("asked", pa.bool_()), (
        "cells", pa.list_(pa.struct([("score", pa.float64()), ("turns", pa.int64())])))]))


@F.arrow_udf(_rows_of(segment="long", cell="integer", turns_before="long"))
def chain(column: pa.Array) -> pa.Array:
    """Which of ``CELLS`` each segment of a conversation is on, from the path scores in order."""
    found = []
    for parts in column:
        parts, readings = parts.as_py(), []
        for way in WAYS:
            scores, asked, back = {None: 0.0}, False, []
            for part in parts:
                cell = {k: c["score"] for k, c in zip(CELLS, part["paths"]["cells"])}
                step, came = {}, {}
                for last in ROLES:
                    options = {r: p + cell[way, r and (r, asked), last] for r, p in scores.items()}
                    role = max(options, key=options.get)
                    step[last], came[last] = options[role], (way, role and (role, asked), last)
                scores, asked = step, part["paths"]["asked"]
                back.append(came)
            last = max(scores, key=scores.get)
            readings.append((scores[last], last, back))
        _, last, back = max(readings, key=lambda r: r[0])
        path = []
        for came in reversed(back):
            path.append(CELLS.index(came[last]))
            last = came[last][1] and came[last][1][0]
        turns, cuts = 0, []
        for part, cell in zip(parts, reversed(path)):
            cuts.append({"segment": part["segment"], "cell": cell, "turns_before": turns})
            turns += part["paths"]["cells"][cell]["turns"]
        found.append(cuts)
    return pa.array(found, pa.list_(pa.struct([
        ("segment", pa.int64()), ("cell", pa.int32()), ("turns_before", pa.int64())])))


@F.arrow_udf(_rows_of(turn="long", role="string", lines=T.ArrayType(T.StringType())))
def segment_turns(text: pa.Array, cell: pa.Array, turns_before: pa.Array) -> pa.Array:
    """The turns of segments, numbered within their conversation; without a cell, a segment is
    a whole conversation."""
    found = []
    for t, c, n in zip(*(a.to_pylist() for a in (text, cell, turns_before))):
        turns = []
        for begins, role, lines in read_lines(t, None if c is None else CELLS[c]):
            n += begins
            turns.append({"turn": n, "role": role, "lines": lines})
        found.append(turns)
    return pa.array(found, pa.list_(pa.struct([
        ("turn", pa.int64()), ("role", pa.string()), ("lines", pa.list_(pa.string()))])))


@F.arrow_udf(T.StringType())
def joined(lines: pa.Array) -> pa.Array:
    return pa.array(["\n".join(found).strip() for found in lines.to_pylist()], pa.string())


def format_messages(messages: DataFrame) -> DataFrame:
    """One row (conv_id, turn, role, text, chat) per turn recovered from raw messages
    (conv_id, turn, text), which can hold several turns or parts of one.

    A conversation's messages are read in order of turn, those of the same turn in hash
    order; messages without a conv_id form one conversation. Turns are numbered from 1, and
    their chats, joined in order, are the conversation's canonical form.
    """
    send_small_batches(messages.sparkSession)
    parts = segments(messages)
    short = parts.where("whole").select("conv_id", F.explode(segment_turns(
        "text", F.lit(None).cast("int"), F.lit(0).cast("long"))).alias("t")).select("conv_id", "t.*")
    cut = parts.where("not whole")
    cells = F.struct("segment", path_scores("text").alias("paths"))
    cuts = (cut.select("conv_id", cells.alias("part")).groupBy("conv_id")
            .agg(F.array_sort(F.collect_list("part")).alias("parts"))
            .select(F.explode(chain("parts")).alias("c")).select("c.*"))
    pieces = (cut.join(cuts, "segment")
              .select("conv_id", "segment", F.explode(segment_turns(
                  "text", "cell", "turns_before")).alias("t"))
              .select("conv_id", "segment", "t.*"))
    long = (pieces.groupBy("conv_id", "turn", "role")
            .agg(F.array_sort(F.collect_list(F.struct("segment", "lines"))).alias("found"))
            .select("conv_id", "turn", "role", F.flatten("found.lines").alias("lines")))
    return (short.unionByName(long).select("conv_id", "turn", "role", joined("lines").alias("text"))
            .withColumn("chat", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text",
                                         F.lit("\n<|end|>\n"))))
