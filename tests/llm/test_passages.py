"""Repeated passages against a brute-force search for every string of 400 bytes."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import passages
from pitwall.llm.passages import (common_prefixes, remove_passages, suffix_array,
                                  without_repeated_passages)


def brute(texts, length=400):
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                gone[i:i + length] = True
        left = bytes(b for b, g in zip(text, gone) if not g)
        yield int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), left


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, shared and overlapping passages, runs and near misses."""
    pick = random.Random(12)

    def prose(n):
        return "".join(pick.choices("abcdefgh é.\n", k=n))

    shared, long = prose(420), prose(1500)
    made = [prose(pick.randint(0, 1500)) for _ in range(20)]
    made += [prose(pick.randint(0, 300)) + shared + prose(pick.randint(0, 300)) for _ in range(25)]
    made += [long[a:a + pick.randint(350, 900)] + prose(50) for a in range(0, 900, 60)]
    made += [None, "", "x" * 399, "y" * 400, "z" * 401, "ab" * 900, made[3], made[3], long + long]
    return made


def test_bytes_match_brute_force(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, passages string").drop("passages")
    expected = sorted((i // 2, *r) for i, r in enumerate(brute([(t or "").encode() for t in texts])))
    for stretches in (passages.SHARD_STRETCHES, 3):  # the second spreads anchors over shards
        monkeypatch.setattr(passages, "SHARD_STRETCHES", stretches)
        monkeypatch.setattr(passages, "SHARD_BYTES", 3000)
        got = remove_passages(docs).collect()
        assert sorted((r.doc_id, *map(lambda x: bytes(x) if isinstance(x, bytearray) else x,
                                      r.passages)) for r in got) == expected


def test_suffix_array_and_prefixes():
    pick = np.random.default_rng(1)
    for n in (1, 2, 50, 400):
        symbols = np.append(pick.integers(1, 3, n), 0)
        order = suffix_array(symbols)
        suffixes = [symbols[k:].tolist() for k in range(n + 1)]
        assert order.tolist() == sorted(range(n + 1), key=suffixes.__getitem__)
        shared = [0] + [next(i for i, (x, y) in enumerate(zip(suffixes[a] + [-1], suffixes[b] + [-2]))
                             if x != y) for a, b in zip(order, order[1:])]
        assert common_prefixes(symbols, order).tolist() == shared


def test_documents_keep_their_columns(spark, texts):
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(None, None, None)],
                                 "doc_id long, text string, lang string")
    got = without_repeated_passages(docs)
    assert got.columns == docs.columns
    left = {r.doc_id: r.text for r in got.collect()}
    assert left[0] == texts[0] and None in left and texts.index("ab" * 900) not in left
    assert without_repeated_passages(docs.limit(0)).count() == 0
