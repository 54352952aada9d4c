"""Fingerprints: the order of documents, edits and what likeness says about them."""

from __future__ import annotations

import random
from hashlib import sha256

from pitwall.llm.fingerprints import (compare_with_edits, likeness, signature_sets,
                                      similar_fingerprints, spot_chains)


def test_rows_in_order_with_their_edits(spark):
    pick = random.Random(6)
    words = "the of and house tree é😀 river stone cloud to in a".split()
    rows = [(pick.randrange(-10**12, 10**12), " ".join(pick.choices(words, k=pick.randint(0, 90))), 1)
            for _ in range(300)]
    rows += [(5, None, 1), (None, "first of all", 1), (10**13, "z" * 90_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int").repartition(5)
    got = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    assert len(got) == len(rows)
    rows.sort(key=lambda r: (r[0] is not None, r[0]))
    for (doc_id, text, _), (_, other, _) in zip(rows, rows[1:] + rows[:1]):
        text, other = text or "", other or ""
        edited = text[:len(text) - len(text) // 2] + other[:len(text) // 2]
        r = got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        a, b = spot_chains(text), spot_chains(edited)
        assert r.near_edited == (len(a & b) / len(a | b) if a | b else 1)
        assert (r.fingerprint == r.edited_fingerprint) == (a == b)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "the same old text")] * 4, "doc_id long, text string")
    got = compare_with_edits(docs).collect()
    assert len(got) == 4 and {r.near_next for r in got} == {1.0}
    assert compare_with_edits(docs.limit(0)).count() == 0


def test_length_classes_lose_no_likeness():
    pick = random.Random(8)
    for _ in range(300):
        a = frozenset(range(pick.randint(0, 60)))
        b = frozenset(range(pick.randint(0, 9), pick.randint(0, 60)))
        whole = likeness(a, b)
        assert likeness(a, b, 0.8) in ((whole,) if whole >= 0.8 else (whole, 0.0))


def test_similar_fingerprints_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(9)
    words = [f"{a}{b}" for a in "bcdfgklmn" for b in ("ana", "ero", "ist", "und", "olm")]
    texts = [None, "", "the", "one of two", "the river stone"]
    for _ in range(25):
        base = " ".join(pick.choice(["the ", "of ", "", ""]) + pick.choice(words) for _ in range(pick.randint(4, 150)))
        texts.append(base)
        for _ in range(4):
            changed = base.split()
            for _ in range(pick.randint(0, 5)):
                changed[pick.randrange(len(changed))] = pick.choice(words)
            texts.append(" ".join(changed))
    docs = spark.createDataFrame([(k // 2, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, size int")
    for least in (0.5, 0.8):
        sets = signature_sets(docs)
        chains = {r.set_id: frozenset(r.chains) for r in sets.collect()}
        got = {frozenset(r[:2]): r.likeness for r in similar_fingerprints(sets, least).collect()}
        expected = {frozenset((a, b)): likeness(chains[a], chains[b]) for a in chains for b in chains
                    if a < b and likeness(chains[a], chains[b]) >= least}
        assert got == expected and expected
    assert similar_fingerprints(signature_sets(docs.limit(0))).count() == 0
