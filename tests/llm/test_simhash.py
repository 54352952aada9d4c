"""SimHash near-duplicates against a brute-force version over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from pitwall.llm import simhash
from pitwall.llm.simhash import close_fingerprints, keep_one_of_each, near_duplicates


def brute_fingerprint(text, size=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance=3):
    parent = list(range(len(prints)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if bin(a ^ prints[j]).count("1") <= distance:
                parent[find(i)] = find(j)
    return [find(i) for i in range(len(prints))]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, edits, blanks and odd white space."""
    pick = random.Random(5)
    vocabulary = [f"wort{i}é" if i % 3 else f"Word{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one", "One\x0btwo", "one two", "a b c d", "x" * 50_000]
    for _ in range(40):
        words = pick.choices(vocabulary, k=pick.randint(1, 300))
        texts += [" ".join(words), "\n".join(words)]
        for _ in range(3):
            edited = list(words)
            edited[pick.randrange(len(edited))] = "changed"
            texts.append(" ".join(edited))
    return [(7 * i % 1000, t) for i, t in enumerate(texts)] + [(3, "one"), (3, "one")]


def test_components_match_all_pairs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "fingerprint", F.lit("an unrelated column"))
    prints = [brute_fingerprint(t) for _, t in rows]
    roots = brute_components(prints)
    least = {}
    for (doc_id, _), root in zip(rows, roots):
        least[root] = min(doc_id, least.get(root, doc_id))
    expected = sorted((d, p, least[r]) for (d, _), p, r in zip(rows, prints, roots))
    for limit in (simhash.KEY_LIMIT, 2):  # the second leaves most keys to the finer ones
        got = near_duplicates(docs, limit=limit).collect()
        assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == expected


def test_crowded_keys_keep_every_link(spark):
    near = [1 << a | 1 << b for a in range(40) for b in range(a)]
    prints = [p - 2**64 if p >= 2**63 else p for p in near]
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long").repartition(3)
    links = close_fingerprints(frame, limit=50).distinct().collect()
    assert len(links) < 250 * len(near)
    parent = {p: p for p in prints}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        assert bin((a ^ b) % 2**64).count("1") <= 3
        parent[find(a)] = find(b)
    assert len({find(p) for p in prints}) == 1


def test_one_row_of_each_component_stays(spark, rows):
    docs = spark.createDataFrame([(d, t, "kept as it is") for d, t in rows] + [(None, None, None)],
                                 "doc_id long, text string, lang string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    prints = [brute_fingerprint(t) for _, t in rows]
    assert kept.count() == len(set(brute_components(prints)))
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
