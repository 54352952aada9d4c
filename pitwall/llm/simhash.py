"""Near-duplicate documents by SimHash.

A text's fingerprint has 64 bits. Each shingle of consecutive words is hashed,
and a bit is set where more than half of the hashes set it, so texts that share
most shingles differ in few bits. Fingerprints that differ in at most three bits
are linked, and documents reachable over links form one component.

Links are found by the pigeonhole rule. Of six blocks of bits, three bit changes
leave at least three untouched, so every close pair agrees on three whole blocks
and meets under one of twenty keys. Equal fingerprints are collapsed first. Under
a key, each group of close fingerprints yields a tree of links and not all its
pairs. A key with very many fingerprints is left to finer keys: nine of twelve
blocks, under which at most 2^18 different fingerprints can meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.storage import read_table, stored
from pitwall.operators.graph import link_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Different fingerprints under one key that are compared there; keys with more are refined.
KEY_LIMIT = 4096


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one UTF-8 text; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    xxh = xxhash.xxh64_intdigest
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    hashes = np.fromiter((xxh(joined[a:b], 42) for a, b in spans), np.uint64, last)
    votes = np.zeros(64, np.int64)
    for k in range(0, last, 1 << 16):
        part = hashes[k:k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > last).view(">u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number with the same bits."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


def _block_masks(blocks: int, kept: int) -> list[int]:
    """Every choice of ``kept`` out of ``blocks`` blocks of a 64-bit number, as signed masks."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    each = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = np.array([sum(c) for c in combinations(each, kept)], np.uint64)
    return masks.view(np.int64).tolist()


def _tree(members: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join every chain of close members, one fewer than its length."""
    left, todo = members[1:], [members[0]]
    while left.size:
        if not todo:
            todo, left = [left[0]], left[1:]
            continue
        at = todo.pop()
        near = np.bitwise_count(left ^ at) <= distance
        if near.any():
            yield at, left[near]
            todo.extend(left[near])
            left = left[~near]


def _links_of_keys(batches: Iterator[pa.RecordBatch], distance: int,
                   limit: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key turn into links (a, b); a key's fingerprints beyond the
    limit come back with b null."""
    held = [np.empty(0, t) for t in (np.int32, np.int64, np.uint64)]
    full = None  # the key that passed the limit, while its rows still arrive

    def out(pairs: list[tuple[np.ndarray, np.ndarray]], over: list[np.ndarray]):
        a = np.concatenate([*(p[0] for p in pairs), *over, np.empty(0, np.uint64)])
        b = np.concatenate([*(p[1] for p in pairs), np.empty(0, np.uint64)])
        b = pa.array(np.concatenate((b, np.zeros(len(a) - len(b), np.uint64))).view(np.int64),
                     mask=np.arange(len(a)) >= len(b))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), b], ["a", "b"])

    def groups(rows: list[np.ndarray], last: bool):
        nonlocal held, full
        table, key, prints = rows
        pairs, over = [], []
        change = np.flatnonzero((np.diff(table) != 0) | (np.diff(key) != 0)) + 1
        starts = np.concatenate(([0], change)) if len(key) else change
        ends = np.concatenate((change, [len(key)])) if len(key) else change
        if not last and len(key):
            at = starts[-1]
            held = [r[at:] for r in rows]
            starts, ends = starts[:-1], ends[:-1]
        two = ends - starts == 2
        x, y = prints[starts[two]], prints[starts[two] + 1]
        near = np.bitwise_count(x ^ y) <= distance
        pairs.append((x[near], y[near]))
        for s, e in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
            if e - s > limit or full == (table[s], key[s]):
                over.append(prints[s:e])
            else:
                pairs += [(np.full(len(b), a), b) for a, b in _tree(prints[s:e], distance)]
        if not last and len(held[0]) > limit:
            full = (held[0][0], held[1][0])
            over.append(held[2])
            held = [r[:0] for r in held]
        return out(pairs, over)

    for batch in batches:
        table, key, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        rows = [table, key, prints.view(np.uint64)]
        if full is not None:
            same = (table == full[0]) & (key == full[1])
            if same.any():
                yield out([], [rows[2][same]])
                rows = [r[~same] for r in rows]
        yield groups([np.concatenate(r) for r in zip(held, rows)], last=False)
    yield groups(held, last=True)


def close_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE,
                       limit: int = KEY_LIMIT) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits.

    ``prints`` has one column ``fingerprint`` of different values. Two values are
    joined by a path of links exactly if they are by a path of close pairs.
    """

    def links(rows: DataFrame, blocks: int, limit: int) -> DataFrame:
        keys = F.array(*(F.struct(F.lit(k).alias("masked"), F.col("fingerprint").bitwiseAND(
            F.lit(m)).alias("key")) for k, m in enumerate(_block_masks(blocks, blocks - distance))))
        return (rows.select(F.inline(keys), "fingerprint").repartition("masked", "key")
                .sortWithinPartitions("masked", "key")
                .mapInArrow(lambda batches: _links_of_keys(batches, distance, limit),
                            "a long, b long"))

    found = stored(links(prints.select("fingerprint"), 2 * distance, limit), "simhash-links")
    crowded = found.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    finer = links(crowded, 4 * distance, 1 << 62)
    return found.where("b is not null").unionAll(finer)


def near_duplicates(docs: DataFrame, distance: int = MAX_DISTANCE,
                    shingle_words: int = SHINGLE_WORDS, limit: int = KEY_LIMIT) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per document.

    Words are separated by ASCII white space and A-Z count as a-z. A text of fewer
    words than a shingle hashes as a whole; null, empty and blank texts have
    fingerprint 0 and are linked like any other. component_id is the smallest
    doc_id reachable, itself included; null if all ids of the component are null.
    Repeated rows stay. Other columns are not read.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words)
                                .alias("fingerprint")), "simhash-prints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = link_components(close_fingerprints(prints, distance, limit), "a", "b")
    groups = (prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first",
                      F.coalesce("component_id", "fingerprint").alias("component")))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    members = stored(groups.join(least, "component").select("fingerprint", "component_id"),
                     "simhash-groups")
    return marked.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table's near-duplicate components, fingerprints in hexadecimal."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, distance: int = MAX_DISTANCE,
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without near-duplicates, with all their columns: of each
    component the row with the smallest doc_id stays (null first; of rows that share
    it, the one with the smallest text hash).

    Documents without words carry nothing to compare; they count as copies of one
    another.
    """
    name = "__row"
    rows = docs.withColumn(name, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    found = near_duplicates(rows.select(F.col(name).alias("doc_id"), "text"), distance,
                            shingle_words)
    kept = found.select(F.col("component_id").alias(name)).distinct()
    return rows.join(kept, name, "left_semi").dropDuplicates([name]).drop(name)
