"""Removal of passages that repeat anywhere in the corpus, byte for byte, by suffix arrays.

A byte goes if it lies in a string of 400 bytes that also starts at another place. Every
such string has an anchor: of its runs of 32 bytes, the one with the smallest hash. Equal
strings have equal anchors, so only strings with the same anchor need comparing. The
neighbouring strings that share an anchor form a stretch of text. Stretches that are equal
as a whole repeat as a whole. The others, at the edges of repeated passages, go to shards
by their anchor. Each shard builds a suffix array by Larsson-Sadakane refinement and the
common prefixes of neighbours by Kasai's rule. An anchor with too many different stretches
is spread over several shards, whose sorted strings are then merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.storage import read_table, release_memory, stored

LENGTH = 400
ANCHOR_BYTES = 32
#: Bytes of text per suffix array, roughly.
SHARD_BYTES = 1_000_000
#: Different stretches under one anchor in one shard.
SHARD_STRETCHES = 1000
#: Texts are searched for anchors this many strings at a time.
_PART = 1 << 20


def stretches(text: bytes) -> Iterator[tuple[int, int, int]]:
    """(start, count, anchor position) of each run of strings with the same anchor."""
    width = LENGTH - ANCHOR_BYTES + 1
    for offset in range(0, len(text) - LENGTH + 1, _PART):
        part = text[offset:offset + _PART + LENGTH - 1]
        eights = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
        eights ^= eights >> np.uint64(29)
        n = len(part) - ANCHOR_BYTES + 1
        hashes = eights[:n].copy()
        for k in (8, 16, 24):
            hashes = (hashes ^ eights[k:k + n]) * np.uint64(0xD6E8FEB86659FD93)
            hashes ^= hashes >> np.uint64(32)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        hashes = hashes >> np.uint64(22) << np.uint64(22) | np.arange(n, dtype=np.uint64)
        blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
        blocks[:n] = hashes
        blocks = blocks.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(part) - LENGTH + 1
        least = np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts])
        anchors = (least & np.uint64((1 << 22) - 1)).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
        counts = np.diff(np.concatenate((first, [starts])))
        yield from zip((first + offset).tolist(), counts.tolist(), (anchors[first] + offset).tolist())


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in sorted order, for numbers whose last one is unique.

    Larsson-Sadakane refinement: suffixes sorted by their first h numbers are sorted by
    2h using the ranks h places on; groups of one are left alone.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    keys, places = symbols[order], np.arange(n)
    rank, length = np.empty(n, np.int64), 1
    while True:
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        rank[order[places]] = places[np.flatnonzero(new)[np.cumsum(new) - 1]]
        alone = new & np.concatenate((new[1:], [True]))
        places = places[~alone]
        if not len(places):
            return order
        suffixes = order[places]
        keys = rank[suffixes] * n + rank[suffixes + length]
        by_key = np.argsort(keys, kind="stable")
        order[places], keys = suffixes[by_key], keys[by_key]
        length *= 2


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many numbers each suffix shares with the one sorted before it.

    By Kasai's rule the next suffix of the text shares at most one fewer, and exactly one
    fewer if the numbers before both are equal. Only the others are compared.
    """
    before = np.full(len(order), -1)
    before[order[1:]] = order[:-1]
    at = np.arange(len(order))
    follows = (at > 0) & (before > 0)
    follows[follows] = symbols[at[follows] - 1] == symbols[before[follows] - 1]
    shared = np.zeros(len(order), np.int64)
    active = np.flatnonzero(~follows & (before >= 0))
    a, b = active, before[active]
    while len(active):
        same = symbols[a] == symbols[b]
        active, a, b = active[same], a[same] + 1, b[same] + 1
        shared[active] += 1
    reach = np.maximum.accumulate(np.where(follows, 0, shared + at))
    return np.where(before >= 0, np.maximum(reach - at, 0), 0)[order]


def repeated_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, class) of every string of ``LENGTH`` bytes in the texts; equal
    strings have the same class."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + 1) - 1
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + len(texts)
    symbols[ends] = np.arange(len(texts))  # each text ends with a number of its own
    order = suffix_array(symbols)
    classes = np.cumsum(common_prefixes(symbols, order) < LENGTH)
    number = np.searchsorted(ends, order)
    whole = ends[number] - order >= LENGTH
    number, order, classes = number[whole], order[whole], classes[whole]
    return number, order - (ends - lengths)[number], classes


def _spans(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Runs of neighbouring repeated strings as spans (row_id, from, to)."""
    by_place = np.lexsort((starts, rows))
    rows, starts = rows[by_place], starts[by_place]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(rows))[:len(first)] - 1
    return pa.RecordBatch.from_arrays([pa.array(rows[first]), pa.array(starts[first]),
                                       pa.array(starts[last] + LENGTH)], ["row_id", "from", "to"])


_HASH = "S16"
_SPAN = "row_id long, from long, to long"
_RUN = "spread boolean, slice int, hashes binary, owners binary, starts binary"


def _search_shards(batches: Iterator[pa.RecordBatch], slices: int) -> Iterator[pa.RecordBatch]:
    """Stretches sorted by shard turn into spans of strings that repeat within the shard,
    and, of spread anchors, into sorted runs with one string of each class."""

    def searched(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        texts = [r[3] for r in rows]
        number, start, classes = repeated_strings(texts)
        owners = np.array([r[1] for r in rows], np.int64)[number]
        offsets = np.array([r[2] for r in rows], np.int64)[number] + start
        again = np.bincount(classes)[classes] > 1 if len(classes) else classes > 0
        yield _spans(owners[again], offsets[again])
        spread = np.array([r[4] for r in rows], bool)[number]
        _, first = np.unique(classes, return_index=True)
        first = first[spread[first]]
        if len(first):
            hashes = np.array([xxhash.xxh3_128_digest(texts[number[k]][start[k]:start[k] + LENGTH])
                               for k in first.tolist()], _HASH)
            by_hash = np.argsort(hashes)
            first, hashes = first[by_hash], hashes[by_hash]
            bounds = [((k << 128) // slices).to_bytes(16) for k in range(slices)]
            cuts = np.searchsorted(hashes, np.array(bounds, _HASH)).tolist() + [len(hashes)]
            runs = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([
                pa.array([True] * len(runs)), pa.array([k for k, _, _ in runs], pa.int32()),
                *(pa.array([x[a:b].tobytes() for _, a, b in runs], pa.binary())
                  for x in (hashes, owners[first], offsets[first]))],
                ["spread", "slice", "hashes", "owners", "starts"])

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Spans and runs in one schema."""
        n = batch.num_rows
        columns = {"row_id": pa.int64(), "from": pa.int64(), "to": pa.int64(), "spread": pa.bool_(),
                   "slice": pa.int32(), "hashes": pa.binary(), "owners": pa.binary(),
                   "starts": pa.binary()}
        return pa.RecordBatch.from_arrays(
            [batch.column(c) if c in batch.schema.names else pa.nulls(n, t)
             for c, t in columns.items()], list(columns))

    held, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and size > SHARD_BYTES and row[0] != held[-1][0]:
                yield from map(whole, searched(held))
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield from map(whole, searched(held))
    del held
    release_memory()


def _merge_runs(_: tuple, runs: pa.Table) -> pa.Table:
    """The strings of sorted runs that also stand in another run, found by binary search."""
    hashes, owners, starts = ([np.frombuffer(x.as_py(), t) for x in runs.column(c)] for c, t in
                              (("hashes", _HASH), ("owners", np.int64), ("starts", np.int64)))
    merged = np.sort(np.concatenate(hashes))
    found = np.concatenate([np.searchsorted(merged, h, "right") - np.searchsorted(merged, h) > 1
                            for h in hashes])
    return pa.Table.from_batches([_spans(np.concatenate(owners)[found], np.concatenate(starts)[found])])


def repeated_spans(rows: DataFrame) -> DataFrame:
    """Spans (row_id, from, to) that cover exactly the bytes of repeated strings.

    ``rows`` has a row_id of its own for each row, and text.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row_id", "start", "count", "anchor", "stretch"]
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for row_id, text in zip(*batch.columns):
                text = text.cast(pa.binary()).as_py() or b""
                own = [(s, n, digest(text[a:a + ANCHOR_BYTES]), digest(text[s:s + n - 1 + LENGTH]))
                       for s, n, a in stretches(text)]
                if own:
                    columns = np.array(own, np.uint64).view(np.int64).T
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), row_id.as_py()))] + list(map(pa.array, columns)),
                        names)
        release_memory()

    all_of = stored(rows.select("row_id", "text").mapInArrow(
        found, "row_id long, start long, count long, anchor long, stretch long"), "passage-stretches")
    place = F.struct("row_id", "start", "count")
    different = all_of.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("n"),
                                                        F.min(place).alias("place"))
    anchors = (different.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"),
                                               F.sum("n").alias("total")).where("total > 1"))
    again = stored(different.join(anchors, "anchor"), "passage-anchors")
    equal = (all_of.join(again.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"])
             .select("row_id", F.col("start").alias("from"),
                     (F.col("start") + F.col("count") - 1 + LENGTH).alias("to")))

    parts = F.ceil(F.col("kinds") / SHARD_STRETCHES)
    edges = (again.where("kinds > 1").withColumn("spread", parts > 1)
             .withColumn("shard", F.xxhash64("anchor", F.pmod("stretch", parts)))
             .select("place.*", "shard", "spread"))
    by_row = edges.groupBy("row_id").agg(
        F.collect_list(F.struct("shard", "start", "count", "spread")).alias("edges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_id, text, own in zip(*batch.columns):
                row_id, text, own = row_id.as_py(), text.cast(pa.binary()).as_py(), own.as_py()
                yield pa.RecordBatch.from_pylist([
                    {"shard": e["shard"], "row_id": row_id, "start": e["start"],
                     "text": text[e["start"]:e["start"] + e["count"] - 1 + LENGTH],
                     "spread": e["spread"]} for e in own])

    texts = (rows.select("row_id", "text").join(by_row, "row_id").select("row_id", "text", "edges")
             .mapInArrow(cut, "shard long, row_id long, start long, text binary, spread boolean"))
    slices = max(1, again.where(parts > 1).count() // 10_000)
    searched = stored(texts.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        lambda batches: _search_shards(batches, slices), f"{_SPAN}, {_RUN}"), "passage-edges")
    merged = (searched.where("spread").select("slice", "hashes", "owners", "starts")
              .groupBy("slice").applyInArrow(_merge_runs, _SPAN))
    return equal.unionByName(searched.where("row_id is not null").select("row_id", "from", "to")) \
        .unionByName(merged).distinct()


def without_spans(text: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    """Bytes removed, number of runs removed and what is left of a text."""
    kept, runs, at = [], 0, -1
    for span in sorted(spans, key=lambda s: s["from"]):
        if span["from"] > at:
            kept.append(text[max(at, 0):span["from"]])
            runs += 1
        at = max(at, span["to"])
    left = b"".join([*kept, text[max(at, 0):]])
    return len(text) - len(left), runs, left


def cut_spans(texts: Column, spans: Column, as_text: bool = False) -> Column:
    """``without_spans`` of a text column. What is left are UTF-8 bytes or, ``as_text``, a
    string, in which a character that is cut in two goes whole."""
    kept, kept_type = (pa.string(), T.StringType()) if as_text else (pa.binary(), T.BinaryType())

    @F.arrow_udf(T.StructType([T.StructField("n_removed", T.LongType()),
                               T.StructField("n_spans", T.LongType()), T.StructField("kept", kept_type)]))
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [without_spans(t.as_py() or b"", s.as_py() or [])
                for t, s in zip(texts.cast(pa.binary()), spans)]
        columns = list(zip(*rows)) or [(), (), ()]
        left = [x.decode(errors="ignore") for x in columns[2]] if as_text else columns[2]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(left, kept)], ["n_removed", "n_spans", "kept"])

    # Otherwise Spark would cut the texts once for each later use of the result.
    return cut.asNondeterministic()(texts, spans)


def remove_passages(docs: DataFrame, name: str = "passages", as_text: bool = False) -> DataFrame:
    """The documents with all their columns and ``name``, a struct of n_removed, n_spans
    and kept: the bytes removed, in how many runs, and the UTF-8 bytes that are left, or with
    ``as_text`` the string.

    Strings are judged on the texts as given, overlaps count, and none crosses
    documents. Null texts count as empty; texts under 400 bytes lose nothing. Repeated
    rows repeat each other's text like any other copies.
    """
    row_id = "__row_id"
    # Written once, so that every later reading finds the same ids.
    rows = stored(docs.withColumn(row_id, F.monotonically_increasing_id()), "passage-documents")
    spans = (repeated_spans(rows.select(F.col(row_id).alias("row_id"), "text")).groupBy("row_id")
             .agg(F.collect_list(F.struct("from", "to")).alias("__spans"))
             .withColumnRenamed("row_id", row_id))
    return (rows.join(spans, row_id, "left")
            .withColumn(name, cut_spans(F.col("text"), F.col("__spans"), as_text))
            .drop(row_id, "__spans"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from their text. A character that is cut
    in two goes whole; documents that consist of repeated passages only are dropped."""
    cut = remove_passages(docs, "__cut", as_text=True)
    changed = F.col("__cut.n_removed") > 0
    return (cut.where(~(changed & (F.col("__cut.kept") == "")))
            .withColumn("text", F.when(changed, F.col("__cut.kept")).otherwise(F.col("text"))).drop("__cut"))


def removed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from every document of the documents table."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_passages(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "passages.n_removed", "passages.n_spans", F.sha2("passages.kept", 256).alias("kept_sha256"))
