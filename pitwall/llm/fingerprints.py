"""Document fingerprints from spot signatures.

Common words are anchors. Each is followed by a chain of the next content words, and the
hashed chains of a text form its fingerprint. Running text has an anchor every few words,
so an edit changes only the chains that cross it, while navigation and lists add next to
nothing. Fingerprints are compared by Jaccard likeness. Sets whose lengths differ too
much for the wanted likeness are told apart by their length class, without comparing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.storage import read_table, stored

CHAIN_WORDS = 2
#: Text that a task compares, on average.
TASK_BYTES = 64_000_000
# The most frequent words of English, German, French and Spanish.
ANCHORS = frozenset("""
the of and to in a is that for it was on are with be at this from by
der die und den von zu das mit des im dem nicht ein eine
la le et les un du une que est pour qui dans par sur pas
el en y los del se las por para con no su al es de
""".split())
_WORD = re.compile(r"\w+")


def spot_chains(text: str, chain_words: int = CHAIN_WORDS) -> frozenset[int]:
    """Hashes of the chains that follow each anchor. A text without an anchor that has a
    whole chain behind it counts every word as the start of one."""
    content, anchors = [], []
    for word in _WORD.findall(text.lower()):
        if word in ANCHORS:
            anchors.append((word, len(content)))
        else:
            content.append(word)
    last = len(content) - chain_words
    chains = {f"{a} {' '.join(content[k:k + chain_words])}" for a, k in anchors if k <= last}
    if not chains:
        words = content or [a for a, _ in anchors]
        chains = {" ".join(words[k:k + chain_words]) for k in range(len(words))}
    return frozenset(crc32(c.encode()) for c in chains)


def length_class(size: int, least: float) -> int:
    """Sets whose classes differ by more than one can't reach the likeness ``least``."""
    return int(math.log(size) / -math.log(least)) if size else -2


def likeness(a: frozenset[int], b: frozenset[int], least: float = 0.0) -> float:
    """Jaccard likeness, 1 for two empty sets; 0 where the lengths alone rule out ``least``."""
    if least and abs(length_class(len(a), least) - length_class(len(b), least)) > 1:
        return 0.0
    common = len(a & b)
    return common / (len(a) + len(b) - common) if a or b else 1.0


def fingerprint_text(chains: frozenset[int]) -> str:
    """The chains' hashes in ascending order, eight hexadecimal digits each."""
    return np.sort(np.fromiter(chains, np.uint32, len(chains))).astype(">u4").tobytes().hex()


def with_next(docs: DataFrame) -> DataFrame:
    """Rows (slice, lap, doc_id, text) in which each document is followed by its successor.

    Documents are cut by doc_id into slices, and the first documents of a slice are
    repeated behind the slice before it with lap 1 (those of the first slice behind the
    last). Within a partition, rows are sorted by slice and lap, then doc_id (null
    first), then by the text's hash.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES)
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    steps = [k / (4 * parts) for k in range(1, 4 * parts)]
    bounds = np.unique(docs.agg(F.percentile_approx(key, steps, 100 * parts)).first()[0] or [0])

    @F.arrow_udf(T.LongType())
    def slice_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False)))

    firsts = sorted((r["slice"], r["first"]) for r in  # a row per slice
                    docs.groupBy(slice_of(key).alias("slice")).agg(F.min(key).alias("first")).collect())
    before = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField("slice", T.LongType()),
                                           T.StructField("lap", T.LongType())])))
    def places(keys: pa.Array) -> pa.Array:
        own = np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False)).tolist()
        rows = [[{"slice": s, "lap": 0}]
                + ([{"slice": before[k], "lap": 1}] if k in before else [])
                for s, k in zip(own, keys.to_pylist())]
        return pa.array(rows, pa.list_(pa.struct([("slice", pa.int64()), ("lap", pa.int64())])))

    return (docs.select(F.inline(places(key)), "doc_id", "text").repartition(parts, "slice")
            .sortWithinPartitions("slice", "lap", "doc_id", F.xxhash64("text")))


def half_replaced(text: str, other: str) -> str:
    """The text with its second half replaced by as much of the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited copy, whose second half comes from
    the next document, with their likeness.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next (likeness to the next document). The next document is the one that
    follows by doc_id; null ids come first, rows with equal ids follow one another by
    their text's hash, and the last is followed by the first. Null texts count as empty;
    two texts without words are alike. Other columns are not read.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(),
             pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # (slice, lap, doc_id, text, chains) of the row before
        for batch in batches:
            rows, size = [], 0
            for part, lap, doc_id, text in zip(*batch.columns):
                text = text.as_py() or ""
                row = (part.as_py(), lap.as_py(), doc_id.as_py(), text, spot_chains(text))
                if held and held[:2] == (row[0], 0):
                    _, _, own_id, own, chains = held
                    edited = half_replaced(own, text)
                    edited_chains = spot_chains(edited)
                    rows.append((own_id, len(own), sha256(edited.encode()).hexdigest(),
                                 fingerprint_text(chains), fingerprint_text(edited_chains),
                                 likeness(chains, edited_chains), likeness(chains, row[4])))
                    size += len(own)
                held = row
                if size > 4_000_000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)

    return with_next(docs.select("doc_id", "text")).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def signature_sets(docs: DataFrame) -> DataFrame:
    """One row (doc_id, set_id, chains) per document; equal fingerprints have the same set_id.
    Null texts count as empty; repeated rows stay."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def chains_of(column: pa.Array) -> pa.Array:
        return pa.array((sorted(spot_chains(t.as_py() or "")) for t in column), pa.list_(pa.int64()))

    return docs.select("doc_id", chains_of("text").alias("chains")).select(
        "doc_id", F.sha2(F.array_join("chains", " "), 256).alias("set_id"), "chains")


def similar_fingerprints(sets: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (set_id, other_id, likeness) of different fingerprints that are at least ``least``
    alike, each once.

    ``sets`` holds ``signature_sets``; equal ones are compared as one. Sets are dealt out by length
    class, as those more than one class apart can't be alike enough. Two sets that are must share
    one of the few rarest chains of each, so only these are joined. Candidates are then compared
    whole. The empty set is like no other.
    """
    spread = 1e-9  # against rounding at whole numbers
    sets = stored(sets.where(F.size("chains") > 0).groupBy("set_id").agg(F.first("chains").alias("chains")),
                  "signature-sets")
    size = F.size("chains")
    held = sets.select("set_id", size.alias("size"), F.explode("chains").alias("chain"))
    rare = (held.join(held.groupBy("chain").count(), "chain").groupBy("set_id", "size")
            .agg(F.array_sort(F.collect_list(F.struct("count", "chain"))).alias("ranked"))
            .select("set_id", "size", F.floor(F.log("size") / -math.log(least) + spread).alias("class"),
                    F.explode(F.slice("ranked.chain", F.lit(1), (F.col("size") + 1 - F.ceil(
                        least * F.col("size") - spread)).cast("int"))).alias("chain")))
    # Each set looks among the smaller ones of its own class and in the class below.
    asking = rare.select(F.col("set_id").alias("other_id"), F.col("size").alias("other_size"), "chain",
                         F.explode(F.array("class", F.col("class") - 1)).alias("class"))
    smaller = F.struct("size", "set_id") < F.struct(F.col("other_size").alias("size"),
                                                    F.col("other_id").alias("set_id"))
    pairs = (rare.join(asking, ["class", "chain"])
             .where(smaller & (F.col("size") >= least * F.col("other_size") - spread))
             .select("set_id", "other_id").distinct())
    common = F.size(F.array_intersect("chains", "other_chains"))
    return (pairs.join(sets, "set_id")
            .join(sets.select(F.col("set_id").alias("other_id"), F.col("chains").alias("other_chains")), "other_id")
            .select("set_id", "other_id",
                    (common / (size + F.size("other_chains") - common)).alias("likeness"))
            .where(F.col("likeness") >= least))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents table, compared with edited texts and next documents."""
    return compare_with_edits(read_table(spark, folder, "documents"))
