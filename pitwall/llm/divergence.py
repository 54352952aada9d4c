"""How far the sources of a language differ in the words that they use.

Terms are counted in numpy by length. A term of up to 16 bytes is packed into one or two
64-bit words, which a radix sort over 16-bit digits brings together; equal neighbours are then
one run, whose length is the count. Longer terms are sorted as bytes, one bucket for each length.
Spark adds up the counts of all tasks, keeps the terms that enough documents hold, and deals
them out in buckets in which the sources' shares are compared. All arithmetic is on integers,
so the result does not depend on the order of the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import read_table, send_small_batches, stored

#: A language keeps the terms that so many of its documents hold.
LEAST_DOCUMENTS = 10
#: Words that show most how a source differs from its language.
TOP_TERMS = 10
#: Shares are whole numbers of this part.
SCALE_DIGITS = 9
#: Text that is counted in one go, and counts that are compared in one go.
CHUNK_BYTES = 8_000_000
BUCKET_ROWS = 50_000

_COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                      ("occurrences", pa.int64()), ("documents", pa.int64())])


def _letters() -> np.ndarray:
    """Each byte of UTF-8 as it stands in a term: a-z for A-Z, 0 for what separates terms."""
    kept = np.arange(256, dtype=np.uint8)
    kept[ord("A"):ord("Z") + 1] += 32
    for first, last in ((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
        kept[first:last + 1] = 0
    return kept


_LETTERS = _letters()


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable ascending order of keys of one or more 64-bit words, the first word leading."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digits = (word >> np.uint64(shift)).astype(np.uint16)[order]
            if len(digits) and (digits != digits[0]).any():
                order = order[np.argsort(digits, kind="stable")]  # a radix sort for 16 bits
    return order


def _ordered_keys(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
    """For each bucket of lengths: the places of its terms in order, and where a term differs
    from the one before."""
    eight = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))  # the 8 bytes from each place

    def packed(places: np.ndarray, skip: int) -> np.ndarray:
        unused = np.clip(8 * (8 + skip - sizes[places]), 0, 63).astype(np.uint64)
        return eight[starts[places] + skip].astype(np.uint64) >> unused << unused

    for least, most in ((1, 8), (9, 16)):
        places = np.flatnonzero((sizes >= least) & (sizes <= most))
        words = [packed(places, skip) for skip in range(0, most, 8)]
        order = radix_order(words)
        changed = [w[order][1:] != w[order][:-1] for w in words]
        yield places[order], np.logical_or.reduce(changed)
    for size in np.unique(sizes[sizes > 16]):
        places = np.flatnonzero(sizes == size)
        terms = np.lib.stride_tricks.sliding_window_view(text, size)[starts[places]]
        terms = np.ascontiguousarray(terms).view(f"S{size}").ravel()
        order = np.argsort(terms, kind="stable")
        yield places[order], terms[order][1:] != terms[order][:-1]


def count_terms(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple]:
    """Terms, their groups, occurrences and documents, by length. The texts' groups ascend."""
    text = _LETTERS[np.frombuffer(b"\0" + b"\0".join(texts) + bytes(16), np.uint8)]
    inside = text != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    text_starts = np.cumsum([1] + [len(t) + 1 for t in texts[:-1]])
    documents = np.searchsorted(text_starts, starts, side="right") - 1
    whole = text.tobytes()
    for places, changed in _ordered_keys(text, starts, sizes):
        if not len(places):
            continue
        document = documents[places]
        group = groups[document]
        new_run = np.concatenate([[True], changed | (group[1:] != group[:-1])])
        new_document = new_run.copy()
        new_document[1:] |= document[1:] != document[:-1]
        runs = np.flatnonzero(new_run)
        first = places[runs]
        terms = [whole[a:b] for a, b in zip(starts[first].tolist(),
                                            (starts[first] + sizes[first]).tolist())]
        yield (terms, group[runs], np.diff(np.append(runs, len(places))),
               np.add.reduceat(new_document, runs, dtype=np.int64))


def _count_chunk(rows: list[tuple[str, str, bytes]]) -> Iterator[pa.RecordBatch]:
    rows.sort(key=lambda r: r[:2])
    keys = sorted({r[:2] for r in rows})
    at = {key: k for k, key in enumerate(keys)}
    groups = np.array([at[r[:2]] for r in rows])
    langs, sources = (pa.array([key[k] for key in keys], pa.string()) for k in (0, 1))
    yield pa.record_batch([langs, sources, pa.nulls(len(keys), pa.string()),
                           pa.array(np.zeros(len(keys), np.int64)),
                           pa.array(np.bincount(groups, minlength=len(keys)))], schema=_COUNTED)
    for terms, group, occurrences, documents in count_terms([r[2] for r in rows], groups):
        group = pa.array(group)
        yield pa.record_batch([langs.take(group), sources.take(group),
                               pa.array(terms, pa.binary()).cast(pa.string()),
                               pa.array(occurrences), pa.array(documents)], schema=_COUNTED)


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(),
                                      batch.column("source").to_pylist(), texts):
            rows.append((lang, source, text.as_py()))
            held += len(rows[-1][2])
            if held >= CHUNK_BYTES:
                yield from _count_chunk(rows)
                rows, held = [], 0
    if rows:
        yield from _count_chunk(rows)


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, occurrences, documents) over all documents; a row with a null term
    for each lang and source counts its documents."""
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return (texts.mapInArrow(_count_task, "lang string, source string, term string, "
                                          "occurrences long, documents long")
            .groupBy("lang", "source", "term")
            .agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")))


def shares(counts: np.ndarray, totals: np.ndarray, kept_terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / (total + 2 * kept terms)), by long division, three digits
    at a time, so that counts beyond 10^9 don't overflow 64 bits."""
    rest, divisor = counts + 2, totals + 2 * kept_terms
    share = np.zeros_like(rest)
    for _ in range(SCALE_DIGITS // 3):
        rest = rest * 1000
        share = share * 1000 + rest // divisor
        rest = rest % divisor
    return share + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare_bucket(table: pa.Table) -> pa.Table:
    """The differences of a language's sources over the terms of one bucket."""
    is_source = table.column("term").is_null()
    members = table.filter(is_source).sort_by("source")
    rows = table.filter(pc.invert(is_source))
    lang, kept = members.column("lang")[0].as_py(), members.column("kept_terms")[0].as_py()
    sources = members.column("source").combine_chunks()
    terms = rows.column("term").combine_chunks().dictionary_encode()
    names = [t.encode() for t in terms.dictionary.to_pylist()]
    counts = np.zeros((len(sources), len(names)), np.int64)
    if names:
        counts[pc.index_in(rows.column("source").combine_chunks(), sources).to_numpy(),
               terms.indices.to_numpy()] = rows.column("occurrences").to_numpy()
    totals = members.column("occurrences").to_numpy()
    names_of, found = sources.to_pylist(), []
    if names:
        own = shares(counts, totals[:, None], kept)
        usual = shares(counts.sum(axis=0), totals.sum(), kept)
    for a, source in enumerate(names_of):
        sums = _difference(own[a], own).sum(axis=1).tolist() if names else [0] * len(names_of)
        found += [(source, "pair", names_of[b], s) for b, s in enumerate(sums) if b != a]
        if names:
            more = np.flatnonzero((counts[a] > 0) & (own[a] > usual))
            values = _difference(own[a][more], usual[more]).tolist()
            top = sorted(zip((-v for v in values), (names[k] for k in more)))[:TOP_TERMS]
            found += [(source, "term", name.decode(), -v) for v, name in top]
    columns = list(zip(*found)) or [()] * 4
    return pa.table({"lang": pa.array([lang] * len(found), pa.string()),
                     **{name: pa.array(c, pa.string()) for name, c in
                        zip(("source", "part", "item"), columns)},
                     "value": pa.array(columns[3], pa.int64())})


def audit_sources(docs: DataFrame) -> DataFrame:
    """How much each source differs from the others of its language, and in which terms.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case. A language
    keeps the terms that at least ``LEAST_DOCUMENTS`` of its documents hold. Returns lang,
    source, part, item, value and rank, largest values first, ties by item:

    - part ``pair``: the difference from each other source, summed over all kept terms;
    - part ``term``: the ``TOP_TERMS`` terms that the source uses most beyond its language.

    Null lang, source and text count as empty ones. A source without terms still has its
    pairs; where a language keeps no term, they differ by 0. The only source of a language has
    no pairs. Repeated rows count as documents of their own; other columns are not read.
    """
    counts = stored(term_counts(docs), "term-counts")
    common = (counts.where("term is not null").groupBy("lang", "term")
              .agg(F.sum("documents").alias("documents"))
              .where(F.col("documents") >= LEAST_DOCUMENTS).select("lang", "term"))
    kept = stored(counts.join(common, ["lang", "term"], "left_semi")
                  .select("lang", "source", "term", "occurrences"), "kept-terms")
    buckets = kept.count() // BUCKET_ROWS + 1
    vocabulary = kept.groupBy("lang").agg(F.count_distinct("term").alias("kept_terms"))
    members = (counts.where("term is null").select("lang", "source")
               .join(kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("occurrences")),
                     ["lang", "source"], "left")
               .join(vocabulary, "lang", "left")
               .select("lang", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"),
                       "source", F.lit(None).cast("string").alias("term"),
                       F.coalesce("occurrences", F.lit(0)).alias("occurrences"),
                       F.coalesce("kept_terms", F.lit(0)).alias("kept_terms")))
    dealt = kept.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)))
    differences = (members.unionByName(dealt, allowMissingColumns=True).groupBy("lang", "bucket")
                   .applyInArrow(_compare_bucket, "lang string, source string, part string, "
                                                  "item string, value long")
                   .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (differences.withColumn("rank", F.row_number().over(by_value))
            .where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """``audit_sources`` of the documents table."""
    send_small_batches(spark)
    return audit_sources(read_table(spark, folder, "documents"))
