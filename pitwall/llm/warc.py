"""WARC archives of crawled pages, and their capture history by index merge.

Pages are written as text archives of one WARC record each. A page whose payload equals
that of an earlier one is a revisit record, which only refers to it. Reading the archives
gives a run of index entries per archive, sorted by URL key and time. The runs are cut at
common keys, and each range's pieces are merged with a loser tree, so the ranges in order
list all captures of every URL in order of time.
"""

from __future__ import annotations

import gzip
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.storage import read_table, stored
from pitwall.session import fresh_folder

#: Payloads below this many bytes are always stored.
LEAST_REVISIT_BYTES = 100
ARCHIVE_RECORDS = 2000
#: What the standard calls a revisit that is known by its payload's digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Index entries per merged range, roughly.
RANGE_ENTRIES = 50_000
#: Keys drawn to choose where ranges begin: so many on average, or a few for each range if that is more.
RANGE_SAMPLE = 20_000
RANGE_KEYS = 4
ENTRY = ("url_key string, captured_at string, page_id long, payload_bytes long, "
         "payload_digest string, record_type string, refers_to long")
_NAMES = [field.split()[0] for field in ENTRY.split(", ")]


def url_key(url: Column) -> Column:
    """A sortable key: the host's labels from the right, then the rest of the URL."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^/?#]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.regexp_replace(rest, r"^[^/?#]*", ""))


def with_originals(pages: DataFrame) -> DataFrame:
    """Pages with digest, size and, for revisits, the page_id of the response with the
    same payload: the smallest. Rows that repeat the response's page_id are responses."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.sha2(payload.cast("binary"), 256).alias("payload_digest"))
    first = (rows.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("payload_digest", "first"))
    refers = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return rows.join(first, "payload_digest", "left").withColumn("refers_to", refers).drop("first")


def warc_records(pages: DataFrame, crawl_start: str) -> Column:
    """The WARC record of each row of ``with_originals``, without the two line ends that close it."""
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("payload"))
    second = F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(10**9))
    captured = F.date_format(F.timestamp_seconds(
        F.unix_seconds(F.lit(crawl_start).cast("timestamp")) + second), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")
    lines = [F.lit("WARC/1.1"),
             F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: <urn:page:"), page, F.lit(">")),
             F.concat(F.lit("WARC-Date: "), captured),
             F.concat(F.lit("WARC-Target-URI: "), url),
             F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">"))),
             F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
             F.concat(F.lit("Payload-Length: "), "payload_bytes"),
             F.concat(F.lit("URL-Key: "), F.regexp_replace(url_key(url), "[\r\n]", "")),
             F.lit("Content-Type: text/html"),
             F.concat(F.lit("Content-Length: "), F.octet_length(body))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), body)


def write_archives(pages: DataFrame, folder: str, crawl_start: str = "2024-01-01") -> None:
    """Write gzipped archives of at most ``ARCHIVE_RECORDS`` records into a new folder."""
    (pages.select(warc_records(pages, crawl_start).alias("record")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder))


def parse_archive(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, body) of every record of an archive, which is read one record at a time."""
    while archive.readline():  # the version
        headers = {}
        while (line := archive.readline().decode().removesuffix("\r\n")):
            name, value = line.split(": ", 1)
            headers[name] = value
        yield headers, archive.read(int(headers["Content-Length"]))
        archive.read(4)


def index_entry(headers: dict[str, str], body: bytes) -> tuple:
    """An entry as in ``ENTRY``; a stored payload's size and digest are taken from the payload."""

    def page(name: str) -> int | None:
        number = headers.get(name, "<urn:page:none>")[10:-1]
        return None if number == "none" else int(number)

    kept = headers["WARC-Type"] == "response"
    return (headers["URL-Key"], headers["WARC-Date"], page("WARC-Record-ID"),
            len(body) if kept else int(headers["Payload-Length"]),
            sha256(body).hexdigest() if kept else headers["WARC-Payload-Digest"][7:],
            headers["WARC-Type"], page("WARC-Refers-To"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The index entries of all archives in a folder, with the archive's name."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                with gzip.open(pa.BufferReader(content.as_buffer())) as archive:
                    found = [(*index_entry(*r), path.as_py()) for r in parse_archive(archive)]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip([*_NAMES, "archive"], e)) for e in found],
                    pa.schema([(n, pa.int64() if n in ("page_id", "payload_bytes", "refers_to")
                                else pa.string()) for n in [*_NAMES, "archive"]]))

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(entries, ENTRY + ", archive string")


class LoserTree:
    """Merges sorted runs of keys: every inner node keeps the loser of its match, so the
    next smallest head costs one match per level."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs, self.at = runs, [0] * len(runs)
        self.losers = [-1] * max(1, len(runs))
        for run in range(len(runs)):
            self._play(run)

    def _head(self, run: int) -> tuple:
        done = self.at[run] >= len(self.runs[run])
        return (done, () if done else self.runs[run][self.at[run]], run)

    def _play(self, run: int) -> None:
        """Send a run's head up from its leaf; the final winner rests in node 0."""
        node = (run + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the first to arrive waits for its opponent
                self.losers[node] = run
                return
            if self._head(other) < self._head(run):
                self.losers[node], run = run, other
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """(run, place in the run) in order of the keys."""
        for _ in range(sum(map(len, self.runs))):
            run = self.losers[0]
            yield run, self.at[run]
            self.at[run] += 1
            self._play(run)


def merge_runs(entries: DataFrame) -> DataFrame:
    """All index entries with the range they fall in and their place in it.

    Order is by url_key, captured_at and page_id (null first). The first entries of the
    ranges are chosen from a small sample; equal keys are told apart by time and page,
    so one URL's captures can span ranges.
    """
    order = F.struct(F.encode("url_key", "utf-8").alias("url_key"), "captured_at",
                     F.coalesce("page_id", F.lit(-(1 << 63))).alias("page"))
    rows = entries.count()
    share = max(RANGE_SAMPLE / max(1, rows), RANGE_KEYS / RANGE_ENTRIES)
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = entries.select(order.alias("key")).where(drawn).collect()
    keys = sorted(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r.key) for r in sample)
    step = max(1, len(keys) * RANGE_ENTRIES // max(1, rows))
    bounds = keys[step::step]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = [bisect_right(bounds, (k["url_key"], k["captured_at"], k["page"]))
                      for k in batch.column("key").to_pylist()]
            yield batch.append_column("range", pa.array(ranges, pa.int64()))

    cut = entries.select(order.alias("key"), F.struct(*_NAMES).alias("entry"), "archive")
    cut = cut.mapInArrow(runs, T.StructType([*cut.schema, T.StructField("range", T.LongType())]))
    # A sorted run: what one archive holds of one range.
    pieces = cut.groupBy("range", "archive").agg(
        F.array_sort(F.collect_list(F.struct("key", "entry"))).alias("run"))

    def merged(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        columns = [run.as_py() for run in table.column("run")]
        tree = LoserTree([[tuple(e["key"].values()) for e in run] for run in columns])
        rows = [columns[run][k]["entry"] | {"range": group[0].as_py(), "place": place}
                for place, (run, k) in enumerate(tree)]
        return pa.Table.from_pylist(rows, pa.schema(
            [(n, pa.int64() if n in ("page_id", "payload_bytes", "refers_to", "range", "place")
              else pa.string()) for n in [*_NAMES, "range", "place"]]))

    return pieces.groupBy("range").applyInArrow(merged, ENTRY + ", range long, place long")


def capture_history(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back and merge their indexes.

    Returns one row per page: the index entry (url_key, captured_at, page_id,
    payload_bytes, payload_digest, record_type, refers_to) and its place in the history
    (range, place). Null html is an empty payload, a null URL an empty one. Repeated
    rows stay; other columns are not read.
    """
    folder = fresh_folder(pages.sparkSession, "warc")
    write_archives(with_originals(pages), folder)
    return merge_runs(stored(read_archives(pages.sparkSession, folder), "warc-index"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The capture history of the pages table."""
    return capture_history(read_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
        "captured_at", "range", "place")
