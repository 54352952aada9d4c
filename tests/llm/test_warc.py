"""Archives read back as they were written, and captures in global order."""

from __future__ import annotations

import io
import random
from collections import defaultdict
from hashlib import sha256

from pitwall.llm import warc
from pitwall.llm.warc import (REVISIT_PROFILE, LoserTree, capture_history, parse_archive, warc_records,
                              with_originals)


def test_loser_tree_merges_sorted_runs():
    pick = random.Random(9)
    for n in range(12):
        runs = [sorted((pick.randint(0, 9),) for _ in range(pick.randint(0, 8))) for _ in range(n)]
        merged = [runs[r][k] for r, k in LoserTree(runs)]
        assert merged == sorted(x for run in runs for x in run)


def test_history_of_odd_pages(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_ENTRIES", 20)
    monkeypatch.setattr(warc, "ARCHIVE_RECORDS", 7)
    pick = random.Random(10)
    # Made-up pages, some of which look like the end or start of a record.
    bodies = [None, "", "short", "é" * 49, "é" * 50, "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9,
              "\r\n\r\n" * 80, "long " * 60_000] + [f"page {i} " * 20 for i in range(30)]
    urls = [None, "", "http://a.b.com/x\r\ny", "http://b.com/", "https://z.org/?q=: 1", "no scheme"]
    rows = [(i, pick.choice(urls), pick.choice(bodies), "x") for i in range(150)] + [(None, None, None, "x")]
    rows += [rows[3], rows[3]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, range string")
    got = capture_history(pages.repartition(4)).collect()
    same = defaultdict(list)
    for page_id, _, html, _ in rows:
        same[html or ""].append(page_id)
    expected = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        first = min((p for p in same[html or ""] if p is not None), default=None)
        revisit = len(data) >= 100 and first != page_id
        expected.append((page_id, len(data), sha256(data).hexdigest(),
                         "revisit" if revisit else "response", first if revisit else None))
    assert sorted(map(repr, expected)) == sorted(repr((
        r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in got)
    got.sort(key=lambda r: (r.range, r.place))
    keys = [(r.url_key.encode(), r.captured_at, -1 if r.page_id is None else r.page_id) for r in got]
    assert keys == sorted(keys) and got[-1].range > 3


def test_revisits_name_their_profile(spark):
    # Made-up pages with the same payload.
    pages = spark.createDataFrame([(i, "http://a.org/", "same " * 30) for i in (1, 2)],
                                  "page_id long, url string, html string")
    records = with_originals(pages).select(warc_records(pages, "2024-01-01").alias("record")).collect()
    text = "".join(r.record + "\r\n\r\n" for r in records)
    found = {h["WARC-Type"]: (h.get("WARC-Profile"), body) for h, body in parse_archive(io.BytesIO(text.encode()))}
    assert found == {"response": (None, b"same " * 30), "revisit": (REVISIT_PROFILE, b"")}


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert capture_history(pages).count() == 0
