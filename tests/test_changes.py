"""Changes per batch against the tables as read before and after each load."""

from __future__ import annotations

from pitwall import jobs
from pitwall.plans.changes import batch_change_report, table_changes
from pitwall.plans.ingestion import read_processed
from pitwall.plans.pipeline import ingest_batch
from pitwall.sources.feeds import FEEDS, batch_dates, read_feeds
from tests.compare import assert_same_rows, norm


def stored_rows(lake, name):
    key = FEEDS[name].merge_key or (f"{name[:-1]}_id",)
    rows = (r.asDict() for r in read_processed(lake, name).collect())
    return {tuple(r[c] for c in key): norm([v for c, v in r.items()
                                            if c not in ("data_source", "file_date", "ingestion_date")])
            for r in rows if None not in [r[c] for c in key]}


def test_report_equals_tables_before_and_after_each_batch(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    lake, before, expected = jobs.new_lakehouse(spark, "changes"), {n: {} for n in FEEDS}, []
    for date in batch_dates(*feeds.values()):
        ingest_batch(lake, feeds, date, "feed")
        for name in FEEDS:
            old, new = before[name], stored_rows(lake, name)
            both = old.keys() & new.keys()
            changed = sum(old[k] != new[k] for k in both)
            expected.append((date, name, len(new) - len(both), changed, len(old) - len(both), len(both) - changed))
            before[name] = new
    assert_same_rows(jobs.batch_change_report(spark, odd_dir).collect(), expected)
    assert any(r[3] for r in expected)


def test_an_incomplete_batch_changes_nothing(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    second = batch_dates(*feeds.values())[1]
    feeds["pit_stops"] = feeds["pit_stops"].where(f"file_date <> '{second}'")
    rows = [r for r in batch_change_report(feeds).collect() if r.file_date == second]
    assert len(rows) == len(FEEDS)
    assert all(r.added == r.changed == r.removed == 0 for r in rows) and any(r.unchanged for r in rows)


def test_keys_that_leave_a_snapshot_and_return(spark):
    rows = spark.createDataFrame([(1, "a", "d1"), (1, "a", "d1"), (2, "b", "d1"), (2, "c", "d2"), (1, "a", "d3"),
                                  (2, None, "d3"), (2, None, "d4")], "id int, name string, file_date string")
    dates = ["d1", "d2", "d3", "d4"]
    snapshots = table_changes(rows, ["id"], dates, snapshot=True).collect()
    assert_same_rows(snapshots, [(0, 2, 0, 0), (1, 0, 1, 1), (2, 1, 1, 0), (3, 0, 0, 1)])
    merged = table_changes(rows, ["id"], dates, snapshot=False).collect()
    assert_same_rows(merged, [(0, 2, 0, 0), (1, 0, 1, 0), (2, 0, 1, 0), (3, 0, 0, 0)])
