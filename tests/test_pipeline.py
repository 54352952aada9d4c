"""Batch pipelines: missing and partial batches, the weekly backfill and its
restart, full reload, replay."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.operators.tables import Lakehouse
from pitwall.plans import pipeline
from pitwall.plans import presentation as pres
from pitwall.plans.ingestion import PROCESSED_TABLES, read_processed
from pitwall.session import fresh_folder
from pitwall.sources.feeds import FEEDS, batch_rows, read_feeds
from tests.compare import assert_same_rows

START = datetime(2021, 3, 14, 22, 0, tzinfo=timezone.utc)
END = datetime(2021, 4, 25, 22, 0, tzinfo=timezone.utc)
WEEK = timedelta(hours=168)


def test_weekly_windows():
    assert pipeline.weekly_windows(START, END, WEEK) == [
        "2021-03-21", "2021-03-28", "2021-04-04", "2021-04-11", "2021-04-18", "2021-04-25"]


def test_missing_batch_is_a_no_op_and_partial_batch_fails(spark, small_dir):
    feeds = read_feeds(spark, small_dir)
    lake = Lakehouse(spark, fresh_folder(spark, "pipeline-test"))
    run = pipeline.process_batch(lake, feeds, "2021-04-04", "test")
    assert not run.loaded and not lake.exists(PROCESSED_TABLES["results"])
    partial = dict(feeds, pit_stops=feeds["pit_stops"].where(F.col("file_date") != "2021-03-21"))
    with pytest.raises(pipeline.PartialBatchError):
        pipeline.process_batch(lake, partial, "2021-03-21", "test")
    assert not lake.exists(PROCESSED_TABLES["results"])
    assert not lake.exists(pres.RACE_RESULTS)


def test_backfill_restart_continues_and_matches_full_reload(spark, small_dir):
    feeds = read_feeds(spark, small_dir)
    lake = Lakehouse(spark, fresh_folder(spark, "backfill-test"))
    # A first run stops after the third window; the rerun continues from the fourth.
    pipeline.weekly_backfill(lake, feeds, START, START + 3 * WEEK, WEEK, "test")
    log = pipeline.weekly_backfill(lake, feeds, START, END, WEEK, "test").collect()
    assert [r.window_end for r in sorted(log)] == pipeline.weekly_windows(START, END, WEEK)
    assert {r.window_end: r.loaded for r in log} == {
        "2021-03-21": True, "2021-03-28": True, "2021-04-04": False, "2021-04-11": False,
        "2021-04-18": True, "2021-04-25": True}
    after_backfill = {r.table_name: r.table_rows for r in pipeline.table_counts(lake).collect()}
    rebuilt = pipeline.full_reload(lake, feeds, "test")
    after_reload = {r.table_name: r.table_rows for r in pipeline.table_counts(rebuilt).collect()}
    assert after_backfill == after_reload
    again = pipeline.full_reload(rebuilt, feeds, "test")
    assert {r.table_name: r.table_rows
            for r in pipeline.table_counts(again).collect()} == after_reload
    last = max(log, key=lambda r: r.window_end)
    assert last.results_rows == after_backfill["results"]
    assert last.calculated_rows == after_backfill["calculated_race_results"]


def test_replay_restores_old_values(spark, odd_dir):
    replayed = jobs.replay_batch(spark, odd_dir, "2021-03-28")
    loaded = jobs.ingest_results(spark, odd_dir)
    cols = [c for c in loaded.columns if c not in ("ingestion_date", "file_date")]
    old = (jobs.dedup_results(spark, odd_dir).where(F.col("file_date") == "2021-03-28")
           .where(F.col("resultId").isNotNull() & F.col("raceId").isNotNull()))
    keys = {(r.resultId, r.raceId) for r in old.collect()}
    rep = replayed.collect()
    for r in rep:
        if (r.result_id, r.race_id) in keys:
            assert r.file_date == "2021-03-28"
    untouched = [tuple(r[c] for c in cols) for r in rep
                 if (r.result_id, r.race_id) not in keys and r.result_id is not None
                 and r.race_id is not None]
    expected = [tuple(r[c] for c in cols) for r in loaded.collect()
                if (r.result_id, r.race_id) not in keys and r.result_id is not None
                and r.race_id is not None]
    assert_same_rows(untouched, expected)
    null_keys = [r for r in rep if r.result_id is None or r.race_id is None]
    assert len(null_keys) >= len([r for r in loaded.collect()
                                  if r.result_id is None or r.race_id is None])


def test_standings_touch_only_their_seasons(spark, small_dir):
    feeds = read_feeds(spark, small_dir)
    lake = Lakehouse(spark, fresh_folder(spark, "standings-test"))
    pipeline.process_batch(lake, feeds, "2021-03-21", "test")
    before = {r.partition_value: r.file for r in
              lake.partition_files(pres.DRIVER_STANDINGS).collect()}
    pipeline.process_batch(lake, feeds, "2021-03-28", "test")
    after = {r.partition_value: r.file for r in
             lake.partition_files(pres.DRIVER_STANDINGS).collect()}
    touched = set(pres.touched_seasons(lake, "2021-03-28"))
    assert touched
    for season, f in before.items():
        if season not in touched:
            assert after[season] == f
    assert read_processed(lake, "results").count() > 0


def test_merge_counts_match_a_step_by_step_run(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    dates = sorted({r.file_date for r in feeds["results"].select("file_date").distinct()
                    .collect()})
    lake = Lakehouse(spark, fresh_folder(spark, "merge-counts-test"))
    for d in dates[:-1]:
        pipeline.process_batch(lake, feeds, d, "test")
    pipeline.ingest_batch(lake, feeds, dates[-1], "test")
    staged = pres.calculated_source(lake, dates[-1]).count()
    pipeline.transform_batch(lake, feeds, dates[-1])
    after = lake.read(pres.CALCULATED_RACE_RESULTS).count()
    row = jobs.audit_merge_counts(spark, odd_dir).collect()
    assert [(r.staged_rows, r.table_rows) for r in row] == [(staged, after)]


def test_no_transform_after_a_failed_ingest(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    lake = Lakehouse(spark, fresh_folder(spark, "failed-ingest-test"))
    pipeline.process_batch(lake, feeds, "2021-03-21", "test")
    before = {s.name: lake.read(s).collect() for s in pres.PRESENTATION_TABLES.values()}
    pipeline.ingest_batch(lake, feeds, "2021-04-18", "test")
    run = pipeline.process_batch(lake, feeds, "2021-04-25", "test")
    assert "lap_times" in run.failed
    for spec in pres.PRESENTATION_TABLES.values():
        assert_same_rows(lake.read(spec).collect(), before[spec.name])


def test_backfill_window_that_failed_before_its_log_entry_is_not_applied_twice(
        spark, small_dir, monkeypatch):
    feeds = read_feeds(spark, small_dir)
    real, failed = Lakehouse.append, []

    def append(lake, spec, rows):
        if spec is pipeline.BACKFILL_LOG and not failed:
            failed.append(True)
            raise RuntimeError("stopped before the log entry")
        real(lake, spec, rows)

    monkeypatch.setattr(Lakehouse, "append", append)
    counts = []
    for stop in (True, False):
        lake = Lakehouse(spark, fresh_folder(spark, "backfill-test"))
        if stop:
            with pytest.raises(RuntimeError):
                pipeline.weekly_backfill(lake, feeds, START, START + WEEK, WEEK, "test")
        pipeline.weekly_backfill(lake, feeds, START, START + WEEK, WEEK, "test")
        counts.append({r.table_name: r.table_rows for r in pipeline.table_counts(lake).collect()})
    assert failed and counts[0] == counts[1]


def test_new_batches_show_in_a_running_session(spark, odd_dir, tmp_path):
    store = tmp_path / "store"
    store.mkdir()
    rows = spark.read.parquet(f"{odd_dir}/results.parquet")
    first = rows.where(F.col("file_date") == "2021-03-21")
    first.write.parquet(str(store / "results.parquet"))

    def total():
        return jobs.audit_rows_per_race(spark, str(store)).agg(F.sum("row_count")).first()[0]

    for name in ("circuits", "races", "constructors", "drivers", "pit_stops", "lap_times",
                 "qualifying"):
        (store / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    before = total()
    (first.limit(1).withColumn("resultId", F.lit(-5).cast("long"))
     .withColumn("file_date", F.lit("2021-05-02")).write.mode("append")
     .parquet(str(store / "results.parquet")))
    assert total() == before + 1


def test_standings_survive_a_batch_without_an_unrelated_feed(spark, small_dir, tmp_path):
    store = tmp_path / "store"
    store.mkdir()
    for name in FEEDS:
        (store / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
    (store / "pit_stops.parquet").unlink()
    spark.read.parquet(f"{small_dir}/pit_stops.parquet").where("file_date <> '2021-03-28'").write.parquet(
        str(store / "pit_stops.parquet"))
    for job in (jobs.driver_standings, jobs.dominant_drivers):
        assert_same_rows(job(spark, str(store)).collect(), job(spark, small_dir).collect())
    lake = Lakehouse(spark, fresh_folder(spark, "incomplete-test"))
    runs = pipeline.process_batches(lake, read_feeds(spark, str(store)), ["2021-03-21", "2021-03-28"], "test")
    assert [r.loaded for r in runs] == [True, False] and runs[1].failed


def test_reload_drops_the_tables_of_loaded_layers(spark, small_dir):
    counts = jobs.full_reload(spark, small_dir).collect()
    layer = f"{jobs.catalog_prefix(small_dir)}_presentation"
    spark.sql(f"CREATE TABLE {layer}.left_over USING parquet AS SELECT 1 AS x")
    assert_same_rows(jobs.full_reload(spark, small_dir).collect(), counts)
    assert {r.tableName for r in spark.sql(f"SHOW TABLES IN {layer}").collect()} == set(pres.PRESENTATION_TABLES)


def test_transforms_read_only_the_blocks_of_their_batch(spark, small_dir):
    feeds = read_feeds(spark, small_dir)
    lake = Lakehouse(spark, fresh_folder(spark, "pruning-test"))
    for d in ("2021-03-21", "2021-03-28"):
        pipeline.ingest_batch(lake, feeds, d, "test")
    blocks = pres.race_blocks(batch_rows(feeds["results"], "2021-03-28"))
    pruned, whole = pres.batch_results(lake, "2021-03-28", blocks), pres.batch_results(lake, "2021-03-28")
    assert_same_rows(pruned.collect(), whole.collect())
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*race_block", plan)
