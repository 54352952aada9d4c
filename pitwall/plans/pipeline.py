"""Batch pipelines: ingest, transform and process dated batches in order.

These keep what the scheduled pipelines do to the data, as plain function calls:

- ``ingest_batch``: all eight feeds of one batch; a missing batch is a
  successful no-op, a partial batch fails before anything is written, and the
  feeds load independently (one feed's rejected merge does not stop the others).
- ``load_landed_batch``: the same from the folder of raw files that the batch landed in.
- ``transform_batch``: race_results, then both standings (only if race_results
  succeeded), and the scored results (independent of the others).
- ``process_batch``: ingest, then transform only if ingestion succeeded.
- ``weekly_backfill``: one batch per 168-hour window, labelled by the window's
  end date, oldest first; a progress log lets a restart continue with the first
  window not yet applied.
- ``full_reload``: fresh processed and presentation layers rebuilt from every
  batch, oldest first.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.merge import DuplicateSourceKeyError
from pitwall.operators.tables import Lakehouse, TableSpec, count_rows
from pitwall.plans.ingestion import PROCESSED_TABLES, load_feed_batch
from pitwall.plans import presentation as pres
from pitwall.sources.catalog import create_layers, drop_layers, register_tables
from pitwall.session import path_exists
from pitwall.sources.feeds import FACT_FEEDS, FEEDS, batch_dates, batch_rows
from pitwall.sources.files import read_feed_files

log = logging.getLogger(__name__)


class PartialBatchError(RuntimeError):
    """Some feeds of a batch have rows and others have none."""


@dataclass
class BatchRun:
    file_date: str
    loaded: bool = False
    failed: dict[str, str] = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return self.loaded and not self.failed


def feeds_present(feeds: dict[str, DataFrame], file_date: str) -> dict[str, bool]:
    """Which feeds hold rows for a batch, answered by one small Spark job."""
    probes = None
    for name, feed in feeds.items():
        p = (feed.where(F.col("file_date") == F.lit(file_date)).limit(1)
             .select(F.lit(name).alias("feed")))
        probes = p if probes is None else probes.unionByName(p)
    found = {r.feed for r in probes.collect()}
    return {name: name in found for name in feeds}


def _load_feeds(lake: Lakehouse, feeds: dict[str, DataFrame], present: dict[str, bool],
                file_date: str, data_source: str, names: tuple[str, ...] | None = None) -> BatchRun:
    """Load a batch of which each feed is present or not."""
    run = BatchRun(file_date)
    if not any(present.values()):
        log.info("batch %s: no rows in any feed, nothing to do", file_date)
        return run
    missing = sorted(n for n, p in present.items() if not p)
    if missing:
        raise PartialBatchError(f"batch {file_date} lacks feeds {missing}")
    # The feeds load independently: their Spark jobs are submitted side by side.
    run.failed.update(_run_side_by_side({
        name: (lambda n=name: load_feed_batch(lake, feeds[n], n, file_date, data_source))
        for name in names or tuple(FEEDS)}, file_date))
    run.loaded = True
    return run


def ingest_batch(lake: Lakehouse, feeds: dict[str, DataFrame], file_date: str,
                 data_source: str, names: tuple[str, ...] | None = None,
                 races: DataFrame | None = None) -> BatchRun:
    """Load all eight feeds of one batch (or only ``names``): replace the
    dimensions, upsert the facts (or only those of ``races``, a table of race_id)."""
    present = feeds_present(feeds, file_date)
    if races is not None:
        feeds = {name: of_races(feed, "raceId", races) if name in FACT_FEEDS else feed
                 for name, feed in feeds.items()}
    return _load_feeds(lake, feeds, present, file_date, data_source, names)


def of_races(rows: DataFrame, column: str, races: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose race is in ``races`` (or, with "left_anti", isn't); null is a race, too."""
    return rows.join(races, rows[column].eqNullSafe(races["race_id"]), how)


def load_landed_batch(lake: Lakehouse, landing_root: str, file_date: str,
                      data_source: str) -> BatchRun:
    """Load one batch from ``<landing_root>/<file_date>/<feed>``, raw files in the feeds' layouts.

    Only that folder is read. Rows get the given date and source label. A missing folder
    changes nothing; one that lacks a feed raises ``PartialBatchError`` before anything is written.
    """
    spark, folder = lake.spark, f"{landing_root.rstrip('/')}/{file_date}"
    present = {name: path_exists(spark, f"{folder}/{name}") for name in FEEDS}
    if path_exists(spark, folder) and not any(present.values()):
        raise PartialBatchError(f"batch {file_date} has a folder without feeds")
    feeds = {name: read_feed_files(spark, FEEDS[name], f"{folder}/{name}")
             .withColumn("file_date", F.lit(file_date)) for name, found in present.items() if found}
    return _load_feeds(lake, feeds, present, file_date, data_source)


def load_landed_batches(lake: Lakehouse, landing_root: str, file_dates: list[str],
                        data_source: str) -> list[BatchRun]:
    """``load_landed_batch`` for several dates, oldest first; an incomplete one doesn't stop the
    later ones."""
    return [_or_incomplete(load_landed_batch, lake, landing_root, d, data_source) for d in sorted(file_dates)]


def _or_incomplete(step: Callable[..., BatchRun], lake: Lakehouse, source, file_date: str,
                   *args) -> BatchRun:
    """The step's run; for an incomplete batch, which changes nothing, one that says so."""
    try:
        return step(lake, source, file_date, *args)
    except PartialBatchError as err:
        log.warning("%s", err)
        return BatchRun(file_date, failed={"batch": str(err)})


def loaded_batches(lake: Lakehouse) -> DataFrame:
    """Which batches the processed tables hold rows of: feed, file_date, data_source, table_rows."""
    found = None
    for name, spec in PROCESSED_TABLES.items():
        part = lake.read(spec).select(F.lit(name).alias("feed"), "file_date", "data_source")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("feed", "file_date", "data_source").agg(F.count(F.lit(1)).alias("table_rows"))


def _run_side_by_side(steps: dict, file_date: str) -> dict[str, str]:
    """Run independent steps from concurrent threads; a rejected merge is recorded
    for its step, any other error is raised once all steps finished."""
    failed: dict[str, str] = {}
    errors = []
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        for name, future in futures.items():
            try:
                future.result()
            except DuplicateSourceKeyError as err:
                log.warning("batch %s of %s rejected: %s", file_date, name, err)
                failed[name] = str(err)
            except Exception as err:  # re-raised below, after the other steps ended
                errors.append(err)
    if errors:
        raise errors[0]
    return failed


def transform_batch(lake: Lakehouse, feeds: dict[str, DataFrame], file_date: str) -> BatchRun:
    """Derive the four presentation tables for one batch.

    race_results comes first and both standings follow it only if it succeeded;
    the scored results depend on neither and run alongside.
    """
    run = BatchRun(file_date)
    if not any(feeds_present(feeds, file_date).values()):
        return run
    run.loaded = True
    blocks = pres.race_blocks(batch_rows(feeds["results"], file_date))

    def results_then_standings() -> None:
        try:
            pres.transform_race_results(lake, file_date, blocks)
        except DuplicateSourceKeyError as err:
            log.warning("batch %s of race_results rejected: %s", file_date, err)
            run.failed["race_results"] = str(err)
            return
        run.failed.update(_run_side_by_side({
            "driver_standings": lambda: pres.transform_driver_standings(lake, file_date),
            "constructor_standings": lambda: pres.transform_constructor_standings(
                lake, file_date)}, file_date))

    run.failed.update(_run_side_by_side({
        "race_results": results_then_standings,
        "calculated_race_results": lambda: pres.transform_calculated(lake, file_date, blocks)},
        file_date))
    return run


def process_batch(lake: Lakehouse, feeds: dict[str, DataFrame], file_date: str,
                  data_source: str, races: DataFrame | None = None) -> BatchRun:
    """Ingest one batch (or only its facts of ``races``), then transform it only if ingestion succeeded."""
    run = ingest_batch(lake, feeds, file_date, data_source, races=races)
    if run.ok:
        t = transform_batch(lake, feeds, file_date)
        run.failed.update(t.failed)
    return run


def process_batches(lake: Lakehouse, feeds: dict[str, DataFrame], dates: list[str],
                    data_source: str, races: DataFrame | None = None) -> list[BatchRun]:
    """Process batches oldest first; an incomplete one is skipped as failed."""
    return [_or_incomplete(process_batch, lake, feeds, d, data_source, races) for d in sorted(dates)]


def all_tables() -> list[TableSpec]:
    return list(PROCESSED_TABLES.values()) + list(pres.PRESENTATION_TABLES.values())


def table_counts(lake: Lakehouse) -> DataFrame:
    """Rows per processed and presentation table."""
    return count_rows(lake, all_tables())


def weekly_windows(start: datetime, end: datetime, interval: timedelta) -> list[str]:
    """End dates ('yyyy-MM-dd') of the consecutive windows from start to end."""
    labels, t = [], start
    while t + interval <= end:
        t = t + interval
        labels.append(t.astimezone(timezone.utc).strftime("%Y-%m-%d"))
    return labels


BACKFILL_LOG = TableSpec(
    "backfill_log", "pipeline",
    T.StructType([T.StructField("window_end", T.StringType()),
                  T.StructField("loaded", T.BooleanType()),
                  T.StructField("results_rows", T.LongType()),
                  T.StructField("race_results_rows", T.LongType()),
                  T.StructField("calculated_rows", T.LongType())]))


def weekly_backfill(lake: Lakehouse, feeds: dict[str, DataFrame], start: datetime,
                    end: datetime, interval: timedelta, data_source: str) -> DataFrame:
    """Apply one batch per window, oldest first, skipping windows without a batch.

    Each finished window is appended to a progress log in the lakehouse; a rerun
    skips the windows already logged. A window that failed before its log entry is
    repeated as the same named load, so none of its merges applies twice. Returns the log.
    """
    spark = lake.spark
    done = set()
    if lake.exists(BACKFILL_LOG):
        done = {r.window_end for r in lake.read(BACKFILL_LOG).select("window_end").collect()}
    for label in weekly_windows(start, end, interval):
        if label in done:
            continue
        run = _or_incomplete(process_batch, lake.for_load(f"backfill-{label}"), feeds, label, data_source)
        counts = {r.table_name: r.table_rows for r in count_rows(
            lake, [PROCESSED_TABLES["results"], pres.RACE_RESULTS,
                   pres.CALCULATED_RACE_RESULTS]).collect()}
        row = spark.createDataFrame(
            [(label, run.loaded, counts["results"], counts["race_results"],
              counts["calculated_race_results"])], BACKFILL_LOG.schema)
        lake.append(BACKFILL_LOG, row)
    return lake.read(BACKFILL_LOG)


def full_reload(lake: Lakehouse, feeds: dict[str, DataFrame], data_source: str,
                catalog_prefix: str | None = None) -> Lakehouse:
    """Rebuild every processed and presentation table from all batches.

    The layers are reset by starting a new, empty generation of the lakehouse
    (earlier generations stay untouched on storage); every batch date in the feeds
    is then processed oldest first. With ``catalog_prefix``, the processed and
    presentation namespaces are dropped with their tables, recreated empty and,
    after the rebuild, hold the new tables. Returns the rebuilt lakehouse.
    """
    fresh = lake.next_generation()
    if catalog_prefix:
        drop_layers(lake.spark, catalog_prefix)
        create_layers(lake.spark, catalog_prefix, f"{fresh.root}/g{fresh.generation}")
    process_batches(fresh, feeds, batch_dates(*feeds.values()), data_source)
    if catalog_prefix:
        register_layers(fresh, catalog_prefix)
    return fresh


def register_layers(lake: Lakehouse, prefix: str) -> list[str]:
    """Register the lakehouse's processed and presentation tables in the catalog."""
    create_layers(lake.spark, prefix, f"{lake.root}/g{lake.generation}")
    names = register_tables(lake.spark, prefix, "processed",
                            [(lake, t) for t in PROCESSED_TABLES.values()])
    names += register_tables(lake.spark, prefix, "presentation",
                             [(lake, t) for t in pres.PRESENTATION_TABLES.values()])
    return names
