"""Ready-to-run jobs over a feed store.

Each job takes a session and the folder of a feed store (one Parquet table per
raw feed, every row stamped with its batch ``file_date``) and returns a
DataFrame. Jobs that write tables build them in a fresh lakehouse under the
session's shared storage root (``spark.checkpoint.dir``). Jobs that analyse "the
processed tables after all batches" run the whole incremental pipeline first;
that build is shared by the jobs of one session over the same feed store.
"""

from __future__ import annotations

import hashlib
import threading
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators import merge as merges
from pitwall.operators.tables import Lakehouse, TableSpec, id_block
from pitwall.plans import analysis, pipeline
from pitwall.plans import presentation as pres
from pitwall.plans.ingestion import (PROCESSED_LAP_TIMES_SQL, PROCESSED_PIT_STOPS_SQL,
                                     PROCESSED_QUALIFYING_SQL, PROCESSED_RESULTS_SQL,
                                     PROCESSED_TABLES, dedup_results as dedup_all,
                                     load_feed_batch, read_processed)
from pitwall.session import files_state, fresh_folder
from pitwall.sources.feeds import FEEDS, batch_dates, batch_rows, read_feed, read_feeds

DATA_SOURCE = "racing-feed"

# The weekly schedule: 168-hour windows from 2021-03-14 22:00 to 2021-04-25 22:00 UTC.
SCHEDULE_START = datetime(2021, 3, 14, 22, 0, tzinfo=timezone.utc)
SCHEDULE_END = datetime(2021, 4, 25, 22, 0, tzinfo=timezone.utc)
SCHEDULE_INTERVAL = timedelta(hours=168)

# Builds by session, store and plan, each with the state of the feeds' files it was made from.
_built: dict[tuple, tuple[list, Lakehouse]] = {}
_building: dict[tuple, threading.Lock] = {}
_lock = threading.Lock()


def new_lakehouse(spark: SparkSession, purpose: str) -> Lakehouse:
    return Lakehouse(spark, fresh_folder(spark, purpose))


# What each build plan loads: the processed tables after every batch, oldest first.
# A query builds only the plan that holds its inputs.
_PLAN_OF = {"results": "results", "pit_stops": "pit_stops", "lap_times": "lap_times",
            "qualifying": "qualifying", "circuits": "dimensions", "races": "dimensions",
            "constructors": "dimensions", "drivers": "dimensions",
            "calculated_race_results": "scored", "race_results": "presentation",
            "driver_standings": "presentation", "constructor_standings": "presentation"}


# The feeds that the presentation tables and the scored results are made of. Others may lack a
# batch, or have it rejected, without any effect on them.
_SCORED_FEEDS = ("races", "constructors", "drivers", "results")
_PRESENTATION_FEEDS = ("circuits", *_SCORED_FEEDS)


def _run_plan(lake: Lakehouse, feeds: dict[str, DataFrame], plan: str) -> None:
    if plan in ("results", "pit_stops", "lap_times", "qualifying"):
        for d in batch_dates(feeds[plan]):
            try:
                load_feed_batch(lake, feeds[plan], plan, d, DATA_SOURCE)
            except merges.DuplicateSourceKeyError:
                pass  # that batch is rejected and changes nothing
    elif plan == "dimensions":
        for name in ("circuits", "races", "constructors", "drivers"):
            load_feed_batch(lake, feeds[name], name, batch_dates(feeds[name])[-1], DATA_SOURCE)
    elif plan == "scored":
        used = {name: feeds[name] for name in _SCORED_FEEDS}
        for d in batch_dates(*used.values()):
            try:
                if pipeline.ingest_batch(lake, used, d, DATA_SOURCE, names=_SCORED_FEEDS).ok:
                    pres.transform_calculated(lake, d, pres.race_blocks(batch_rows(feeds["results"], d)))
            except (merges.DuplicateSourceKeyError, pipeline.PartialBatchError):
                pass  # that batch is rejected or incomplete; later ones still apply
    elif plan == "presentation":
        used = {name: feeds[name] for name in _PRESENTATION_FEEDS}
        for d in batch_dates(*used.values()):
            try:
                if pipeline.ingest_batch(lake, used, d, DATA_SOURCE, names=_PRESENTATION_FEEDS).ok:
                    pipeline.transform_batch(lake, used, d)
            except pipeline.PartialBatchError:
                pass  # later batches still apply
    else:
        pipeline.process_batches(lake, feeds, batch_dates(*feeds.values()), DATA_SOURCE)


def loaded_lakehouse(spark: SparkSession, store: str, table: str = "all") -> Lakehouse:
    """A lakehouse holding ``table`` as it is after processing every batch of the
    store, oldest first; ``table`` "all" stands for every table. A build is shared
    within a session until the store's files change."""
    plan = _PLAN_OF.get(table, "all")
    key = (spark.sparkContext.applicationId, store.rstrip("/"), plan)
    with _lock:
        building = _building.setdefault(key, threading.Lock())
    with building:
        state = [files_state(spark, f"{store.rstrip('/')}/{name}.parquet") for name in FEEDS]
        if key not in _built or _built[key][0] != state:
            lake = new_lakehouse(spark, f"lakehouse-{plan}")
            _run_plan(lake, read_feeds(spark, store), plan)
            _built[key] = (state, lake)
        return _built[key][1]


def forget_builds() -> None:
    """Drop the remembered lakehouse builds, so the next job rebuilds its inputs."""
    with _lock:
        _built.clear()


def processed(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A processed or presentation table after every batch of the store."""
    lake = loaded_lakehouse(spark, store, name)
    if name in PROCESSED_TABLES:
        return read_processed(lake, name)
    return lake.read(pres.PRESENTATION_TABLES[name])


def _latest(feed: DataFrame) -> str:
    return batch_dates(feed)[-1]


# -- ingestion ---------------------------------------------------------------

def _ingest_dimension(spark: SparkSession, store: str, name: str) -> DataFrame:
    feed = read_feed(spark, store, name)
    lake = new_lakehouse(spark, f"ingest-{name}")
    load_feed_batch(lake, feed, name, _latest(feed), DATA_SOURCE)
    return read_processed(lake, name)


def _ingest_fact(spark: SparkSession, store: str, name: str) -> DataFrame:
    feed = read_feed(spark, store, name)
    lake = new_lakehouse(spark, f"ingest-{name}")
    for d in batch_dates(feed):
        try:
            load_feed_batch(lake, feed, name, d, DATA_SOURCE)
        except merges.DuplicateSourceKeyError:
            pass  # that batch is rejected and changes nothing; later batches still apply
    return read_processed(lake, name)


def ingest_circuits(spark: SparkSession, store: str) -> DataFrame:
    return _ingest_dimension(spark, store, "circuits")


def ingest_races(spark: SparkSession, store: str) -> DataFrame:
    return _ingest_dimension(spark, store, "races")


def ingest_constructors(spark: SparkSession, store: str) -> DataFrame:
    return _ingest_dimension(spark, store, "constructors")


def ingest_drivers(spark: SparkSession, store: str) -> DataFrame:
    return _ingest_dimension(spark, store, "drivers")


def ingest_results(spark: SparkSession, store: str) -> DataFrame:
    return _ingest_fact(spark, store, "results")


def ingest_pit_stops(spark: SparkSession, store: str) -> DataFrame:
    return _ingest_fact(spark, store, "pit_stops")


def ingest_lap_times(spark: SparkSession, store: str) -> DataFrame:
    return _ingest_fact(spark, store, "lap_times")


def ingest_qualifying(spark: SparkSession, store: str) -> DataFrame:
    return _ingest_fact(spark, store, "qualifying")


def dedup_results(spark: SparkSession, store: str) -> DataFrame:
    return dedup_all(read_feed(spark, store, "results"))


# -- generic table operators on the results feed --------------------------------

def _raw_results_table() -> TableSpec:
    return TableSpec("results_by_race", "scratch", FEEDS["results"].stored_schema,
                     partition="raceId")


def _first_and_last(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    feed = read_feed(spark, store, "results")
    dates = batch_dates(feed)
    first = feed.where(F.col("file_date") == dates[0])
    last = feed.where(F.col("file_date") == dates[-1])
    return first, last


def _results_by_block(schema: T.StructType) -> TableSpec:
    """The results feed stored in range blocks of raceId."""
    return TableSpec("results_by_race", "scratch", schema, partition="race_block",
                     derive=id_block("raceId"))


def upsert_all_columns(spark: SparkSession, store: str) -> DataFrame:
    first, last = _first_and_last(spark, store)
    lake = new_lakehouse(spark, "upsert")
    spec = _results_by_block(FEEDS["results"].stored_schema)
    lake.overwrite_partitions(spec, first.distinct())
    merges.upsert(lake, spec, last.distinct(), ["resultId", "raceId"])
    return lake.read(spec)


def upsert_selected_columns(spark: SparkSession, store: str) -> DataFrame:
    first, last = _first_and_last(spark, store)
    schema = T.StructType(FEEDS["results"].stored_schema.fields
                          + [T.StructField("updated_date", T.TimestampType())])
    spec = _results_by_block(schema)
    lake = new_lakehouse(spark, "merge")
    lake.overwrite_partitions(
        spec, first.distinct().withColumn("updated_date", F.lit(None).cast("timestamp")))
    merges.merge_update(lake, spec, last.distinct(), ["resultId", "raceId"],
                        ["position", "positionText", "points"], updated_col="updated_date")
    return lake.read(spec)


def overwrite_partitions(spark: SparkSession, store: str) -> DataFrame:
    first, last = _first_and_last(spark, store)
    lake = new_lakehouse(spark, "overwrite")
    spec = _raw_results_table()
    lake.overwrite_partitions(spec, first)
    lake.overwrite_partitions(spec, last)
    return lake.read(spec)


# -- presentation ----------------------------------------------------------------

def race_results(spark: SparkSession, store: str) -> DataFrame:
    return processed(spark, store, "race_results")


def driver_standings(spark: SparkSession, store: str) -> DataFrame:
    return processed(spark, store, "driver_standings")


def constructor_standings(spark: SparkSession, store: str) -> DataFrame:
    return processed(spark, store, "constructor_standings")


def calculated_race_results(spark: SparkSession, store: str) -> DataFrame:
    return processed(spark, store, "calculated_race_results")


def presentation_drift(spark: SparkSession, store: str) -> DataFrame:
    lake = loaded_lakehouse(spark, store, "race_results")
    rebuilt = pres.joined_race_results(*(read_processed(lake, name) for name in
                                         ("results", "races", "circuits", "drivers", "constructors")))
    return pres.presentation_drift(lake.read(pres.RACE_RESULTS), rebuilt)


def affected_seasons(spark: SparkSession, store: str) -> DataFrame:
    latest = _latest(read_feed(spark, store, "results"))
    return pres.affected_rows(processed(spark, store, "race_results"), latest)


# -- analysis --------------------------------------------------------------------

def _scored(spark: SparkSession, store: str) -> DataFrame:
    return processed(spark, store, "calculated_race_results")


def dominant_drivers(spark: SparkSession, store: str) -> DataFrame:
    return analysis.dominance(_scored(spark, store), "driver_name", 50)


def dominant_drivers_2011_2020(spark: SparkSession, store: str) -> DataFrame:
    return analysis.dominance(_scored(spark, store), "driver_name", 50, (2011, 2020))


def dominant_drivers_2001_2010(spark: SparkSession, store: str) -> DataFrame:
    return analysis.dominance(_scored(spark, store), "driver_name", 50, (2001, 2010))


def dominant_teams(spark: SparkSession, store: str) -> DataFrame:
    return analysis.dominance(_scored(spark, store), "team_name", 100)


def dominant_teams_2011_2020(spark: SparkSession, store: str) -> DataFrame:
    return analysis.dominance(_scored(spark, store), "team_name", 100, (2011, 2020))


def dominant_teams_2001_2010(spark: SparkSession, store: str) -> DataFrame:
    return analysis.dominance(_scored(spark, store), "team_name", 100, (2001, 2010))


def ranked_drivers(spark: SparkSession, store: str) -> DataFrame:
    return analysis.ranked_dominance(_scored(spark, store), "driver_name", 50, "driver_rank")


def ranked_teams(spark: SparkSession, store: str) -> DataFrame:
    return analysis.ranked_dominance(_scored(spark, store), "team_name", 100, "team_rank")


def top_driver_trend(spark: SparkSession, store: str) -> DataFrame:
    return analysis.dominance_trend(_scored(spark, store), "driver_name", 50, 10,
                                    "driver_rank")


def top_team_trend(spark: SparkSession, store: str) -> DataFrame:
    return analysis.dominance_trend(_scored(spark, store), "team_name", 100, 5, "team_rank")


# -- pipelines -------------------------------------------------------------------

def ingest_batch(spark: SparkSession, store: str) -> DataFrame:
    """The latest batch ingested after every earlier one: rows read from each feed
    and rows of each processed table afterwards."""
    feeds = read_feeds(spark, store)
    target = batch_dates(*feeds.values())[-1]
    lake = loaded_lakehouse(spark, store)
    read = None
    for name, feed in feeds.items():
        part = (feed.where(F.col("file_date") == target).agg(F.count(F.lit(1)).alias("rows_read"))
                .select(F.lit(name).alias("feed"), "rows_read"))
        read = part if read is None else read.unionByName(part)
    tables = pipeline.count_rows(lake, list(PROCESSED_TABLES.values())) \
        .withColumnRenamed("table_name", "feed")
    return read.join(tables, "feed").select("feed", "rows_read", "table_rows")


def transform_batch(spark: SparkSession, store: str) -> DataFrame:
    """Presentation tables after the latest batch was transformed (every earlier
    batch processed first, oldest first)."""
    lake = loaded_lakehouse(spark, store, "race_results")
    return pipeline.count_rows(lake, list(pres.PRESENTATION_TABLES.values()))


def process_batch(spark: SparkSession, store: str) -> DataFrame:
    """All twelve tables after the latest batch was processed end to end (every
    earlier batch processed first, oldest first)."""
    return pipeline.table_counts(loaded_lakehouse(spark, store))


def weekly_backfill(spark: SparkSession, store: str) -> DataFrame:
    feeds = read_feeds(spark, store)
    lake = new_lakehouse(spark, "backfill")
    return pipeline.weekly_backfill(lake, feeds, SCHEDULE_START, SCHEDULE_END,
                                    SCHEDULE_INTERVAL, DATA_SOURCE)


def catalog_prefix(store: str) -> str:
    """The prefix of the catalog namespaces that hold a store's layers."""
    return "pitwall_" + hashlib.sha256(store.rstrip("/").encode()).hexdigest()[:12]


def full_reload(spark: SparkSession, store: str) -> DataFrame:
    """Drop the store's processed and presentation namespaces with all their tables, if it was
    loaded before, and rebuild them from every batch."""
    feeds = read_feeds(spark, store)
    lake = new_lakehouse(spark, "reload")
    prefix = catalog_prefix(store)
    pipeline.full_reload(lake, feeds, DATA_SOURCE, catalog_prefix=prefix)
    # Counted through the catalog tables the reload registered.
    counts = None
    for layer, tables in (("processed", PROCESSED_TABLES), ("presentation",
                                                          pres.PRESENTATION_TABLES)):
        for name in tables:
            part = (spark.table(f"{prefix}_{layer}.{name}").groupBy().count()
                    .select(F.lit(name).alias("table_name"),
                            F.col("count").alias("table_rows")))
            counts = part if counts is None else counts.unionByName(part)
    return counts


def replay_batch(spark: SparkSession, store: str, file_date: str = "2021-03-28") -> DataFrame:
    feed = read_feed(spark, store, "results")
    lake = new_lakehouse(spark, "replay")
    for d in batch_dates(feed) + [file_date]:
        load_feed_batch(lake, feed, "results", d, DATA_SOURCE)
    return read_processed(lake, "results")


def rollback_batch(spark: SparkSession, store: str, file_date: str | None = None) -> DataFrame:
    """Driver standings after one batch, by default the latest, was taken back."""
    from pitwall.plans.rollback import rollback_batch as roll_back
    feeds = read_feeds(spark, store)
    file_date = file_date or batch_dates(*feeds.values())[-1]
    return roll_back(loaded_lakehouse(spark, store), feeds, file_date, DATA_SOURCE).read(pres.DRIVER_STANDINGS)


# -- audits ----------------------------------------------------------------------

def audit_rows_per_race(spark: SparkSession, store: str) -> DataFrame:
    results = processed(spark, store, "results")
    return (results.groupBy("race_id").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.col("race_id").desc()))


def audit_duplicate_keys(spark: SparkSession, store: str) -> DataFrame:
    results = processed(spark, store, "results")
    return (results.groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .orderBy(F.col("race_id").asc(), F.col("driver_id").desc()))


def audit_merge_counts(spark: SparkSession, store: str) -> DataFrame:
    """Rows the latest batch staged for the scored-results merge and rows of that
    table afterwards. Transforming a batch leaves the processed tables as its
    ingestion wrote them, so the staged rows are read from the built lakehouse."""
    lake = loaded_lakehouse(spark, store, "calculated_race_results")
    latest = batch_dates(*read_feeds(spark, store).values())[-1]
    staged = pres.calculated_source(lake, latest).agg(F.count(F.lit(1)).alias("staged_rows"))
    table = lake.read(pres.CALCULATED_RACE_RESULTS).agg(F.count(F.lit(1)).alias("table_rows"))
    # Two single-row counts side by side in one row.
    both = staged.unionByName(table, allowMissingColumns=True)
    return both.agg(F.max("staged_rows").alias("staged_rows"),
                    F.max("table_rows").alias("table_rows"))


# -- table operators through the catalog -----------------------------------------

def reload_partitions(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.operators.catalog_tables import drop_partitions_and_append
    from pitwall.sources.catalog import create_layers, namespace

    first, last = _first_and_last(spark, store)
    root = fresh_folder(spark, "reload-partitions")
    prefix = "pitwall_" + root.rsplit("-", 1)[-1]
    create_layers(spark, prefix, root)
    table = f"{namespace(prefix, 'processed')}.results_by_race"
    cols = FEEDS["results"].stored_schema.names
    (first.hint("rebalance", "raceId").write.mode("overwrite").format("parquet").partitionBy("raceId")
     .saveAsTable(table))
    drop_partitions_and_append(spark, table, last, "raceId")
    return spark.table(table).select(cols)


# -- audits of feeds and processed tables ----------------------------------------

def validate_feeds(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.audits import validate_feeds as validate
    return validate(read_feeds(spark, store))


def batch_change_report(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.changes import batch_change_report as report
    return report(read_feeds(spark, store))


def quarantine_bad_results(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.audits import flag_missing_required
    feed = read_feed(spark, store, "results")
    flagged = flag_missing_required(feed, FEEDS["results"].required)
    lake = new_lakehouse(spark, "quarantine")
    schema = T.StructType(feed.schema.fields + [T.StructField("reason", T.StringType())])
    bad = TableSpec("results_quarantine", "quarantine", schema)
    good = TableSpec("results_loadable", "quarantine", schema)
    lake.replace(bad, flagged.where(F.col("quarantined")))
    lake.replace(good, flagged.where(~F.col("quarantined")))
    both = lake.read(good).unionByName(lake.read(bad))
    return both.select(*FEEDS["results"].stored_schema.names,
                       F.col("reason").isNotNull().alias("quarantined"), "reason")


def orphan_results(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.audits import orphan_results as orphans
    return orphans(*(processed(spark, store, n) for n in
                     ("results", "races", "circuits", "drivers", "constructors")))


def namesake_drivers(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.audits import namesake_drivers as namesakes
    feed = read_feed(spark, store, "drivers")
    return namesakes(feed.where(F.col("file_date") == _latest(feed)))


def _history(spark: SparkSession, store: str, name: str) -> DataFrame:
    from pitwall.operators.history import snapshot_history
    spec = FEEDS[name]
    key, attrs = spec.columns[0], spec.columns[1:]
    hist = snapshot_history(read_feed(spark, store, name), key, attrs)
    lake = new_lakehouse(spark, f"{name}-history")
    table = TableSpec(f"{name}_history", "history", hist.schema)
    lake.replace(table, hist)
    return lake.read(table)


def driver_history(spark: SparkSession, store: str) -> DataFrame:
    return _history(spark, store, "drivers")


def constructor_history(spark: SparkSession, store: str) -> DataFrame:
    return _history(spark, store, "constructors")


def result_corrections(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.audits import result_corrections as corrections
    return corrections(read_feed(spark, store, "results"))


def late_fact_rows(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.audits import late_fact_rows as late
    return late(read_feeds(spark, store, ("results", "pit_stops", "lap_times", "qualifying")))


def race_batch_windows(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.audits import race_batch_windows as windows
    races = read_feed(spark, store, "races")
    latest = races.where(F.col("file_date") == _latest(races))
    return windows(latest, read_feed(spark, store, "results"), SCHEDULE_START, SCHEDULE_END,
                   SCHEDULE_INTERVAL)


# -- driver and team statistics --------------------------------------------------

def _tables(spark: SparkSession, store: str, *names: str) -> list[DataFrame]:
    return [processed(spark, store, n) for n in names]


def win_rate_by_grid(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.careers import win_rate_by_grid as by_grid
    return by_grid(*_tables(spark, store, "results"))


def driver_career_summary(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.careers import driver_career_summary as summary
    return summary(*_tables(spark, store, "results", "qualifying", "races", "drivers"))


def constructor_career_summary(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.careers import constructor_career_summary as summary
    return summary(*_tables(spark, store, "results", "qualifying", "races", "constructors"))


def season_standings_by_driver_id(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.careers import season_standings_by_driver_id as by_id
    return by_id(*_tables(spark, store, "results", "races"))


def championship_progression(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.careers import championship_progression as progression
    return progression(*_tables(spark, store, "results", "races"))


def qualifying_vs_finish(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.careers import qualifying_vs_finish as q_vs_f
    return q_vs_f(*_tables(spark, store, "results", "qualifying", "races"))


def teammate_head_to_head(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.careers import teammate_head_to_head as h2h
    return h2h(*_tables(spark, store, "results", "races"))


# -- laps and pit stops ----------------------------------------------------------

def fastest_laps_per_race(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.laps import fastest_laps_per_race as fastest
    return fastest(*_tables(spark, store, "lap_times"))


def lap_time_stats(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.laps import lap_time_stats as stats
    return stats(*_tables(spark, store, "lap_times"))


def laps_led(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.laps import laps_led as led
    return led(*_tables(spark, store, "lap_times"))


def position_changes(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.laps import position_changes as changes
    return changes(*_tables(spark, store, "lap_times"))


def pit_stop_summary(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.laps import pit_stop_summary as summary
    return summary(*_tables(spark, store, "pit_stops"))


def stint_pace(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.laps import stint_pace as pace
    return pace(*_tables(spark, store, "lap_times", "pit_stops"))


def pit_stop_ranking(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.laps import pit_stop_ranking as ranking
    return ranking(*_tables(spark, store, "pit_stops", "results", "races", "constructors"))


def race_trace(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.strategy import race_trace as trace
    return trace(*_tables(spark, store, "lap_times"))


def safety_car_periods(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.strategy import safety_car_periods as periods
    return periods(*_tables(spark, store, "lap_times"))


def circuit_lap_records(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.laps import circuit_lap_records as records
    return records(*_tables(spark, store, "lap_times", "races", "circuits"))


def slow_lap_outliers(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.laps import slow_lap_outliers as outliers
    return outliers(*_tables(spark, store, "lap_times"))


def approx_lap_time_quantiles(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.laps import approx_lap_time_quantiles as quantiles
    return quantiles(*_tables(spark, store, "lap_times"))


def approx_frequent_drivers(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.laps import frequent_drivers
    return frequent_drivers(*_tables(spark, store, "lap_times"), support=0.01)


def approx_distinct_drivers_per_season(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.laps import approx_distinct_drivers_per_season as distinct_drivers
    return distinct_drivers(*_tables(spark, store, "results", "races"))


def sample_lap_times(spark: SparkSession, store: str, seed: int = 7) -> DataFrame:
    from pitwall.plans.laps import sample_laps
    laps, races = _tables(spark, store, "lap_times", "races")
    return sample_laps(laps, races, 0.01, seed)


# -- SQL stating the results (DuckDB, over the feed tables as views) ---------------

_FIRST_LAST = """WITH t AS (SELECT * FROM results WHERE file_date = (SELECT min(file_date) FROM results)),
i AS (SELECT * FROM results WHERE file_date = (SELECT max(file_date) FROM results))"""

# Earliest batch upserted with the latest, key (resultId, raceId).
UPSERT_ALL_COLUMNS_SQL = """WITH t AS (SELECT DISTINCT * FROM results
           WHERE file_date = (SELECT min(file_date) FROM results)),
s AS (SELECT DISTINCT * FROM results WHERE file_date = (SELECT max(file_date) FROM results))
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.resultId = t.resultId
                                                   AND s.raceId = t.raceId)
UNION ALL SELECT * FROM s
"""

# Earliest batch with the latest batch's race partitions replaced (null is a partition).
OVERWRITE_PARTITIONS_SQL = _FIRST_LAST + """
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.raceId IS NOT DISTINCT FROM t.raceId)
UNION ALL SELECT * FROM i
"""

# Earliest batch with the latest batch's named races dropped, then the latest appended.
RELOAD_PARTITIONS_SQL = _FIRST_LAST + """
SELECT * FROM t WHERE t.raceId IS NULL
   OR t.raceId NOT IN (SELECT raceId FROM i WHERE raceId IS NOT NULL)
UNION ALL SELECT * FROM i
"""

# Row count per race of the processed results.
AUDIT_ROWS_PER_RACE_SQL = f"""
SELECT race_id, count(*) AS row_count FROM ({PROCESSED_RESULTS_SQL}) GROUP BY race_id
"""

# Race and driver pairs stored more than once in the processed results.
AUDIT_DUPLICATE_KEYS_SQL = f"""
SELECT race_id, driver_id, count(*) AS row_count FROM ({PROCESSED_RESULTS_SQL})
GROUP BY race_id, driver_id HAVING count(*) > 1
"""


def _ingest_batch_sql() -> str:
    latest = ("(SELECT max(file_date) FROM (" + " UNION ALL ".join(
        f"SELECT file_date FROM {n}" for n in FEEDS) + "))")
    facts = {"results": PROCESSED_RESULTS_SQL, "pit_stops": PROCESSED_PIT_STOPS_SQL,
             "lap_times": PROCESSED_LAP_TIMES_SQL, "qualifying": PROCESSED_QUALIFYING_SQL}
    parts = []
    for name in FEEDS:
        read = f"(SELECT count(*) FROM {name} WHERE file_date = {latest})"
        table = f"(SELECT count(*) FROM ({facts[name]}))" if name in facts else read
        parts.append(f"SELECT '{name}' AS feed, {read} AS rows_read, {table} AS table_rows")
    return "\nUNION ALL\n".join(parts)


# Rows read from the latest batch and rows of each processed table afterwards.
INGEST_BATCH_SQL = _ingest_batch_sql()


# -- graphs ----------------------------------------------------------------------

def teammate_components(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.careers import teammate_components as components
    return components(*_tables(spark, store, "results"))


def driver_dominance_pagerank(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.careers import driver_dominance_pagerank as pagerank
    return pagerank(*_tables(spark, store, "results"))


# -- models ----------------------------------------------------------------------

def points_finish_model(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.models import points_finish_model as model
    return model(*_tables(spark, store, "results", "races", "qualifying"))


def race_strength_model(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.careers import race_strength_model as strengths
    return strengths(*_tables(spark, store, "results", "races"))


def lap_time_forecast(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.models import lap_time_forecast as forecast
    return forecast(*_tables(spark, store, "lap_times", "pit_stops", "results", "races"))


# -- championships over time -----------------------------------------------------

def season_rank_changes(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.seasons import season_rank_changes as rank_changes
    return rank_changes(*_tables(spark, store, "results", "races"))


def standings_restatements(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.seasons import standings_restatements as restatements
    return restatements(read_feed(spark, store, "results"), processed(spark, store, "races"))


def driver_car_split(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.seasons import driver_car_split as split
    return split(*_tables(spark, store, "results", "races"))


def champions_by_points_system(spark: SparkSession, store: str) -> DataFrame:
    from pitwall.plans.seasons import champions_by_points_system as champions
    return champions(*_tables(spark, store, "results", "races"))


# -- race entries ------------------------------------------------------------------

def prerace_features(spark: SparkSession, store: str) -> DataFrame:
    """Write the training table of what was known before each race, and read it."""
    from pitwall.plans.entries import prerace_features as features
    known = features(*_tables(spark, store, "results", "races"))
    lake = new_lakehouse(spark, "prerace-features")
    table = TableSpec("prerace_features", "features", known.schema, partition="race_year")
    lake.replace(table, known)
    return lake.read(table)


def race_reports(spark: SparkSession, store: str) -> DataFrame:
    """Write one JSON document per race, and read the documents."""
    from pitwall.plans.entries import race_reports as reports
    documents = reports({name: processed(spark, store, name) for name in FEEDS})
    folder = f"{fresh_folder(spark, 'race-reports')}/reports"
    documents.write.json(folder)
    return spark.read.schema(documents.schema).json(folder)
