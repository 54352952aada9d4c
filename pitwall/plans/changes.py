"""What each batch changes in the processed tables, found from the feeds alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.ingestion import dedup_results
from pitwall.sources.feeds import FACT_FEEDS, FEEDS, batch_dates


def accepted_batches(rows: DataFrame, key: list[str], dates: list[str]) -> list[str]:
    """The batches of a fact feed that its merges accept, oldest first.

    A merge rejects a batch that holds a stored key more than once. Which batches share such keys
    is found for all of them at once; at most one row per pair of batches reaches the driver.
    """
    twice = rows.groupBy("file_date", *key).count().where("count > 1")
    shared = (rows.join(twice.select(F.col("file_date").alias("batch"), *key), key)
              .where(F.col("file_date") < F.col("batch")).select("batch", "file_date").distinct().collect())
    accepted: list[str] = []
    for date in dates:
        if not any(s.batch == date and s.file_date in accepted for s in shared):
            accepted.append(date)
    return accepted


def table_changes(rows: DataFrame, key: list[str], accepted: list[str], snapshot: bool) -> DataFrame:
    """Keys that each accepted batch adds, changes and removes: place (from 0), added, changed, removed.

    ``rows`` are a feed's rows of all batches in processed shape. A snapshot replaces the table, so
    a key is stored until the first batch without it. Otherwise a key stays, and a batch is
    compared with the last one that held it.
    """
    places = rows.sparkSession.createDataFrame(list(enumerate(accepted)), "place int, file_date string")
    others = [c for c in rows.columns if c not in (*key, "file_date")]
    versions = (rows.join(places, "file_date").select(*key, "place", F.struct(*others).alias("values")).distinct())
    history = Window.partitionBy(*key).orderBy("place")
    last, following = F.lag("place").over(history), F.lead("place").over(history)
    known = last == F.col("place") - 1 if snapshot else last.isNotNull()
    steps = versions.select("place", F.coalesce(known, F.lit(False)).alias("known"),
                            (~F.lag("values").over(history).eqNullSafe(F.col("values"))).alias("differs"),
                            F.coalesce(following != F.col("place") + 1, F.lit(True)).alias("ends"))
    changes = steps.groupBy("place").agg(F.count_if(~F.col("known")).alias("added"),
                                         F.count_if(F.col("known") & F.col("differs")).alias("changed"))
    if not snapshot:
        return changes.withColumn("removed", F.lit(0).cast("long"))
    ended = (steps.where("ends").groupBy((F.col("place") + 1).alias("place"))
             .agg(F.count(F.lit(1)).alias("removed")).where(F.col("place") < len(accepted)))
    return changes.join(ended, "place", "full").fillna(0)


def batch_change_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Keys that each batch added, changed, removed and left as they were, per processed table.

    Batches count as loaded oldest first. One that lacks a feed isn't loaded, and a fact batch
    that its merge rejects changes nothing; their rows show every key unchanged. Rows without a
    whole key are left out, copies count once, and lineage columns aren't compared.
    """
    dates = batch_dates(*feeds.values())
    held = {name: set(batch_dates(feed)) for name, feed in feeds.items()}
    complete = [d for d in dates if all(d in found for found in held.values())]
    found = None
    for name, spec in FEEDS.items():
        feed = dedup_results(feeds[name]) if name == "results" else feeds[name]
        key = list(spec.merge_key) or [f"{name[:-1]}_id"]
        rows = feed.select(*spec.processed(feed), "file_date").na.drop(subset=key)
        accepted = accepted_batches(rows, key, complete) if name in FACT_FEEDS else complete
        dated = feed.sparkSession.createDataFrame(
            [(place, date, name) for place, date in enumerate(accepted)], "place int, file_date string, feed string")
        part = table_changes(rows, key, accepted, name not in FACT_FEEDS).join(dated, "place").drop("place")
        found = part if found is None else found.unionByName(part)
    every = found.sparkSession.createDataFrame([(d, n) for d in dates for n in FEEDS], "file_date string, feed string")
    stored = F.sum(F.col("added") - F.col("removed")).over(Window.partitionBy("feed").orderBy("file_date"))
    return (every.join(found, ["file_date", "feed"], "left").fillna(0)
            .select("file_date", "feed", "added", "changed", "removed",
                    (stored - F.col("added") - F.col("changed")).alias("unchanged")))
