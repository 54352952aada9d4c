"""Streaming views kept current as batches land.

- ``stream_live_standings``: results batches are upserted into processed
  results and every season they touch is re-aggregated in full (standings by
  driver id) and rewritten as that season's partition.
- ``stream_fastest_laps``: a running aggregate (best lap, rows seen, latest
  batch) per race over the append-only lap stream, kept in Spark's state
  store and mirrored into a table keyed by race.
- ``stream_late_arrivals``: the earliest batch seen per race is kept in a state
  table partitioned by race block; each micro-batch first reduces its rows to
  counts per (feed, race, batch), so a hot race never travels as one group,
  reads only the state of its races' blocks, then emits its late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.merge import touched_partitions, upsert
from pitwall.operators.tables import Lakehouse, TableSpec, race_block
from pitwall.plans.careers import season_standings_by_driver_id
from pitwall.plans.ingestion import load_fact, read_processed
from pitwall.streaming.batches import _tolerant, feed_stream, run_dated_batches

STANDINGS_BY_ID = TableSpec(
    "season_standings_by_driver_id", "presentation",
    T.StructType([T.StructField("race_year", T.IntegerType()),
                  T.StructField("driver_id", T.LongType()),
                  T.StructField("total_points", T.DoubleType()),
                  T.StructField("wins", T.LongType()),
                  T.StructField("rank", T.IntegerType())]),
    partition="race_year")


def stream_live_standings(lake: Lakehouse, landing: str, checkpoint: str,
                          data_source: str) -> None:
    """Keep season standings by driver id current as results batches land.

    Processed races must already hold the race calendar.
    """
    races = read_processed(lake, "races").select("race_id", "race_year")

    def apply(lake: Lakehouse, rows: DataFrame, d: str) -> None:
        load_fact(lake, rows, "results", d, data_source)
        touched = (rows.select(F.col("raceId").alias("race_id")).distinct()
                   .join(races, "race_id").select(F.col("race_year").alias("__season"))
                   .distinct())
        # A season without a year is a season too: match seasons null-safely.
        season_races = races.join(touched, races["race_year"].eqNullSafe(touched["__season"]),
                                  "left_semi")
        results = read_processed(lake, "results").join(season_races.select("race_id"),
                                                       "race_id", "left_semi")
        fresh = season_standings_by_driver_id(results, season_races)
        lake.overwrite_partitions(STANDINGS_BY_ID, fresh)

    run_dated_batches(lake, "live_standings", feed_stream(lake.spark, landing, "results"),
                      checkpoint, _tolerant(apply))


FASTEST_LAPS = TableSpec(
    "stream_fastest_laps", "presentation",
    T.StructType([T.StructField("race_id", T.LongType()),
                  T.StructField("best_ms", T.IntegerType()),
                  T.StructField("laps_seen", T.LongType()),
                  T.StructField("last_file_date", T.StringType())]),
    partition="race_block", derive=race_block)


def stream_fastest_laps(lake: Lakehouse, landing: str, checkpoint: str) -> None:
    """Running best lap per race over every delivered lap row (corrections do not
    retract earlier values)."""
    laps = feed_stream(lake.spark, landing, "lap_times").where(F.col("raceId").isNotNull())
    running = laps.groupBy(F.col("raceId").alias("race_id")).agg(
        F.min("milliseconds").alias("best_ms"), F.count(F.lit(1)).alias("laps_seen"),
        F.max("file_date").alias("last_file_date"))

    def mirror(updated: DataFrame, epoch: int) -> None:
        upsert(lake, FASTEST_LAPS, updated, ["race_id"])

    query = (running.writeStream.outputMode("update").foreachBatch(mirror)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


FIRST_BATCH = TableSpec(
    "race_first_batch", "streams",
    T.StructType([T.StructField("race_id", T.LongType()),
                  T.StructField("first_file_date", T.StringType())]),
    partition="race_block", derive=race_block)

LATE_ROWS = TableSpec(
    "late_fact_rows", "streams",
    T.StructType([T.StructField("feed", T.StringType()),
                  T.StructField("race_id", T.LongType()),
                  T.StructField("file_date", T.StringType()),
                  T.StructField("first_file_date", T.StringType()),
                  T.StructField("late_rows", T.LongType()),
                  T.StructField("load", T.StringType())]),
    partition="load")

FACT_STREAMS = ("results", "pit_stops", "lap_times", "qualifying")


def stream_late_arrivals(lake: Lakehouse, landing: str, checkpoint: str) -> None:
    """Report, batch by batch, fact rows arriving after their race's first facts."""
    spark = lake.spark
    union = None
    for name in FACT_STREAMS:
        s = feed_stream(spark, landing, name).select(
            F.lit(name).alias("feed"), F.col("raceId").alias("race_id"), "file_date")
        union = s if union is None else union.unionByName(s)
    union = union.where(F.col("race_id").isNotNull())

    def apply(lake: Lakehouse, rows: DataFrame, d: str) -> None:
        counts = (rows.groupBy("feed", "race_id", "file_date")
                  .agg(F.count(F.lit(1)).alias("late_rows")).persist())
        seen = lake.read(FIRST_BATCH)
        if lake.exists(FIRST_BATCH):
            # Only the state of the race blocks this batch holds is read.
            blocks = counts.select(race_block().alias(FIRST_BATCH.partition))
            seen = touched_partitions(FIRST_BATCH, blocks, lake.read_stored(FIRST_BATCH)) \
                .select(FIRST_BATCH.columns)
        known = counts.join(seen, "race_id", "left")
        late = known.where(F.col("first_file_date").isNotNull()
                           & (F.col("file_date") > F.col("first_file_date")))
        # A repeated load replaces its own rows. Races it has already noted as new carry
        # its own date, so they don't count as late.
        lake.overwrite_partitions(LATE_ROWS, late.withColumn("load", F.lit(lake.load)))
        new = (known.where(F.col("first_file_date").isNull()).select("race_id").distinct()
               .withColumn("first_file_date", F.lit(d)))
        upsert(lake, FIRST_BATCH, new, ["race_id"])
        counts.unpersist()

    run_dated_batches(lake, "late_arrivals", union, checkpoint, apply)


def late_arrivals_report(lake: Lakehouse) -> DataFrame:
    """Emitted late rows, summed per (feed, race, batch)."""
    return lake.read(LATE_ROWS).groupBy("feed", "race_id", "file_date", "first_file_date") \
        .agg(F.sum("late_rows").alias("late_rows"))
