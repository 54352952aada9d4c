"""Presentation tables derived per batch.

- ``race_results``: the batch's results joined to race, circuit, driver and team
  attributes, upserted by (driver_name, race_id).
- ``driver_standings`` / ``constructor_standings``: every season the batch
  touched, recomputed in full from race_results and upserted by (name, season)
  into a table partitioned by season, so untouched seasons keep their files.
- ``calculated_race_results``: the batch's top-ten finishes scored as
  ``11 - position``, merged by (driver_id, race_id) updating only the scores.

Dimensions are read as currently loaded, i.e. as of the batch being transformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import position_score
from pitwall.operators.merge import merge_update, upsert
from pitwall.operators.ranking import rank_within
from pitwall.operators.tables import PRESENTATION, Lakehouse, TableSpec, block_of, race_block
from pitwall.plans.ingestion import PROCESSED_TABLES, read_processed

L, I, S, D, F_, TS = (T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(),
                      T.FloatType(), T.TimestampType())


def _schema(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


RACE_RESULTS = TableSpec(
    "race_results", PRESENTATION,
    _schema(("race_id", L), ("race_year", I), ("race_name", S), ("race_date", TS),
            ("circuit_location", S), ("driver_name", S), ("driver_number", I),
            ("driver_nationality", S), ("team", S), ("grid", I), ("fastest_lap", I),
            ("race_time", S), ("points", F_), ("position", I), ("file_date", S),
            ("created_date", TS)),
    partition="race_block", derive=race_block)

DRIVER_STANDINGS = TableSpec(
    "driver_standings", PRESENTATION,
    _schema(("race_year", I), ("driver_name", S), ("driver_nationality", S),
            ("total_points", D), ("wins", L), ("rank", I)),
    partition="race_year")

CONSTRUCTOR_STANDINGS = TableSpec(
    "constructor_standings", PRESENTATION,
    _schema(("race_year", I), ("team", S), ("total_points", D), ("wins", L), ("rank", I)),
    partition="race_year")

CALCULATED_RACE_RESULTS = TableSpec(
    "calculated_race_results", PRESENTATION,
    _schema(("race_year", I), ("team_name", S), ("driver_id", L), ("driver_name", S),
            ("race_id", L), ("position", I), ("points", I), ("calculated_points", I),
            ("created_date", TS), ("updated_date", TS)),
    partition="race_block", derive=race_block)

PRESENTATION_TABLES = {t.name: t for t in (RACE_RESULTS, DRIVER_STANDINGS,
                                           CONSTRUCTOR_STANDINGS, CALCULATED_RACE_RESULTS)}


def race_blocks(batch: DataFrame) -> list[int | None]:
    """The blocks of races that a batch of the results feed holds (a few values per batch)."""
    block = block_of(F.col("raceId")).alias("block")
    return [r.block for r in batch.select(block).distinct().collect()]


def batch_results(lake: Lakehouse, file_date: str, blocks: list[int | None] | None = None) -> DataFrame:
    """Processed results last written by one batch. With ``blocks``, those that the batch holds,
    only their folders are read."""
    spec = PROCESSED_TABLES["results"]
    if blocks is None or not lake.exists(spec):
        rows = read_processed(lake, "results")
    else:
        known = [b for b in blocks if b is not None]
        held = F.col(spec.partition).isin(known) if known else F.lit(False)
        rows = lake.read_stored(spec).where(
            held | F.col(spec.partition).isNull() if None in blocks else held).select(spec.columns)
    return rows.where(F.col("file_date") == F.lit(file_date))


def _growing(races: DataFrame) -> DataFrame:
    """Races to join by shuffling. Their packed files look small enough to send the table whole to
    the driver as a broadcast, but read it is many times larger, and it grows with every season."""
    return races.hint("merge")


def joined_race_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                        drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Results with race, circuit, driver and team attributes (inner joins: rows
    with an unknown race, circuit, driver or team drop out)."""
    race_info = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                             F.col("race_timestamp").alias("race_date"), "circuit_id") \
        .join(circuits.select("circuit_id", F.col("location").alias("circuit_location")),
              "circuit_id").drop("circuit_id")
    driver_info = drivers.select("driver_id", F.col("name").alias("driver_name"),
                                 F.col("number").alias("driver_number"),
                                 F.col("nationality").alias("driver_nationality"))
    team_info = constructors.select("constructor_id", F.col("name").alias("team"))
    r = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position", "file_date")
    return (r.join(_growing(race_info), "race_id").join(driver_info, "driver_id")
            .join(team_info, "constructor_id"))


def race_results_source(lake: Lakehouse, file_date: str, blocks: list[int | None] | None = None) -> DataFrame:
    joined = joined_race_results(batch_results(lake, file_date, blocks),
                                 read_processed(lake, "races"),
                                 read_processed(lake, "circuits"),
                                 read_processed(lake, "drivers"),
                                 read_processed(lake, "constructors"))
    return joined.withColumn("created_date", lake.now()).select(RACE_RESULTS.columns)


def presentation_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Race results whose number of copies differs between the stored table and one rebuilt from
    the processed tables, after renames, corrections and name clashes.

    Both are counted in one grouped sum over all columns up to the position, nulls being equal.
    Returns these columns with stored_rows and rebuilt_rows.
    """
    columns = RACE_RESULTS.columns[:RACE_RESULTS.columns.index("position") + 1]
    rows = stored.select(*columns, F.lit(1).alias("stored"), F.lit(0).alias("rebuilt")).unionByName(
        rebuilt.select(*columns, F.lit(0).alias("stored"), F.lit(1).alias("rebuilt")))
    return (rows.groupBy(*columns).agg(F.sum("stored").alias("stored_rows"), F.sum("rebuilt").alias("rebuilt_rows"))
            .where("stored_rows <> rebuilt_rows"))


def transform_race_results(lake: Lakehouse, file_date: str, blocks: list[int | None] | None = None) -> None:
    upsert(lake, RACE_RESULTS, race_results_source(lake, file_date, blocks),
           ["driver_name", "race_id"])


def touched_seasons(lake: Lakehouse, file_date: str) -> list[int]:
    """Distinct non-null seasons of the race_results rows a batch wrote (a few
    values per batch)."""
    rr = lake.read(RACE_RESULTS)
    rows = (rr.where((F.col("file_date") == F.lit(file_date)) & F.col("race_year").isNotNull())
            .select("race_year").distinct().collect())
    return sorted(r.race_year for r in rows)


def affected_rows(race_results: DataFrame, file_date: str) -> DataFrame:
    """Every race_results row of the seasons a batch touched, any batch.

    The touched seasons stay a DataFrame: a semi-join against them, which the
    optimizer broadcasts when they are small.
    """
    seasons = (race_results.where((F.col("file_date") == F.lit(file_date))
                                  & F.col("race_year").isNotNull())
               .select(F.col("race_year").alias("__season")).distinct())
    return race_results.join(seasons, race_results["race_year"] == seasons["__season"],
                             "left_semi")


def standings(rows: DataFrame, by: list[str]) -> DataFrame:
    """Season standings: total points (DOUBLE), wins and rank per season, ranked by
    points then wins, both descending, nulls last; ties share a rank."""
    agg = rows.groupBy("race_year", *by).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"))
    return rank_within(agg, ["race_year"], [("total_points", True), ("wins", True)])


def _season_rows(lake: Lakehouse, file_date: str) -> DataFrame:
    seasons = touched_seasons(lake, file_date)
    rr = lake.read(RACE_RESULTS)
    return rr.where(F.col("race_year").isin(seasons) if seasons else F.lit(False))


def transform_driver_standings(lake: Lakehouse, file_date: str) -> None:
    src = standings(_season_rows(lake, file_date), ["driver_name", "driver_nationality"])
    upsert(lake, DRIVER_STANDINGS, src.select(DRIVER_STANDINGS.columns),
           ["driver_name", "race_year"])


def transform_constructor_standings(lake: Lakehouse, file_date: str) -> None:
    src = standings(_season_rows(lake, file_date), ["team"])
    upsert(lake, CONSTRUCTOR_STANDINGS, src.select(CONSTRUCTOR_STANDINGS.columns),
           ["team", "race_year"])


def scored_finishes(results: DataFrame, races: DataFrame, drivers: DataFrame,
                    constructors: DataFrame) -> DataFrame:
    """Top-ten finishes scored as ``11 - position``, with points truncated to INT
    (circuits are not joined)."""
    top = results.where(F.col("position") <= 10).select(
        "race_id", "driver_id", "constructor_id", "position", "points")
    out = (top.join(drivers.select("driver_id", F.col("name").alias("driver_name")),
                    "driver_id")
           .join(constructors.select("constructor_id", F.col("name").alias("team_name")),
                 "constructor_id")
           .join(_growing(races.select("race_id", "race_year")), "race_id"))
    return out.select("race_year", "team_name", "driver_id", "driver_name", "race_id",
                      "position", F.col("points").cast("int").alias("points"),
                      position_score(F.col("position")).alias("calculated_points"))


def calculated_source(lake: Lakehouse, file_date: str, blocks: list[int | None] | None = None) -> DataFrame:
    """The rows one batch stages for merging into calculated_race_results."""
    scored = scored_finishes(batch_results(lake, file_date, blocks), read_processed(lake, "races"),
                             read_processed(lake, "drivers"),
                             read_processed(lake, "constructors"))
    return scored.select(*scored.columns, F.lit(None).cast("timestamp").alias("created_date"),
                         F.lit(None).cast("timestamp").alias("updated_date"))


def transform_calculated(lake: Lakehouse, file_date: str, blocks: list[int | None] | None = None) -> None:
    merge_update(lake, CALCULATED_RACE_RESULTS, calculated_source(lake, file_date, blocks),
                 ["driver_id", "race_id"], ["position", "points", "calculated_points"],
                 updated_col="updated_date", created_col="created_date")
