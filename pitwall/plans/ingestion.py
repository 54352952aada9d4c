"""Ingestion: one dated batch of a feed becomes its processed table.

Dimensions (circuits, races, constructors, drivers) are snapshots: each batch
replaces the processed table whole. Facts (results, pit_stops, lap_times,
qualifying) are deliveries: each batch is upserted by the feed's key into a table
laid out by race, rewriting only the races the batch holds. Results are first
reduced to one row per race and driver within the batch.

Every processed row carries ``data_source``, ``file_date`` and ``ingestion_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import lineage_columns
from pitwall.operators.dedup import keep_lowest
from pitwall.operators.merge import upsert
from pitwall.operators.tables import PROCESSED, Lakehouse, TableSpec, race_block
from pitwall.sources.feeds import FEEDS, FeedSpec, batch_rows

LINEAGE = [T.StructField("data_source", T.StringType()),
           T.StructField("file_date", T.StringType()),
           T.StructField("ingestion_date", T.TimestampType())]


def _fields(*pairs: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(n, t, True) for n, t in pairs]


L, I, S, D, F_, DT, TS = (T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(),
                          T.FloatType(), T.DateType(), T.TimestampType())

_PROCESSED_FIELDS = {
    "circuits": _fields(("circuit_id", L), ("circuit_ref", S), ("name", S), ("location", S),
                        ("country", S), ("latitude", D), ("longitude", D), ("altitude", I)),
    "races": _fields(("race_id", L), ("race_year", I), ("round", I), ("circuit_id", L),
                     ("name", S), ("race_timestamp", TS)),
    "constructors": _fields(("constructor_id", L), ("constructor_ref", S), ("name", S),
                            ("nationality", S)),
    "drivers": _fields(("driver_id", L), ("driver_ref", S), ("number", I), ("code", S),
                       ("name", S), ("dob", DT), ("nationality", S)),
    "results": _fields(("result_id", L), ("race_id", L), ("driver_id", L),
                       ("constructor_id", L), ("number", I), ("grid", I), ("position", I),
                       ("position_text", S), ("position_order", I), ("points", F_),
                       ("laps", I), ("time", S), ("milliseconds", I), ("fastest_lap", I),
                       ("rank", I), ("fastest_lap_time", S), ("fastest_lap_speed", S)),
    "pit_stops": _fields(("race_id", L), ("driver_id", L), ("stop", I), ("lap", I),
                         ("time", S), ("duration", S), ("milliseconds", I)),
    "lap_times": _fields(("race_id", L), ("driver_id", L), ("lap", I), ("position", S),
                         ("time", S), ("milliseconds", I)),
    "qualifying": _fields(("qualify_id", L), ("race_id", L), ("driver_id", L),
                          ("constructor_id", L), ("number", I), ("position", I),
                          ("q1", S), ("q2", S), ("q3", S)),
}


def _processed_spec(name: str) -> TableSpec:
    schema = T.StructType(_PROCESSED_FIELDS[name] + LINEAGE)
    if name == "races":
        return TableSpec(name, PROCESSED, schema, partition="race_year")
    if FEEDS[name].kind == "fact":
        return TableSpec(name, PROCESSED, schema, partition="race_block", derive=race_block)
    return TableSpec(name, PROCESSED, schema)


PROCESSED_TABLES: dict[str, TableSpec] = {n: _processed_spec(n) for n in FEEDS}


def processed_rows(spec: FeedSpec, batch: DataFrame, data_source: str, file_date: str,
                   lake: Lakehouse | None = None) -> DataFrame:
    """A batch's feed rows in processed shape: renamed, cleaned and lineage-stamped."""
    out = batch.select(spec.processed(batch))
    stamps = lineage_columns(data_source, file_date, lake.loaded_at if lake else None)
    return out.withColumns(stamps)


def dedup_results_batch(batch: DataFrame) -> DataFrame:
    """One results row per (raceId, driverId) within a batch, nulls counting as
    equal: the lowest resultId wins, nulls last; identical rows count once."""
    return keep_lowest(batch, ["raceId", "driverId"], "resultId")


def dedup_results(results: DataFrame) -> DataFrame:
    """``dedup_results_batch`` applied to every batch at once (the batch date is part
    of the key, so rows of different batches never collapse)."""
    return keep_lowest(results, ["file_date", "raceId", "driverId"], "resultId")


def load_dimension(lake: Lakehouse, feed: DataFrame, name: str, file_date: str,
                   data_source: str) -> None:
    """Replace a processed dimension table with one batch's snapshot."""
    spec = FEEDS[name]
    rows = processed_rows(spec, batch_rows(feed, file_date), data_source, file_date, lake)
    lake.replace(PROCESSED_TABLES[name], rows)


def staged_fact_rows(lake: Lakehouse, feed: DataFrame, name: str, file_date: str,
                     data_source: str) -> DataFrame:
    """A fact batch ready to upsert (results deduplicated within the batch)."""
    batch = batch_rows(feed, file_date)
    if name == "results":
        batch = dedup_results_batch(batch)
    return processed_rows(FEEDS[name], batch, data_source, file_date, lake)


def load_fact(lake: Lakehouse, feed: DataFrame, name: str, file_date: str,
              data_source: str) -> None:
    """Upsert one batch of a fact feed into its processed table by the feed's key.

    Raises ``DuplicateSourceKeyError`` (and writes nothing) when two rows of the
    batch match one stored row.
    """
    rows = staged_fact_rows(lake, feed, name, file_date, data_source)
    upsert(lake, PROCESSED_TABLES[name], rows, FEEDS[name].merge_key)


def load_feed_batch(lake: Lakehouse, feed: DataFrame, name: str, file_date: str,
                    data_source: str) -> None:
    """Load one batch of any feed with its feed's rule."""
    if FEEDS[name].kind == "fact":
        load_fact(lake, feed, name, file_date, data_source)
    else:
        load_dimension(lake, feed, name, file_date, data_source)


def read_processed(lake: Lakehouse, name: str) -> DataFrame:
    return lake.read(PROCESSED_TABLES[name])


# -- SQL stating the results (DuckDB, over the feed tables as views) ---------------

# Rows of each feed's latest batch: the processed dimension tables after loading it.
def latest_batch_sql(feed: str) -> str:
    return f"SELECT * FROM {feed} WHERE file_date = (SELECT max(file_date) FROM {feed})"


# Processed results after every batch was applied oldest first: each batch keeps one
# row per (raceId, driverId), the lowest resultId; a non-null (resultId, raceId) holds
# its latest batch's row; rows with a null key are kept from every batch.
PROCESSED_RESULTS_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, grid, position,
       positionText AS position_text, positionOrder AS position_order, points, laps, time,
       milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, file_date
FROM (
  SELECT *, max(file_date) OVER (PARTITION BY resultId, raceId) AS last_date
  FROM (SELECT * FROM results
        QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId
                                   ORDER BY resultId NULLS LAST) = 1)
)
WHERE resultId IS NULL OR raceId IS NULL OR file_date = last_date
"""


def fact_state_sql(feed: str, key: list[str], renames: list[str]) -> str:
    """Processed rows of a fact feed without deduplication after every batch:
    a batch that re-sends several copies of a stored key is rejected whole; a key
    keeps as many copies as its first delivery had, with its latest batch's values;
    rows with a null key are kept from every accepted batch."""
    k = ", ".join(key)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in key)
    any_null = " OR ".join(f"{c} IS NULL" for c in key)
    same = " AND ".join(f"e.{c} = c.{c}" for c in key)
    c_not_null = " AND ".join(f"c.{c} IS NOT NULL" for c in key)
    return f"""
WITH c AS (SELECT file_date, {k}, count(*) AS n FROM {feed} GROUP BY ALL),
rejected AS (
  SELECT DISTINCT c.file_date FROM c
  WHERE c.n >= 2 AND {c_not_null}
    AND EXISTS (SELECT 1 FROM c e WHERE e.file_date < c.file_date AND {same})),
ok AS (SELECT * FROM {feed} WHERE file_date NOT IN (SELECT file_date FROM rejected)),
okc AS (SELECT file_date, {k}, count(*) AS n FROM ok WHERE {not_null} GROUP BY ALL),
keyed AS (SELECT {k}, arg_min(n, file_date) AS mult, max(file_date) AS last_date
          FROM okc GROUP BY ALL),
latest AS (SELECT DISTINCT ok.* FROM ok JOIN keyed USING ({k})
           WHERE ok.file_date = keyed.last_date),
state AS (
  SELECT * EXCLUDE (rep) FROM (
    SELECT latest.*, unnest(range(keyed.mult)) AS rep FROM latest JOIN keyed USING ({k}))
  UNION ALL BY NAME
  SELECT * FROM ok WHERE {any_null})
SELECT {", ".join(renames)}, file_date FROM state
"""


PROCESSED_LAP_TIMES_SQL = fact_state_sql(
    "lap_times", ["raceId", "driverId", "lap"],
    ["raceId AS race_id", "driverId AS driver_id", "lap", "position", "time", "milliseconds"])

PROCESSED_PIT_STOPS_SQL = fact_state_sql(
    "pit_stops", ["raceId", "driverId", "stop"],
    ["raceId AS race_id", "driverId AS driver_id", "stop", "lap", "time", "duration",
     "milliseconds"])

PROCESSED_QUALIFYING_SQL = fact_state_sql(
    "qualifying", ["raceId", "qualifyId"],
    ["qualifyId AS qualify_id", "raceId AS race_id", "driverId AS driver_id",
     "constructorId AS constructor_id", "number", "position", "q1", "q2", "q3"])

PROCESSED_RACES_SQL = f"""
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, date, time
FROM ({latest_batch_sql('races')})
"""

PROCESSED_CIRCUITS_SQL = f"""
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country
FROM ({latest_batch_sql('circuits')})
"""

PROCESSED_DRIVERS_SQL = f"""
SELECT driverId AS driver_id, name.forename || ' ' || name.surname AS name, number, nationality
FROM ({latest_batch_sql('drivers')})
"""

PROCESSED_CONSTRUCTORS_SQL = f"""
SELECT constructorId AS constructor_id, name FROM ({latest_batch_sql('constructors')})
"""

# One row per (file_date, raceId, driverId): the lowest resultId, nulls last.
DEDUP_RESULTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId
                               ORDER BY resultId NULLS LAST) AS rn
  FROM results) WHERE rn = 1
"""
