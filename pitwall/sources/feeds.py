"""The eight racing feeds: declared schemas, file layouts and processed shape.

The racing model is kept as data. Each ``FeedSpec`` states how a feed is
published (its file layout and declared schema), how a batch of it becomes a
processed table (column mapping, dropped fields, merge key) and which fields the
feed declares required. The loaders in ``pitwall.plans.ingestion`` are generic
over these specs.

A feed store is a folder holding one Parquet table per feed, each row carrying
``file_date`` (the dated batch it arrived in).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import full_name, race_start_timestamp

LONG, INT, STR, DBL, FLT, DATE = (T.LongType(), T.IntegerType(), T.StringType(),
                                  T.DoubleType(), T.FloatType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NAME_STRUCT = _schema(("forename", STR), ("surname", STR))

# Published layouts of the feeds.
CSV_HEADER = "csv_header"            # one CSV file with a header line
CSV_FOLDER = "csv_folder"            # a folder of headerless CSV parts
JSON_LINES = "json_lines"            # one JSON object per line
JSON_ARRAY = "json_array"            # one multi-line JSON document holding an array
JSON_ARRAY_FOLDER = "json_array_folder"  # a folder of such documents

DIMENSION = "dimension"   # each batch is a full snapshot; the table is replaced
FACT = "fact"             # each batch is a delivery; the table is upserted by key


@dataclass(frozen=True)
class FeedSpec:
    name: str
    kind: str
    layout: str
    schema: T.StructType                      # declared schema, camelCase, without file_date
    processed: Callable[[DataFrame], list[Column]]  # columns of the processed table
    merge_key: tuple[str, ...] = ()           # processed key of a fact feed
    required: tuple[str, ...] = ()            # fields the feed declares non-null
    raw_overrides: dict[str, T.DataType] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def stored_schema(self) -> T.StructType:
        """Schema of the feed table in a feed store: declared columns plus file_date."""
        return T.StructType(list(self.schema.fields) + [T.StructField("file_date", STR, True)])

    @property
    def raw_table_schema(self) -> T.StructType:
        """Schema of the external raw table (which may differ in declared types)."""
        return T.StructType([
            T.StructField(f.name, self.raw_overrides.get(f.name, f.dataType), True)
            for f in self.schema.fields])


def _c(name: str) -> Column:
    return F.col(name)


CIRCUITS = FeedSpec(
    "circuits", DIMENSION, CSV_HEADER,
    _schema(("circuitId", LONG), ("circuitRef", STR), ("name", STR), ("location", STR),
            ("country", STR), ("lat", DBL), ("lng", DBL), ("alt", INT), ("url", STR)),
    lambda df: [_c("circuitId").alias("circuit_id"), _c("circuitRef").alias("circuit_ref"),
                _c("name"), _c("location"), _c("country"), _c("lat").alias("latitude"),
                _c("lng").alias("longitude"), _c("alt").alias("altitude")],
    required=("circuitId", "circuitRef", "name", "url"),
)

RACES = FeedSpec(
    "races", DIMENSION, CSV_HEADER,
    _schema(("raceId", LONG), ("year", INT), ("round", INT), ("circuitId", LONG),
            ("name", STR), ("date", DATE), ("time", STR), ("url", STR)),
    lambda df: [_c("raceId").alias("race_id"), _c("year").alias("race_year"), _c("round"),
                _c("circuitId").alias("circuit_id"), _c("name"),
                race_start_timestamp(_c("date"), _c("time")).alias("race_timestamp")],
    required=("raceId", "year", "round", "circuitId", "name", "date"),
)

CONSTRUCTORS = FeedSpec(
    "constructors", DIMENSION, JSON_LINES,
    _schema(("constructorId", LONG), ("constructorRef", STR), ("name", STR),
            ("nationality", STR), ("url", STR)),
    lambda df: [_c("constructorId").alias("constructor_id"),
                _c("constructorRef").alias("constructor_ref"), _c("name"), _c("nationality")],
    required=("constructorId", "constructorRef", "name", "url"),
)

DRIVERS = FeedSpec(
    "drivers", DIMENSION, JSON_LINES,
    _schema(("driverId", LONG), ("driverRef", STR), ("number", INT), ("code", STR),
            ("name", NAME_STRUCT), ("dob", DATE), ("nationality", STR), ("url", STR)),
    lambda df: [_c("driverId").alias("driver_id"), _c("driverRef").alias("driver_ref"),
                _c("number"), _c("code"),
                full_name(_c("name.forename"), _c("name.surname")).alias("name"),
                _c("dob"), _c("nationality")],
    required=("driverId", "driverRef", "name.forename", "name.surname", "url"),
)

RESULTS = FeedSpec(
    "results", FACT, JSON_LINES,
    _schema(("resultId", LONG), ("raceId", LONG), ("driverId", LONG), ("constructorId", LONG),
            ("number", INT), ("grid", INT), ("position", INT), ("positionText", STR),
            ("positionOrder", INT), ("points", FLT), ("laps", INT), ("time", STR),
            ("milliseconds", INT), ("fastestLap", INT), ("rank", INT),
            ("fastestLapTime", STR), ("fastestLapSpeed", STR), ("statusId", INT)),
    lambda df: [_c("resultId").alias("result_id"), _c("raceId").alias("race_id"),
                _c("driverId").alias("driver_id"), _c("constructorId").alias("constructor_id"),
                _c("number"), _c("grid"), _c("position"), _c("positionText").alias("position_text"),
                _c("positionOrder").alias("position_order"), _c("points"), _c("laps"),
                _c("time"), _c("milliseconds"), _c("fastestLap").alias("fastest_lap"),
                _c("rank"), _c("fastestLapTime").alias("fastest_lap_time"),
                _c("fastestLapSpeed").alias("fastest_lap_speed")],
    merge_key=("result_id", "race_id"),
    required=("resultId", "raceId", "driverId", "constructorId", "grid", "positionText",
              "positionOrder", "points", "laps", "statusId"),
)

PIT_STOPS = FeedSpec(
    "pit_stops", FACT, JSON_ARRAY,
    _schema(("raceId", LONG), ("driverId", LONG), ("stop", INT), ("lap", INT),
            ("time", STR), ("duration", STR), ("milliseconds", INT)),
    lambda df: [_c("raceId").alias("race_id"), _c("driverId").alias("driver_id"), _c("stop"),
                _c("lap"), _c("time"), _c("duration"), _c("milliseconds")],
    merge_key=("race_id", "driver_id", "stop"),
    required=("raceId", "driverId", "stop", "lap", "time"),
)

LAP_TIMES = FeedSpec(
    "lap_times", FACT, CSV_FOLDER,
    _schema(("raceId", LONG), ("driverId", LONG), ("lap", INT), ("position", STR),
            ("time", STR), ("milliseconds", INT)),
    lambda df: [_c("raceId").alias("race_id"), _c("driverId").alias("driver_id"), _c("lap"),
                _c("position"), _c("time"), _c("milliseconds")],
    merge_key=("race_id", "driver_id", "lap"),
    required=("raceId", "driverId", "lap"),
    raw_overrides={"position": INT},
)

QUALIFYING = FeedSpec(
    "qualifying", FACT, JSON_ARRAY_FOLDER,
    _schema(("qualifyId", LONG), ("raceId", LONG), ("driverId", LONG), ("constructorId", LONG),
            ("number", INT), ("position", INT), ("q1", STR), ("q2", STR), ("q3", STR)),
    lambda df: [_c("qualifyId").alias("qualify_id"), _c("raceId").alias("race_id"),
                _c("driverId").alias("driver_id"), _c("constructorId").alias("constructor_id"),
                _c("number"), _c("position"), _c("q1"), _c("q2"), _c("q3")],
    merge_key=("race_id", "qualify_id"),
    required=("qualifyId", "raceId", "driverId", "constructorId", "number"),
)

FEEDS: dict[str, FeedSpec] = {f.name: f for f in (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)}
DIMENSION_FEEDS = tuple(n for n, f in FEEDS.items() if f.kind == DIMENSION)
FACT_FEEDS = tuple(n for n, f in FEEDS.items() if f.kind == FACT)


def read_feed(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One feed table of a feed store, typed by its declared schema."""
    spec = FEEDS[name]
    df = spark.read.parquet(f"{store.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in spec.stored_schema.fields])


def read_feeds(spark: SparkSession, store: str,
               names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The named feeds of a feed store (all eight by default)."""
    return {n: read_feed(spark, store, n) for n in (names or tuple(FEEDS))}


def batch_rows(feed: DataFrame, file_date: str) -> DataFrame:
    """The rows one dated batch delivered, without the file_date column."""
    return feed.where(F.col("file_date") == F.lit(file_date)).drop("file_date")


def batch_dates(*feeds: DataFrame) -> list[str]:
    """Distinct batch dates present in the given feeds, oldest first.

    The list holds one entry per batch (a handful per year), never per row.
    """
    dates = None
    for feed in feeds:
        d = feed.select("file_date").where(F.col("file_date").isNotNull())
        dates = d if dates is None else dates.unionByName(d)
    return sorted(r.file_date for r in dates.distinct().collect())
