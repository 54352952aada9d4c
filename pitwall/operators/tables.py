"""Stored tables: layout, typed reads and the three write modes.

Tables are Parquet folders under a lakehouse root, one folder per layer and
table. Each table has a fixed schema and may be partitioned by one of its columns or
by a derived one (``race_block``, a range of ``race_id``) that readers don't see.
Writes are path writes, so per-write options such as the partition overwrite mode
are honoured.

Write modes:
- ``replace``: the whole table is rewritten (static overwrite).
- ``overwrite_partitions``: only the partitions present in the input are
  replaced; the others keep their files (dynamic overwrite).
- ``append``.

A merge reads the table that it rewrites, so repeating it after a failure could merge
twice. A lakehouse that writes as a named load (``for_load``) first stages the merged
rows. Repeating that load puts the staged rows in place again and merges nothing.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.session import delete_folder, matching_paths, path_exists

PROCESSED = "processed"
PRESENTATION = "presentation"
RAW = "raw"
LAYERS = (RAW, PROCESSED, PRESENTATION)

#: Ids in the first block of a table laid out by ``id_block``; each next one holds twice as many more.
BLOCK_IDS = 64


@dataclass(frozen=True)
class TableSpec:
    """A stored table: name, layer, data schema (in order) and partitioning."""

    name: str
    layer: str
    schema: T.StructType
    partition: str | None = None
    # Expression of a derived, hidden partition column; None when the partition
    # column is one of the data columns.
    derive: Callable[[], Column] | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def stored_schema(self) -> T.StructType:
        hidden = [T.StructField(self.partition, T.LongType())] if self.derive else []
        return T.StructType(self.schema.fields + hidden)


def block_of(ids: Column) -> Column:
    """Range block of an id: new ids land in the newest blocks, so a batch rewrites few
    partitions. Blocks widen as ids grow, so that the number of folders grows only with the root of
    the number of ids, and so does the newest block."""
    return (F.signum(ids) * F.floor(F.sqrt(F.abs(ids) / BLOCK_IDS))).cast("long")


def id_block(column: str) -> Callable[[], Column]:
    """``block_of`` a column, as the derived partition of a table."""
    return lambda: block_of(F.col(column))


race_block = id_block("race_id")


class Lakehouse:
    """A root folder holding the raw, processed and presentation layers.

    ``loaded_at`` pins the audit timestamps (load time) for reproducible runs; by
    default each write stamps its own current time.
    """

    def __init__(self, spark: SparkSession, root: str, loaded_at: datetime | None = None,
                 generation: int = 0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.loaded_at = loaded_at
        self.generation = generation
        self.load: str | None = None

    def for_load(self, name: str) -> "Lakehouse":
        """The same lakehouse, writing as the load of this name (a file name). A load
        may merge into each table once."""
        named = copy.copy(self)
        named.load = name
        return named

    def location(self, spec: TableSpec) -> str:
        if spec.layer == RAW:
            return f"{self.root}/{spec.layer}/{spec.name}"
        return f"{self.root}/g{self.generation}/{spec.layer}/{spec.name}"

    def next_generation(self) -> "Lakehouse":
        """The same lakehouse with empty processed and presentation layers.

        Earlier generations are left in place on storage; only the raw layer is
        shared between generations.
        """
        return Lakehouse(self.spark, self.root, self.loaded_at, self.generation + 1)

    def exists(self, spec: TableSpec) -> bool:
        return path_exists(self.spark, self.location(spec))

    def now(self) -> Column:
        """The load time to stamp on written rows."""
        if self.loaded_at is not None:
            return F.lit(self.loaded_at).cast("timestamp")
        return F.current_timestamp()

    # -- reads ---------------------------------------------------------------

    def read_stored(self, spec: TableSpec) -> DataFrame:
        """The table with its hidden partition column, if any."""
        schema = spec.stored_schema()
        return self.spark.read.schema(schema).parquet(self.location(spec)).select(schema.names)

    def read(self, spec: TableSpec) -> DataFrame:
        """The table's data columns in their declared order (partition column restored
        to its place); empty when it does not exist."""
        if not self.exists(spec):
            return self.spark.createDataFrame([], spec.schema)
        return self.read_stored(spec).select(spec.columns)

    # -- writes --------------------------------------------------------------

    def to_stored(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Cast a frame to the table's schema and add the derived partition column."""
        out = df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                         for f in spec.schema.fields])
        return out.withColumn(spec.partition, spec.derive()) if spec.derive else out

    def _writer(self, spec: TableSpec, stored: DataFrame, mode: str, overwrite_mode: str):
        if spec.partition:
            # REBALANCE lets adaptive execution split a hot partition over several
            # tasks and merge small ones, instead of one task per partition value.
            stored = stored.hint("rebalance", spec.partition)
        w = stored.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        if spec.partition:
            w = w.partitionBy(spec.partition)
        return w

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Rewrite the whole table with ``df`` (a static overwrite)."""
        self._writer(spec, self.to_stored(spec, df), "overwrite", "static").parquet(
            self.location(spec))

    def write_stored_partitions(self, spec: TableSpec, stored: DataFrame) -> None:
        """Replace the partitions present in an already stored-shaped frame."""
        self._writer(spec, stored, "overwrite", "dynamic").parquet(self.location(spec))

    @contextmanager
    def kept(self, spec: TableSpec, stored: DataFrame) -> Iterator[DataFrame]:
        """An already stored-shaped frame, computed once for several steps and kept in files until
        they end. A cached one keeps all its shuffle partitions, however few rows they hold, and
        every step would run a task for each; files are read in as many tasks as their size asks for."""
        path = f"{self.root}/g{self.generation}/kept/{spec.layer}/{spec.name}-{uuid.uuid4().hex}"
        try:
            stored.write.parquet(path)
            yield self.spark.read.schema(spec.stored_schema()).parquet(path)
        finally:
            delete_folder(self.spark, path)

    def write_merged(self, spec: TableSpec, merged: DataFrame) -> None:
        """Replace the partitions of a merge's result; a named load stages it first."""
        if self.load is not None:
            path = f"{self._staging(spec)}/{uuid.uuid4().hex}"
            merged.write.parquet(path)
            merged = self.spark.read.schema(spec.stored_schema()).parquet(path)
        self.write_stored_partitions(spec, merged)

    def repeat_merge(self, spec: TableSpec) -> bool:
        """Put in place again what this named load has staged for a table, if anything."""
        if self.load is None:
            return False
        finished = matching_paths(self.spark, f"{self._staging(spec)}/*/_SUCCESS")
        if finished:
            self.write_stored_partitions(spec, self.spark.read.schema(spec.stored_schema()).parquet(
                finished[0].rsplit("/", 1)[0]))
        return bool(finished)

    def _staging(self, spec: TableSpec) -> str:
        return f"{self.root}/g{self.generation}/loads/{self.load}/{spec.layer}/{spec.name}"

    def overwrite_partitions(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace only the partitions present in ``df``; create the table if missing.

        An empty ``df`` leaves an existing table as it was.
        """
        if not spec.partition:
            raise ValueError(f"{spec.name} is not partitioned")
        self.write_stored_partitions(spec, self.to_stored(spec, df))

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        self._writer(spec, self.to_stored(spec, df), "append", "static").parquet(
            self.location(spec))

    def partition_files(self, spec: TableSpec) -> DataFrame:
        """The table's data files with their partition value, for checking which
        partitions a write touched."""
        df = self.read_stored(spec)
        return (df.select(F.col(spec.partition).alias("partition_value"),
                          F.input_file_name().alias("file"))
                .distinct())


def count_rows(lake: Lakehouse, specs: list[TableSpec]) -> DataFrame:
    """One row per table: table_name and table_rows (0 for a missing table)."""
    spark = lake.spark
    frames = []
    for spec in specs:
        frames.append(lake.read(spec).agg(F.count(F.lit(1)).alias("table_rows"))
                      .select(F.lit(spec.name).alias("table_name"), "table_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.coalesce(1) if spark else out
