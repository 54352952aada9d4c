"""Reading the corpus tables and cutting lineage through the shared folder."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitwall.session import stored

__all__ = ["read_table", "release_memory", "send_small_batches", "stored"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def send_small_batches(spark: SparkSession) -> None:
    """From now on the session hands texts to Python a few megabytes at a time. By default
    a task's whole partition can be one batch, which then stands in the memory of the
    executor and of its Python worker at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def release_memory() -> None:
    """Hands what a Python worker no longer uses back to the system. Workers live on between
    tasks, several on each executor, and would otherwise keep their largest size."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)
