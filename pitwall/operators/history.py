"""Versioned history of snapshot feeds (slowly changing dimensions).

A dimension feed delivers a full snapshot per batch. Its history has one row per
version: a maximal run of consecutive batches in which an id appears with
identical attributes, with the first batch of the run (``valid_from``), the batch
after it (``valid_to``, null while current) and ``is_current``. A batch that
lacks the id ends the run; reappearing starts a new version.

Runs are found with the gaps-and-islands rule: within one (id, attributes)
group, batch number minus row number is constant along a run of consecutive
batches. Each window holds one id's deliveries of one attribute set, so it is
bounded by the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_history(snapshots: DataFrame, key: str, attributes: Sequence[str],
                     batch_col: str = "file_date") -> DataFrame:
    attributes = list(attributes)
    # One row per batch date: as many rows as batches were ever delivered.
    batches = (snapshots.select(batch_col).where(F.col(batch_col).isNotNull()).distinct()
               .withColumn("__b", F.row_number().over(Window.orderBy(batch_col))))
    rows = (snapshots.where(F.col(key).isNotNull())
            .select(key, *attributes, batch_col).distinct()
            .join(F.broadcast(batches), batch_col))
    w = Window.partitionBy(key, *attributes).orderBy("__b")
    rows = rows.withColumn("__island", F.col("__b") - F.row_number().over(w))
    runs = rows.groupBy(key, *attributes, "__island").agg(
        F.min("__b").alias("__from"), F.max("__b").alias("__to"))
    starts = batches.select(F.col("__b").alias("__from"), F.col(batch_col).alias("valid_from"))
    ends = batches.select((F.col("__b") - 1).alias("__to"), F.col(batch_col).alias("valid_to"))
    out = (runs.join(F.broadcast(starts), "__from")
           .join(F.broadcast(ends), "__to", "left"))
    return out.select(key, *attributes, "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))
