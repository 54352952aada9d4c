"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_lowest(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """One row per ``key`` (nulls counting as equal): the row with the lowest
    ``order`` value, nulls ranking last; identical rows count once.

    Written as an aggregate rather than a window, so each task first reduces its
    own rows (partial aggregation) and a key holding a large share of the rows
    never lands whole in one task.
    """
    cols = df.columns
    rest = [c for c in cols if c not in key and c != order]
    best = F.min(F.struct(F.col(order).isNull().alias("__null_order"), F.col(order),
                          *[F.col(c) for c in rest])).alias("__best")
    out = df.groupBy(*key).agg(best)
    return out.select(*[F.col(k) for k in key], F.col(f"__best.{order}").alias(order),
                      *[F.col(f"__best.{c}").alias(c) for c in rest]).select(cols)
