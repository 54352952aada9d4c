"""Order statistics without sending a whole group to one task.

``exact_median`` merges counts of values. ``rank_within`` gives ``rank()`` (ties share
a rank and leave a gap). It rests on the observation that a row's position in its group
only depends on how many rows of the group have a strictly smaller ordering key. So:

1. count rows per distinct (group, key) with a partial aggregate, which
   collapses hot keys before any shuffle;
2. take running totals of those counts. The table of distinct keys is
   range-partitioned by (group, key), so every task holds a bounded slice even
   when one group holds most rows; running totals are taken inside each slice
   and offset by the totals of the earlier slices of the same group (a table of
   at most slices + groups rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort(name: str, descending: bool) -> Column:
    c = F.col(name)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def rows_before(counts: DataFrame, group: Sequence[str], order: Sequence[tuple[str, bool]],
                count_col: str = "__n") -> DataFrame:
    """Add ``__before``: the number of rows of the same group with a strictly
    smaller key, given one row per distinct (group, key) with its row count.

    The keys are range-partitioned into slices, so a group may span tasks; each slice
    counts its own rows and adds those of the slices before it.
    """
    group = list(group)
    sort = [F.col(g).asc_nulls_first() for g in group] + [_sort(c, d) for c, d in order]
    sliced = counts.repartitionByRange(*sort).withColumn("__slice", F.spark_partition_id())
    in_slice = (Window.partitionBy("__slice", *group)
                .orderBy(*[_sort(c, d) for c, d in order])
                .rowsBetween(Window.unboundedPreceding, -1))
    # Materialised, as another run could cut the slices elsewhere.
    sliced = sliced.withColumn("__local", F.coalesce(F.sum(count_col).over(in_slice),
                                                     F.lit(0))).checkpoint()
    totals = sliced.groupBy("__slice", *group).agg(F.sum(count_col).alias("__slice_n"))
    earlier = Window.partitionBy(*group).orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("__offset", F.coalesce(F.sum("__slice_n").over(earlier),
                                                        F.lit(0)))
               .select(F.col("__slice").alias("__o_slice"),
                       *[F.col(g).alias(f"__o_{g}") for g in group], "__offset"))
    cond = sliced["__slice"] == offsets["__o_slice"]
    for g in group:
        cond = cond & sliced[g].eqNullSafe(offsets[f"__o_{g}"])
    joined = sliced.join(offsets, cond)
    return joined.select(*counts.columns,
                         (F.col("__local") + F.col("__offset")).alias("__before"))


def _join_back(df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"):
    renamed = table.select([F.col(c).alias(f"__r_{c}") if c in on else F.col(c)
                            for c in table.columns])
    cond = None
    for c in on:
        e = df[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = e if cond is None else cond & e
    return df.join(renamed, cond, how).drop(*[f"__r_{c}" for c in on])


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[tuple[str, bool]],
                rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = rank within ``group`` by ``order`` ((column, descending)
    pairs, nulls last). Null group values form their own group."""
    group = list(group)
    keys = [c for c, _ in order]
    counts = df.groupBy(*group, *keys).agg(F.count(F.lit(1)).alias("__n"))
    ranks = rows_before(counts, group, order).select(
        *group, *keys, (F.col("__before") + 1).cast("int").alias(rank_col))
    return _join_back(df, ranks, group + keys)


def exact_median(df: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """Per group, the exact median of the non-null ``value``s: the mean of the two
    middle values when their number is even. Groups without values are absent.

    Tasks count how often each value occurs in a group and only these counts are merged, so
    a group takes as much memory as it has different values, however many rows hold them.
    """
    return (df.where(F.col(value).isNotNull()).groupBy(*group)
            .agg(F.percentile(value, 0.5).alias(out)))


def rank_when_set(states: DataFrame, group: Sequence[str], order: Sequence[str],
                  rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the rank of each state, when it is set, among all that hold then.

    A row is a state of some member of its ``group``. It holds from the time ``place`` (1 to
    ``places``, the last time of the group) until ``next_place``, or for good if that is null.
    States rank by the ``order`` columns, all descending; ties share a rank and leave a gap.

    The members' standings are never written out for every time. A state is an event when it
    is set and another when it ends. Each event enters one block of times on every level of a
    binary tree, where blocks double in length. The times up to a given one are a few of these
    blocks, so a rank is a sum of a few counts of events with larger keys.
    """
    group, order = list(group), list(order)
    state = [*group, *order, "place"]
    top = F.floor(F.log2(F.col("places") + 1)).cast("int")
    levels = states.withColumn("__level", F.explode(F.sequence(F.lit(0), top)))
    events = (levels.select(*state, "__level", F.lit(1).alias("__change"), F.col("place").alias("__at"))
              .unionByName(levels.where(F.col("next_place").isNotNull())
                           .select(*state, "__level", F.lit(-1).alias("__change"),
                                   F.col("next_place").alias("__at")))
              .withColumn("__block", F.expr("shiftright(__at, __level)"))
              .where(F.col("__block") % 2 == 0))
    # The times 0 to place are one block for each binary digit 1 of place + 1.
    asked = (levels.dropDuplicates([*state, "__level"])
             .withColumn("__block", F.expr("shiftright(place + 1, __level) - 1"))
             .where(F.col("__block") % 2 == 0)
             .select(*state, "__level", "__block", F.lit(0).alias("__change")))
    larger = (Window.partitionBy(*group, "__level", "__block")
              .orderBy(*[F.desc(c) for c in order], F.abs("__change"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranks = (asked.unionByName(events.drop("__at")).withColumn("__n", F.sum("__change").over(larger))
             .where(F.col("__change") == 0).groupBy(*state)
             .agg((F.sum("__n") + 1).cast("int").alias(rank_col)))
    return _join_back(states, ranks, state)
