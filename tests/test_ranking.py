"""Distributed rank and exact median against Spark's window functions and numpy."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators.dedup import keep_lowest
from pitwall.operators.ranking import exact_median, rank_within
from tests.compare import assert_same_rows


def _data(seed: int, n: int = 400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        group = rnd.choice([2020, 2021, None, 2021, 2021])  # one hot group
        points = rnd.choice([None, 0.0, 1.5, 10.0, 10.0, 25.0, rnd.random()])
        wins = rnd.choice([None, 0, 1, 1, 2])
        out.append((i, group, points, wins))
    return out


def test_rank_within_matches_window_rank(spark):
    for seed in range(3):
        df = spark.createDataFrame(_data(seed), "id long, season int, points double, wins int")
        got = rank_within(df, ["season"], [("points", True), ("wins", True)])
        w = Window.partitionBy("season").orderBy(F.col("points").desc_nulls_last(),
                                                 F.col("wins").desc_nulls_last())
        expected = df.withColumn("rank", F.rank().over(w))
        assert_same_rows(got.select("id", "season", "points", "wins", "rank").collect(),
                         expected.collect())


def test_global_rank(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(200)], "id long, avg double")
    got = rank_within(df, [], [("avg", True)], "r")
    expected = df.withColumn("r", F.rank().over(Window.orderBy(F.col("avg").desc())))
    assert_same_rows(got.select("id", "avg", "r").collect(), expected.collect())


def test_exact_median(spark):
    rnd = random.Random(3)
    data = [(g, rnd.choice([None, rnd.randint(1, 50)])) for g in (1, 2, 3, None) for _ in
            range(rnd.randint(1, 30))]
    data.append((9, None))  # a group without values is absent
    df = spark.createDataFrame(data, "g int, v int")
    got = exact_median(df, ["g"], "v", "m").collect()
    expected = []
    for g in {d[0] for d in data}:
        vals = [v for gg, v in data if gg == g and v is not None]
        if vals:
            expected.append((g, float(np.median(vals))))
    assert_same_rows(got, expected)


def test_keep_lowest_nulls_last_and_identical_rows_once(spark):
    df = spark.createDataFrame(
        [(7, 1, "x"), (3, 1, "y"), (None, 2, "n"), (5, 2, "m"), (None, None, "a"),
         (None, None, "a"), (4, None, "b")], "rid long, k long, v string")
    got = keep_lowest(df, ["k"], "rid").collect()
    assert_same_rows(got, [(3, 1, "y"), (5, 2, "m"), (4, None, "b")])


def test_median_moves_only_counts_of_values(spark):
    """Equal values of a large group are counted where they lie, in a single shuffle."""
    rows = spark.range(100_001).selectExpr("id % 2 AS g", "id % 7 AS v")
    median = exact_median(rows, ["g"], "v", "m")
    assert sorted(tuple(r) for r in median.collect()) == [(0, 3.0), (1, 3.0)]
    assert median._jdf.queryExecution().sparkPlan().toString().count("HashAggregate") == 2
    assert median._jdf.queryExecution().toString().split("Initial Plan")[0].count("+- Exchange") <= 1
