"""Effects of two crossed factors by regularised least squares, fitted with grouped sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def crossed_effects(cells: DataFrame, penalty: float, tolerance: float = 1e-5) -> DataFrame:
    """The effects x that minimise the sum over rows of (value - x[left] - x[right])^2 plus
    ``penalty`` times the sum of all x^2.

    ``cells`` holds one row per pair that occurs: left, right (of one type, never equal), rows
    and total, the sum of the values. Returns (node, effect) for every left and right, within
    ``tolerance`` of the solution.

    Solved by conjugate gradients, scaled by the diagonal. A step multiplies the matrix of
    counts by a vector, which is one join and one grouped sum; only a few sums reach
    Spark's driver. The least eigenvalue is at least ``penalty``, so the residual bounds the error.
    """
    links = cells.select(F.col("left").alias("node"), F.col("right").alias("other"), "rows", "total") \
        .unionByName(cells.select(F.col("right").alias("node"), F.col("left").alias("other"), "rows", "total")) \
        .checkpoint()
    state = links.groupBy("node").agg((F.sum("rows") + penalty).cast("double").alias("d"),
                                      F.sum("total").cast("double").alias("r")) \
        .select("node", "d", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("d")).alias("p"))
    while True:
        times = links.join(state.select(F.col("node").alias("other"), "p"), "other").groupBy("node").agg(
            F.sum(F.col("rows") * F.col("p")).alias("q"))
        state = (state.join(times, "node").withColumn("q", F.col("q") + F.col("d") * F.col("p"))
                 .checkpoint())
        r, q, d = F.col("r"), F.col("q"), F.col("d")
        sums = state.agg(F.sum(r * r / d).alias("rr"), F.sum(F.col("p") * q).alias("pq"),
                         F.sum(r * r).alias("size")).first()
        if not sums.size or sums.size ** 0.5 <= tolerance * penalty:
            return state.select("node", F.col("x").alias("effect"))
        step = sums.rr / sums.pq
        left = r - step * q
        again = state.agg(F.sum(left * left / d)).first()[0] / sums.rr
        state = state.select("node", "d", (F.col("x") + step * F.col("p")).alias("x"), left.alias("r"),
                             (left / d + again * F.col("p")).alias("p"))
