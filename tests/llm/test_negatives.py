"""Strassen products and mined negatives against plain loops over whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import negatives
from pitwall.llm.negatives import mine_hard_negatives, strassen


@pytest.mark.parametrize("shape", [(1, 1, 1), (0, 5, 3), (33, 64, 67), (70, 35, 129), (40, 40, 40)])
@pytest.mark.parametrize("largest", [300, 2 ** 27])
def test_product_of_tiles(shape, largest):
    pick = np.random.default_rng(5)
    a, b = (pick.integers(-largest, largest, s) for s in (shape[:2], shape[1:]))
    assert (strassen(a, b) == a @ b).all()


def plain_negatives(rows):
    def usable(vector, label):
        return label is not None and vector is not None and all(
            x is not None and math.isfinite(x) for x in vector)

    rows = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows if usable(v, y)]
    found = []
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(p * q for p, q in zip(vector, v)), i, y) for i, v, y in rows)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fit = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            found += [(anchor, positive, rank, i, -p, -n)
                      for rank, (n, i, _) in enumerate(fit[:10], 1)]
    return sorted(found)


def test_negatives_match_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 9)
    monkeypatch.setattr(negatives, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(negatives, "LEAF", 3)
    pick = random.Random(2)
    # A third of the rows share a label; coarse components give many equal scores.
    rows = [(i, [pick.choice([-0.25, 0.0, 0.3, 0.5]) for _ in range(7)],
             pick.choice([1, 1, 1, 2, 3, 4, 5, 6])) for i in range(300)]
    rows[10:19] = [(10, None, 1), (11, [math.nan] * 7, 1), (12, [math.inf] + [0.5] * 6, 1),
                   (13, [None] + [0.5] * 6, 2), (14, [0.5] * 7, None), (15, [], 1),
                   (16, [0.5] * 3, 2), (17, [1e4] * 7, 3), (18, [-1e4] * 9, 3)]
    rows += [(1000, [0.0] * 7, 77), (1010, [0.4] * 7, 78)]
    table = spark.createDataFrame([(*r, True, "x") for r in rows],
                                  "vec_id long, embedding array<double>, label int, "
                                  "is_anchor boolean, vector string")
    got = mine_hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
