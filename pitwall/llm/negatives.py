"""Hard negatives for training embeddings: rows of another label that an anchor finds nearly
as similar as its own positives.

Anchors and candidates are dealt out in blocks, and every block of anchors meets every block
of candidates in one task. There the vectors stand in 64-bit integer tiles, which are
multiplied by Strassen's recursion: seven half-sized products instead of eight, with tiles of
odd size padded by zeros. Integer sums are exact, so the order of blocks doesn't show in the
scores. A task keeps only the best few rows for each anchor; these short lists merge into the
best of all blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import read_table, stored

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's.
WINDOW_PERCENT = (30, 90)
#: Components become whole numbers of this part.
COMPONENT_SCALE = 256
#: Rows of a block, on average.
ANCHOR_BLOCK = 1024
CANDIDATE_BLOCK = 16384
#: Tiles with a side of this size or less are multiplied directly.
LEAF = 32


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two small tiles; by floating point where every sum is a whole number that a
    double holds exactly, as that is much faster."""
    if a.size and b.size:
        largest = [max(abs(int(t.min())), abs(int(t.max()))) for t in (a, b)]
        if largest[0] * largest[1] * a.shape[1] < 2 ** 53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 tiles, exact wherever the product itself fits 64 bits."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _leaf_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    product = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return product[:rows, :columns]


def _tile(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    tile = np.zeros((len(vectors), width), np.int64)
    tile[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return tile


def _best(scores: np.ndarray, ids: np.ndarray, where: np.ndarray, most: int) -> np.ndarray:
    """The first places of ``where`` by score, highest first, ties by id."""
    places = np.flatnonzero(where)
    if len(places) > most:
        least = np.partition(scores[places], len(places) - most)[len(places) - most]
        places = places[scores[places] >= least]
    return places[np.lexsort((ids[places], ~scores[places]))][:most]


def _sides(block: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]:
    anchors = block.filter(block.column("is_anchor"))
    others = block.filter(pc.invert(block.column("is_anchor")))
    width = max([0, *pc.list_value_length(block.column("vector")).to_pylist()])
    return anchors, others, _tile(anchors.column("vector"), width), _tile(others.column("vector"), width)


def _positives_of_block(block: pa.Table) -> pa.Table:
    anchors, others, a, b = _sides(block)
    anchor_ids, ids = (t.column("vec_id").to_numpy() for t in (anchors, others))
    anchor_labels, labels = (t.column("label").to_numpy() for t in (anchors, others))
    found = []
    for label in np.unique(anchor_labels):
        rows, same = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
        scores = strassen(a[rows], b[same].T)
        for row, anchor in zip(scores, anchor_ids[rows]):
            best = _best(row, ids[same], ids[same] != anchor, POSITIVES)
            found += [(anchor, ids[same[k]], row[k]) for k in best]
    return _table(found, ("anchor_id", "positive_id", "positive_score"))


def _negatives_of_block(block: pa.Table) -> pa.Table:
    anchors, others, a, b = _sides(block)
    ids, labels = (others.column(name).to_numpy() for name in ("vec_id", "label"))
    low, high = WINDOW_PERCENT
    found = []
    for row, anchor, label, positives in zip(strassen(a, b.T), *(
            anchors.column(name).to_pylist() for name in ("vec_id", "label", "positives"))):
        for positive in positives:
            score = positive["positive_score"]
            near = (row >= -(-low * score // 100)) & (row <= high * score // 100)
            best = _best(row, ids, near & (labels != label), NEGATIVES)
            found += [(anchor, positive["positive_id"], score, ids[k], row[k]) for k in best]
    return _table(found, ("anchor_id", "positive_id", "positive_score", "negative_id",
                          "negative_score"))


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names=list(names))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and the vector in whole numbers, of the rows that can take part."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * COMPONENT_SCALE))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) * COMPONENT_SCALE < 2.0 ** 63))
    return (embeddings.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull()
                             & F.col("embedding").isNotNull())
            .where(usable).select("vec_id", F.col("label").cast("int").alias("label"),
                                  scaled.alias("vector")))


def _blocks(rows: DataFrame, size: int) -> int:
    return rows.count() // size + 1


def _met(anchors: DataFrame, candidates: DataFrame, anchor_blocks: int,
         candidate_blocks: int) -> DataFrame:
    """Every anchor beside every candidate, dealt out by (anchor_block, candidate_block)."""
    own, all_of = (lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)),
                   lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>")))
    left = anchors.withColumns({"is_anchor": F.lit(True), "anchor_block": own(anchor_blocks)}) \
        .withColumn("candidate_block", all_of(candidate_blocks))
    right = candidates.withColumns({"is_anchor": F.lit(False),
                                    "candidate_block": own(candidate_blocks)}) \
        .withColumn("anchor_block", all_of(anchor_blocks))
    return left.unionByName(right, allowMissingColumns=True).groupBy("anchor_block",
                                                                     "candidate_block")


def _first(found: DataFrame, group: list[str], item: str, most: int) -> DataFrame:
    """Merges the short lists of all blocks: the first rows of each group, with their rank."""
    order: list[Column] = [F.desc(f"{item}_score"), F.asc(f"{item}_id")]
    window = Window.partitionBy(*group).orderBy(*order)
    return found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= most)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``embeddings`` has vec_id, label and embedding; ``is_anchor`` chooses the anchors among its
    rows. Scores are inner products of the components' whole numbers of 1/256. An anchor's
    positives are the ``POSITIVES`` other rows of its label with the highest scores. Negatives
    are the ``NEGATIVES`` rows of other labels with the highest scores within
    ``WINDOW_PERCENT`` of the positive's; ties go by vec_id. Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score; pairs without a negative have no row.

    Rows without id, label or vector, or with a component that is null, not finite or beyond 64
    bits, take no part. Shorter vectors are read as if they ended in zeros. A repeated
    vec_id is never its own positive, but each of its rows can be a positive or negative.
    """
    rows = stored(whole_vectors(embeddings), "whole-vectors")
    anchors = rows.where(is_anchor)
    blocks = _blocks(anchors, ANCHOR_BLOCK), _blocks(rows, CANDIDATE_BLOCK)
    positives = _first(_met(anchors, rows, *blocks).applyInArrow(
        _positives_of_block, "anchor_id long, positive_id long, positive_score long"),
        ["anchor_id"], "positive", POSITIVES)
    listed = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    negatives = _first(_met(stored(anchors.join(listed, "vec_id"), "anchor-positives"), rows,
                            *blocks).applyInArrow(
        _negatives_of_block, "anchor_id long, positive_id long, positive_score long, "
                             "negative_id long, negative_score long"),
        ["anchor_id", "positive_id"], "negative", NEGATIVES)
    return negatives.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                            "negative_score")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth row of the embeddings table. Every seventh row gets
    the next of the ten labels, so that some labels disagree with their vectors."""
    rows = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
