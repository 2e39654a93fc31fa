"""Hard negatives for contrastive training: near misses of another label, in a window below each positive.

Vectors lie in tiles.  A tile of anchors meets every tile of candidates in one
matrix product, multiplied in Strassen's way on integers, so scores are exact.
Each product leaves a short ranked list per anchor, and Spark merges the lists.
A first pass finds each anchor's positives, a second one the negatives whose
scores lie in the window that a positive opens.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.session import work_dir
from tabulon.sources.tables import load

ANCHOR_ROWS = 1024
CANDIDATE_ROWS = 4096
# Matrices with a side of at most this length are multiplied directly.
LEAF_SIDE = 16
_LOWEST = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 matrices, with seven products of quarters instead of eight.

    Odd sides are padded with zeros.  All sums and products are of integers,
    so the result is exact as long as it fits in 64 bits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF_SIDE:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    product = np.empty((2 * i, 2 * k), np.int64)
    product[:i, :k] = m1 + m4 - m5 + m7
    product[:i, k:] = m3 + m5
    product[i:, :k] = m2 + m4
    product[i:, k:] = m1 - m2 + m3 + m6
    return product[:rows, :columns]


def _tiles(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """``rows`` dealt into tiles of about ``size``, each packed in one row, by ascending id; and their number."""
    number = max(1, -(-rows.count() // size))

    def pack(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("vec_id")
        vectors = np.zeros((len(tile), max(1, tile["vector"].map(len).max())), np.int64)
        for row, vector in zip(vectors, tile["vector"], strict=True):
            row[:len(vector)] = vector
        packed = tile["vec_id"].to_numpy(), tile["label"].to_numpy(), vectors
        return pd.DataFrame({f"{name}_tile": tile["tile"].iloc[:1], name: [pickle.dumps(packed)]})

    tiles = (rows.withColumn("tile", F.pmod(F.xxhash64(F.lit(name), "vec_id"), F.lit(number)))
             .groupBy("tile").applyInPandas(pack, f"{name}_tile long, {name} binary").checkpoint())
    return tiles, number


def _scores(anchors: tuple, candidates: tuple, same_label: bool) -> tuple[np.ndarray, np.ndarray]:
    """Each anchor's candidates of its own label, or of others: their places, best first, and scores.

    Equal scores come by ascending id.  The other candidates come last, with the lowest integer as score.
    """
    (ids, labels, vectors), (their_ids, their_labels, their_vectors) = anchors, candidates
    width = min(vectors.shape[1], their_vectors.shape[1])
    scores = strassen(vectors[:, :width], their_vectors[:, :width].T)
    usable = (labels[:, None] == their_labels) == same_label
    scores[~usable | (ids[:, None] == their_ids)] = _LOWEST
    # Descending and stable; the complement of an integer never overflows, its negative may.
    order = np.argsort(~scores, axis=1, kind="stable")
    return order, np.take_along_axis(scores, order, axis=1)


def _best(rows: DataFrame, keys: list[str], found: str, k: int) -> DataFrame:
    """``rows`` with their ``rank`` by score within ``keys``, up to ``k``: the merged lists of all tiles."""
    best = Window.partitionBy(*keys).orderBy(F.col(f"{found}_score").desc(), f"{found}_id")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best negatives in a window below the positive's score.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (array of integers).
    A score is an integer inner product with the anchor, which must fit in 64
    bits; higher comes first, then the smaller id.  An anchor's positives are
    the first ``positives`` other rows of its label.  Negatives have another
    label and a score of at least ``low_percent`` and at most ``high_percent``
    of the positive's; the first ``negatives`` are returned, or all if fewer.
    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows with a NULL id, label or vector, or a NULL in the vector, take no
    part.  Of rows with one id, the first by label, then vector, counts.  A
    vector shorter than another is as if zeros followed.  A positive with a
    score below 0 opens no window.
    """
    work_dir(vectors.sparkSession)
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                          & ~F.exists("vector", lambda x: x.isNull()))
            .groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector",
                                                  is_anchor.alias("is_anchor"))).alias("row"))
            .select("vec_id", "row.*").checkpoint())
    anchors, _ = _tiles(rows.where("is_anchor"), "anchors", ANCHOR_ROWS)
    candidates, number = _tiles(rows, "candidates", CANDIDATE_ROWS)

    def against_all(tiles: DataFrame) -> DataFrame:
        return (tiles.withColumn("candidates_tile", F.explode(F.expr(f"sequence(0L, {number - 1}L)")))
                .join(candidates, "candidates_tile"))

    def find_positives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile, asked, offered in zip(batch["anchors_tile"], batch["anchors"], batch["candidates"], strict=True):
                asked, offered = pickle.loads(asked), pickle.loads(offered)
                order, scores = _scores(asked, offered, same_label=True)
                row, place = np.nonzero(scores[:, :positives] > _LOWEST)
                yield pd.DataFrame({"anchors_tile": tile, "anchor_id": asked[0][row],
                                    "positive_id": offered[0][order[row, place]],
                                    "positive_score": scores[row, place]})

    # At most ``positives`` rows for each anchor of a tile, so a tile's list stays small.
    windows = (_best(against_all(anchors).select("anchors_tile", "anchors", "candidates")
                     .mapInPandas(find_positives, "anchors_tile long, anchor_id long, positive_id long, "
                                                  "positive_score long"),
                     ["anchors_tile", "anchor_id"], "positive", positives)
               .groupBy("anchors_tile").agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score"))
                                            .alias("positives")))

    def find_negatives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asked, opened, offered in zip(batch["anchors"], batch["positives"], batch["candidates"], strict=True):
                asked, offered = pickle.loads(asked), pickle.loads(offered)
                order, scores = _scores(asked, offered, same_label=False)
                opened = pd.DataFrame(list(opened))
                at, score = np.searchsorted(asked[0], opened["anchor_id"]), opened["positive_score"].to_numpy()
                lowest, highest = -(-low_percent * score // 100), high_percent * score // 100
                # Scores descend, so a window is a stretch of the list that starts at the first score not above it.
                first = np.array([np.searchsorted(~scores[row], ~top) for row, top in zip(at, highest, strict=True)])
                places = first[:, None] + np.arange(negatives)
                inside = np.minimum(places, scores.shape[1] - 1)
                found = scores[at[:, None], inside]
                row, place = np.nonzero((places < scores.shape[1]) & (found > _LOWEST) & (found >= lowest[:, None]))
                yield (opened.iloc[row].assign(negative_id=offered[0][order[at[row], inside[row, place]]],
                                               negative_score=found[row, place]))

    found = (against_all(anchors.join(windows, "anchors_tile")).select("anchors", "positives", "candidates")
             .mapInPandas(find_negatives, "anchor_id long, positive_id long, positive_score long, "
                                          "negative_id long, negative_score long"))
    return (_best(found, ["anchor_id", "positive_id", "positive_score"], "negative", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings``, components in steps of 1/256.

    Every seventh row stands for noisy labelling: its label moves on to the
    next of ten.  Vectors with a component that is NULL or not finite take no part.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = (load(spark, root, "embeddings").where(finite)
               .select("vec_id", moved.alias("label"),
                       F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
