"""Exact search for the vectors with the highest inner product.

Vectors are dealt to shards, and each shard keeps its own in a ball tree.  A
ball's centre and radius bound the inner product of a query with anything in
it, so whole subtrees drop out once a query has ``k`` better results.  Every
query first searches the shard it lies in.  Its ``k``-th score there goes along
to the other shards, where most balls then fall below it at once.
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

SHARD_ROWS = 8192
LEAF_ROWS = 128
_LOWEST = np.iinfo(np.int64).min
_FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Integer vectors in nested balls.

    The rows of a node lie side by side, so a node is a range of rows.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        # start, end, first child (0 for a leaf; the second follows it), and each ball's centre and radius.
        self.nodes, self.centres, self.radii = [[0, len(ids), 0]], [], []
        for node in self.nodes:
            rows = vectors[order[node[0]:node[1]]].astype(float)
            centre = rows.mean(axis=0)
            away = np.sqrt(((rows - centre) ** 2).sum(axis=1))
            self.centres.append(centre)
            self.radii.append(away.max())
            if len(rows) > LEAF_ROWS and away.max() > 0:
                # Split by the direction from one far row to the row farthest from it.
                one = rows[away.argmax()]
                other = rows[((rows - one) ** 2).sum(axis=1).argmax()]
                order[node[0]:node[1]] = order[node[0]:node[1]][np.argsort(rows @ (other - one), kind="stable")]
                middle = (node[0] + node[1]) // 2
                node[2] = len(self.nodes)
                self.nodes += [[node[0], middle, 0], [middle, node[1], 0]]
        self.ids, self.vectors = ids[order], vectors[order]

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to ``k`` rows for each query, best first; a query's own id is left out.

        Only scores of at least ``least`` (one per query) count.  Places
        without a row have the lowest integer as their score.
        """
        width = min(self.vectors.shape[1], queries.shape[1])
        largest = float(np.abs(self.vectors[:, :width]).max(initial=0)) * float(np.abs(queries).max(initial=0)) * width
        kind = np.float64 if largest < 2 ** 53 else np.int64
        rows, asked = self.vectors[:, :width].astype(kind), queries[:, :width].astype(kind)
        exact = asked.astype(float)
        lengths = np.sqrt((exact ** 2).sum(axis=1))
        found, scores = np.full((len(ids), k), -1, np.int64), np.full((len(ids), k), _LOWEST, np.int64)
        least = least.copy()

        def bounds(node: int, active: np.ndarray) -> np.ndarray:
            bound = exact[active] @ self.centres[node][:width] + lengths[active] * self.radii[node]
            return bound + 1e-9 * np.abs(bound) + 1e-6

        def visit(node: int, active: np.ndarray, bound: np.ndarray) -> None:
            active = active[bound >= least[active]]
            if not len(active):
                return
            start, end, child = self.nodes[node]
            if child:
                below = sorted(((bounds(n, active), n) for n in (child, child + 1)), key=lambda b: -b[0].sum())
                for bound, n in below:
                    visit(n, active, bound)
                return
            new = (asked[active] @ rows[start:end].T).astype(np.int64)
            new[self.ids[start:end] == ids[active][:, None]] = _LOWEST
            better = (new >= least[active][:, None]).any(axis=1) & (new > _LOWEST).any(axis=1)
            active, new = active[better], new[better]
            all_scores = np.hstack([scores[active], new])
            all_ids = np.hstack([found[active], np.broadcast_to(self.ids[start:end], new.shape)])
            best = np.lexsort((all_ids, -all_scores.astype(kind)), axis=-1)[:, :k]
            scores[active] = np.take_along_axis(all_scores, best, axis=1)
            found[active] = np.take_along_axis(all_ids, best, axis=1)
            least[active] = np.maximum(least[active], scores[active][:, -1])

        everyone = np.arange(len(ids))
        visit(0, everyone, bounds(0, everyone))
        return found, scores


def _results(ids: np.ndarray, found: np.ndarray, scores: np.ndarray, least: np.ndarray) -> pd.DataFrame:
    rows, places = np.nonzero((scores > _LOWEST) & (scores >= least[:, None]))
    return pd.DataFrame({"query_id": ids[rows], "vec_id": found[rows, places], "score": scores[rows, places]})


def highest_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each query the ``k`` other vectors with the highest inner product, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector`` (array of integers); the rows
    where ``is_query`` holds are searched for among all rows.  Columns:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; fewer than ``k``
    rows where there are fewer vectors.

    Rows with a NULL id, a NULL vector or a NULL in it take no part.  Repeated
    rows count once.  A vector shorter than another is as if zeros followed.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
                           & ~F.exists("vector", lambda x: x.isNull()))
    shards = max(1, -(-usable.count() // SHARD_ROWS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[~pd.Series([(i, v.tobytes()) for i, v in zip(rows["vec_id"], rows["vector"], strict=True)],
                               index=rows.index).duplicated()]
        table = np.zeros((len(rows), max(1, rows["vector"].map(len).max())), np.int64)
        for row, vector in zip(table, rows["vector"], strict=True):
            row[:len(vector)] = vector
        small = np.abs(table).max(initial=0) < 2 ** 15
        tree = BallTree(rows["vec_id"].to_numpy(), table.astype(np.int16) if small else table)
        asked = np.isin(tree.ids, rows.loc[rows["is_query"], "vec_id"])
        ids, queries = tree.ids[asked], tree.vectors[asked]
        least = np.full(len(ids), _LOWEST + 1)
        found, scores = tree.search(ids, queries, least, k)
        home = _results(ids, found, scores, least)
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "tree": [pickle.dumps(tree)],
                             "queries": [pickle.dumps((ids, queries, np.maximum(scores[:, -1], least)))],
                             "home": [home.to_dict("records")]})

    # Each row is a whole shard: its tree, its queries with their scores so far, and what they found there.
    trees = (usable.select("vec_id", "vector", is_query.alias("is_query"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))
             .groupBy("shard").applyInPandas(build, "shard long, tree binary, queries binary, "
                                                    f"home array<struct<{_FOUND.replace(' long', ': long')}>>")
             .checkpoint())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, asked in zip(batch["tree"], batch["queries"], strict=True):
                ids, queries, least = pickle.loads(asked)
                yield _results(ids, *pickle.loads(tree).search(ids, queries, least, k), least)

    elsewhere = (trees.select(F.col("shard").alias("from_shard"), "queries",
                              F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"))
                 .where("shard != from_shard").join(trees.select("shard", "tree"), "shard")
                 .select("tree", "queries").mapInPandas(search, _FOUND))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (trees.select(F.inline("home")).unionByName(elsewhere)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth one, components in steps of 1/64.

    Vectors with a component that is NULL or not finite take no part.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = (load(spark, root, "embeddings").where(finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")))
    return highest_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20)
