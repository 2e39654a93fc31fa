"""Connected components of a graph whose edges do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import work_dir


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder.

    A checkpoint keeps the size estimate of its plan.  Over rounds of joins
    the estimates would grow by multiplication until planning stalls, so the
    rows are wrapped anew, without one.
    """
    spark, rows = df.sparkSession, df.checkpoint()._jdf
    return DataFrame(spark._jsparkSession.createDataFrame(rows.javaRDD(), rows.schema()), spark)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` (``a``, ``b``).

    Each round ties every node's larger neighbours, and then its smaller ones,
    to the smallest neighbour, until all nodes hang directly on the smallest
    node of their component; the number of rounds grows with the logarithm of
    the longest path.  Rounds are written to the checkpoint folder.  Smallest
    neighbours are aggregated before the shuffle, and the join that follows
    can be split by adaptive execution, so a node with very many neighbours
    does not burden one task.
    """
    work_dir(edges.sparkSession)

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "node")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = _stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct())
    before = None
    while (now := state(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _stored(smallest(both).select("node", F.least("node", "least").alias("least")))
        large = _stored(both.join(least, F.col("a") == F.col("node")).where("b > a")
                        .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = _stored(smallest(large))
        small = large.join(least, F.col("a") == F.col("node"))
        pairs = _stored(small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
                        .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
                        .distinct())
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
