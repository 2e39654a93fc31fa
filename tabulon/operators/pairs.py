"""Pairs of items that share owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of one owner that are paired in one task; the pairs of a larger basket are split.
BASKET_ITEMS = 512


def pairs_in_common(owned: DataFrame, owner: str, item: str, basket_items: int = BASKET_ITEMS) -> DataFrame:
    """How many owners each pair of different items has in common.

    ``owned`` has one row per ``owner`` and ``item``, neither NULL.  Columns:
    ``item_a`` (the lower one), ``item_b``, ``owners``; only pairs with an owner.

    An owner's items are dealt into parts of about ``basket_items``.  Every
    part meets every part of the same owner under a key of its own, so the
    pairs of a very large basket are made in many tasks.
    """
    large = (owned.groupBy(owner).agg(F.ceil(F.count(F.lit(1)) / basket_items).alias("_parts"))
             .where("_parts > 1"))
    dealt = (owned.join(large, owner, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
             .withColumn("_part", F.pmod(F.xxhash64(item), F.col("_parts")))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))))
    a = dealt.select(owner, F.col("_part").alias("_a"), F.col("_other").alias("_b"), F.col(item).alias("item_a"))
    b = dealt.select(owner, F.col("_other").alias("_a"), F.col("_part").alias("_b"), F.col(item).alias("item_b"))
    return (a.join(b, [owner, "_a", "_b"]).where("item_a < item_b")
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("owners")))
