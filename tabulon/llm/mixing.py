"""Mixing sources to target weights, by words.

Every document gets a hash-random key.  Keys are uniform, so their top bits
deal each source's documents into ranges of equal size that are already in
key order; running totals over the ranges, and inside each range, give the
number of words that stand before a document in its source's random order.
A source's budget is cut exactly there: whole passes over the source first,
then the documents in front of the cut, the last of them in part.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.texts import word_count
from tabulon.session import work_dir
from tabulon.sources.tables import load

# Ranges of the random key within each source; one task orders one range.
KEY_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5,
                   max_repeats: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources
    in code-point order, NULL last, weigh ``weights`` in turn, and share
    ``share`` times all words by weight.  No target exceeds ``max_repeats``
    times its source; what is above goes to the others by weight.

    That sharing has a closed form.  Sources are filled in order of limit per
    weight; one is full if giving every source its level would not use up the
    budget.  The rest divide what the full ones leave.  The input is one row
    per source, so ordering it in one task is cheap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                     ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("limit"))
    by_level = Window.orderBy(F.col("level"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = (weighed.withColumn("level", F.col("limit") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("limits_so_far", F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("weight_after", F.coalesce(F.sum("weight").over(
                  by_level.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0)))
              .withColumn("full", F.col("limits_so_far") + F.col("level") * F.col("weight_after") <= F.col("budget")))
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return filled.select("source", "source_size",
                         F.when(F.col("full"), F.col("limit"))
                         .otherwise(left * F.col("weight") / open_weight).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5,
                max_repeats: float = 2.0, seed: int = 0, row: str | None = None) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words wanted of the source), ``taken``.  The taken words of a
    source add up to its target rounded to whole words, unless ids repeat
    with texts of unequal length, whose order is then by length.

    A NULL text has no words and is taken 0 times; NULL is a source of its
    own.  Reruns agree, as the random order depends only on ``seed`` and the
    ids, and on the texts of documents without an id.  The sized documents are
    written to the checkpoint folder once, so texts are read once.  ``row``
    names a column that tells rows of equal ids apart; it is returned too.
    """
    work_dir(docs.sparkSession)
    rows = [row] if row else []
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    sized = (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"), *rows)
             .withColumn("range", F.shiftrightunsigned("key", 64 - KEY_BITS))
             .checkpoint())
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeats)
    in_source = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("before_range", F.coalesce(F.sum("range_size").over(in_source), F.lit(0)))
              .withColumnRenamed("source", "of_source"))
    starts = (starts.join(targets, F.col("of_source").eqNullSafe(F.col("source")))
              .select("of_source", F.col("range").alias("of_range"), "before_range", "source_size", "target"))
    in_range = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", *rows)
                .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("before_here", F.coalesce(F.sum("size").over(in_range), F.lit(0)))
    wanted = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).cast("long")
    rest = wanted - passes * F.col("source_size") - F.col("before_range") - F.col("before_here")
    return (placed.join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (passes * F.col("size") + F.least("size", F.greatest(F.lit(0), rest))).alias("taken"), *rows))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5,
                    max_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs``, all columns, with each row as often as the mix takes it.

    Documents stay whole: one that is cut is in the mix if half of it is.
    Documents without words are left out.  The rows are written with a number
    first, so rows of equal or missing ids are documents of their own.
    """
    folder = f"{work_dir(docs.sparkSession)}/mixing/{uuid.uuid4().hex}"
    (docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row"))
     .write.option("compression", "zstd").parquet(folder))
    rows = docs.sparkSession.read.parquet(folder)
    mix = mix_sources(rows.select("doc.doc_id", "doc.source", "doc.text", "row"), weights, share, max_repeats, seed, "row")
    times = (mix.where("size > 0").select("row", F.round(F.col("taken") / F.col("size")).cast("int").alias("times"))
             .where("times > 0"))
    return rows.join(times, "row").select(F.explode(F.array_repeat("doc", F.col("times"))).alias("doc")).select("doc.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of every document of the ``documents`` table, its sources weighing 5, 2, 1 in turn."""
    return (mix_sources(load(spark, root, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))
