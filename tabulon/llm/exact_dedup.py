"""Exact duplicates: texts equal byte for byte once A-Z are lower-cased.

Rows are grouped by a 128-bit content hash *and* the text itself, so two
texts that share a hash stay apart.  The grouping is a hash aggregate with
fixed-size results: each task first folds its own copies into one row, so a
text that fills a third of the table costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.texts import ascii_lower, text_or_empty
from tabulon.sources.tables import load


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """For each document, which document of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept``, ``text_sha256`` (of the lower-cased text).

    A NULL text equals the empty text.  A document without an id is kept only
    where its whole group has none.  Rows repeated under the kept id are all
    marked kept; :func:`without_exact_duplicates` leaves one of them.  An
    empty table gives an empty result; other columns are not read.

    Documents find their group by content hash and SHA-256 together.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"),
                        ascii_lower(text_or_empty(F.col(text_column))).alias("folded"))
    texts = texts.withColumn("content", content_hash(F.col("folded")))
    groups = (texts.groupBy("content", "folded")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("content", F.sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = texts.select("doc_id", "content", F.sha2("folded", 256).alias("text_sha256"))
    return (members.join(groups, ["content", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def without_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that of the largest id.

    All columns pass through as they are.  The choice runs as a per-key limit
    before the shuffle, so each task sends at most one row of a group.
    """
    folded = ascii_lower(text_or_empty(docs[text_column]))
    first = F.row_number().over(Window.partitionBy(content_hash(folded), folded)
                                .orderBy(docs[id_column].desc_nulls_last()))
    row = F.struct(*[docs[name] for name in docs.columns])
    return (docs.select(row.alias("row"), first.alias("place"))
            .where(F.col("place") == 1).select("row.*"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which of the equal documents of the ``documents`` table stays, one row per document."""
    return exact_duplicates(load(spark, root, "documents"))
