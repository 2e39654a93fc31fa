"""From raw documents to training sequences, in five stages.

Each stage works on everything that the one before it kept.  Its result is
written as Parquet in the shared work folder and read again, so a lost
executor never sends the work back to the first stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import exact_dedup, labelled, mixing, near_duplicates, packing, toxicity
from tabulon.session import work_dir
from tabulon.sources.tables import load

TOXIC_SCORE = 0.7


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score as toxic go; the grammar is learnt from the ``labels`` table."""
    sample = labelled.labelled_sample(docs, load(spark, root, "labels"), "toxic", F.lit(True), toxicity.SAMPLE_ROWS)
    return toxicity.without_toxic(docs, sample, TOXIC_SCORE)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return exact_dedup.without_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates stays: that of the smallest id."""
    return near_duplicates.without_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources in their target weights: documents are left out, or repeated, as the mix takes them."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of the documents' tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; the last result is lazy."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = load(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, root)
