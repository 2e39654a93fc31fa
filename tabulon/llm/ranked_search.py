"""The documents that best match each query, ranked by the weights of the words they share.

A term's impact on a document's score depends on how rare the term is, how
often the document has it, and the document's length.  Each document folds its
impacts into a small sketch: every term belongs to one slot by its hash, and a
slot holds the greatest impact of its terms.  The sum over a query's slots is
then never below the document's score.  Documents are scored exactly in
descending order of that bound, until it falls below the best scores so far.
"""

from __future__ import annotations

import math
import string
import uuid
import zlib
from bisect import insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.texts import text_or_empty
from tabulon.session import work_dir
from tabulon.sources.tables import load

SLOTS = 2048
# Documents sketched at a time.
SKETCH_ROWS = 1024
# Queries are answered in blocks with about so many terms, which every task holds in memory.
BLOCK_TERMS = 500_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.  Their UTF-8 bytes
# are letters, digits and bytes from 128 on; A-Z becomes a-z and every other byte a space.
_KEPT = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_TO_TERMS = bytes(byte if byte in _KEPT else 32 for byte in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return text.translate(_TO_TERMS).split()


def _query_terms(queries: DataFrame) -> DataFrame:
    """``item_id`` and its different ``terms``; queries without any have no row."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [sorted(set(terms_of(text))) for text in batch["text"]]
            yield pd.DataFrame({"item_id": batch["item_id"], "term": terms}).explode("term").dropna()

    return (queries.where(F.col("item_id").isNotNull())
            .select("item_id", text_or_empty(F.col("text")).cast("binary").alias("text"))
            .mapInPandas(split, "item_id long, term binary")
            .groupBy("item_id").agg(F.collect_set("term").alias("terms")))


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` in terms, and the ``terms`` among ``numbers`` with their ``counts``, for every document."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = terms_of(text)
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                rows.append((len(words), list(found), list(found.values())))
            yield pd.DataFrame(rows, columns=["length", "terms", "counts"]).assign(doc_id=batch["doc_id"].to_numpy())

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        text_or_empty(F.col("text")).cast("binary").alias("text"))
            .mapInPandas(count, "length long, terms array<int>, counts array<int>, doc_id long"))


class BestMatches:
    """The best documents so far for each of a block's queries."""

    def __init__(self, queries: list[np.ndarray], slots: np.ndarray, k: int):
        self.queries, self.slots, self.k = queries, slots, k
        # For each query (-score, doc_id), best first.
        self.found: list[list[tuple[int, int]]] = [[] for _ in queries]

    def offer(self, ids: np.ndarray, terms: list[np.ndarray], impacts: list[np.ndarray]) -> None:
        """Take in documents with their terms and the terms' impacts."""
        sketches = np.zeros((SLOTS, len(ids)), np.int64)
        columns = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
        np.maximum.at(sketches, (self.slots[np.concatenate(terms)], columns), np.concatenate(impacts))
        for query, found in zip(self.queries, self.found, strict=True):
            bounds = sketches[self.slots[query]].sum(axis=0)
            worst, last = found[-1] if len(found) == self.k else (-1, -1)
            hopeful = np.flatnonzero((bounds > -worst) | ((bounds == -worst) & (ids < last)))
            for row in hopeful[np.lexsort((ids[hopeful], -bounds[hopeful]))]:
                if len(found) == self.k and (-bounds[row], ids[row]) >= found[-1]:
                    break
                score = int(impacts[row][np.isin(terms[row], query)].sum())
                if score > 0:
                    insort(found, (-score, int(ids[row])))
                    del found[self.k:]


def _search_block(docs: DataFrame, block: list, k: int, folder: str) -> DataFrame:
    vocabulary = sorted({term for row in block for term in row.terms})
    numbers = {bytes(term): number for number, term in enumerate(vocabulary)}
    slots = np.array([zlib.crc32(term) % SLOTS for term in numbers])
    queries = [np.array(sorted(numbers[bytes(term)] for term in row.terms)) for row in block]
    items = np.array([row.item_id for row in block])

    # Written once: the texts are split a single time, and a lost executor does not repeat it.
    _term_counts(docs, numbers).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    documents, total = counts.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    holders = np.zeros(len(numbers), np.int64)
    for term, number in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = number
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(held) + 1))) for held in holders])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = BestMatches(queries, slots, k)
        for batch in batches:
            for start in range(0, len(batch), SKETCH_ROWS):
                rows = batch[start:start + SKETCH_ROWS]
                long = 10 + 90 * rows["length"].to_numpy() * documents // total
                held = [counts.astype(np.int64) for counts in rows["counts"]]
                impacts = [weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
                           for terms, tf, m in zip(rows["terms"], held, long, strict=True)]
                best.offer(rows["doc_id"].to_numpy(), list(rows["terms"]), impacts)
        yield pd.DataFrame([(items[query], doc, -score) for query, found in enumerate(best.found)
                            for score, doc in found], columns=["item_id", "doc_id", "score"])

    matched = counts.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    return (matched.select("doc_id", "length", "terms", "counts")
            .mapInPandas(search, "item_id long, doc_id long, score long"))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query; all, if fewer.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``;
    whole texts count.  Terms are runs of letters and digits, and of any
    characters beyond ASCII, with A-Z in lower case.  With N documents that
    have a term, df of them holding a given one, and m a document's length in
    percent of the mean, damped to 10 + 90 %, each different term of the query
    that the document holds tf times adds
    ``floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 8m))``.
    Columns: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``; equal scores
    come by ascending ``doc_id``.

    A NULL text has no terms.  Documents without an id count in N and df but
    are not returned; repeated rows are documents of their own.  Queries
    without an id or terms return nothing; rows of one query id are one query.
    """
    spark = docs.sparkSession
    folder = f"{work_dir(spark)}/terms-{uuid.uuid4().hex}"
    asked = _query_terms(queries).checkpoint()
    blocks = 1 + (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).orderBy("item_id").collect()
        if block:
            found = found.unionByName(_search_block(docs, block, k, f"{folder}/{number}"))
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matching ``documents`` for every item of ``benchmark``."""
    return rank_documents(load(spark, root, "documents"), load(spark, root, "benchmark"))
