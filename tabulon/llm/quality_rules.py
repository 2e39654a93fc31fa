"""Which documents are worth keeping: plain counts first, then a model of words and letters.

Texts that are too short, or that mostly repeat themselves, fail by counting.
The others are judged by a logistic regression over hashed n-grams: single
words and pairs, and three characters in a row.  It is fitted by Spark on
labelled documents that pass the counts.  Labelled documents that the
regression has not seen then turn its sums into probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.labelled import Logistic, is_held_out, labelled_sample
from tabulon.llm.texts import text_or_empty
from tabulon.session import work_dir
from tabulon.sources.tables import load

# A text fails with fewer words than this, or if more than this share of its words is repeated.
LEAST_WORDS = 50
MOST_REPEATED = 0.5
# Other texts are kept from this probability of being good.
KEEP_SCORE = 0.5
# Labelled documents that are learnt from, at most.
SAMPLE_ROWS = 4_000
BUCKETS = 2 ** 14
# Characters whose n-grams are hashed at a time.
BLOCK_CHARS = 2 ** 20

_SPACES = " \t\n\v\f\r"
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _coded(words: list[bytes]) -> tuple[np.ndarray, dict[bytes, int]]:
    """Each word's number, and the numbers of all different words."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words)), numbers


def _repeated(codes: np.ndarray, different: int) -> int:
    """Number of words that lie in three words in a row found at least twice."""
    if len(codes) < 4:
        return 0
    pairs = codes[:-2] * different + codes[1:-1]
    if different >= 2 ** 20:  # keep the next product within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, found = np.unique(pairs * different + codes[2:], return_inverse=True, return_counts=True)
    again, inside = found[window] > 1, np.zeros(len(codes), bool)
    for shift in range(3):
        inside[shift:len(again) + shift] |= again
    return int(inside.sum())


def _hashed(*parts: np.ndarray) -> np.ndarray:
    """A bucket for each n-gram; ``parts`` hold the first, second, ... member of every n-gram."""
    mixed = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(BUCKETS)).astype(np.int64)


class TextFigures:
    """The counts of a text and its hashed n-grams."""

    def __init__(self, text: str):
        data = text.encode("utf-8", "surrogatepass")
        # On bytes, split() parts at just the space and the controls tab to carriage return.
        words = data.split()
        codes, numbers = _coded(words)
        lines = [line for line in data.split(b"\n") if line.strip()]
        self.text = text
        self.counts = (len(words), len(text) - sum(map(text.count, _SPACES)), len(_SYMBOLS.findall(text)),
                       len(lines) - len(set(lines)), _repeated(codes, len(numbers)))
        self.failed = len(words) < LEAST_WORDS or self.counts[-1] > MOST_REPEATED * len(words)
        self.words = np.fromiter(map(zlib.crc32, numbers), np.uint64, len(numbers))[codes]

    def ngrams(self) -> Iterator[tuple[np.ndarray, float]]:
        """Buckets of n-grams and the weight of each; those of words, and those of characters, weigh 1 in all."""
        if len(self.words):
            yield _hashed(self.words), 0.5 / len(self.words)
        if len(self.words) > 1:
            yield _hashed(self.words[:-1], self.words[1:]), 0.5 / (len(self.words) - 1)
        for start in range(0, len(self.text) - 2, BLOCK_CHARS):
            block = self.text[start:start + BLOCK_CHARS + 2].encode("utf-32-le", "surrogatepass")
            letters = np.frombuffer(block, np.uint32).astype(np.uint64)
            yield _hashed(letters[:-2], letters[1:-1], letters[2:]), 1 / (len(self.text) - 2)

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """The buckets in use and the weight in each."""
        weights = np.zeros(BUCKETS)
        for buckets, weight in self.ngrams():
            weights += np.bincount(buckets, minlength=BUCKETS) * weight
        used = np.flatnonzero(weights)
        return used, weights[used]

    def total(self, weights: np.ndarray) -> float:
        """Sum of the features times ``weights``."""
        return sum(float(weights[buckets].sum()) * weight for buckets, weight in self.ngrams())


def _fit(sample: DataFrame) -> tuple[np.ndarray, Logistic]:
    """Weights of the buckets, and the curve from a text's sum to its probability."""
    work_dir(sample.sparkSession)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            figures = [(label, TextFigures(text)) for label, text in zip(batch["label"], batch["text"], strict=True)]
            rows = [(label, *figure.features()) for label, figure in figures if not figure.failed]
            yield pd.DataFrame(rows, columns=["label", "buckets", "weights"])

    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 0
    vector = F.udf(lambda buckets, weights: SparseVector(BUCKETS, buckets, weights), VectorUDT())
    # An empty text of each side keeps the fit sound when few texts are labelled.
    rows = (sample.where(half).select("label", "text")
            .mapInPandas(features, "label double, buckets array<int>, weights array<double>")
            .unionByName(sample.sparkSession.createDataFrame(
                [(0.0, [], []), (1.0, [], [])], "label double, buckets array<int>, weights array<double>"))
            .select("label", vector("buckets", "weights").alias("features")).checkpoint()
            # The sample is small and is read once per step of the fit, so few tasks are quicker.
            .coalesce(2))
    weights = LogisticRegression(maxIter=20, regParam=0.01).fit(rows).coefficients.toArray()

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            figures = [(label, TextFigures(text)) for label, text in zip(batch["label"], batch["text"], strict=True)]
            yield pd.DataFrame([(label, figure.total(weights)) for label, figure in figures if not figure.failed],
                               columns=["label", "total"])

    seen = sample.where(~half).select("label", "text").mapInPandas(totals, "label int, total double").collect()
    # A made-up sum of each side, for the same reason.
    curve = Logistic(np.array([[row.total] for row in seen] + [[-1.0], [1.0]]),
                     np.array([row.label for row in seen] + [0, 1]), penalty=0.01)
    return weights, curve


def judge_quality(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Counts, score and verdict for every document, whole texts read.

    Columns: ``doc_id``; ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``, the characters among ``#*$%&|<>``; ``n_dup_lines``, the
    lines with a word that equal an earlier line; ``n_repeat_words``, the words
    in any three words in a row that the text has at least twice;
    ``base_failed``, whether the text has fewer than 50 words or more than half
    of them are repeated; ``score`` (0 to 1, higher: likelier good); ``kept``,
    true from a score of 0.5 where the counts do not fail.

    ``sample`` holds labelled documents (``doc_id``, ``text``, ``label`` 1 for
    good); their number must be bounded.  A NULL text counts as an empty one,
    which fails.  Rows without an id and repeated rows are judged like others.
    Other columns are not read.
    """
    weights, curve = _fit(sample)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            figures = [TextFigures(text) for text in batch["text"]]
            result = pd.DataFrame([figure.counts for figure in figures], columns=_COUNTS)
            result["doc_id"] = batch["doc_id"].to_numpy()
            result["base_failed"] = [figure.failed for figure in figures]
            result["score"] = curve(np.array([figure.total(weights) for figure in figures]).reshape(-1, 1))
            result["kept"] = ~result["base_failed"].astype(bool) & (result["score"] >= KEEP_SCORE)
            yield result[["doc_id", *_COUNTS, "base_failed", "score", "kept"]]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
            .mapInPandas(judge, f"doc_id {id_type}, {', '.join(f'{name} long' for name in _COUNTS)}, "
                                "base_failed boolean, score double, kept boolean"))


def document_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every row of ``documents``, learnt from four fifths of ``labels``; ``held_out`` marks the rest."""
    docs, held_out = load(spark, root, "documents"), is_held_out(F.col("doc_id"), 5, 0)
    sample = labelled_sample(docs, load(spark, root, "labels"), "quality", ~held_out, SAMPLE_ROWS)
    return judge_quality(docs, sample).withColumn("held_out", held_out)
