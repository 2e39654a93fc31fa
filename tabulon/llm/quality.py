"""Text quality by compression.

Two zstandard dictionaries are built, from good and from bad labelled texts.
A text is like the side whose dictionary compresses it better.  The difference
of the two compressed sizes, relative to their sum, becomes a probability by
a logistic curve fitted to labelled texts that the dictionaries have not seen.
The curve also allows for how far the text shrinks at all, as texts that
repeat themselves do, and for its length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.labelled import Logistic, is_held_out, labelled_sample
from tabulon.llm.texts import text_or_empty
from tabulon.sources.tables import load

# Labelled documents that the dictionaries and the curve are learnt from, at most.
SAMPLE_ROWS = 12_000
DICTIONARY_BYTES = 112 * 1024
# Texts are compressed in blocks, so that a long one is compared with the dictionaries all the way.
BLOCK_BYTES = 2048
LEVEL = 3


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: Iterator[str]) -> bytes:
    """A dictionary for ``texts``; the texts themselves where they are too few to build one."""
    blocks = [block for text in texts for block in _blocks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


class CompressionScale:
    """Compares how well a good and a bad dictionary compress a text."""

    def __init__(self, good: bytes, bad: bytes):
        self.sides = []
        for data in (good, bad):
            words = zstandard.ZstdCompressionDict(data)
            words.precompute_compress(level=LEVEL)
            self.sides.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False,
                                                       write_checksum=False, write_dict_id=False))

    def __call__(self, text: str) -> tuple[float, float, float]:
        """Side, shrinkage and length of a text.

        The side goes from -1 (like the bad texts) to 1 (like the good ones).
        Shrinkage is the smaller compressed size relative to the text's.
        Length is the logarithm of the size, short texts counting as 16 bytes.
        """
        blocks = _blocks(text)
        good, bad = (sum(len(side.compress(block)) for block in blocks) for side in self.sides)
        size = sum(map(len, blocks))
        return (bad - good) / max(1, good + bad), min(good, bad) / max(1, size), math.log2(max(16, size))


def score_quality(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier good) for every document, whole texts read.

    ``sample`` holds labelled documents (``doc_id``, ``text``, ``label`` 1 for
    good); their number must be bounded, as one task builds the dictionary of
    each side.  Half of them build the dictionaries, the other half fit the
    curve.  A NULL text counts as an empty one, which both dictionaries compress alike.  Where a side
    has no labelled text, its dictionary is empty.  Other columns are not read.
    """
    def build(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"label": batch["label"][:1], "words": [_dictionary(batch["text"])]})

    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 0
    words = {row.label: bytes(row.words) for row in sample.where(half).groupBy("label")
             .applyInPandas(build, "label int, words binary").collect()}
    good, bad = words.get(1, b""), words.get(0, b"")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scale = CompressionScale(good, bad)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "scales": [scale(text) for text in batch["text"]]})

    rows = (sample.where(~half).select("label", "text")
            .mapInPandas(compare, "label int, scales array<double>").collect())
    # A made-up text of each side keeps the curve sound when few texts are labelled.
    curve = Logistic(np.array([row.scales for row in rows] + [[0.05, 0.4, 10.0], [-0.05, 0.4, 10.0]]),
                     np.array([row.label for row in rows] + [1, 0]), penalty=0.01)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scale = CompressionScale(good, bad)
        for batch in batches:
            scales = np.array([scale(text) for text in batch["text"]]).reshape(-1, 3)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": curve(scales)})

    return (docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
            .mapInPandas(score, docs.select("doc_id", F.lit(0.0).alias("score")).schema))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every row of ``documents``, learnt from four fifths of ``labels``."""
    docs, held_out = load(spark, root, "documents"), is_held_out(F.col("doc_id"), 5, 0)
    sample = labelled_sample(docs, load(spark, root, "labels"), "quality", ~held_out, SAMPLE_ROWS)
    return (score_quality(docs, sample)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
