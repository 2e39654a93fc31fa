"""Toxicity by a weighted finite-state grammar over clauses.

A text becomes a string with one sign per word: insult, threat, target,
negation, reported speech, or any other word; clauses end at stops.  Rewrite
rules, each a finite-state transducer, run one after another over that
string, so together they are their composition.  They turn an insult into a
directed, negated or reported one and a threat beside a target into a threat
against it.  A document is scored by the kinds of clauses that matched, not by
isolated words.

The lexicon starts from a few words per language and grows by word beginnings
that labelled toxic documents use and clean ones do not.  The weight of each
kind of clause is learnt from labelled documents too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import PandasUDFType

from tabulon.llm.labelled import Logistic, is_held_out, labelled_sample
from tabulon.llm.texts import text_or_empty
from tabulon.sources.tables import load

# Labelled documents that the lexicon and the weights are learnt from, at most.
SAMPLE_ROWS = 20_000
# Word beginnings in the learnt lexicon, at most.
LEARNT_STEMS = 5_000
STEM_LENGTHS = range(4, 10)

# Words that open the lexicon, in English, German, French and Spanish.
WORDS = {
    "I": "idiot moron stupid loser pathetic worthless disgusting scum trash clown dumb imbecile "
         "dummkopf trottel abschaum connard imbécile ordure estúpido imbécil escoria",
    "T": "kill hurt destroy strangle shoot stab töten umbringen tuer frapper matar golpear",
    "Y": "you your yours u dich dir euch dein deine te toi vous votre tu ti usted",
    "N": "not never no isn't aren't nicht kein keine pas jamais nunca",
    "R": "said says saying wrote called quoted reported sagte schrieb dit écrit dijo escribió",
}
_STOPS = ".,;:!?\"'()"


def _weaken(kind: str):
    """Replacement that turns plain insults and threats of the matched stretch into ``kind``."""
    return lambda match: match[0].replace("I", kind).replace("K", kind)


# In order: insults that another follows, threats against a target, directed insults, insults in
# reported speech, negated ones.
# Signs they write: H heaped, K threat at a target, D directed, Q reported, X negated insult.
RULES = (
    (re.compile(r"I(?=[^|]*I)"), "H"),
    (re.compile(r"T(?=[^|]{0,3}Y)"), "K"),
    (re.compile(r"Y[^|I]{0,3}I|I(?=[^|]{0,2}Y)"), lambda match: match[0].replace("I", "D")),
    (re.compile(r"R[^|]*"), _weaken("Q")),
    (re.compile(r"N[^|N]{0,2}[IK]"), _weaken("X")),
)
KINDS = "IHDKQX"


def beginnings(word: str) -> list[str]:
    """Beginnings of ``word`` that leave at least one letter over; a stem may be a harmless word by itself."""
    return [word[:n] for n in STEM_LENGTHS if n < len(word)]


class Lexicon(dict):
    """Sign of each word; words not met before are looked up by their letters and their beginning."""

    def __init__(self, stems: dict[str, str]):
        super().__init__()
        self.stems = stems
        self.signs = {word: sign for sign, words in WORDS.items() for word in words.split()}

    def __missing__(self, word: str) -> str:
        if len(self) > 500_000:
            self.clear()
        letters = word.strip(_STOPS).lower()
        sign = self.signs.get(letters) or next(
            (self.stems[stem] for stem in beginnings(letters) if stem in self.stems), "-")
        self[word] = sign = sign + "|" if word[-1:] in tuple(".;:!?") else sign
        return sign


def clause_kinds(text: str, lexicon: Lexicon) -> list[int]:
    """How many clauses of each of :data:`KINDS` the text has."""
    signs = "".join(map(lexicon.__getitem__, text.split()))
    if "I" not in signs and "T" not in signs:
        return [0] * len(KINDS)
    for pattern, change in RULES:
        signs = pattern.sub(change, signs)
    clauses = signs.split("|")
    return [sum(kind in clause for clause in clauses) for kind in KINDS]


def _features(counts: np.ndarray) -> np.ndarray:
    """Whether each kind of clause occurs, and how often on a logarithmic scale."""
    return np.hstack([counts > 0, np.log1p(counts)])


def learn_stems(sample: DataFrame, most: int = LEARNT_STEMS) -> dict[str, str]:
    """Word beginnings that mark toxic documents in ``sample`` (``text``, ``label``).

    One counts if the toxic documents with it are too many to be chance:
    were it unrelated to the label, seeing so many among the documents that
    have it would be less likely than one in ten million.  Equal texts count once.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = {word.strip(_STOPS) for word in set(text.lower().split())}
                found[label > 0].update({stem for word in words for stem in beginnings(word)})
            clean, toxic = found
            yield pd.DataFrame([(stem, n, clean[stem]) for stem, n in toxic.items()]
                               + [(stem, 0, n) for stem, n in clean.items() if stem not in toxic],
                               columns=["stem", "toxic", "clean"])

    texts = sample.groupBy("text").agg(F.max("label").alias("label"))
    rate = texts.agg((F.sum("label") + 1) / (F.count(F.lit(1)) + 2)).first()[0] or 0.5
    seen = F.col("toxic") + F.col("clean")
    share = F.greatest(F.col("toxic") / seen, F.lit(1e-9))
    # Chernoff's bound on the chance of so many toxic documents.
    surprise = seen * (share * F.log(share / rate) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate)))
                       .otherwise(0.0))
    stems = (texts.mapInPandas(count, "stem string, toxic long, clean long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((share > 0.9) & (surprise > F.lit(float(np.log(1e7)))))
             .orderBy(surprise.desc(), "stem").limit(most))
    return {row.stem: "I" for row in stems.select("stem").collect()}


def learn_toxicity(sample: DataFrame) -> Callable[[Column], Column]:
    """A function from a text to its toxicity, from 0 to 1.

    ``sample`` holds labelled documents (``text``, ``label`` 1 for toxic),
    few enough for their clause counts to fit on the driver.  Without any, the
    opening words alone decide.  A NULL or empty text matches no clause and
    gets the lowest score.
    """
    stems = learn_stems(sample)

    def kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(stems)
        for batch in batches:
            counts = [clause_kinds(text, lexicon) for text in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "kinds": counts})

    rows = sample.select("label", "text").mapInPandas(kinds, "label int, kinds array<int>").collect()
    # One made-up document of each common kind keeps the weights sound when few are labelled.
    counts = np.array([row.kinds for row in rows] + [[0] * len(KINDS), *np.eye(len(KINDS), dtype=int)[:3].tolist()])
    model = Logistic(_features(counts), np.array([row.label for row in rows] + [0, 1, 1, 1]), penalty=0.1)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(stems)
        for texts in batches:
            found = np.array([clause_kinds(text, lexicon) for text in texts]).reshape(-1, len(KINDS))
            yield pd.Series(model(_features(found)))

    scored = F.pandas_udf(score, "double", PandasUDFType.SCALAR_ITER)
    return lambda text: scored(text_or_empty(text))


def score_toxicity(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every document, whole texts read; see :func:`learn_toxicity`."""
    return docs.select("doc_id", learn_toxicity(sample)(F.col("text")).alias("score"))


def without_toxic(docs: DataFrame, sample: DataFrame, score: float = 0.7) -> DataFrame:
    """``docs``, all columns, without those that score ``score`` or more."""
    return docs.where(learn_toxicity(sample)(F.col("text")) < score)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from two thirds of ``labels``."""
    docs, held_out = load(spark, root, "documents"), is_held_out(F.col("doc_id"), 3, 1)
    sample = labelled_sample(docs, load(spark, root, "labels"), "toxic", ~held_out, SAMPLE_ROWS)
    return (score_toxicity(docs, sample)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))
