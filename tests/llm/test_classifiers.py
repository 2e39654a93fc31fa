"""Toxicity and quality: accuracy on held-out documents, rules of the grammar, odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabulon.llm.quality import document_quality, score_quality
from tabulon.llm.toxicity import KINDS, Lexicon, clause_kinds, document_toxicity, score_toxicity


def held_out_rates(spark, root, scored, label):
    """Share of the held-out documents of label 1, and of label 0, that are predicted right."""
    rows = (scored.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
            .groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("right")).collect())
    return {r[label]: r.right for r in rows}


def test_held_out_toxicity(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    right = held_out_rates(spark, root, document_toxicity(spark, root), "toxic")
    assert right[1] > 0.75
    assert right[0] > 0.98


def test_held_out_quality(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    right = held_out_rates(spark, root, document_quality(spark, root), "quality")
    assert right[1] > 0.97
    assert right[0] > 0.85


@pytest.mark.parametrize(("text", "kind"), [
    # Made-up insults and threats, one for each rule.
    ("what an idiot", "I"), ("you are an idiot", "D"), ("a stupid idiot", "H"), ("I will hurt you", "K"),
    ("they said idiot", "Q"), ("he is not an idiot", "X")])
def test_clauses_by_kind(text, kind):
    assert dict(zip(KINDS, clause_kinds(text, Lexicon({})), strict=True))[kind] == 1


def test_harmless_clauses():
    assert clause_kinds("you are not here. They said so. The idiom holds", Lexicon({})) == [0] * len(KINDS)


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_odd_rows(spark, odd_docs, no_docs, score):
    # Made-up labelled texts.
    sample = spark.createDataFrame([(i, f"word{i} idiot" if i % 2 else f"word{i} fine", i % 2) for i in range(20)],
                                   "doc_id long, text string, label int")
    for labelled in (sample, sample.limit(0)):
        rows = score(odd_docs, labelled).collect()
        assert len(rows) == odd_docs.count()
        assert all(0 <= r.score <= 1 for r in rows)
        assert score(no_docs, labelled).count() == 0
