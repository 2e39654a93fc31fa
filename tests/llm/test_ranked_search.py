"""Ranked search against a brute-force version that scores every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tabulon.llm import ranked_search
from tabulon.llm.ranked_search import benchmark_matches, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in TERM.findall(text or "")]


def brute_force(docs, queries, k=10):
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    documents = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    expected = set()
    for item, text in queries:
        scored = []
        for doc, c in counted:
            if doc is None or not c:
                continue
            m = 10 + 90 * sum(c.values()) * documents // total
            scored.append((-sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]), doc))
        expected |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1) if score}
    return expected


@pytest.mark.parametrize("block_terms", [500_000, 300])
def test_benchmark_against_brute_force(spark, data_dir, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(ranked_search, "SKETCH_ROWS", 50)
    root = f"{data_dir}/sf0.001"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    found = [tuple(r) for r in benchmark_matches(spark, root).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(docs, items)


def test_slots_shared_by_many_terms(spark, monkeypatch):
    # With two slots nearly every bound is too high, and only exact scores decide.
    monkeypatch.setattr(ranked_search, "SLOTS", 2)
    docs = [(i, " ".join(f"w{j}" for j in range(1, 40) if i % j == 0)) for i in range(300)]
    queries = [(i, f"w{i} w{i + 3} W{2 * i} unknown") for i in range(1, 15)]
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(queries, "item_id long, text string"), k=7)
    assert {tuple(r) for r in found.collect()} == brute_force(docs, queries, k=7)


def test_odd_rows_and_no_rows(spark, odd_docs, no_docs):
    queries = [(1, "cat, MAT"), (2, None), (3, "..."), (None, "cat"), (4, "\U0001f600 word")]
    asked = spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, doc_id long")
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    found = [tuple(r) for r in rank_documents(odd_docs, asked).collect()]
    # The repeated row of document 2 is found twice.
    assert [(r[1], r[2]) for r in sorted(found) if r[0] == 1] == [(1, 1), (2, 2), (3, 2)]
    assert set(found) == brute_force(docs, [q for q in queries if q[0] is not None])
    assert rank_documents(no_docs, asked).count() == 0
    assert rank_documents(odd_docs, asked.limit(0)).count() == 0
