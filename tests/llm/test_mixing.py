"""Targets against sharing in rounds, and budgets cut to the word."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tabulon.llm.mixing import document_mix, mix_sources, mixed_documents, source_targets


def shared_in_rounds(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Gives out the budget by weight, again and again, to the sources below their limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / free for s in order}
        over = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 1000, "c": 50, None: 70}, {"only": 7},
    {"A": 1, "a": 500, "é": 30, "\U0001f600": 900, None: 0}])
def test_targets_match_sharing_in_rounds(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table).collect()}
    assert found == pytest.approx(shared_in_rounds(sizes))


def test_taken_words_meet_the_targets(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    mix = mix_sources(spark.read.parquet(f"{root}/documents.parquet")).collect()
    taken, target = defaultdict(int), {}
    for r in mix:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert taken == {source: round(wanted) for source, wanted in target.items()}
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in mix))
    again = document_mix(spark, root).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in mix)


@pytest.mark.parametrize("ids", ["all", "none", "few"])
def test_mixed_rows_meet_the_targets_whatever_their_ids(spark, ids):
    rows = [(i if ids == "all" else i % 7 if ids == "few" else None, f"w{i} a b c", "abc"[i % 3], i) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row int")
    found = mixed_documents(docs)
    assert found.columns == docs.columns
    words = {r.source: 4 * r["count"] for r in found.groupBy("source").count().collect()}
    assert words == {"a": 2400, "b": 2000, "c": 1000}
    assert found.groupBy("row").count().agg({"count": "max"}).first()[0] == 2


def test_odd_rows(odd_docs, no_docs):
    rows = mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.taken == 0 for r in rows if r.size == 0)
    assert {r.size for r in rows if r.doc_id == 5} == {30_000}
    assert mix_sources(no_docs).count() == 0
