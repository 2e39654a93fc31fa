"""Exact duplicates against a grouping in plain Python, and under a hash that collides."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabulon.llm.exact_dedup import document_duplicates, exact_duplicates, without_exact_duplicates

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows):
    groups = defaultdict(list)
    folded = [(doc_id, (text or "").translate(UPPER)) for doc_id, text in rows]
    for doc_id, text in folded:
        groups[text].append(doc_id)
    found = []
    for doc_id, text in folded:
        keep = max((i for i in groups[text] if i is not None), default=None)
        found.append((doc_id, keep, len(groups[text]), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.length(text) % 2])
def test_groups_match_plain_python(spark, odd_docs, content_hash):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    found = exact_duplicates(odd_docs, content_hash=content_hash).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_filter_keeps_one_whole_row_of_each_group(odd_docs):
    kept = without_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 4, 5, 6, 7, None]


def test_no_documents(no_docs):
    assert exact_duplicates(no_docs).count() == 0
    assert without_exact_duplicates(no_docs).count() == 0


def test_documents_table(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert sorted(map(tuple, document_duplicates(spark, root).collect()), key=str) == expected(rows)
