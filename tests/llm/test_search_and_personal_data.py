"""Vector search against all inner products, and personal data against plain regular expressions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulon.llm import vector_search
from tabulon.llm.personal_data import base_spans, cleaned, document_personal_data, personal_data
from tabulon.llm.vector_search import BallTree, highest_inner_products, nearest_embeddings

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in re.findall("[0-9]", match[0])]
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, *match.span()))
    return found


def plain_terms(texts):
    """Words of two texts or more, half of which hold one same entity that is 16 times rarer elsewhere."""
    of_word, of_entity, together = Counter(), Counter(), Counter()
    for text in texts:
        words = {word.lower() for word in re.findall(r"[^\W\d_]{3,}", text)}
        entities = {(kind, re.sub(r"[\s().-]", "", text[start:end]).lower()) for kind, start, end in plain_spans(text)}
        of_word.update(words)
        of_entity.update(entities)
        together.update((entity, word) for entity in entities for word in words)
    return {word for (entity, word), n in together.items() if of_word[word] > 1 and 2 * n >= of_word[word]
            and n * len(texts) >= 16 * of_word[word] * of_entity[entity]}


@given(st.text(alphabet="ab1.@+- (4é_\n", max_size=60))
@settings(max_examples=1000, deadline=None)
def test_spans_match_regular_expressions(text):
    assert base_spans(text) == plain_spans(text)


def test_spans_of_known_entities():
    # Made-up personal data; the card number is a public test number.
    text = "x@y.org_z@w.net 10.0.0.255 10.0.0.256, 4111 1111-1111 1111, 4111111111111112, +1 (212) 555-0100"
    assert base_spans(text) == plain_spans(text)
    assert [kind for kind, *_ in base_spans(text)] == ["email", "email", "ip", "card", "phone"]
    assert base_spans("a" * 500_000 + "1" * 500_000 + "@") == []


def test_words_that_give_an_entity_away(spark):
    # Made-up addresses: "zorblax" always stands beside one of them, "contact" beside all.
    rows = [(i, f"contact zorblax w{chr(97 + i)}x at zed@corp.org now") for i in range(4)]
    rows += [(10 + i, f"contact v{chr(97 + i % 26)}{chr(97 + i // 26)} at user{i}@mail.net now") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data(docs).join(docs, "doc_id").withColumn("clean", cleaned(F.col("text"), F.col("spans")))
    texts = {r.doc_id: r.clean for r in found.collect()}
    assert texts[0] == "contact [term] wax at [email] now"
    assert texts[10] == "contact vaa at [email] now"


def test_words_that_give_away_an_address_seen_once(spark):
    # Made-up names and addresses.  The first text is there twice, which must not make its other words a risk.
    rows = [(0, "zorblax wrote quibbly from zed@corp.org today"), (1, "zorblax wrote quibbly from zed@corp.org today"),
            (2, "today " + "and so on " * 40 + "Zorblax called"), (3, "plonk called"), (4, "plonk wrote")]
    rows += [(10 + i, f"today somebody wrote and called so on from v{chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data(docs).join(docs, "doc_id").withColumn("clean", cleaned(F.col("text"), F.col("spans")))
    texts = {r.doc_id: r.clean for r in found.collect()}
    assert texts[0] == texts[1] == "[term] wrote quibbly from [email] today"
    assert texts[2] == "today " + "and so on " * 40 + "[term] called"
    assert all(texts[i] == text for i, text in rows[3:])


def test_odd_documents(odd_docs, no_docs):
    assert all(r.spans == [] for r in personal_data(odd_docs).collect())
    assert personal_data(odd_docs).count() == odd_docs.count()
    assert personal_data(no_docs).count() == 0


def test_documents_table_keeps_every_row(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = {r.doc_id: r.spans for r in document_personal_data(spark, root).collect()}
    risky = plain_terms(set(docs.values()))
    assert risky
    for i, text in docs.items():
        spans = plain_spans(text)
        spans += [("term", *m.span()) for m in re.finditer(r"[^\W\d_]{3,}", text) if m[0].lower() in risky
                  and not any(m.start() < end and start < m.end() for _, start, end in spans)]
        assert found.pop(i) == ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
    assert not found


def best(ids, vectors, query, k):
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[query]]
    return [(int(ids[i]), int(scores[i])) for i in order[:k]]


def test_tree_finds_the_best_with_many_ties():
    random = np.random.default_rng(2)
    vectors = random.integers(-3, 4, (700, 5))
    ids = random.permutation(700)
    tree = BallTree(ids, vectors)
    found, scores = tree.search(ids[:50], vectors[:50], np.full(50, -10**9), 7)
    for query in range(50):
        assert list(zip(found[query].tolist(), scores[query].tolist())) == best(ids, vectors, query, 7)


def test_search_over_several_shards(spark, data_dir, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    rows = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").collect()
    ids = np.array([r.vec_id for r in rows])
    vectors = np.floor(64 * np.array([r.embedding for r in rows], float)).astype(int)
    expected = [(int(ids[q]), rank, *one) for q in np.flatnonzero(ids % 20 == 0)
                for rank, one in enumerate(best(ids, vectors, q, 20), 1)]
    assert sorted(map(tuple, nearest_embeddings(spark, f"{data_dir}/sf0.01").collect())) == sorted(expected)


def test_odd_vectors(spark):
    rows = [(0, [1, 2]), (1, [3]), (1, [3]), (2, [None, 1]), (3, None), (None, [1, 1]), (4, [10**12, 0]), (5, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = highest_inner_products(vectors, F.col("vec_id") == 0, k=3).collect()
    assert [tuple(r) for r in sorted(found, key=lambda r: r["rank"])] == [(0, 1, 4, 10**12), (0, 2, 1, 3), (0, 3, 5, 0)]
    assert highest_inner_products(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_numbers_of_any_length():
    # Made-up address behind thousands of zeros, and one that is no address.
    assert [span[0] for span in base_spans("0" * 5000 + ".1.1.1 and " + "9" * 5000 + ".1.1.1")] == ["ip"]
    assert base_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
