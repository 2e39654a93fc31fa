"""Hard negatives against a brute-force version, and exact products of integer matrices."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import hard_negatives
from tabulon.llm.hard_negatives import embedding_hard_negatives, mine_hard_negatives, strassen


def brute_force(rows, is_anchor, positives=5, negatives=10):
    found = set()
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, other)
                        for i, other, v in rows if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [(i, -s) for s, i, other in scored if other != label and 30 * -top <= 100 * -s <= 90 * -top]
            found |= {(anchor, positive, rank, i, -top, s) for rank, (i, s) in enumerate(window[:negatives], 1)}
    return found


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 17, 17), (33, 64, 50), (3, 100, 40), (70, 35, 129)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(0)
    a = rng.integers(-2 ** 28, 2 ** 28, shape[:2])
    b = rng.integers(-2 ** 28, 2 ** 28, shape[1:])
    assert (strassen(a, b) == a @ b).all()


def test_against_brute_force_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", 40)
    rng = np.random.default_rng(1)
    # Small components give many equal scores; a tenth of the rows are copies of one vector.
    rows = [(i, int(rng.integers(0, 4)), [1, 2, 0, -1, 3] if i % 10 == 0 else rng.integers(-2, 4, 5).tolist())
            for i in range(-50, 250)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    found = [tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") % 6 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows, lambda i: i % 6 == 0)


def test_odd_rows_and_no_rows(spark):
    rows = [(1, 0, [4, 0]), (1, 0, [4, 0]), (1, 1, [9, 9]), (2, 0, [3]), (3, 1, [2, 7, 1]), (4, None, [2, 0]),
            (5, 1, None), (6, 1, [None, 2]), (None, 1, [2, 0]), (7, 1, [])]
    vectors = spark.createDataFrame([(*row, "x", 5) for row in rows],
                                    "vec_id long, label long, vector array<long>, anchors string, tile int")
    found = mine_hard_negatives(vectors, F.col("vec_id") == 1)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1, 3, 12, 8)]
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") == 1).count() == 0


def test_embeddings_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label,
             np.floor(np.array(r.embedding, float) * 256).astype(int).tolist())
            for r in spark.read.parquet(f"{root}/embeddings.parquet").collect() if r.label is not None]
    expected = brute_force(rows, lambda i: i % 100 == 0)
    assert expected
    assert {tuple(r) for r in embedding_hard_negatives(spark, root).collect()} == expected
