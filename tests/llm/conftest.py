"""Small made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import os

import pytest

ODD_ROWS = [
    (1, "The cat sat on the mat.", "a", 23), (2, "THE CAT SAT ON THE MAT.", "a", 23),
    (2, "THE CAT SAT ON THE MAT.", "a", 23), (3, None, None, None), (4, "", "b", 0),
    (None, "no id here", "b", 10), (5, "word " * 30_000, "b", 150_000), (6, "Été \U0001f600 \x00 \t", "c", 9),
    (7, "été \U0001f600 \x00 \t", None, 9),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every column, an empty and a very long text, repeated rows, and columns with clashing names."""
    return spark.createDataFrame(
        [(*row, "x", 1, 2, "y") for row in ODD_ROWS],
        "doc_id long, text string, source string, n_chars long, label string, size int, key int, content string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
