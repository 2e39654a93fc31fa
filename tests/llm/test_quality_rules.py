"""Quality verdicts: counts against a plain version, accuracy on held-out documents, odd rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabulon.llm.quality_rules import TextFigures, document_quality_verdicts, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


@pytest.mark.parametrize("text", [
    "", " \n\t", "one", "a b c", "a b c a b c", "a a a a", "x y z w x y z\nx y z w x y z\n\n \n \n",
    "non\xa0breaking \x1c \x85   spaces \x0b part \x0c too", "é\U0001f600 #1 é\U0001f600 #1 é\U0001f600 #1",
    "<b>bold</b> | 5 & 6 | $7", "a b c d\r\na b c d\na b c d"])
def test_counts(text):
    assert TextFigures(text).counts == plain_counts(text)


def test_verdicts_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = document_quality_verdicts(spark, root).join(spark.read.parquet(f"{root}/documents.parquet")
                                                       .select("doc_id", "text"), "doc_id").cache()
    for row in rows.where("doc_id % 20 = 0").collect():
        counts = plain_counts(row.text or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    assert rows.where("base_failed AND kept").count() == 0
    right = (rows.where("held_out AND NOT base_failed").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
             .groupBy("quality").agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).collect())
    assert dict(right)[1] > 0.99
    assert dict(right)[0] > 0.9


def test_odd_rows_and_no_rows(spark, odd_docs, no_docs):
    # Made-up labelled texts.
    sample = spark.createDataFrame([(i, f"word{i} " * 5 + " ".join(f"{'#' * (i % 2)}w{j}" for j in range(60)), i % 2)
                                    for i in range(20)], "doc_id long, text string, label int")
    for labelled in (sample, sample.limit(0)):
        rows = judge_quality(odd_docs, labelled).collect()
        assert len(rows) == odd_docs.count()
        assert all(r.base_failed and not r.kept and 0 <= r.score <= 1 for r in rows)
        assert judge_quality(no_docs, labelled).count() == 0
