"""The whole way from documents to sequences, with each stage's promise."""

from __future__ import annotations

from corpus_pipeline import STAGES, run


def test_stages_on_the_documents_table(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs.count()
    for number, (name, stage) in enumerate(STAGES[:-1]):
        found = stage(spark, docs, root)
        assert found.columns == docs.columns
        found.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if name != "mixing":
            assert before * 0.7 < docs.count() <= before
            before = docs.count()
    assert STAGES[-1][1](spark, docs, root).count() > 0


def test_odd_rows_and_no_rows(spark, data_dir, odd_docs, no_docs):
    root, found = f"{data_dir}/sf0.001", {}
    for name, stage in STAGES:
        assert stage(spark, no_docs, root).count() == 0
        found[name] = sorted((r.doc_id for r in stage(spark, odd_docs, root).collect()), key=str)
    # None of the texts is toxic.
    assert found["toxicity"] == sorted((r.doc_id for r in odd_docs.collect()), key=str)
    # 1 and 2 are equal but for case, and 3 has as little text as 4.
    assert found["exact dedup"] == [2, 4, 5, 6, 7, None]
    assert found["near duplicates"] == [1, 3, 4, 5, 6, 7, None]
    # Texts without words are not mixed in; the long text is nearly all of source b, which is taken once and a half.
    assert not {3, 4} & set(found["mixing"])
    assert set(found["packing"]) == {1, 2, 3, 4, 5, 6, 7, None}


def test_rows_that_stay_without_near_copies(spark, data_dir, odd_docs, no_docs):
    stage = dict(STAGES)["near duplicates"]
    found = stage(spark, odd_docs, data_dir)
    assert found.columns == odd_docs.columns
    assert sorted((r.doc_id for r in found.collect()), key=str) == [1, 3, 4, 5, 6, 7, None]
    assert stage(spark, no_docs, data_dir).count() == 0
    # Near copies that share an id, or have none, are separate rows of one group.
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(8, text), (8, f"{text} more"), (None, f"{text} other"), (None, "alone"), (None, "ALONE"), (9, "else")]
    found = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), data_dir).collect()
    assert sorted((r.doc_id or 0, r.text.lower()[:5]) for r in found) == [(0, "alone"), (8, "w0 w1"), (9, "else")]


def test_run(spark, data_dir):
    rows = run(spark, f"{data_dir}/sf0.001")
    assert rows.agg({"length": "max"}).first()[0] <= 2048
