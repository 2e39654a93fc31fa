"""Repeated lines against a plain join, and preference pairs rendered back."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tabulon.llm.chat_pairs import END, format_pairs, turns_of
from tabulon.llm.line_dedup import cleaned_texts, document_repeated_lines, repeated_lines, without_lines
from tabulon.session import work_dir

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TURNS = "array<struct<role: string, text: string>>"


def expected(rows):
    lines = [(i, number, frozenset(re.findall(r"[^\x20\x09-\x0D]+", line.translate(UPPER))))
             for i, text in sorted(rows) for number, line in enumerate((text or "").split("\n"))]
    holders, repeats = defaultdict(list), []
    for at, (i, number, words) in enumerate(lines):
        near = {other for word in words for other in holders[word]}
        match = min((o for o in near if 100 * len(words & lines[o][2]) >= 80 * len(words | lines[o][2])), default=None)
        if match is not None:
            repeats.append((i, number, *lines[match][:2]))
        for word in words:
            holders[word].append(at)
    return sorted(repeats)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_table(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    repeats = expected(rows)
    assert sorted(map(tuple, document_repeated_lines(spark, root).collect())) == repeats
    removed = [(r.doc_id, at) for r in cleaned_texts(spark.read.parquet(f"{root}/documents.parquet")).collect()
               for at in r.removed_lines]
    assert sorted(set(removed)) == [repeat[:2] for repeat in repeats]


def test_near_copies_of_a_line(spark):
    # Made-up lines: copies of one with a word exchanged, dropped or added, and lines that only share its rarest words.
    base = [f"w{i}" for i in range(12)]
    lines = [[*base[:i % 12], f"new{i}", *base[i % 12 + 1:]] if i % 3 == 0 else base[:i % 12] + base[i % 12 + 1:]
             if i % 3 == 1 else [*base, f"more{i}"] for i in range(60)]
    lines += [[*base[:4], *[f"other{i}w{j}" for j in range(i % 9)]] for i in range(40)]
    rows = [(i * 37 % 101, " ".join(words)) for i, words in enumerate(lines)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    repeats = expected(rows)
    assert sorted(map(tuple, repeated_lines(docs).collect())) == repeats
    assert sorted(r.doc_id for r in cleaned_texts(docs).collect() if r.removed_lines) == [repeat[0] for repeat in repeats]


def test_repeats_are_taken_out(spark):
    docs = spark.createDataFrame([(1, "a b c\nonly here", "x"), (2, "C b A\nnew\n\n", "y"), (None, "new", "z")],
                                 "doc_id long, text string, gone string")
    repeats = repeated_lines(docs)
    assert sorted(map(tuple, repeats.collect()), key=str) == [(2, 0, 1, 0), (None, 0, 2, 1)]
    assert {(r.doc_id, r.text, r.gone) for r in without_lines(docs, repeats).collect()} == {
        (1, "a b c\nonly here", "x"), (2, "new\n\n", "y"), (None, "", "z")}


def test_every_text_is_cleaned(spark):
    docs = spark.createDataFrame([(1, "a b c\nonly here"), (2, "C b A\nnew"), (None, "new\nx"), (None, "own\ny"), (3, None)],
                                 "doc_id long, text string")
    assert sorted(map(tuple, cleaned_texts(docs).collect()), key=str) == [
        (1, "a b c\nonly here", []), (2, "new", [0]), (3, None, []), (None, "own\ny", []), (None, "x", [0])]


def test_documents_with_missing_and_extreme_ids(spark):
    docs = spark.createDataFrame([(None, "same line\none"), (None, "same line\ntwo"), (-(2**63), "a first"), (-5, "first a"),
                                  (2**63 - 1, "last"), (None, "last"), (-5, "a line"), (-5, "line a\nown")],
                                 "doc_id long, text string")
    found = [tuple(r) for r in repeated_lines(docs).collect()]
    assert {(-5, 0, -(2**63), 0), (None, 0, 2**63 - 1, 0), (None, 0, None, 0), (-5, 0, -5, 0)} == set(found)
    assert len(found) == 4


def test_very_many_repeated_lines_in_a_text(spark):
    text = "\n".join(f"line w{i}" for i in range(100_000))
    docs = spark.createDataFrame([(1, text), (2, f"{text}\nnew")], "doc_id long, text string")
    gone = spark.createDataFrame([(2, i) for i in range(100_000)], "doc_id long, line_no int")
    assert {r.doc_id: r.text for r in without_lines(docs, gone).collect()} == {1: text, 2: "new"}


def test_words_of_lines_without_a_match_are_not_stored(spark):
    # Made-up lines of random words, of which one stands in two texts with a word exchanged.
    numbers = random.Random(1)
    lines = [[f"{numbers.getrandbits(24):06x}" for _ in range(400)] for _ in range(200)]
    texts = [" ".join(line) for line in [*lines, ["new", *lines[7][1:]]]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = Path(work_dir(spark).removeprefix("file:"), "repeated-lines")
    before = set(folder.glob("*"))
    assert [r.doc_id for r in cleaned_texts(docs).collect() if r.removed_lines] == [200]
    stored = sum(file.stat().st_size for run in set(folder.glob("*")) - before for file in run.rglob("*.parquet"))
    assert 0 < stored < sum(map(len, texts)) / 2


def test_words_of_one_short_checksum_differ(spark):
    # Made-up words with the same 32-bit Murmur hash.
    docs = spark.createDataFrame([(1, "entied"), (2, "dorros")], "doc_id long, text string")
    assert docs.select(F.hash("text")).distinct().count() == 1
    assert repeated_lines(docs).count() == 0


def test_odd_documents(odd_docs, no_docs):
    assert {(r.doc_id, r.earlier_doc_id) for r in repeated_lines(odd_docs).collect()} == {(2, 1), (7, 6)} - {(7, 6)}
    assert repeated_lines(no_docs).count() == 0


def said(*turns):
    """Made-up turns, user and assistant in turn."""
    return [("assistant" if i % 2 else "user", text) for i, text in enumerate(turns)]


PAIRS = [
    (1, said("hi", "hello", "why?", "because"), said("hi", "hello", "why?", "no idea")),
    (2, said("hi", "hello"), said("hi", "hello")),
    (3, said("hi"), said("hi", "hello")),
    (4, None, said("hi", "hello")),
    (5, [("system", None), (None, "hi"), ("assistant", "x")], [("system", None), (None, "hi"), ("assistant", None)]),
    (6, [], []),
]


def test_pairs_render_back(spark):
    pairs = spark.createDataFrame(PAIRS, f"pair_id long, chosen {TURNS}, rejected {TURNS}")
    found = {r.pair_id: r for r in format_pairs(pairs).collect()}
    for pair_id, *sides in PAIRS:
        row, sides = found[pair_id], [side or [] for side in sides]
        whole = ["".join(f"<|{role or 'user'}|>\n{text or ''}{END}" for role, text in side) for side in sides]
        assert [row.prompt + row.chosen, row.prompt + row.rejected] == whole
        common = next((i for i, (a, b) in enumerate(zip(*sides)) if a != b), min(map(len, sides)))
        assert row.prompt.count(END) == common
        for side, text, spans in zip(sides, (row.chosen, row.rejected), (row.chosen_spans, row.rejected_spans)):
            assert [text[s.start:s.end] for s in spans] == [
                (said or "") + END for role, said in side[common:] if role == "assistant"]


def test_turns_in_order(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (None, 1, "user", "x"), (2, None, None, None)]
    turns = turns_of(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in turns.collect()} == {
        1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}
