"""Near duplicates against a plain join in Python, whole and part by part."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest

from tabulon.llm import near_duplicates as near_duplicates_module
from tabulon.llm.near_duplicates import document_near_duplicates, linked_sets, near_duplicates, shingle_sets
from tabulon.operators.components import connected_components

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def joined(nodes, links):
    """The smallest node that each node reaches."""
    top = {node: node for node in nodes}

    def find(node):
        while top[node] != node:
            node = top[node]
        return node

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {node: find(node) for node in nodes}


def expected(rows):
    sets = {i: shingles(text) for i, text in rows}
    holders = defaultdict(list)
    for i, found in sets.items():
        for shingle in found:
            holders[shingle].append(i)
    pairs = {(group[0], i) for group in holders.values() for i in group} | {
        (a, b) for group in holders.values() if len(group) < 60 for a in group for b in group if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component = joined(sets, links)
    return sorted((i, len(found), component[i]) for i, found in sets.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_table(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert sorted(map(tuple, document_near_duplicates(spark, root).collect())) == expected(rows)


def test_a_chain_of_edits_over_many_blocks(spark):
    # Made up: 200 versions of one text, each with one word changed from the version before.
    words, rows = [f"w{i}" for i in range(120)], []
    for i in range(200):
        words[i * 7 % 120] = f"new{i}"
        rows.append((i, " ".join(words)))
    rows.append((500, " ".join(f"other{i}" for i in range(50))))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, 500 if i == 500 else 0) for i, _ in rows}


def test_signature_tree_finds_all_links():
    pick = random.Random(3)
    sets = []
    for _ in range(30):
        core = pick.sample(range(10**6), pick.randrange(1, 60))
        sets += [{*pick.sample(core, pick.randrange(max(1, len(core) * 7 // 10), len(core) + 1)),
                  *pick.sample(range(10**6), pick.randrange(3))} for _ in range(8)]
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = linked_sets([(len(s), np.array(sorted(s))) for s in sets])
    groups = defaultdict(set)
    for i, group in enumerate(found):
        groups[group].add(i)
    assert {i: min(groups[group]) for i, group in enumerate(found)} == joined(range(len(sets)), links)


def test_shingles_follow_words_and_not_spacing():
    one, same, other = shingle_sets(["A b\tc  d e f", " a B c d\x0be\n\rf ", "a b c d e g"])
    assert one.tolist() == same.tolist()
    assert len(np.intersect1d(one, other)) == 1


def test_a_short_text_takes_little_memory():
    near_duplicates_module._powers.cache_clear()
    tracemalloc.start()
    try:
        list(shingle_sets(["one two three four five six"]))
        assert tracemalloc.get_traced_memory()[1] < 32 * 2**20
    finally:
        tracemalloc.stop()


def test_a_long_text_is_read_in_parts_that_end_between_words():
    words = [f"w{number}" for number in range(100_000)] + ["x" * 600_000, "y", "z"]
    whole = near_duplicates_module.word_hashes(" ".join(words).encode())
    assert len(whole) == len(words)
    for place in (0, 40_000, 99_999, 100_000, 100_002):
        assert whole[place] == near_duplicates_module.word_hashes(words[place].encode())[0]


def test_components_of_random_graphs(spark):
    pick = random.Random(1)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    nodes = {node for a, b in links if a != b for node in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == joined(nodes, [link for link in links if link[0] != link[1]])
    assert len(found) == len(nodes)


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {(r.doc_id, r.component_id) for r in rows if r.doc_id} == {(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7)}
    assert near_duplicates(no_docs).count() == 0
