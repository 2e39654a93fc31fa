"""Packing: every token in one place, sequences without padding, ids as the tokenizer gives them."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulon.llm import packing
from tabulon.llm.packing import FirstFit, document_sequences, encode_texts, pack_documents, pack_lengths


@given(st.lists(st.integers(0, 300), max_size=60))
@settings(max_examples=200, deadline=None)
def test_each_token_is_packed_once_without_padding(lengths):
    places = defaultdict(list)
    for pieces in pack_lengths(lengths, room=64):
        total = sum(length for _, _, length in pieces)
        assert total == 64 or total & (total - 1) == 0
        for doc, start, length in pieces:
            assert length > 0
            places[doc] += range(start, start + length)
    assert {doc: sorted(tokens) for doc, tokens in places.items()} == {
        doc: list(range(length)) for doc, length in enumerate(lengths) if length}


def test_the_first_bin_with_room_is_found():
    tree = FirstFit(5, 10)
    assert [tree.place(size) for size in (7, 6, 3, 4, 10, 1)] == [0, 1, 0, 1, 2, 3]


def test_a_word_is_encoded_once_for_all_texts(vocabulary, monkeypatch):
    met = []
    for name in ("_encode_words", "_encode_each"):
        def encode(words, tokenizer, plain=getattr(packing, name)):
            met.extend(words)
            return plain(words, tokenizer)
        monkeypatch.setattr(packing, name, encode)
    texts = [f"The cat no{i % 7}, THE Cat; the cat." for i in range(50)]
    assert len({tuple(ids) for ids in encode_texts(texts, vocabulary, None)}) == 7
    assert sorted(met) == sorted(["the", "cat", "", ";", ".", *[f"no{i}," for i in range(7)]])


def test_few_encodings_exist_at_a_time(vocabulary, monkeypatch):
    real, sizes = packing._tokenizer(vocabulary), []

    class Watched:
        def encode_batch(self, texts, **options):
            sizes.append(len(texts))
            return real.encode_batch(texts, **options)

    monkeypatch.setattr(packing, "_tokenizer", lambda path: Watched())
    text = " ".join(f"w{number}" for number in range(1000))
    (ids,) = encode_texts([text], vocabulary, None)
    assert ids.tolist() == real.encode(text, add_special_tokens=False).ids
    assert max(sizes) <= 200 and sum(sizes) >= 1000


def test_ids_equal_those_of_whole_texts(vocabulary):
    from tokenizers import Tokenizer

    # Made up: letters whose lower case or composition depends on their neighbours, controls, contractions.
    texts = ["", " ", "The cat, THE CAT.", "ΑΣ Σίσυφος",
             "İstanbul", "don't I'll 'tis", "a<|endoftext|>b", "étude x²y 3½", "\x1cfoo\x1dbar \x85\xa0q"]
    plain = Tokenizer.from_file(vocabulary)
    for text, ids in zip(texts, encode_texts(texts, vocabulary, 1), strict=True):
        assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1]


def test_every_letter_before_a_stop(vocabulary):
    from tokenizers import Tokenizer

    texts = [f"a{letter}, {letter}." for letter in map(chr, range(0x110000)) if letter.isalpha()]
    plain = Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)
    wrong = [text for text, ids, whole in zip(texts, encode_texts(texts, vocabulary, None), plain, strict=True)
             if ids.tolist() != whole.ids]
    assert wrong == []


def test_odd_rows(odd_docs, no_docs, vocabulary):
    pieces = pack_documents(odd_docs, vocabulary).collect()
    assert sum(r.length for r in pieces if r.doc_id in (3, 4)) == 2
    assert sum(r.length for r in pieces if r.doc_id == 5) == 30_001
    assert sum(r.length for r in pieces if r.doc_id is None) == 4
    assert pack_documents(no_docs, vocabulary).count() == 0


def test_pieces_of_the_documents_table_join_to_its_texts(spark, data_dir, vocabulary):
    root = f"{data_dir}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = document_sequences(spark, root, vocabulary).collect()
    ids = dict(zip(docs, encode_texts([text or "" for text in docs.values()], vocabulary, 1), strict=True))
    lengths, offsets = defaultdict(int), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        piece = np.ascontiguousarray(ids[r.doc_id][r.start:r.start + r.length])
        assert (len(piece), len(ids[r.doc_id]), zlib.crc32(piece.tobytes())) == (r.length, r.doc_tokens, r.ids_crc32)
        assert r.offset == offsets[r.sequence_id]
        offsets[r.sequence_id] += r.length
        lengths[r.doc_id] += r.length
    assert lengths == {doc: len(tokens) for doc, tokens in ids.items()}
    assert max(offsets.values()) <= 2048
