"""Packing documents into training sequences of a fixed number of tokens.

Documents are dealt at random to groups, and each group is packed on its own
by first-fit decreasing: the longest document first, each into the first
sequence with room, which a tournament tree over the free room of all
sequences finds in a logarithmic number of steps.  The emptiest sequences are
then taken apart to fill the gaps of the others, so only one sequence of a
group can stay partly empty; it is cut into sequences whose lengths are powers
of two, which need no padding.
"""

from __future__ import annotations

import functools
import itertools
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.texts import text_or_empty
from tabulon.sources.tables import load

SEQUENCE_TOKENS = 2048
# Tokens of one group, at most one document more: about 16 MB in memory.
GROUP_TOKENS = 4_000_000
# Characters of the texts that are encoded together, at most one text more: about 150 MB in memory.
BATCH_CHARACTERS = 1 << 24
# Words, or lines of words, that the tokenizer gets at once.
ENCODED_AT_ONCE = 200

_PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
           "sequence_id bigint, offset bigint")


class FirstFit:
    """Free room of a row of bins, as a tournament tree: each node holds the most room below it."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, (bins - 1).bit_length())
        self.most = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Puts ``size`` into the first bin with room for it and returns the bin's number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        place = node - self.leaves
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return place


def pack_lengths(lengths: Iterable[int], room: int = SEQUENCE_TOKENS) -> list[list[tuple[int, int, int]]]:
    """Sequences for documents of the given lengths, each a list of ``(document, start, length)``.

    Every sequence is full or has a power of two as its length.  Documents
    longer than ``room`` are first cut into full sequences and a rest.
    """
    sequences, rests = [], []
    for doc, length in enumerate(lengths):
        whole = length // room * room
        sequences += [[(doc, start, room)] for start in range(0, whole, room)]
        if length > whole:
            rests.append((doc, whole, length - whole))
    rests.sort(key=lambda piece: -piece[2])
    tree = FirstFit(len(rests), room)
    bins: list[list[tuple[int, int, int]]] = []
    for piece in rests:
        place = tree.place(piece[2])
        if place == len(bins):
            bins.append([])
        bins[place].append(piece)
    bins.sort(key=lambda pieces: sum(piece[2] for piece in pieces))
    free = [room - sum(piece[2] for piece in pieces) for pieces in bins]
    gaps, taken_apart = sum(free), 0
    last: list[tuple[int, int, int]] = []
    target = len(bins) - 1
    for pieces in bins:
        if not gaps or last:
            break
        gaps -= free[taken_apart]
        taken_apart += 1
        for doc, start, length in pieces:
            while length:
                while target >= taken_apart and not free[target]:
                    target -= 1
                if target < taken_apart:
                    last.append((doc, start, length))
                    break
                part = min(length, free[target])
                bins[target].append((doc, start, part))
                free[target] -= part
                gaps -= part
                start, length = start + part, length - part
    return sequences + bins[taken_apart:] + _powers_of_two(last)


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """``pieces`` dealt to sequences whose lengths are the powers of two that add up to their length."""
    total, sequences = sum(piece[2] for piece in pieces), []
    pieces = pieces[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        sequences.append([])
        while room:
            doc, start, length = pieces.pop()
            part = min(length, room)
            sequences[-1].append((doc, start, part))
            room -= part
            if length > part:
                pieces.append((doc, start + part, length - part))
    return sequences


@functools.cache
def _tokenizer(path: str):
    """The tokenizer of a vocabulary file."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


def _encodings(texts: list[str], tokenizer) -> Iterator:
    """The tokenizer's encoding of each text; few exist at a time, as one takes many times the room of its ids."""
    for at in range(0, len(texts), ENCODED_AT_ONCE):
        yield from tokenizer.encode_batch(texts[at:at + ENCODED_AT_ONCE], add_special_tokens=False)


# Signs that are tokens apart from the letters before them.
_STOPS = ".,;:!?"


def _encode_words(words: list[str], tokenizer) -> Iterator[bytes]:
    """Ids of each word; words of letters only are encoded many at a time, which is faster."""
    lines = [words[i:i + 100] for i in range(0, len(words), 100)]
    for line, encoded in zip(lines, _encodings([" ".join(line) for line in lines], tokenizer), strict=True):
        ids = np.array(encoded.ids, dtype="<u4").tobytes()
        cuts = (4 * np.flatnonzero(np.diff(np.array(encoded.word_ids), prepend=-1, append=-1))).tolist()
        if len(cuts) == len(line) + 1:
            yield from map(ids.__getitem__, map(slice, cuts, cuts[1:]))
        else:
            for one in tokenizer.encode_batch(line, add_special_tokens=False):
                yield np.array(one.ids, dtype="<u4").tobytes()


def _encode_each(words: list[str], tokenizer) -> Iterator[bytes]:
    """Ids of each word, encoded on its own."""
    for encoded in _encodings(words, tokenizer):
        yield np.array(encoded.ids, dtype="<u4").tobytes()


def _encode_different(words: pa.Array, encode: Callable[[list[str], object], Iterator[bytes]], tokenizer) -> pa.Array:
    """Ids of each word, equal words being encoded once."""
    coded = words.dictionary_encode()
    return pa.array(encode(coded.dictionary.to_pylist(), tokenizer), pa.large_binary()).take(coded.indices)


def _word_ids(words: pa.Array, tokenizer) -> pa.Array:
    """Ids of each of the ``words``.

    A word of letters with stops behind it has the ids of its letters, in
    lower case, and then those of the stops.  Capital sigma and the capital i
    with a dot have lower-case forms of their own kind, so such words are left
    as they are, like all others.
    """
    letters = pc.utf8_rtrim(words, _STOPS)
    plain = pc.and_not(pc.utf8_is_alpha(letters), pc.match_substring_regex(letters, "[\u03a3\u0130]"))
    stops = pc.replace_substring_regex(words.filter(plain), f"^[^{_STOPS}]+", "")
    parts = pc.binary_join_element_wise(
        _encode_different(pc.utf8_lower(letters.filter(plain)), _encode_words, tokenizer),
        _encode_different(stops, _encode_each, tokenizer), pa.scalar(b"", pa.large_binary()))
    others = _encode_different(words.filter(pc.invert(plain)), _encode_each, tokenizer)
    # Both kinds back in the order of the words.
    order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays([parts, others]).take(pa.array(np.argsort(order)))


def encode_texts(texts: Iterable[str], vocabulary: str, end_id: int | None) -> Iterator[np.ndarray]:
    """Token ids of each text under the vocabulary file, ``end_id`` added at the end.

    For vocabularies that lower-case, drop white space, and keep letters and
    other signs apart.  What stands between two spaces is then encoded on its
    own, and only once for all ``texts``.  Texts are composed first, as the
    vocabulary does: some letters come apart into a letter and a mark, and the
    mark belongs to the signs behind it.
    """
    end = np.array([] if end_id is None else [end_id], dtype="<u4")
    composed = pa.array([unicodedata.normalize("NFC", text).replace("\n", " ") for text in texts], pa.large_string())
    words = pc.split_pattern(composed, " ")
    coded = words.flatten().dictionary_encode()
    ids = _word_ids(coded.dictionary, _tokenizer(vocabulary)).take(coded.indices)
    # The ids of all texts lie one behind the other; a text begins where its first word does.
    _, starts, tokens = ids.buffers()
    starts = np.frombuffer(starts, dtype="<i8")[words.offsets.to_numpy()] // 4 if len(ids) else [0]
    tokens = np.frombuffer(tokens or b"", dtype="<u4")
    for start, stop in itertools.pairwise(starts):
        yield np.concatenate([tokens[start:stop], end])


def tokenized(docs: DataFrame, vocabulary: str, end_id: int | None = 1) -> DataFrame:
    """``doc_id`` and ``ids``, the document's token ids as little-endian unsigned integers.

    They take two bytes each (``wide`` false) if all ids of the batch fit, else four.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (part for whole in batches
                      for _, part in whole.groupby(whole["text"].str.len().cumsum() // BATCH_CHARACTERS)):
            ids = list(encode_texts(batch["text"], vocabulary, end_id))
            wide = max((int(x.max()) for x in ids if len(x)), default=0) > 0xFFFF
            yield pd.DataFrame({"doc_id": batch["doc_id"], "wide": wide,
                                "ids": [x.astype("<u4" if wide else "<u2").tobytes() for x in ids]})
            # Python workers live on between tasks, and with them the memory that Arrow holds for later.
            pa.default_memory_pool().release_unused()

    return (docs.select(F.col("doc_id").cast("long"), text_or_empty(F.col("text")).alias("text"))
            .mapInPandas(encode, "doc_id bigint, wide boolean, ids binary"))


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int | None = 1,
                   sequence_tokens: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Every document's tokens dealt to sequences of at most ``sequence_tokens``.

    One row per piece of a document: ``doc_id``, ``start`` (tokens of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence.  Sequences
    are full or have a power of two as their length.

    A NULL or empty text is the end id alone, and no piece at all without an
    end id.  Documents with equal or missing ids are packed like others.  An
    empty table gives no sequences.  Only ``doc_id`` and ``text`` are read.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        group: list[tuple[object, np.ndarray]] = []
        tokens = 0

        def packed() -> pd.DataFrame:
            nonlocal first
            sequences = pack_lengths([len(ids) for _, ids in group], sequence_tokens)
            rows = []
            for number, pieces in enumerate(sequences, first):
                offset = 0
                for doc, start, length in pieces:
                    doc_id, ids = group[doc]
                    rows.append((doc_id, start, length, ids[start:start + length].astype("<u4").tobytes(), len(ids),
                                 number, offset))
                    offset += length
            first += len(sequences)
            out = pd.DataFrame(rows, columns=[column.split()[0] for column in _PIECES.split(", ")])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, wide, ids in zip(batch["doc_id"], batch["wide"], batch["ids"], strict=True):
                group.append((None if pd.isna(doc_id) else int(doc_id),
                              np.frombuffer(ids, dtype="<u4" if wide else "<u2")))
                tokens += len(group[-1][1])
                if tokens >= group_tokens:
                    yield packed()
                    group, tokens = [], 0
        if group:
            yield packed()

    # Equal ids are told apart by their tokens, so that repeated ids spread as well.
    order = F.xxhash64("doc_id", "ids")
    return (tokenized(docs, vocabulary, end_id).withColumn("order", order)
            .repartition("order").sortWithinPartitions("order").drop("order")
            .mapInPandas(pack, _PIECES))


def document_sequences(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """The pieces of the packed ``documents`` table, with a checksum in place of the token ids.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (pack_documents(load(spark, root, "documents"), vocabulary)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))
