"""Near duplicates: an exact join of documents whose word shingles overlap.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is 0.8 or more.  The join loses no link:

1. A document can only link if four fifths of its shingles occur elsewhere, so
   shingles are counted over the whole collection first.  Few documents stay.
2. Linked documents share one of the rarest fifth of their shingles.  Documents
   that share one, directly or through others, form a cluster.
3. Inside a cluster, signature trees find the links.  A node holds the
   OR-combined bitmap and the range of sizes of the sets below it.  Two nodes
   are compared only if the most shingles their sets could have in common
   suffice for a link, and if they are not connected yet.

Shingles travel as packed arrays, one for each batch of documents and range of
the hash, as single rows would cost several times the memory and time.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.components import connected_components
from tabulon.llm.texts import text_or_empty
from tabulon.operators.sizing import broadcast_if_small
from tabulon.session import work_dir
from tabulon.sources.tables import load

SHINGLE_WORDS = 5
# Least similarity of a link, in hundredths.
SIMILARITY = 80
# Shingles are numbers of so many bits.
HASH_BITS = 52
# Documents of a cluster that one task compares with as many others.
BLOCK_DOCS = 64
BITMAP_BITS = 1024
LEAF_DOCS = 4

_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_FACTORS = np.random.default_rng(5).integers(1, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)
_ENTRY = np.dtype([("set_id", "<i8"), ("size", "<u4"), ("here", "<u4"), ("shared", "<u4")])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each number's bits over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number, and of its inverse, modulo 2 to the 64."""
    return tuple(np.multiply.accumulate(np.array([1] + [base] * (length - 1), dtype=np.uint64))
                 for base in (_BASE, pow(_BASE, -1, 2**64)))


def word_hashes(text: bytes) -> np.ndarray:
    """A number for each word of ``text``, in which spaces are the only white space."""
    found, start = [], 0
    while start < len(text):
        end = start + _CHUNK
        if end < len(text):
            end = max(text.rfind(b" ", start, end), text.find(b" ", end) if b" " not in text[start:end] else 0) + 1
            end = end if end > start else len(text)
        signs = np.frombuffer(text, np.uint8, min(end, len(text)) - start, start)
        edges = np.flatnonzero(np.diff(signs != 32, prepend=False, append=False))
        powers, inverses = _powers(max(_CHUNK, len(signs) + 1))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((signs + np.uint64(1)) * powers[:len(signs)])])
        found.append(_mixed((sums[edges[1::2]] - sums[edges[::2]]) * inverses[edges[::2]]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as ascending numbers.

    A-Z are lower-cased.  A text of fewer words has their whole sequence as
    its only shingle, and a text without words has none.
    """
    for text in texts:
        words = word_hashes(text.encode("utf-8", "surrogatepass").lower().translate(_SPACES))
        if not len(words):
            yield words
            continue
        span = min(SHINGLE_WORDS, len(words))
        sums = sum(words[i:len(words) - span + 1 + i] * _FACTORS[i] for i in range(span))
        yield np.unique(_mixed(sums + np.uint64(span)) >> np.uint64(64 - HASH_BITS))


def _set_id(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(_mixed(shingles + _FACTORS[-1]).sum(dtype=np.uint64).astype(np.int64))


def _in_steps(batches: Iterator[pd.DataFrame], rows: int = 2000) -> Iterator[pd.DataFrame]:
    return (batch[at:at + rows] for batch in batches for at in range(0, len(batch), rows))


def set_ids(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``set_id`` (NULL without words) and ``n_shingles`` of each document."""
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, sizes = zip(*((_set_id(s) if len(s) else None, len(s)) for s in shingle_sets(batch["text"])), strict=True)
            yield pd.DataFrame({"set_id": pd.array(ids, "Int64"), "n_shingles": sizes, "doc_id": batch["doc_id"].array})

    return (docs.select(F.col("doc_id").cast("long"), text_or_empty(F.col("text")).alias("text"))
            .mapInPandas(number, "set_id long, n_shingles long, doc_id long"))


def _by_range(keys: np.ndarray, entries: np.ndarray, lengths: np.ndarray, shingles: np.ndarray,
              parts: int, high: str = "<u2") -> Iterator[dict]:
    """Rows that carry the entries of each key in 0..parts-1, with the shingles that belong to them.

    Shingles are split into their low 32 bits and, as the type ``high``, the rest.
    """
    order = np.argsort(keys, kind="stable")
    per_part = np.bincount(keys, minlength=parts)
    starts = np.cumsum(lengths) - lengths
    taken = np.repeat(starts[order] - np.cumsum(lengths[order]) + lengths[order], lengths[order])
    shingles = shingles[taken + np.arange(len(taken))]
    entries = entries[order]
    shingle_ends = np.concatenate([[0], np.cumsum(lengths[order])])[np.cumsum(per_part)]
    first = first_shingle = 0
    for part, (last, last_shingle) in enumerate(zip(np.cumsum(per_part), shingle_ends, strict=True)):
        if last > first:
            piece = shingles[first_shingle:last_shingle]
            yield {"part": part, "entries": entries[first:last].tobytes(),
                   "low": piece.astype("<u4").tobytes(), "high": (piece >> np.uint64(32)).astype(high).tobytes()}
        first, first_shingle = last, last_shingle


_PACKED = "part int, entries binary, low binary, high binary"


def _unpacked(rows: pd.DataFrame, high: str = "<u2") -> tuple[np.ndarray, np.ndarray]:
    entries = np.frombuffer(b"".join(rows["entries"]), _ENTRY)
    low = np.frombuffer(b"".join(rows["low"]), "<u4").astype(np.uint64)
    return entries, low | np.frombuffer(b"".join(rows["high"]), high).astype(np.uint64) << np.uint64(32)


def sets_that_may_link(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The distinct shingle sets of which enough also occurs in others.

    Columns: ``set_id``, ``size`` (all shingles of the set) and ``shingles``
    (those that occur in other sets too, the rarest first).  The number of a
    shingle holds its rarity in the bits above :data:`HASH_BITS`, so rarity
    is the same in every set and ascending numbers are in its order.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(16, max(4, (partitions - 1).bit_length()))
    parts, rest = 1 << bits, HASH_BITS - bits

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _in_steps(batches):
            sets = {_set_id(s): s for s in shingle_sets(batch["text"]) if len(s)}
            if not sets:
                continue
            shingles = np.concatenate(list(sets.values()))
            sizes = np.fromiter(map(len, sets.values()), np.int64)
            # The shingles of a set ascend, so those of one range lie side by side.
            places = np.repeat(np.arange(len(sets)), sizes) * parts + (shingles >> np.uint64(rest)).astype(np.int64)
            places, lengths = np.unique(places, return_counts=True)
            entries = np.zeros(len(places), _ENTRY)
            entries["set_id"] = np.fromiter(sets, np.int64)[places // parts]
            entries["size"], entries["here"] = sizes[places // parts], lengths
            yield pd.DataFrame(_by_range(places % parts, entries, lengths,
                                         shingles & np.uint64((1 << rest) - 1), parts))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        entries, shingles = _unpacked(rows)
        # Copies of a set from other batches are left out.
        first = np.zeros(len(entries), bool)
        first[np.unique(entries["set_id"], return_index=True)[1]] = True
        shingles = shingles[np.repeat(first, entries["here"])]
        entries = entries[first].copy()
        order = np.argsort(shingles)
        # How many sets hold each shingle: the length of its run in ascending order.
        runs = np.unique(shingles, return_counts=True)[1]
        holders = np.empty(len(shingles), np.int64)
        holders[order] = np.repeat(runs, runs)
        shared = holders > 1
        owner = np.repeat(np.arange(len(entries)), entries["here"])
        entries["shared"] = np.bincount(owner[shared], minlength=len(entries))
        rarity = (8 * np.log2(holders[shared])).astype(np.uint64) << np.uint64(HASH_BITS)
        full = shingles[shared] | np.uint64(int(rows["part"].iloc[0]) << rest) | rarity
        return pd.DataFrame(_by_range(entries["set_id"] % parts, entries, entries["shared"].astype(np.int64), full,
                                      parts, high="<u4"), columns=["part", "entries", "low", "high"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        entries, shingles = _unpacked(rows, high="<u4")
        ids, place = np.unique(entries["set_id"], return_inverse=True)
        shared = np.bincount(place, entries["shared"]).astype(np.int64)
        sizes = np.zeros(len(ids), np.int64)
        sizes[place] = entries["size"]
        keep = (100 * shared >= similarity * sizes)
        owner = np.repeat(place, entries["shared"])
        chosen = keep[owner]
        owner, shingles = owner[chosen], shingles[chosen]
        order = np.lexsort((shingles, owner))
        pieces = np.split(shingles[order], np.cumsum(shared[keep])[:-1]) if keep.any() else []
        return pd.DataFrame({"set_id": ids[keep], "size": sizes[keep],
                             "shingles": pd.Series([piece.astype(np.int64) for piece in pieces], dtype=object)})

    return (docs.select(text_or_empty(F.col("text")).alias("text")).mapInPandas(deal, _PACKED)
            .groupBy("part").applyInPandas(count, _PACKED)
            .groupBy("part").applyInPandas(gather, "set_id long, size long, shingles array<long>"))


class _Node:
    """Some sets of a signature tree: their combined bitmap, their sizes, and bits they lose to each other."""

    __slots__ = ("below", "bitmap", "largest", "lost", "members", "smallest")

    def __init__(self, members: list[int], sets: list[tuple[int, frozenset, int]]):
        self.members, self.below = members, []
        self.smallest, self.largest = sets[members[0]][0], sets[members[-1]][0]
        if len(members) > LEAF_DOCS:
            middle = len(members) // 2
            self.below = [_Node(members[:middle], sets), _Node(members[middle:], sets)]
            self.bitmap = self.below[0].bitmap | self.below[1].bitmap
            self.lost = max(self.below[0].lost, self.below[1].lost)
        else:
            self.bitmap = functools.reduce(int.__or__, (sets[m][2] for m in members))
            self.lost = max(len(sets[m][1]) - sets[m][2].bit_count() for m in members)


def linked_sets(sets: list[tuple[int, np.ndarray]], similarity: int = SIMILARITY) -> list[int]:
    """For each of ``sets`` (size, shared shingles), the number of one set of its group of linked sets."""
    order = sorted(range(len(sets)), key=lambda i: sets[i][0])
    known = []
    for size, shingles in (sets[i] for i in order):
        bits = np.zeros(BITMAP_BITS, np.uint8)
        bits[shingles % BITMAP_BITS] = 1
        known.append((size, frozenset(shingles.tolist()), int.from_bytes(np.packbits(bits).tobytes())))
    group = list(range(len(sets)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    def compare(one: _Node, other: _Node) -> None:
        # The sets of ``other`` are at least as large as those of ``one``.
        if 100 * one.largest < similarity * other.smallest:
            return
        needed = similarity * (one.smallest + other.smallest) / (100 + similarity)
        if (one.bitmap & other.bitmap).bit_count() + min(one.lost, other.lost) < needed:
            return
        if one.below or other.below:
            if one is other:
                first, second = one.below
                compare(first, first)
                compare(second, second)
                compare(first, second)
            else:
                for a in one.below or [one]:
                    for b in other.below or [other]:
                        compare(a, b)
            return
        for a in one.members:
            for b in other.members:
                if (one is not other or a < b) and top(a) != top(b):
                    common = len(known[a][1] & known[b][1])
                    if 100 * common >= similarity * (known[a][0] + known[b][0] - common):
                        group[top(b)] = top(a)

    if known:
        root = _Node(list(range(len(known))), known)
        compare(root, root)
    found = [0] * len(sets)
    for place, i in enumerate(order):
        found[i] = order[top(place)]
    return found


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, for each document.

    A NULL text, an empty one and one without words have no shingles, link
    with nothing and are their own component.  Documents of equal shingles
    link, whether their ids repeat or not; a missing id is never the smallest
    unless all are missing.  An empty table gives an empty result.  Only
    ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    work_dir(spark)
    sets = sets_that_may_link(docs, similarity).checkpoint()
    # Shingles of no other set are rarer still and take the first places.
    places = F.col("size") - F.ceil(F.col("size") * similarity / 100 - 1e-9) + 1 - (F.col("size") - F.size("shingles"))
    keys = sets.select("set_id", F.explode(F.slice("shingles", F.lit(1), places.cast("int"))).alias("shingle"))
    firsts = keys.groupBy("shingle").agg(F.min("set_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = keys.join(firsts.drop("n").checkpoint(), "shingle").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    clusters = connected_components(edges).checkpoint()
    blocks = (clusters.groupBy("component")
              .agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("blocks")).checkpoint())
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    compared = (clusters.join(blocks, "component").withColumnRenamed("node", "set_id")
                .withColumn("own", own)
                .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
                .where("own != other or blocks = 1")
                .select("set_id", "component", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
                .join(sets, "set_id")
                .repartition("component", "one", "two").sortWithinPartitions("component", "one", "two"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in _with_end(batches):
            if batch is not None:
                waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            if waiting is None or not len(waiting):
                continue
            task = waiting[["component", "one", "two"]].ne(waiting[["component", "one", "two"]].shift()).any(axis=1)
            starts = np.flatnonzero(task.to_numpy())
            ends = [*starts[1:], len(waiting)]
            # The last task may go on in the next batch.
            done = len(starts) if batch is None else len(starts) - 1
            ids = waiting["set_id"].to_numpy()
            pairs = [(ids[start + i], ids[start + j]) for start, end in zip(starts[:done], ends[:done], strict=True)
                     for i, j in enumerate(linked_sets(list(zip(waiting["size"][start:end],
                                                                waiting["shingles"][start:end], strict=True)), similarity))
                     if i != j]
            waiting = waiting[starts[done]:].reset_index(drop=True) if done < len(starts) else None
            yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    linked = connected_components(compared.mapInPandas(link, "a long, b long"))
    numbered = (set_ids(docs).join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
                .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("group")).checkpoint())
    smallest = (numbered.where("group is not null").groupBy("group")
                .agg(F.min("doc_id").alias("component_id")).checkpoint())
    return (numbered.join(smallest, "group", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest id.

    All columns pass through as they are.  Rows are told apart by a key that
    is written with them, so rows of equal or missing ids are separate
    documents; a row without an id stays only where its whole group has none.
    """
    spark = docs.sparkSession
    folder = f"{work_dir(spark)}/near-duplicates/{uuid.uuid4().hex}"
    (docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row"))
     .write.option("compression", "zstd").parquet(folder))
    rows = spark.read.parquet(folder)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")), similarity)
    members = (groups.select(F.col("doc_id").alias("row"), "component_id")
               .join(rows.select("row", F.col("doc.doc_id").alias("id")), "row").checkpoint())
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row"))
    chosen = (members.groupBy("component_id").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("component_id", F.col("first.row").alias("stays")))
    gone = members.join(broadcast_if_small(chosen), "component_id").where("row != stays").select("row")
    return rows.join(broadcast_if_small(gone), "row", "left_anti").select("doc.*")


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents of the ``documents`` table, one row per document."""
    return near_duplicates(load(spark, root, "documents"))
