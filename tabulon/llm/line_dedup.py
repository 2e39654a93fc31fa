"""Repeated lines: an exact similarity join of lines by their words.

Two lines match when the Jaccard similarity of their sets of words is 0.8 or
more.  A line that matches an earlier one, in order of document and line, is a
repeat.  Equal lines are folded first, each task on its own, so a line that
stands in a third of all documents is one row per task.  Most near copies then
find an earlier match by a pair of words they share with the first of their
kind, without meeting each other.  For the other lines, the words of each are
ordered by rarity over the whole collection: matching lines must share some of
their rarest ones, at places that still leave room for enough others, and must
be of similar length.  A 64-bit sketch of each line's words rules out nearly all
pairs that share rare words by chance.  The rest is verified.

Lines travel as hashes of 64 bits, and only with their rarest words.  Texts and
whole sets of words are never stored: those of the few lines to verify are read
from the documents again.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.texts import ascii_lower, text_or_empty
from tabulon.operators.sizing import broadcast_if_small
from tabulon.session import work_dir
from tabulon.sources.tables import load

SIMILARITY = 80
# Words are counted in so many groups; the rarity of each goes to every task.
RARITY_GROUPS = 1 << 18
# Pairs are verified in so many steps, whose shuffle files never lie on disk together.
VERIFIED_IN = 4
# The place of a line in the collection is one number of 38 digits: 20 for the document id, counted from the
# lowest one possible, 8 from a hash of the text, for documents of equal or missing ids, and 10 for the line.
_LOWEST_ID, _ABOVE_ALL_IDS = -(2**63), 2**64


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files go as soon as the step that made them has written its result, not when memory runs short."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _split(text: Column) -> Column:
    """The words of a text without line ends, and empty strings between neighbouring spaces."""
    # Splitting at a single sign is much faster than at a pattern.
    return F.split(functools.reduce(lambda text, sign: F.replace(text, F.lit(sign), F.lit(" ")), "\t\x0b\x0c\r", text), " ")


def _words(line: Column) -> Column:
    """The distinct words of a line in lower case, as ascending 64-bit hashes."""
    return F.sort_array(F.array_distinct(F.transform(F.array_remove(_split(line), ""), lambda word: F.xxhash64(word))))


def _whole(digits: int, number: int | Column) -> Column:
    return (F.lit(str(number)) if isinstance(number, int) else number).cast(f"decimal({digits},0)")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with words: ``doc_id``, ``of_text`` (hash of the whole text), ``line_no`` from 0, ``place``, ``line``
    in lower case, and two hashes of it, ``key`` and ``key2``."""
    number = F.coalesce(_whole(19, F.col("doc_id")) - _whole(19, _LOWEST_ID), _whole(20, _ABOVE_ALL_IDS))
    in_text = F.pmod("of_text", F.lit(10**8)) * 10**10 + F.col("line_no")
    return (docs.select("doc_id", F.xxhash64("text").alias("of_text"),
                        F.posexplode(F.split(ascii_lower(text_or_empty(F.col("text"))), "\n")).alias("line_no", "line"))
            .where(F.btrim("line", F.lit(" \t\x0b\x0c\r")) != "")
            .select("doc_id", "of_text", "line_no",
                    (_whole(38, number * _whole(19, 10**18)) + _whole(18, in_text)).cast("decimal(38,0)").alias("place"),
                    "line", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2")))


def _rarity(docs: DataFrame) -> list[int]:
    """For each group of words, how often it occurs over all texts, on a logarithmic scale up to 127."""
    scale = [0] * RARITY_GROUPS
    # Words with other capitals than A-Z count for those in lower case, which is faster and changes only the order.
    for row in (docs.select(F.explode(F.split(F.lower("text"), "\n")).alias("line"))
                .select(F.explode(_split(F.col("line"))).alias("word"))
                .groupBy(F.pmod(F.xxhash64("word"), F.lit(RARITY_GROUPS)).alias("group")).count().collect()):
        scale[row["group"]] = min(127, int(3 * math.log2(row["count"] + 1)))
    return scale


def _rarest_first(words: Column, rarity: list[int]) -> Column:
    """The ``words`` of a set as numbers whose order puts rare words first."""
    # Spark turns this text into an array once, when it plans the query.
    scale = F.split(F.lit(",".join(map(str, rarity))), ",").cast("array<int>")

    def ranked(word: Column) -> Column:
        rank = F.get(scale, F.pmod(word, F.lit(RARITY_GROUPS)).cast("int"))
        # Words that share the lower 40 bits only make more pairs to verify.
        return F.shiftleft(rank.cast("long"), 40) + word.bitwiseAND(F.lit((1 << 40) - 1))

    return F.sort_array(F.transform(words, ranked))


def _sketch(words: Column) -> Column:
    """64 bits, each set if an odd number of words falls on it.

    Every word that only one of two sets holds changes one bit, so sets differ
    in at least as many words as their sketches differ in bits.
    """
    return F.aggregate(words, F.lit(0).cast("long"),
                       lambda bits, word: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"),
                                                                          word.bitwiseAND(F.lit(63)).cast("int"))))


def _common_words(size_a: Column, size_b: Column, similarity: int) -> Column:
    """How many words two sets of these sizes must share to match."""
    return F.ceil((size_a + size_b) * similarity / (100 + similarity) - 1e-9)


def _may_match(a: str, b: str, similarity: int) -> Column:
    """Whether the sizes and sketches (``size``, ``bits``) of ``a`` and ``b`` leave room for a match."""
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    differing = F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits")))
    return differing <= sizes - 2 * _common_words(F.col(f"{a}.size"), F.col(f"{b}.size"), similarity)


def _verified(pairs: DataFrame, lines: DataFrame, firsts: DataFrame, similarity: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) of lines whose similarity is high enough."""
    pairs = pairs.checkpoint()
    compared = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    compared = broadcast_if_small(firsts.join(compared, "key", "left_semi").select("key", F.col("first").alias("place")))
    words = (lines.join(compared, ["key", "place"], "left_semi").dropDuplicates(["key"])
             .select("key", _words(F.col("line")).alias("words")).checkpoint())
    common = F.size(F.array_intersect("a_words", "b_words"))
    # One share of the pairs after the other, as each pair carries the words of a line through a shuffle.
    shares = [pairs.where(F.pmod(F.xxhash64("a"), F.lit(VERIFIED_IN)) == share)
              .join(words.select(F.col("key").alias("a"), F.col("words").alias("a_words")), "a")
              .join(words.select(F.col("key").alias("b"), F.col("words").alias("b_words")), "b")
              .where(100 * common >= similarity * (F.size("a_words") + F.size("b_words") - common)).select("a", "b")
              .checkpoint() for share in range(VERIFIED_IN)]
    return functools.reduce(DataFrame.unionByName, shares)


def _near_copies(sets: DataFrame, similarity: int) -> DataFrame:
    """``a`` and ``b``: sets that may match the ``first`` one with the same two words at one end or both ends of its hashes.

    Most near copies share such a pair of words with the first of their kind,
    and so need no comparison with all the others.
    """
    signed = (sets.where("size > 2")
              .select(F.struct("first", "key", "size", "bits").alias("one"), F.explode("signs").alias("sign")))
    leaders = (signed.groupBy("sign").agg(F.min("one").alias("leader"), F.count(F.lit(1)).alias("lines"))
               .where("lines > 1").select("sign", "leader"))
    return (signed.join(leaders, "sign").where((F.col("leader.first") < F.col("one.first")) & _may_match("one", "leader", similarity))
            .select(F.col("one.key").alias("a"), F.col("leader.key").alias("b")).distinct())


def _sets(lines: DataFrame, firsts: DataFrame, rarity: list[int], similarity: int) -> DataFrame:
    """What finding matches takes of each different line: ``key``, ``doc``, ``first``, ``size``, ``bits``, ``signs`` and ``rarest``.

    Sets that match have at least ``similarity`` percent of the larger one in
    common.  So if each leaves out all but one of that many of its most
    frequent words, they still share one of the rest, the ``rarest``.
    """
    copied = broadcast_if_small(firsts.where("copies > 1").select("key", "key2", "first"))
    signs = F.array(*[F.xxhash64(F.lit(n), F.get("words", F.lit(i)), F.element_at("words", j))
                      for n, (i, j) in enumerate([(0, 2), (0, -1), (1, -2)])])
    size = F.size("words")
    places = F.least(size, size - F.ceil(size * similarity / 100 - 1e-9) + 1).cast("int")
    return (lines.join(copied, ["key", "key2"], "left").where("first is null or place = first")
            .select("key", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), F.col("place").alias("first"),
                    _words(F.col("line")).alias("words"))
            .select("key", "doc", "first", size.alias("size"), _sketch(F.col("words")).alias("bits"),
                    F.when(size > 2, signs).alias("signs"),
                    F.slice(_rarest_first(F.col("words"), rarity), F.lit(1), places).alias("rarest")))


def _matching_lines(sets: DataFrame, lines: DataFrame, firsts: DataFrame, similarity: int, all_pairs: bool) -> DataFrame:
    """Pairs ``a``, ``b`` of keys of lines whose similarity is high enough, each pair once.

    Sizes, places and sketches spare nearly all sets that only happen to share
    a rare word from being compared.

    Without ``all_pairs``, each line that matches an earlier one is in some
    such pair, but lines whose match :func:`_near_copies` finds are only paired
    with later ones that still need a match, so a group of copies gives few pairs.
    """
    known, flagged = None, sets.withColumn("matched", F.lit(False))
    if not all_pairs:
        known = _verified(_near_copies(sets, similarity), lines, firsts, similarity)
        found = broadcast_if_small(known.select(F.col("a").alias("key"), F.lit(True).alias("found")).distinct())
        flagged = sets.join(found, "key", "left").withColumn("matched", F.col("found").isNotNull())
    rare = flagged.select("key", "doc", "matched", "size", "bits", F.posexplode("rarest").alias("at", "word"))
    a, b = rare.alias("a"), rare.alias("b")
    size_a, size_b = F.col("a.size"), F.col("b.size")
    # At its first shared word, a pair has room for the rest of those it needs.
    room = F.least(size_a - F.col("a.at"), size_b - F.col("b.at"))
    # Only the later line of a pair needs the match; within a document, either one may be the later.
    needed = (F.when(F.col("a.doc") > F.col("b.doc"), ~F.col("a.matched")).when(F.col("a.doc") < F.col("b.doc"), ~F.col("b.matched"))
              .otherwise(~(F.col("a.matched") & F.col("b.matched"))))
    pairs = (a.join(b, (F.col("a.word") == F.col("b.word")) & (F.col("b.key") < F.col("a.key")) & needed
                    & _may_match("a", "b", similarity) & (room >= _common_words(size_a, size_b, similarity)))
             .select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct())
    verified = _verified(pairs, lines, firsts, similarity)
    return verified if all_pairs else verified.unionByName(known)


def repeated_lines(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The lines that match an earlier one, with the earliest line that they match.

    Columns: ``doc_id``, ``line_no`` (from 0), ``earlier_doc_id``, ``earlier_line_no``.

    Lines without words, and so NULL and empty texts, match nothing.
    Documents without an id come last in the order, and those of one id in
    that of a hash of their texts.  Rows of equal id and text are one document,
    so their lines do not match each other.  An empty table has no repeats.  Only ``doc_id`` and ``text`` are read.
    """
    return _repeats(docs, similarity, earliest_match=True).drop("of_text")


def _repeats(docs: DataFrame, similarity: int, earliest_match: bool) -> DataFrame:
    """The columns of :func:`repeated_lines`, and ``of_text`` to tell documents of equal or missing ids apart.

    Without ``earliest_match`` the same lines are found, each with some earlier
    match.  That takes far fewer pairs where many lines are near copies.
    """
    spark = docs.sparkSession
    folder = f"{work_dir(spark)}/repeated-lines/{uuid.uuid4().hex}"
    lines = _lines(docs)
    with _freed_shuffles(spark):
        # Written tables take less room than checkpoints, and each step reads only its columns.
        (lines.groupBy("key", "key2").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"))
         .write.parquet(f"{folder}/firsts"))
        firsts = spark.read.parquet(f"{folder}/firsts")
        _sets(lines, firsts, _rarity(docs), similarity).write.parquet(f"{folder}/sets")
        sets = spark.read.parquet(f"{folder}/sets")
        pairs = _matching_lines(sets, lines, firsts, similarity, all_pairs=earliest_match).checkpoint()
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = (both.join(firsts.select(F.col("key").alias("b"), "first"), "b")
                .groupBy(F.col("a").alias("key")).agg(F.min("first").alias("near")))
        earliest = (firsts.join(near, "key", "left").where("copies > 1 or near < first")
                    .select("key", "key2", F.least("first", "near").alias("earliest")).checkpoint())
    digits = F.lpad(F.col("earliest").cast("string"), 38, "0")
    of_doc = _whole(20, F.substring(digits, 1, 20))
    return (lines.drop("line").join(earliest, ["key", "key2"])
            .where("place > earliest")
            .select("doc_id", "of_text", "line_no",
                    F.when(of_doc < _whole(20, _ABOVE_ALL_IDS), of_doc + _whole(19, _LOWEST_ID)).cast("long")
                    .alias("earlier_doc_id"), F.substring(digits, 29, 10).cast("int").alias("earlier_line_no")))


def _rows_without(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``, the text without its ``repeats``) and ``gone``, the numbers of the lines taken out."""
    by_text = "of_text" in repeats.columns
    gone = broadcast_if_small(repeats.groupBy(F.col("doc_id").alias("of_doc"), *["of_text"] * by_text)
                              .agg(F.sort_array(F.collect_set("line_no")).alias("gone")))
    rows = docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("of_doc"))
    if by_text:
        same &= F.xxhash64("row.text") == F.col("of_text")
    # One byte per line up to the last one that goes: looking a line up takes no search.
    before = F.transform("gone", lambda at, i: F.when(i > 0, F.get("gone", i - 1)).otherwise(-1))
    marks = F.array_join(F.zip_with("gone", before, lambda at, last: F.concat(
        F.repeat(F.lit("-"), at - last - 1), F.lit("x"))), "").cast("binary")
    kept = F.filter(F.split("row.text", "\n"), lambda line, at: F.substring("marks", at + 1, 1) != F.lit(b"x"))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return (rows.join(gone.withColumn("marks", marks), same, "left")
            .select(F.col("row").withField("text", text).alias("row"), "gone"))


def without_lines(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` without the lines listed in ``repeats`` (``doc_id``, ``line_no``); all columns stay."""
    return _rows_without(docs, repeats).select("row.*")


def cleaned_texts(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Each document's ``doc_id``, its ``text`` without repeated lines, and the numbers of the ``removed_lines``."""
    return (_rows_without(docs, _repeats(docs, similarity, earliest_match=False))
            .select("row.doc_id", "row.text", F.coalesce("gone", F.array().cast("array<int>")).alias("removed_lines")))


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The repeated lines of the ``documents`` table."""
    return repeated_lines(load(spark, root, "documents"))


def document_cleaned_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every text of the ``documents`` table without its repeated lines."""
    return cleaned_texts(load(spark, root, "documents"))
