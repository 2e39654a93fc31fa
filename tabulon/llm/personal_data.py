"""Personal data: addresses, numbers, and the words that give them away.

Plain rules find e-mail addresses, IP addresses, payment cards and phone
numbers.  Some words reveal such an entity as surely as the entity itself: who
meets the word in one text finds the entity in another.  How much a word
reveals is measured over whole texts of the whole collection: the information,
in bits, that a text with the word gives about the entity.  Words above a
threshold are found as ``term`` spans wherever they occur, also in texts
without the entity, and generalised when the text is cleaned.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.texts import text_or_empty
from tabulon.operators.sizing import broadcast_if_small
from tabulon.session import work_dir
from tabulon.sources.tables import load

KINDS = ("email", "ip", "card", "phone")
# A word is a risk if at least this share of the texts that hold it also hold one same entity, ...
LEAST_SHARE = 0.5
# ... and if it tells at least so many bits about that entity.
LEAST_BITS = 4.0
# Risky words are looked up in a bitmap of so many bits before they are compared.
BITMAP_BITS = 1 << 27
_BITMAP_PART = 1 << 15

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# An address starts where a run of digits starts, as no part can begin inside one.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")
_FILLERS = re.compile(r"[\s().-]")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _digits(text: str) -> list[int]:
    return [ord(sign) - 48 for sign in text if "0" <= sign <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """Whether the digits of a card number agree with their check digit."""
    return (sum(digits[-1::-2]) + sum(_DOUBLED[digit] for digit in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, leftmost first; linear in the length of the text."""
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL_SIGNS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        after = domain.end() if domain else at + 1
        at = text.find("@", after)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the entities that plain rules find, by kind and then by start."""
    spans = [("email", *span) for span in emails(text)]
    spans += [("ip", *match.span()) for match in _IP.finditer(text)
              if all(len(part) <= 3 and int(part or 0) <= 255
                     for part in (digits.lstrip("0") for digits in match[0].split(".")))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _digits(match[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *match.span()))
    if "+" in text:
        spans += [("phone", *match.span()) for match in _PHONE.finditer(text) if 8 <= len(_digits(match[0])) <= 15]
    return spans


def words_of(text: str) -> set[str]:
    """The distinct words of a text in lower case, those inside addresses too."""
    return {word.lower() for word in set(_WORD.findall(text))}


_BASE = "array<struct<kind: string, start: long, end: long>>"


def _named(spans: list[tuple[str, int, int]]) -> list[dict]:
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]


def _keyed(docs: DataFrame) -> DataFrame:
    text = text_or_empty(F.col("text"))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.md5(text).alias("key"))


def find_entities(docs: DataFrame) -> DataFrame:
    """The entities of each text (``doc_id``, ``text``, ``key``), with the words of the texts that have any.

    Columns: ``doc_id``, ``key``, ``base`` (kind, start, end), ``entities``
    and ``words``, both distinct.  Positions count code points.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base = [base_spans(text) for text in batch["text"]]
            entities = [sorted({kind + ":" + _FILLERS.sub("", text[start:end]).lower() for kind, start, end in spans})
                        for text, spans in zip(batch["text"], base, strict=True)]
            words = [sorted(words_of(text)) if spans else [] for text, spans in zip(batch["text"], base, strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"], "base": [_named(spans) for spans in base],
                                "entities": entities, "words": words})

    return docs.mapInPandas(find, f"doc_id long, key string, base {_BASE}, entities array<string>, words array<string>")


def word_texts(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``word`` and ``of_word``, the number of different texts that hold it, over all of ``docs`` (``text``, ``key``).

    ``copies`` has the ``key`` of each text that occurs more than once, and how often (``copies``).
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, float] = defaultdict(float)
            for text, part in zip(batch["text"], batch["part"], strict=True):
                for word in words_of(text):
                    found[word] += part
            yield pd.DataFrame({"word": list(found), "part": list(found.values())}).astype({"part": float})

    part = 1 / F.coalesce("copies", F.lit(1))
    return (docs.join(broadcast_if_small(copies), "key", "left").select("text", part.alias("part"))
            .mapInPandas(count, "word string, part double")
            .groupBy("word").agg(F.round(F.sum("part")).cast("long").alias("of_word")))


def revealing_words(texts: DataFrame, words: DataFrame, n_texts: int, least_share: float = LEAST_SHARE,
                    least_bits: float = LEAST_BITS) -> DataFrame:
    """The distinct ``word`` that give an entity away.

    ``texts`` has the different texts with entities (``key``, ``entities``,
    ``words``), ``words`` the number of texts ``of_word`` for each ``word``, and
    ``n_texts`` is the number of all different texts.  The bits are the
    logarithm of how much likelier the entity is in a text with the word than
    in any text.  An entity of a single text counts like any other.  A word of
    a single text leads from no other text to the entity and is no risk.
    """
    held = texts.select("key", F.explode("entities").alias("entity"))
    # Even a word that always stands with the entity tells no more bits than the entity's own rarity.
    sizes = (held.groupBy("entity").agg(F.count(F.lit(1)).alias("of_entity"))
             .where(F.log2(n_texts / F.col("of_entity")) >= least_bits))
    # The entities that only one text holds share all their words, so one stands for them.
    held = (held.join(sizes, "entity")
            .select("key", F.when(F.col("of_entity") == 1, F.col("key")).otherwise(F.col("entity")).alias("entity"), "of_entity")
            .distinct())
    rows = texts.select("key", F.explode("words").alias("word"))
    likely = (rows.groupBy("word").agg(F.count(F.lit(1)).alias("with_any")).join(words, "word")
              .where((F.col("of_word") > 1) & (F.col("with_any") >= least_share * F.col("of_word")))
              .select("word", "of_word"))
    share = F.col("together") / F.col("of_word")
    return (rows.join(broadcast_if_small(likely), "word").join(held, "key")
            .where(F.col("of_entity") >= least_share * F.col("of_word"))
            .groupBy("entity", "of_entity", "word", "of_word").agg(F.count(F.lit(1)).alias("together"))
            .where((share >= least_share) & (F.log2(share * n_texts / F.col("of_entity")) >= least_bits))
            .select("word").distinct())


def _bitmap(words: DataFrame) -> dict[int, bytes]:
    """The checksums of ``words`` as set bits, in parts; its size has a bound, however many words there are."""
    place = F.pmod(F.crc32(F.col("word").cast("binary")), F.lit(BITMAP_BITS)) + 1
    parts = (words.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    return {row["part"] - 1: bytes(row["bits"]) for row in parts.collect()}


def term_spans(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``key`` and ``terms`` (kind, start, end): where ``words`` occur in ``docs`` (``text``, ``key``), outside entities."""
    bitmap = _bitmap(words)

    def may_be_risky(word: str) -> bool:
        part, bit = divmod(zlib.crc32(word.encode("utf-8", "replace")) % BITMAP_BITS, _BITMAP_PART)
        return part in bitmap and bitmap[part][bit >> 3] >> (bit & 7) & 1 == 1

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[str, bool] = {}
            rows = []
            for key, text in zip(batch["key"], batch["text"], strict=True):
                risky = set()
                for word in words_of(text):
                    if word not in known:
                        known[word] = may_be_risky(word)
                    if known[word]:
                        risky.add(word)
                if risky:
                    entities = base_spans(text)
                    rows += [(key, match[0].lower(), *match.span()) for match in _WORD.finditer(text)
                             if match[0].lower() in risky
                             and not any(match.start() < end and start < match.end() for _, start, end in entities)]
            yield pd.DataFrame(rows, columns=["key", "word", "start", "end"])

    return (docs.select("key", "text").mapInPandas(find, "key string, word string, start long, end long")
            .join(words, "word", "left_semi").groupBy("key")
            .agg(F.sort_array(F.collect_set(F.struct(F.lit("term").alias("kind"), "start", "end"))).alias("terms")))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of the personal data in each document, whole texts read.

    Spans are ordered by kind (email, ip, card, phone, term) and start; kinds
    may overlap, but terms inside other entities are left out.  NULL and empty
    texts have none, rows with equal or missing ids are taken one by one, and
    other columns are not read.  Copies of a text count once in the measure.
    Texts are read three times: for entities, for the number of texts of each
    word, and for the places of risky words.
    """
    work_dir(docs.sparkSession)
    docs = _keyed(docs)
    found = find_entities(docs).checkpoint()
    copies = found.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    texts = (found.where(F.size("entities") > 0).groupBy("key")
             .agg(F.first("entities").alias("entities"), F.first("words").alias("words")).checkpoint())
    words = revealing_words(texts, word_texts(docs, copies.where("copies > 1")), copies.count()).checkpoint()
    terms = broadcast_if_small(term_spans(docs, words))
    return (found.select("key", "doc_id", "base").join(terms, "key", "left")
            .select("doc_id", F.concat("base", F.coalesce("terms", F.array().cast(_BASE))).alias("spans")))


def cleaned(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    def clean(whole: str | None, found) -> str | None:
        if whole is None or found is None or not len(found):
            return whole
        parts, after = [], 0
        for span in sorted(found, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= after:
                parts += [whole[after:span["start"]], f"[{span['kind']}]"]
                after = span["end"]
            elif span["end"] > after:
                after = span["end"]
        return "".join([*parts, whole[after:]])

    def clean_all(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([clean(*pair) for pair in zip(texts, found, strict=True)], dtype=object)

    return F.pandas_udf(clean_all, "string")(text, spans)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every row of ``documents``: counts by kind, a checksum of the plain spans, all spans."""
    spans = F.col("spans")
    kinds = F.transform(spans, lambda span: span.kind)
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return (personal_data(load(spark, root, "documents"))
            .select("doc_id", *counts, F.sha2(_listed(F.filter(spans, lambda span: span.kind != "term")), 256)
                    .alias("base_sha256"), _listed(spans).alias("spans")))
