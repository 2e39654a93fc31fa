"""Preference pairs for chat models.

A chosen and a rejected conversation usually begin alike.  Their longest
common run of turns becomes the prompt, rendered once; what follows in each
becomes its completion.  Loss spans mark what a model is to learn from a
completion: what the assistant says, up to and with the end mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
TURN = "struct<role: string, text: string>"


def turns_of(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (role, text) in order, from one row per turn.

    Rows without a conversation are left out.  Repeated turns count once.
    """
    turn = F.struct("turn", "role", "text")
    return (conversations.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.array_sort(F.collect_set(turn)).alias("numbered"))
            .select("conv_id", F.transform("numbered", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
                    .alias("turns")))


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn.role, F.lit("user")), F.lit("|>\n"))


def _rendered(turn: Column) -> Column:
    return F.concat(_head(turn), F.coalesce(turn.text, F.lit("")), F.lit(END))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _loss_spans(turns: Column) -> Column:
    """Start and end, in characters, of what the assistant says in the rendered ``turns``."""
    def add(done: Column, turn: Column) -> Column:
        end = done.at + F.length(_rendered(turn))
        span = F.struct((done.at + F.length(_head(turn))).alias("start"), end.alias("end"))
        said = F.when(turn.role == "assistant", F.array(span)).otherwise(F.array().cast("array<struct<start: int, end: int>>"))
        return F.struct(end.alias("at"), F.concat(done.spans, said).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    return F.aggregate(turns, start, add, lambda done: done.spans)


def format_pairs(pairs: DataFrame) -> DataFrame:
    """Prompt and completions of each pair of conversations.

    ``pairs`` has ``pair_id`` and the arrays of turns ``chosen`` and
    ``rejected``.  Columns: ``pair_id``, ``prompt``, ``chosen``,
    ``rejected``, and ``chosen_spans`` and ``rejected_spans``, the spans of
    each completion that count for the loss.

    If one conversation begins with the whole other, the other's completion is
    empty; so are both if they are equal.  A NULL conversation has no turns, a
    NULL text is empty and a NULL role is the user's.  Other columns are
    left out, and repeated pairs stay.
    """
    none = F.array().cast(f"array<{TURN}>")
    chosen, rejected = F.coalesce("chosen", none), F.coalesce("rejected", none)
    alike = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b))
    first_change = F.array_position(alike, False)
    common = F.when(first_change > 0, first_change - 1).otherwise(F.size(alike)).cast("int")
    rest = {side: F.slice(turns, common + 1, F.greatest(F.size(turns) - common, F.lit(0)))
            for side, turns in (("chosen", chosen), ("rejected", rejected))}
    return pairs.select(
        "pair_id", _text(F.slice(chosen, F.lit(1), common)).alias("prompt"),
        *[_text(turns).alias(side) for side, turns in rest.items()],
        *[_loss_spans(turns).alias(f"{side}_spans") for side, turns in rest.items()])
