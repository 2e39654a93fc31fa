"""Extremes: latest record per key, maxima with ties, gaps between group maxima, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

_ROW = "__row_number"
_MAX = "__group_max"
_KEY = "__dim_key"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct key: the row that comes first in ``order``.

    NULL keys form a group of their own.  Written as ``row_number() = 1``
    over a window, which Spark plans as a ``WindowGroupLimit`` that keeps only
    the leading row of each key inside every map task before the shuffle, so
    a key holding a large share of the rows still ships one row per task.
    Give ``order`` enough keys to make the pick deterministic.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(_ROW, F.row_number().over(window))
    picked = ranked.where(F.col(_ROW) == 1).drop(_ROW)
    return picked.select(*columns) if columns else picked


def latest_time_per_key(df: DataFrame, keys: Sequence[str], time: str, alias: str | None = None,
                        open_is_latest: bool = False) -> DataFrame:
    """Latest ``time`` per key, as a plain aggregate.

    By default NULL times are ignored, and a key whose times are all NULL
    gets NULL.  With ``open_is_latest`` a NULL time marks a record that is
    still open, which counts as later than every time, so any NULL makes the
    key's result NULL; this is what the top row of a descending, NULL-first
    sort would give, without sorting.
    """
    t = F.col(time)
    latest = F.max(t)
    if open_is_latest:
        latest = F.when(~F.bool_or(t.isNull()), latest)
    return df.groupBy(*keys).agg(latest.alias(alias or time))


def rows_at_maximum(df: DataFrame, value: str) -> DataFrame:
    """All rows whose ``value`` equals the maximum of ``value`` over ``df``; ties kept.

    The maximum is an uncorrelated scalar subquery, so the filter runs in
    parallel on every partition; no row is moved to a single task.
    """
    top = df.agg(F.max(value)).scalar()
    return df.where(F.col(value) == top)


def top_value_labels(entities: DataFrame, labels: DataFrame, entity_key: str, label_key: str,
                     value: str, columns: Sequence[str], keep_unlabelled: bool = False,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Labels of the entities with the highest ``value``.

    Without ``keep_unlabelled`` the maximum is taken over entities that have
    at least one label and only labelled pairs are returned.  The maximum does
    not depend on how many labels an entity has, so it is computed over a
    semi-join against the distinct label keys (de-duplicated map-side, so an
    entity with very many labels costs one row per task) instead of the
    fanned-out pairs.  With ``keep_unlabelled`` the maximum is taken over all
    entities and a top entity without a label gives one row with NULL label
    columns.  Repeated rows on either side multiply
    the output, as a join does.

    The top entities are usually few but their number is not bounded (ties),
    so they are measured first (:func:`broadcast_if_small`); when small, the
    label table is filtered against them by a broadcast semi-join and is never
    shuffled.
    """
    if keep_unlabelled:
        best = entities.agg(F.max(value)).scalar()
        how = "left"
    else:
        label_keys = (labels.where(F.col(label_key).isNotNull())
                      .select(F.col(label_key).alias(_KEY)).distinct())
        labelled = entities.join(label_keys, entities[entity_key] == label_keys[_KEY], "left_semi")
        best = labelled.agg(F.max(value)).scalar()
        how = "inner"
    top = broadcast_if_small(entities.where(F.col(value) == best), max_broadcast_rows)
    top_keys = top.select(F.col(entity_key).alias(_KEY))
    relevant = labels.join(top_keys, labels[label_key] == top_keys[_KEY], "left_semi")
    return top.join(relevant, top[entity_key] == relevant[label_key], how).select(*columns)


def gap_between_group_maxima(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                             label: str, value: str, first: str, second: str,
                             alias: str) -> DataFrame:
    """Absolute difference between the maxima of ``value`` in two labelled groups.

    ``fact`` rows belong to a group through ``fact_key = dim_key``; the
    group is named by ``dim.label`` and ``first`` / ``second`` match it
    exactly.  The result is one row, NULL when either group has no non-NULL
    value.  Because a maximum can be taken in stages, the fact table is first
    reduced to one maximum per key (map-side partial aggregation, so only a
    handful of rows per task reach the shuffle), and only that small result
    meets the dimension.
    """
    per_key = (fact.where(F.col(fact_key).isNotNull())
               .groupBy(fact_key).agg(F.max(value).alias(_MAX)))
    named = dim.where(F.col(label).isin(first, second)).select(F.col(dim_key).alias(_KEY), label)
    joined = per_key.join(named, per_key[fact_key] == named[_KEY], "inner")
    first_max = F.max(F.when(F.col(label) == first, F.col(_MAX)))
    second_max = F.max(F.when(F.col(label) == second, F.col(_MAX)))
    return joined.agg(F.abs(first_max - second_max).alias(alias))


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``k``
    and only those rows are merged, so nothing is fully sorted.
    """
    picked = df.orderBy(*order).limit(k)
    return picked.select(*columns) if columns else picked
