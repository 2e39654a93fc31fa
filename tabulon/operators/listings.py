"""Joined listings: parents with their children, and parents that have a matching child."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHILD_KEY = "__child_key"


def pair_with_children(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str,
                       columns: Sequence[str], keep_childless: bool = True,
                       parent_filter: Column | None = None) -> DataFrame:
    """Each parent row paired with every child row whose ``child_key`` equals its key.

    With ``keep_childless`` a parent without children gives one row with
    NULL child columns; otherwise it drops out.  Children with a NULL or
    unknown key never appear.  ``parent_filter`` narrows the parents first
    (it reaches the Parquet scan).  Repeats on either side multiply the pairs.
    A name in ``columns`` is taken from the parents when they have it.

    The childless parents are found with an anti join against the distinct
    child keys rather than by a left outer join.  Adaptive execution can
    split a hot key of either side of the inner join across tasks, while a
    left outer join could not split a hot key of the child side; the distinct
    keys are de-duplicated map-side, so a hot key costs one row per task.
    """
    if parent_filter is not None:
        parents = parents.where(parent_filter)
    matched = parents.join(children, parents[parent_key] == children[child_key], "inner")
    source = {c: parents[c] if c in parents.columns else children[c] for c in columns}
    pairs = matched.select(*[source[c].alias(c) for c in columns])
    if not keep_childless:
        return pairs
    if parent_filter is not None:
        # Only keys of the chosen parents matter; the others need not be told apart.
        children = children.join(parents.select(parent_key), children[child_key] == parents[parent_key], "left_semi")
    keys = distinct_keys(children, child_key)
    childless = parents.join(keys, parents[parent_key] == keys[_CHILD_KEY], "left_anti")
    child_types = {f.name: f.dataType for f in children.schema.fields}
    padded = childless.select(*[F.col(c) if c in parents.columns else
                                F.lit(None).cast(child_types[c]).alias(c) for c in columns])
    return pairs.unionByName(padded)


def rows_with_matching_child(parents: DataFrame, children: DataFrame, parent_key: str,
                             child_key: str, child_filter: Column | None = None) -> DataFrame:
    """Distinct parent rows, all columns, with at least one child matching ``child_filter``.

    The matching child keys are de-duplicated first (map-side, so a key with
    a huge number of children costs one row per task), and a left semi join
    against them never fans out.  The ``distinct`` then removes repeated
    parent rows.
    """
    if child_filter is not None:
        children = children.where(child_filter)
    keys = distinct_keys(children, child_key)
    return parents.join(keys, parents[parent_key] == keys[_CHILD_KEY], "left_semi").distinct()


def distinct_keys(children: DataFrame, child_key: str) -> DataFrame:
    """The distinct non-NULL values of ``child_key``, in a column named ``__child_key``."""
    return (children.where(F.col(child_key).isNotNull())
            .select(F.col(child_key).alias(_CHILD_KEY)).distinct())
