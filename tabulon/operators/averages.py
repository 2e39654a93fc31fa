"""Group means, and rows compared with the mean of their group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.numeric import exact_mean, exact_sum
from tabulon.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

_SUM = "__part_sum"
_COUNT = "__part_count"


def _dtype(df: DataFrame, column: str):
    return df.schema[column].dataType


def group_means(df: DataFrame, keys: Sequence[str], values: Mapping[str, str],
                scale: int | None = None) -> DataFrame:
    """One row per key with the mean of each value column.

    ``values`` maps output names to input columns.  NULL keys form their own
    group; a group without non-NULL values gets a NULL mean.  Means are exact
    (see :mod:`tabulon.functions.numeric`).
    """
    aggs = [exact_mean(c, _dtype(df, c), scale).alias(name) for name, c in values.items()]
    return df.groupBy(*keys).agg(*aggs)


def group_means_window(df: DataFrame, keys: Sequence[str], values: Mapping[str, str],
                       scale: int | None = None, strategy: str = "join") -> DataFrame:
    """The result of :func:`group_means`, stated as distinct rows of per-row group means.

    Each row first gets the means of its group, then the distinct
    (keys, means) rows are kept.  With ``strategy="join"`` the per-row means
    come from :func:`row_vs_group_mean`'s aggregate-and-join-back, so no task
    ever holds a whole group; ``strategy="window"`` uses a window over each
    group instead.
    """
    if strategy == "window":
        window = Window.partitionBy(*keys)
        means = [exact_mean(c, _dtype(df, c), scale, window=window).alias(name)
                 for name, c in values.items()]
        return df.select(*keys, *means).distinct()
    per_row = _with_group_means(df, keys, values, keys, scale)
    return per_row.distinct()


def _with_group_means(df: DataFrame, keys: Sequence[str], values: Mapping[str, str],
                      columns: Sequence[str], scale: int | None,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    renamed = [f"__group_key_{i}" for i in range(len(keys))]
    aggs = [exact_mean(c, _dtype(df, c), scale).alias(name) for name, c in values.items()]
    means = (df.groupBy(*keys).agg(*aggs)
             .select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], *values))
    means = broadcast_if_small(means, max_broadcast_rows)
    condition = [df[k].eqNullSafe(means[r]) for k, r in zip(keys, renamed)]
    return df.join(means, condition, "inner").select(*columns, *values)


def row_vs_group_mean(df: DataFrame, keys: Sequence[str], value: str, alias: str,
                      columns: Sequence[str], strategy: str = "join",
                      scale: int | None = None,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every row of ``df`` with the mean of ``value`` over its group.

    Row count is kept; NULL keys form a group of their own.

    ``strategy="join"`` (default) aggregates the means first (map-side
    partial aggregation, one row per group) and joins them back with
    NULL-safe key equality.  The means are written out and counted first, and
    broadcast when there are at most ``max_broadcast_rows`` groups, so the
    large side is never shuffled and a hot group is never gathered into one
    task; with more groups it is a shuffle join with skew splitting.  The
    measuring runs two small jobs when the report is built.  ``strategy="window"`` puts each whole
    group into one task, which suits only inputs without large groups.
    """
    if strategy == "window":
        window = Window.partitionBy(*keys)
        dtype = _dtype(df, value)
        return df.select(*columns, exact_mean(value, dtype, scale, window=window).alias(alias))
    if strategy != "join":
        raise ValueError("strategy must be 'join' or 'window'")
    return _with_group_means(df, keys, {alias: value}, columns, scale, max_broadcast_rows)


def joined_group_mean(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                      group: str, value: str, alias: str, keep_empty_groups: bool = False,
                      scale: int | None = None) -> DataFrame:
    """Mean of ``fact.value`` per ``dim.group`` over the pairs ``fact_key = dim_key``.

    Each dimension row pairs with all its fact rows, so a repeated dimension
    row counts its facts again.  With ``keep_empty_groups`` every group of the
    dimension appears, NULL when its rows have no facts; otherwise only groups
    with at least one pair appear.

    The fact table is reduced to an exact (sum, count) per key before the
    join, so only one row per key is shuffled instead of every fact row, and a
    key with many facts costs no more than any other.
    """
    per_key = (fact.where(F.col(fact_key).isNotNull()).groupBy(fact_key)
               .agg(exact_sum(value, _dtype(fact, value), scale).alias(_SUM),
                    F.count(value).alias(_COUNT)))
    how = "left" if keep_empty_groups else "inner"
    pairs = dim.join(per_key, dim[dim_key] == per_key[fact_key], how)
    mean = F.try_divide(F.sum(_SUM).cast("double"), F.sum(_COUNT).cast("double"))
    return pairs.groupBy(group).agg(mean.alias(alias))
