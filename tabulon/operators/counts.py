"""Counts: frequency tables, filtered counts, distinct counts per period, shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.calendar import date_part, parse_date_text, year_month
from tabulon.functions.ordering import ascending, descending


def counts_by(df: DataFrame, keys: Sequence[str], alias: str, counted: str | None = None,
              most_first: bool = False) -> DataFrame:
    """Rows per key, or non-NULL ``counted`` values per key.

    NULL keys form one group.  With ``most_first`` the result is sorted by
    the count, largest first, and then by the keys so that ties come out in a
    fixed order.
    """
    measure = F.count(F.lit(1)) if counted is None else F.count(counted)
    out = df.groupBy(*keys).agg(measure.alias(alias))
    if most_first:
        out = out.orderBy(descending(alias), *[ascending(k) for k in keys])
    return out


def count_matching(df: DataFrame, predicate: Column, alias: str, counted: str | None = None) -> DataFrame:
    """One row: rows (or non-NULL ``counted`` values) satisfying ``predicate``; 0 if none."""
    measure = F.count(F.lit(1)) if counted is None else F.count(counted)
    return df.where(predicate).agg(measure.alias(alias))


def distinct_per_period(df: DataFrame, groups: Sequence[str], time: str, part: str,
                        counted: str, alias: str, part_alias: str | None = None,
                        relative_error: float | None = None) -> DataFrame:
    """Distinct non-NULL ``counted`` values per group and calendar part of ``time``.

    ``part`` is ``year``, ``month`` or ``day``; for ``month`` and ``day`` the
    same month or day of different years is one group.  Exact by default;
    Spark de-duplicates (group, part, value) map-side before the shuffle, so
    repeated rows and hot values cost little.  With ``relative_error`` the
    count is a HyperLogLog++ estimate with that relative standard deviation:
    per-task sketches are merged instead of distinct values, and repeats can
    never raise it.
    """
    label = date_part(time, part).alias(part_alias or part)
    if relative_error is None:
        measure = F.count_distinct(F.col(counted))
    else:
        measure = F.approx_count_distinct(F.col(counted), relative_error)
    return df.groupBy(*groups, label).agg(measure.alias(alias))


def distinct_keys_per_year_month(df: DataFrame, key_columns: Sequence[str], time: str,
                                 alias: str, label: str = "year_month",
                                 text_pattern: str | None = None,
                                 relative_error: float | None = None) -> DataFrame:
    """Distinct composite keys per ``YYYY-MM`` of ``time``.

    The key is the tuple of ``key_columns`` compared as a struct, so a tuple
    with a NULL field is a value of its own and ``(1, 11)`` never collides
    with ``(11, 1)`` as concatenated text would.  NULL times form one NULL
    group.  With ``text_pattern`` the time column is text parsed strictly
    with that pattern; text that does not parse falls in the NULL group.
    With ``relative_error`` the count is a HyperLogLog++ estimate.
    """
    t = parse_date_text(time, text_pattern) if text_pattern else F.col(time)
    key = F.struct(*[F.col(c) for c in key_columns])
    if relative_error is None:
        measure = F.count_distinct(key)
    else:
        measure = F.approx_count_distinct(key, relative_error)
    return df.groupBy(year_month(t).alias(label)).agg(measure.alias(alias))


def top_share(df: DataFrame, key: str, k: int, count_alias: str, share_alias: str) -> DataFrame:
    """The ``k`` non-NULL keys with the most rows, with their share of all rows.

    Ties at the cut go to the lower key.  The total counts every row,
    NULL keys included.  Rows are counted per key once, with partial
    aggregation: the total is a scalar over those same per-key counts (the
    shuffle is reused, not repeated), and the top ``k`` is taken per task and
    merged.  The NULL key is sorted last and dropped only after the top
    ``k + 1`` are taken, which keeps the two plans identical up to the shuffle.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_alias))
    total = per_key.agg(F.sum(count_alias)).scalar()
    ranked = per_key.orderBy(F.col(key).isNull().asc(), descending(count_alias), ascending(key))
    top = ranked.limit(k + 1).where(F.col(key).isNotNull()).limit(k)
    share = F.col(count_alias).cast("double") / total.cast("double")
    return top.select(key, count_alias, share.alias(share_alias))
