"""Events of one key in time order: sessions, and the next event of a kind.

Both first slice the events by time.  A key with a large share of all events
is therefore spread over many tasks, and only a few rows per slice of it meet
in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, key: str, time: str, gap_minutes: int) -> DataFrame:
    """Runs of a key's events with pauses of at most ``gap_minutes`` (inclusive).  Equal rows are one event.

    Columns: ``key``, ``session_start``, ``session_end``, ``event_count``.
    Events are shuffled once, by key and day, and the runs of each day found
    there.  Only runs near the start or end of a day can go on in another one,
    so only those meet again by key.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def runs(rows: DataFrame, within: Sequence[str], start: str, end: str, count: Column) -> DataFrame:
        in_order = Window.partitionBy(*within).orderBy(start)
        follows = F.col(start) <= F.lag(end).over(in_order) + gap
        return (rows.withColumn("_opens", F.when(follows, 0).otherwise(1))
                .withColumn("_session", F.sum("_opens").over(in_order))
                .groupBy(*within, "_session")
                .agg(F.min(start).alias("session_start"), F.max(end).alias("session_end"), count.alias("event_count")))

    # Both parts below imply this filter; as it is named here, they have the same plan up to the shuffle and share it.
    days = (events.withColumn("_day", F.window(time, "1 day")).withColumn("_day", F.col("_day.start"))
            .where(F.col("_day").isNotNull()).repartition(key, "_day").distinct())
    daily = runs(days, [key, "_day"], time, time, F.count(F.lit(1)))
    columns = [key, "session_start", "session_end", "event_count"]
    may_go_on = ((F.col("session_start") < F.col("_day") + gap)
                 | (F.col("session_end") >= F.col("_day") + F.make_dt_interval(days=F.lit(1)) - gap))
    return (daily.where(~may_go_on).select(*columns)
            .unionByName(runs(daily.where(may_go_on).select(*columns), [key], "session_start", "session_end",
                              F.sum("event_count")).select(*columns)))


def with_next(rows: DataFrame, keys: Sequence[str], day: str, time: str, value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the least ``value`` among the rows of the same ``keys`` at the same time or later.

    Rows whose ``value`` is NULL offer none.  Keys and times must not be NULL.
    ``day`` is the column with the date of ``time``.  Each day of a key is
    searched by itself, and then the first values of its later days.  The rows
    stay dealt out by key and day, so another search takes no further shuffle.
    """
    here = Window.partitionBy(*keys, day).orderBy(F.col(time).desc())
    later = Window.partitionBy(*keys).orderBy(F.col(day).desc()).rowsBetween(Window.unboundedPreceding, -1)
    by_day = (rows.groupBy(*keys, day).agg(F.min(value).alias("_first"))
              .select(*keys, day, F.min("_first").over(later).alias("_later")))
    return (rows.withColumn("_here", F.min(value).over(here)).join(by_day, [*keys, day])
            .withColumn(name, F.coalesce("_here", "_later")).drop("_here", "_later"))
