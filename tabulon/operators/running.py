"""Running totals over rows in a global order, without a single task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import work_dir


def running_totals(rows: DataFrame, order: str, values: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """``values`` summed per value of ``order``, each with ``<value>_so_far``: its sum over all rows up to there.

    Totals run within each group of the ``within`` columns, or over all rows.
    Columns: ``within``, ``order``, the values and their running totals.  A
    NULL in ``within`` is a value; a NULL in ``order`` comes first.

    Equal places are summed first.  They are then dealt into ranges in their
    order and stored in the checkpoint folder.  Totals run inside each range,
    and every range starts from the sum of the ranges before it, so a task
    holds one range, or one row per range.
    """
    work_dir(rows.sparkSession)
    keys = [*within, "_range"]
    ranged = (rows.groupBy(*within, order).agg(*[F.sum(value).alias(value) for value in values])
              .repartitionByRange(*within, order).withColumn("_range", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy(*keys).agg(*[F.sum(value).alias(value) for value in values])
              .select(*[F.col(key).alias(f"_before{key}") for key in keys],
                      *[F.coalesce(F.sum(value).over(earlier), F.lit(0)).alias(f"_before_{value}") for value in values])
              .checkpoint())
    inside = Window.partitionBy(*keys).orderBy(order)
    same = [F.col(key).eqNullSafe(F.col(f"_before{key}")) for key in keys]
    return (ranged.select("*", *[F.sum(value).over(inside).alias(f"_inside_{value}") for value in values])
            .join(before, same)
            .select(*within, order, *values,
                    *[(F.col(f"_inside_{value}") + F.col(f"_before_{value}")).alias(f"{value}_so_far")
                      for value in values]))
