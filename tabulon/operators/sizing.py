"""Broadcasts behind a measured size.

A side of a join may be broadcast only when its size is known to be small.
For a side whose size is not known in advance (an aggregate over an unknown
number of groups, the rows tied at a maximum), :func:`broadcast_if_small`
writes it to the checkpoint folder, counts it, and marks it for broadcast
only under a row bound; above the bound the join stays a shuffle join, where
adaptive execution can still split skewed partitions.  Writing the side out
also cuts its lineage, so a lost executor never forces it to be recomputed
from the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import work_dir

# Largest side broadcast by default: a million narrow rows is tens of
# megabytes on every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def _planned_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df``; for scans, filters and aggregates it bounds the rows from above."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` materialised in the checkpoint folder, marked for broadcast if it has at most ``max_rows`` rows.

    It must also take at most :data:`MAX_BROADCAST_BYTES`, written as text.
    When Catalyst's own estimate already puts ``df`` under the session's
    broadcast threshold, ``df`` is returned as it is and Spark broadcasts it
    by itself; nothing is measured.  Needs ``spark.checkpoint.dir`` (a folder
    every executor can reach) at every size; see :func:`tabulon.session.work_dir`.
    """
    work_dir(df.sparkSession)
    # Spark's own reading of the setting, which may be written like 10m or 100MB.
    threshold = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    planned = _planned_bytes(df)
    if max_rows > 0 and threshold > 0 and planned is not None and planned <= threshold:
        return df
    stored = df.checkpoint(eager=True)
    rows, size = stored.agg(F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    if rows <= max_rows and (size or 0) <= MAX_BROADCAST_BYTES:
        return F.broadcast(stored)
    return stored
