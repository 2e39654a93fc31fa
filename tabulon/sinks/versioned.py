"""A keyed result table stored as immutable Parquet snapshots and a commit log.

Without a table format such as Delta Lake on the classpath there is no
``MERGE INTO``, so an upsert is written the portable way: read the latest
snapshot, combine it with the new rows (anti-join plus union, or first row
per key), and write the result as a new snapshot.  A snapshot becomes visible
only when its row is appended to the commit log, after its files are
complete, so a job stopped half-way leaves the table unchanged.  Nothing is
ever overwritten or deleted: each attempt writes to a fresh folder.

Every commit builds on the newest snapshot and takes the next version number,
whoever writes it, so streams, restarted streams and merges by hand can take
turns on one table.  A stream's commits also name the stream and its batch;
by that pair a batch that is delivered again is recognised and left out.

Layout under the table path::

    snapshots/v=<version>/<attempt>/   one full snapshot per commit
    _commits/<entry>/                  Parquet log: version, path, label, writer, batch, committed_at

A table has one writer at a time (a stream's micro-batches, or one merge
job).  Every reader lists the whole log, which suits tables committed up to
some thousands of times.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.extremes import first_per_key
from tabulon.operators.sizing import broadcast_if_small

_LOG_SCHEMA = ("version bigint, path string, label string, writer string, batch bigint, "
               "committed_at timestamp_ntz")


class Snapshot(NamedTuple):
    version: int
    path: str


class VersionedTable:
    """A result table at ``path`` whose every commit is a complete, immutable snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_commits"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.log_path}/*")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def latest(self, before: int | None = None) -> Snapshot | None:
        """The newest committed snapshot, or the newest older than version ``before``."""
        log = self._log()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        row = (log.orderBy(F.col("version").desc(), F.col("committed_at").desc())
               .select("version", "path").first())
        return Snapshot(row["version"], row["path"]) if row else None

    def labels(self) -> set[str]:
        """Labels of all commits (for example the batches already merged)."""
        log = self._log()
        if log is None:
            return set()
        return {r["label"] for r in log.select("label").distinct().collect() if r["label"] is not None}

    def has_batch(self, writer: str | None, batch: int) -> bool:
        """Whether ``batch`` of the stream ``writer`` is already part of the table."""
        log = self._log()
        return log is not None and not log.where(
            F.col("writer").eqNullSafe(F.lit(writer)) & (F.col("batch") == batch)).isEmpty()

    def read(self, snapshot: Snapshot | None = None) -> DataFrame | None:
        """The rows of ``snapshot`` (default: the latest); None for a table never committed."""
        snapshot = snapshot or self.latest()
        return None if snapshot is None else self.spark.read.parquet(snapshot.path)

    def commit(self, rows: DataFrame, version: int, label: str | None = None,
               writer: str | None = None, batch: int | None = None) -> Snapshot:
        """Write ``rows`` as snapshot ``version`` and make it visible."""
        target = f"{self.path}/snapshots/v={version:020d}/{uuid.uuid4().hex}"
        rows.write.parquet(target)
        entry = [(version, target, label, writer, batch, datetime.datetime.now())]
        # One folder per log entry: no two commits ever share a job's temporary files.
        self.spark.createDataFrame(entry, _LOG_SCHEMA).coalesce(1).write.parquet(
            f"{self.log_path}/{uuid.uuid4().hex}")
        return Snapshot(version, target)

    def update(self, combine: Callable[[DataFrame | None], DataFrame], label: str | None = None,
               writer: str | None = None, batch: int | None = None) -> Snapshot:
        """Commit what ``combine`` makes of the newest rows (None before the first commit) as the next version."""
        latest = self.latest()
        current = None if latest is None else self.read(latest)
        return self.commit(combine(current), 0 if latest is None else latest.version + 1, label, writer, batch)


def upsert_each_batch(path: str, combine: Callable[[DataFrame | None, DataFrame], DataFrame]):
    """A ``foreachBatch`` function that merges each micro-batch into the table at ``path`` once.

    ``combine`` gets the stored rows and the batch.  The writer is the query
    id, which Spark keeps in the checkpoint: it outlasts restarts, and a new
    checkpoint has a new one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch.sparkSession, path)
        writer = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch = batch.persist()
        try:
            # A replayed batch is computed too: Spark rebuilds the stream's state by it.
            # An empty batch changes nothing, but it opens a table that has no rows yet.
            if (batch.count() or table.latest() is None) and not table.has_batch(writer, batch_id):
                table.update(lambda current: combine(current, batch), writer=writer, batch=batch_id)
        finally:
            batch.unpersist()
    return write


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], renamed: Sequence[str]) -> Column:
    condition = None
    for key, other in zip(keys, renamed):
        term = left[key].eqNullSafe(right[other])
        condition = term if condition is None else condition & term
    return condition


def _measured_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    renamed = [f"__incoming_key_{i}" for i in range(len(keys))]
    distinct = rows.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).distinct()
    return broadcast_if_small(distinct), renamed


def replace_by_key(current: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``current`` with every row whose key appears in ``updates`` replaced by the update.

    Keys compare NULL-safely, so a NULL key is a key like any other.  The
    update keys are measured first and broadcast when small, so the stored
    rows are filtered where they lie and never shuffled.
    """
    if current is None:
        return updates
    update_keys, renamed = _measured_keys(updates, keys)
    kept = current.join(update_keys, _key_match(current, update_keys, keys, renamed), "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def keep_first_by_key(current: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
                      order: Sequence[Column]) -> DataFrame:
    """One row per key: whichever of the stored and the incoming rows comes first in ``order``.

    Merging the same rows twice gives the same table, so re-delivering a batch
    is harmless.  Only stored rows whose key occurs in ``incoming`` are
    re-ranked: the incoming keys are measured and broadcast when small, the
    untouched stored rows pass through without a shuffle, and only the touched
    keys go through the per-key window.
    """
    if current is None:
        return first_per_key(incoming, keys, order)
    incoming = incoming.select(*current.columns)
    incoming_keys, renamed = _measured_keys(incoming, keys)
    match = _key_match(current, incoming_keys, keys, renamed)
    untouched = current.join(incoming_keys, match, "left_anti")
    touched = current.join(incoming_keys, match, "left_semi")
    return untouched.unionByName(first_per_key(touched.unionByName(incoming), keys, order))
