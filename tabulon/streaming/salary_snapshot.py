"""Keep a stored current-salary table up to date as salary records arrive in batches.

The stored table holds one row per employee id: the record that comes first
by salary descending, then department id descending, NULL first in both (the
rule of :func:`tabulon.plans.hr.current_salary_order`).  Merging keeps, per
id, whichever of the stored and the new records comes first, so the result
does not depend on how records were split into batches or in which order
the batches came, and merging a batch twice changes nothing.  Every merge is
a new snapshot of a :class:`~tabulon.sinks.versioned.VersionedTable`, labelled
with its batch name, so a stopped run resumes with the batches not yet
merged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabulon.plans.hr import SALARY_COLUMNS, current_salary_order
from tabulon.sinks.versioned import Snapshot, VersionedTable, keep_first_by_key, upsert_each_batch
from tabulon.sources.tables import schema_of


def _merged(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    return keep_first_by_key(current, batch.select(*SALARY_COLUMNS), ["id"], current_salary_order())


def merge_salary_batch(spark: SparkSession, batch: DataFrame, table_path: str,
                       batch_name: str) -> Snapshot:
    """Merge one delivered batch of salary records into the table at ``table_path``."""
    return VersionedTable(spark, table_path).update(lambda current: _merged(current, batch), label=batch_name)


def merge_salary_batches(spark: SparkSession, batches: Iterable[tuple[str, DataFrame]],
                         table_path: str) -> DataFrame:
    """Merge each ``(name, batch)`` not merged before, in the given order; return the table."""
    table = VersionedTable(spark, table_path)
    done = table.labels()
    for name, batch in batches:
        if name not in done:
            merge_salary_batch(spark, batch, table_path, name)
            done.add(name)
    return table.read()


def current_salary_stream(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Merge salary deliveries as they land in ``landing`` into the table at ``table_path``.

    Each micro-batch is merged like :func:`merge_salary_batch`, on top of the
    newest snapshot, so a table can be fed both ways.  The checkpoint makes
    sure that no delivered file is skipped or merged twice.
    """
    reader = spark.readStream.schema(schema_of("salary_history"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(landing).select(*SALARY_COLUMNS)

    writer = (records.writeStream.foreachBatch(upsert_each_batch(table_path, _merged)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
