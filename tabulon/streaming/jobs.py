"""Streaming reports: Structured Streaming over a landing folder, results kept in a stored table.

New rows land as Parquet files in a landing folder, in arrival order.  Each
job reads that folder as a stream, keeps its aggregation state in the
checkpoint, and after every micro-batch upserts the groups that changed
into a :class:`~tabulon.sinks.versioned.VersionedTable`.

* No watermark is set, so no late row is ever dropped: a trip uploaded three
  weeks late still updates its bike.  State therefore holds one entry per
  result group (per distinct user triple for the distinct-user report); use
  the RocksDB state store provider for large state.
* Restarting from the checkpoint resumes after the last committed batch.  A
  batch whose result was stored before the stop is recognised and left out,
  so nothing is counted twice.  A new checkpoint reads the landing folder
  anew and brings the stored result up to date again.
* ``max_files_per_trigger`` bounds each micro-batch, so a first run over a
  large backlog proceeds in steps that each commit (``availableNow`` keeps
  the bound).
* The number of state partitions is fixed when a checkpoint is first
  created.  ``state_partitions`` chooses it on purpose (size it to the state,
  not to the session's shuffle default); the stream then runs in a child
  session, so the caller's settings stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabulon.functions.calendar import date_part
from tabulon.plans.app_events import device_event_counts_of
from tabulon.plans.bikes import last_return_per_bike
from tabulon.sinks.versioned import VersionedTable, replace_by_key, upsert_each_batch
from tabulon.sources.tables import schema_of


def read_landing(spark: SparkSession, landing: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    if not state_partitions:
        return spark
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


def _upsert_batch(path: str, keys: Sequence[str]):
    return upsert_each_batch(path, lambda current, batch: replace_by_key(current, batch, keys))


def start_keyed_report(report: DataFrame, keys: Sequence[str], result_path: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a streaming aggregation whose changed groups are upserted into ``result_path``.

    ``report`` is a streaming aggregate keyed by ``keys``; update mode emits
    the new value of every group a batch touched.  With ``available_now`` the
    query processes everything that has landed and stops (a scheduled run);
    otherwise it runs continuously with ``processing_time`` triggers.
    """
    writer = (report.writeStream.outputMode("update")
              .foreachBatch(_upsert_batch(result_path, keys))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_result(spark: SparkSession, result_path: str) -> DataFrame | None:
    """The stored result of a streaming report; None before its first commit."""
    return VersionedTable(spark, result_path).read()


def monthly_distinct_users_stream(spark: SparkSession, landing: str, result_path: str,
                                  checkpoint: str, state_partitions: int | None = None,
                                  max_files_per_trigger: int | None = None,
                                  **trigger) -> StreamingQuery:
    """Keep distinct users per client and month number (years merged) current.

    Each (client, month, user) triple is kept once in state, so a repeated
    delivery never counts twice, and a late event still adds its user.  A
    group whose events all lack a user appears with 0.
    """
    events = read_landing(_stream_session(spark, state_partitions), landing, schema_of("app_events"),
                          max_files_per_trigger)
    triples = (events.select("client_id", date_part("event_time", "month").alias("month"), "user_id")
               .dropDuplicates(["client_id", "month", "user_id"]))
    report = triples.groupBy("client_id", "month").agg(F.count("user_id").alias("users_num"))
    return start_keyed_report(report, ["client_id", "month"], result_path, checkpoint, **trigger)


def device_event_counts_stream(spark: SparkSession, landing: str, result_path: str,
                               checkpoint: str, state_partitions: int | None = None,
                               max_files_per_trigger: int | None = None,
                               **trigger) -> StreamingQuery:
    """Keep event counts per name on MacBook Pro devices (case ignored) current; every delivery counts."""
    events = read_landing(_stream_session(spark, state_partitions), landing, schema_of("app_events"),
                          max_files_per_trigger)
    report = device_event_counts_of(events, ignore_case=True)
    return start_keyed_report(report, ["event_name"], result_path, checkpoint, **trigger)


def bike_last_return_stream(spark: SparkSession, landing: str, result_path: str,
                            checkpoint: str, state_partitions: int | None = None,
                            max_files_per_trigger: int | None = None,
                            **trigger) -> StreamingQuery:
    """Keep the last return time per bike current; a late trip never lowers it."""
    trips = read_landing(_stream_session(spark, state_partitions), landing, schema_of("bike_trips"),
                         max_files_per_trigger)
    report = last_return_per_bike(trips)
    return start_keyed_report(report, ["bike_number"], result_path, checkpoint, **trigger)
