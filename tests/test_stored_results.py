"""Versioned result tables, upserts, stream restarts, batch merges and scheduled runs."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from tabulon.sinks.versioned import VersionedTable, replace_by_key
from tabulon.streaming import jobs
from tabulon.streaming.salary_snapshot import merge_salary_batches
from tabulon.sources.tables import schema_of
from tests.conftest import as_bag

T = dt.datetime


def test_versioned_table_commits_and_reads_back(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.latest() is None and table.read() is None
    table.commit(spark.createDataFrame([(1, "a")], "k int, v string"), 0, label="first")
    table.commit(spark.createDataFrame([(1, "b")], "k int, v string"), 3, label="second")
    assert table.latest().version == 3
    assert table.latest(before=3).version == 0
    assert [tuple(r) for r in table.read().collect()] == [(1, "b")]
    assert table.labels() == {"first", "second"}


def test_replace_by_key_treats_null_as_a_key(spark):
    current = spark.createDataFrame([(None, 1), (1, 1), (2, 1)], "k int, n int")
    updates = spark.createDataFrame([(None, 5), (2, 7), (3, 1)], "k int, n int")
    out = replace_by_key(current, updates, ["k"])
    assert sorted(out.collect(), key=lambda r: (r.k is not None, r.k or 0)) == sorted(
        spark.createDataFrame([(None, 5), (1, 1), (2, 7), (3, 1)], "k int, n int").collect(),
        key=lambda r: (r.k is not None, r.k or 0))


def test_rerun_of_a_stream_batch_writes_the_same_result(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "r"))
    write = jobs._upsert_batch(table.path, ["k"])
    write(spark.createDataFrame([(1, 1), (2, 1)], "k int, n int"), 0)
    batch = spark.createDataFrame([(2, 5)], "k int, n int")
    write(batch, 1)
    write(batch, 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 1), (2, 5)]


def _event(i, user, when, arrived, name="login", device="MacBook Pro", client="desktop"):
    return (i, client, user, name, device, "x", when, arrived, None)


def test_streams_keep_late_rows_and_survive_restarts(spark, tmp_path):
    # Made-up deliveries: the third slice holds an event from January that arrives in March,
    # and a repeated delivery of event 2.
    slices = [
        [_event(1, 10, T(2021, 1, 5), T(2021, 1, 5)), _event(2, 11, T(2021, 1, 6), T(2021, 1, 6))],
        [_event(3, 10, T(2021, 2, 1), T(2021, 2, 1), device="macbook pro ")],
        [_event(4, 12, T(2021, 1, 7), T(2021, 3, 1)), _event(2, 11, T(2021, 1, 6), T(2021, 3, 2)),
         _event(5, None, T(2021, 4, 1), T(2021, 4, 1), client="api")],
    ]
    landing, base = str(tmp_path / "landing"), str(tmp_path)
    for i, rows in enumerate(slices):
        spark.createDataFrame(rows, schema_of("app_events")).write.mode("append").parquet(landing)
        for name, job in (("users", jobs.monthly_distinct_users_stream),
                          ("devices", jobs.device_event_counts_stream)):
            job(spark, landing, f"{base}/{name}/result", f"{base}/{name}/checkpoint",
                state_partitions=3, available_now=True).awaitTermination()
    users = {tuple(r) for r in jobs.read_result(spark, f"{base}/users/result").collect()}
    assert users == {("desktop", 1, 3), ("desktop", 2, 1), ("api", 4, 0)}
    devices = {tuple(r) for r in jobs.read_result(spark, f"{base}/devices/result").collect()}
    assert devices == {("login", 5)}


def test_bike_stream_never_lowers_last_return(spark, tmp_path):
    def trip(i, bike, end, uploaded):
        return (i, bike, T(2012, 1, 1), end, 60, "A", "B", "Member", uploaded)
    landing = str(tmp_path / "landing")
    deliveries = [[trip(1, "W1", T(2012, 1, 9), T(2012, 1, 9)), trip(2, "W2", None, T(2012, 1, 9))],
                  [trip(3, "W1", T(2012, 1, 2), T(2012, 1, 30)), trip(1, "W1", T(2012, 1, 9), T(2012, 1, 30))]]
    for rows in deliveries:
        spark.createDataFrame(rows, schema_of("bike_trips")).write.mode("append").parquet(landing)
        jobs.bike_last_return_stream(spark, landing, f"{tmp_path}/result", f"{tmp_path}/checkpoint",
                                     max_files_per_trigger=1, available_now=True).awaitTermination()
    got = {tuple(r) for r in jobs.read_result(spark, f"{tmp_path}/result").collect()}
    assert got == {("W1", T(2012, 1, 9)), ("W2", None)}


def test_salary_merge_resumes_and_ignores_replays(spark, tmp_path):
    schema = schema_of("salary_history")
    batches = [("b0", spark.createDataFrame([(1, "A", "B", 1, 100), (2, "C", "D", 1, 50)], schema)),
               ("b1", spark.createDataFrame([(1, "A", "B", 2, 90), (2, "C", "D", 2, None)], schema)),
               ("b2", spark.createDataFrame([(1, "A", "B", 3, 100), (3, "E", "F", None, 10)], schema))]
    path = str(tmp_path / "current")
    merge_salary_batches(spark, batches[:1], path)
    out = merge_salary_batches(spark, batches, path)
    out = merge_salary_batches(spark, [("b1-again", batches[1][1])], path)
    assert as_bag(out.collect()) == as_bag([(1, "A", "B", 3, 100), (2, "C", "D", 2, None),
                                            (3, "E", "F", None, 10)])
    assert VersionedTable(spark, path).labels() == {"b0", "b1", "b2", "b1-again"}


def test_stream_restart_after_a_crash_inside_a_batch_counts_once(spark, tmp_path):
    from pyspark.errors import StreamingQueryException
    from tabulon.plans.app_events import device_event_counts_of

    landing, result, checkpoint = (str(tmp_path / name) for name in ("landing", "result", "checkpoint"))
    first = [_event(1, 1, T(2021, 1, 1), T(2021, 1, 1)), _event(2, 2, T(2021, 1, 1), T(2021, 1, 1))]
    second = [_event(3, 1, T(2021, 1, 2), T(2021, 1, 2)), _event(4, 1, T(2021, 1, 2), T(2021, 1, 2), name="view")]

    def report():
        return device_event_counts_of(jobs.read_landing(spark, landing, schema_of("app_events")))

    spark.createDataFrame(first, schema_of("app_events")).write.parquet(landing, mode="append")
    jobs.start_keyed_report(report(), ["event_name"], result, checkpoint).awaitTermination()
    spark.createDataFrame(second, schema_of("app_events")).write.parquet(landing, mode="append")

    upsert = jobs._upsert_batch(result, ["event_name"])
    crashed = []

    def crash_after_writing(batch, batch_id):
        upsert(batch, batch_id)
        crashed.append(batch_id)
        raise RuntimeError("stopped after the sink wrote, before the batch was committed")

    crashing = (report().writeStream.outputMode("update").foreachBatch(crash_after_writing)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    try:
        crashing.awaitTermination()
    except StreamingQueryException:
        pass
    assert crashed == [1]
    jobs.start_keyed_report(report(), ["event_name"], result, checkpoint).awaitTermination()
    got = {tuple(r) for r in jobs.read_result(spark, result).collect()}
    assert got == {("login", 3), ("view", 1)}


def test_salary_deliveries_landing_as_files(spark, tmp_path):
    from tabulon.streaming.salary_snapshot import current_salary_stream

    schema = schema_of("salary_history")
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    deliveries = [[(1, "A", "B", 1, 100), (2, "C", "D", 1, 50)],
                  [(1, "A", "B", 2, 90), (2, "C", "D", 2, None)],
                  [(1, "A", "B", 2, 90), (2, "C", "D", 2, None)],
                  [(1, "A", "B", 3, 100), (3, "E", "F", None, 10)]]
    for rows in deliveries:
        spark.createDataFrame(rows, schema).write.parquet(landing, mode="append")
        current_salary_stream(spark, landing, table, checkpoint).awaitTermination()
    got = VersionedTable(spark, table).read().collect()
    assert as_bag(got) == as_bag([(1, "A", "B", 3, 100), (2, "C", "D", 2, None), (3, "E", "F", None, 10)])


def test_salary_table_fed_by_hand_and_by_a_stream_keeps_every_record(spark, tmp_path):
    from tabulon.streaming.salary_snapshot import current_salary_stream

    schema = schema_of("salary_history")
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))

    def record(i):
        return spark.createDataFrame([(i, "A", "B", 1, 100)], schema)

    merge_salary_batches(spark, [("one", record(1)), ("two", record(2))], table)
    for i in (3, 4):
        record(i).write.parquet(landing, mode="append")
        current_salary_stream(spark, landing, table, checkpoint).awaitTermination()
        assert {r["id"] for r in VersionedTable(spark, table).read().collect()} == set(range(1, i + 1))
    out = merge_salary_batches(spark, [("batch-0", record(5))], table)
    assert {r["id"] for r in out.collect()} == {1, 2, 3, 4, 5}


def test_new_checkpoint_on_a_stored_result_brings_it_up_to_date(spark, tmp_path):
    def trip(i, bike, hour):
        return (i, bike, T(2012, 1, 1), T(2012, 1, 1, hour), 60, "A", "B", "Member", T(2012, 1, 2))

    landing, result = str(tmp_path / "landing"), str(tmp_path / "result")
    for checkpoint, rows in (("old", [trip(1, "W1", 4)]), ("old", [trip(2, "W1", 5)]),
                             ("new", [trip(3, "W1", 9), trip(4, "W2", 1)])):
        spark.createDataFrame(rows, schema_of("bike_trips")).write.mode("append").parquet(landing)
        jobs.bike_last_return_stream(spark, landing, result, str(tmp_path / checkpoint)).awaitTermination()
    assert {tuple(r) for r in jobs.read_result(spark, result).collect()} == {
        ("W1", T(2012, 1, 1, 9)), ("W2", T(2012, 1, 1, 1))}


@pytest.mark.parametrize("devices", [[], ["Pixel"]])
def test_stream_without_matching_rows_gives_an_empty_result(spark, tmp_path, devices):
    events = [_event(i, 1, T(2022, 1, 1), T(2022, 1, 1), device=device) for i, device in enumerate(devices)]
    landing, result = str(tmp_path / "landing"), str(tmp_path / "result")
    spark.createDataFrame(events, schema_of("app_events")).write.parquet(landing)
    jobs.device_event_counts_stream(spark, landing, result, str(tmp_path / "checkpoint"),
                                    state_partitions=2).awaitTermination()
    assert jobs.read_result(spark, result).collect() == []
