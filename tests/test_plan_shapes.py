"""Physical plans: pushed filters, pruned scans, pre-limited windows, top-k, semi joins, no Python."""

from __future__ import annotations

import pytest

from tabulon.plans.catalog import ALL_REPORTS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", sorted(ALL_REPORTS))
def test_no_python_in_any_report(spark, data_dir, name):
    plan = plan_of(ALL_REPORTS[name](spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", ["user_last_event",
                                  ])
def test_top_row_per_key_is_limited_before_the_shuffle(spark, data_dir, name):
    df = ALL_REPORTS[name](spark, f"{data_dir}/sf0.001")
    lines = plan_of(df).splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    assert partial and partial[0] > shuffle, "the per-key limit must run before the shuffle"


@pytest.mark.parametrize("name", ["top_products_revenue_h1", "top_listing_in_type",
                                  "hot_user_event_share"])
def test_top_k_takes_ordered(spark, data_dir, name):
    assert "TakeOrderedAndProject" in plan_of(ALL_REPORTS[name](spark, f"{data_dir}/sf0.001"))


def test_item_buyers_use_a_semi_join(spark, data_dir):
    assert "LeftSemi" in optimized_of(ALL_REPORTS["customers_with_item_order"](spark, f"{data_dir}/sf0.001"))


@pytest.mark.parametrize("name, pushed", [
    ("device_event_counts_exact", "device"),
    ("top_products_revenue_h1", "order_date"),
    ("hotel_score_histogram", "hotel_name"),
    ("orders_for_named_customers", "first_name"),
])
def test_filters_reach_the_scan(spark, data_dir, name, pushed):
    plan = plan_of(ALL_REPORTS[name](spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any(pushed in line.split("PushedFilters")[1] for line in scans), plan


@pytest.mark.parametrize("name, kept", [
    ("event_name_counts", {"event_name"}),
    ("user_last_seen", {"user_id", "event_time"}),
    ("bike_trip_counts", {"bike_number"}),
])
def test_scans_read_only_needed_columns(spark, data_dir, name, kept):
    plan = plan_of(ALL_REPORTS[name](spark, f"{data_dir}/sf0.001"))
    schemas = [line.split("ReadSchema: struct<")[1].split(">")[0]
               for line in plan.splitlines() if "ReadSchema" in line]
    columns = {field.split(":")[0] for schema in schemas for field in schema.split(",")}
    assert kept <= columns
    assert len(columns) <= len(kept) + 2


@pytest.mark.parametrize("name", sorted(ALL_REPORTS))
def test_no_pair_joins_and_no_unreduced_single_task(spark, data_dir, name):
    df = ALL_REPORTS[name](spark, f"{data_dir}/sf0.001")
    plan = plan_of(df)
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate" in lines[i - 1], (name, lines[i - 1])
            assert "partial_" in lines[i + 1], (name, lines[i + 1])


def test_events_are_shuffled_once_for_sessions(spark, data_dir):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(ALL_REPORTS["user_sessions"](spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    assert len(shuffles) == 2, "one of all events, and one of the runs near midnight"
    assert "ReusedExchange" in plan
