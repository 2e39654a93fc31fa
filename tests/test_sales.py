"""Forecast, recommendations, stations and pay periods on hand-worked rows."""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import functions as F

from tabulon.plans.bikes import station_bikes_by_hour
from tabulon.plans.sales import product_demand_forecast, product_recommendations
from tabulon.plans.visits import ab_test_results
from tabulon.sources.tables import load
from tests.conftest import write_tables


def order(number, customer, product, day=date(2022, 1, 1), units=1):
    return (number, customer, product, day, None, units, 1, 1)


def test_forecast_ignores_its_own_month(spark, tmp_path):
    orders = [order(1, 1, 7, date(2022, 1, 5), 4), order(2, 1, 7, date(2022, 2, 5), None), order(3, 1, 8, date(2022, 3, 9), 6)]
    found = {}
    for sold in (6, 600):
        orders[-1] = order(3, 1, 8, date(2022, 3, 9), sold)
        root = write_tables(spark, str(tmp_path / str(sold)), {"shop_orders": orders})
        found[sold] = {tuple(row) for row in product_demand_forecast(spark, root).collect()}
    assert found[6] == {(7, "2022-03", 2.0, 0), (7, "2022-04", 4 / 3, None), (8, "2022-03", 0.0, 6), (8, "2022-04", 2.0, None)}
    assert found[600] - found[6] == {(8, "2022-03", 0.0, 600), (8, "2022-04", 200.0, None)}


def test_forecast_beats_the_month_before(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    months = {(row.product_id, row.month): row.units or 0 for row in load(spark, root, "shop_orders").groupBy(
        "product_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(F.sum("units_sold").alias("units")).collect()}
    rows = [row for row in product_demand_forecast(spark, root).collect() if row.units_sold is not None]
    assert {row.year_month for row in rows} == {"2022-12"}
    ours = sum((row.units_forecast - row.units_sold) ** 2 for row in rows)
    assert ours <= 0.8 * sum((months.get((row.product_id, "2022-11"), 0) - row.units_sold) ** 2 for row in rows)


def test_bought_and_unrelated_products_are_not_recommended(spark, tmp_path):
    pairs = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 9), (None, 9), (None, 1)]
    root = write_tables(spark, str(tmp_path), {"shop_orders": [order(i, *pair) for i, pair in enumerate(pairs)]})
    assert [tuple(row) for row in product_recommendations(spark, root).collect()] == [(1, 1, 3, 1.414214)]


def test_scores_of_a_customer_are_not_shuffled(spark, data_dir):
    plan = product_recommendations(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "cust_id" in plan and not re.search(r"hashpartitioning\(cust_id#\d+L?, other#", plan)


def test_a_bike_stands_from_its_return_to_its_next_trip(spark, tmp_path):
    def trip(number, bike, start, end, station):
        return (number, bike, datetime(2022, 1, 1, *start), end and datetime(2022, 1, 1, *end), 0, "A", station, "Member",
                datetime(2022, 1, 2))

    trips = [trip(1, "W1", (8, 30), (9, 0), "B"), trip(1, "W1", (8, 30), (9, 0), "B"), trip(2, "W1", (11, 0), None, "A"),
             trip(3, "W2", (9, 10), (9, 50), "B"), trip(4, "W2", (9, 55), (9, 58), "A"), trip(5, "W3", (12, 30), (12, 40), None)]
    root = write_tables(spark, str(tmp_path), {"bike_trips": trips})
    assert {(row.station, row.at_hour.hour, row.bikes) for row in station_bikes_by_hour(spark, root).collect()} == {
        ("A", 9, 0), ("A", 10, 1), ("A", 11, 1), ("A", 12, 1), ("B", 9, 1), ("B", 10, 1), ("B", 11, 0), ("B", 12, 0)}


def test_variant_is_the_first_text_shown(spark, tmp_path):
    shown = [(1, 1, '{"ab": 5}', "x"), (2, 1, '{"ab": "B", "z": {"ab": "C"}}', " Checkout"), (3, 1, '{"ab": "A"}', "x"),
             (4, 2, '{"ab": "B"}', "x"), (5, 2, 'broken {"ab": "A"}', "checkou"), (6, 3, '[{"ab": "A"}]', "checkout"),
             (7, None, '{"ab": "A"}', "x"), (0, 2, None, "checkout")]
    rows = [(i, "web", user, name, None, None, datetime(2022, 1, 1, i), datetime(2022, 1, 1), props)
            for i, user, props, name in shown]
    root = write_tables(spark, str(tmp_path), {"app_events": rows})
    assert [tuple(row)[:4] for row in ab_test_results(spark, root).collect()] == [("B", 2, 1, 0.5)]
