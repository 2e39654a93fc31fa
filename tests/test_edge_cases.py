"""Hand-built tables with the rows that decide NULL, tie, case and boundary behaviour.

Names, ids and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tabulon.functions.calendar import date_part
from tabulon.operators.averages import row_vs_group_mean
from tabulon.operators.counts import distinct_keys_per_year_month
from tabulon.operators.extremes import first_per_key, gap_between_group_maxima, latest_time_per_key
from tabulon.operators.listings import rows_with_matching_child
from tabulon.plans import app_events, bikes, hotels, rentals, shipments, shop
from tests.conftest import write_tables

D = dt.date
T = dt.datetime


def staff_row(worker_id, salary=None, department=None, joining_date=None, first_name="Ann",
              job_title=None):
    return (worker_id, first_name, "Lee", salary, joining_date, department, "Brackton", job_title)


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path)


def test_group_mean_on_every_row_both_strategies(spark):
    rows = [("HR", "a", 50000), ("HR", "b", 60000), ("IT", "c", 80000), ("IT", "d", 100000),
            (None, "e", 10), (None, "f", None), ("Ops", "g", None)]
    df = spark.createDataFrame(rows, "department string, first_name string, salary bigint")
    expected = {("HR", "a", 50000, 55000.0), ("HR", "b", 60000, 55000.0),
                ("IT", "c", 80000, 90000.0), ("IT", "d", 100000, 90000.0),
                (None, "e", 10, 10.0), (None, "f", None, 10.0), ("Ops", "g", None, None)}
    for strategy in ("join", "window"):
        out = row_vs_group_mean(df, ["department"], "salary", "average_salary",
                                ["department", "first_name", "salary"], strategy=strategy)
        assert {tuple(r) for r in out.collect()} == expected


def test_date_parts(spark):
    row = spark.createDataFrame([(D(2024, 6, 15),)], "d date").select(
        date_part("d", "month").alias("m"), date_part("d", "day").alias("day"),
        date_part("d", "year").alias("y")).first()
    assert tuple(row) == (6, 15, 2024)
    with pytest.raises(ValueError):
        date_part("d", "week")


def test_open_record_counts_as_latest(spark):
    df = spark.createDataFrame([(1, 10), (1, None), (2, 9)], "k int, t int")
    open_latest = latest_time_per_key(df, ["k"], "t", open_is_latest=True)
    assert sorted(tuple(r) for r in open_latest.collect()) == [(1, None), (2, 9)]
    ignoring = latest_time_per_key(df, ["k"], "t")
    assert sorted(tuple(r) for r in ignoring.collect()) == [(1, 10), (2, 9)]
    by_sort = first_per_key(df, ["k"], [F.col("t").desc_nulls_first()])
    assert sorted(tuple(r) for r in by_sort.collect()) == [(1, None), (2, 9)]


def test_composite_distinct_keeps_null_fields_and_never_concatenates(spark):
    rows = [(1, 1), (1, 1), (1, None), (None, None), (1, 11), (11, 1)]
    df = spark.createDataFrame([(a, b, D(2022, 3, 1)) for a, b in rows], "a bigint, b int, d date")
    out = distinct_keys_per_year_month(df, ["a", "b"], "d", "n").collect()
    assert [tuple(r) for r in out] == [("2022-03", 5)]
    approx = distinct_keys_per_year_month(df, ["a", "b"], "d", "n", relative_error=0.01).collect()
    assert [tuple(r) for r in approx] == [("2022-03", 5)]


def test_semi_join_then_distinct(spark):
    posts = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c")], "post_id int, body string")
    reactions = spark.createDataFrame([(1, "heart"), (1, "heart"), (2, "heart"), (3, "like")],
                                      "post_id int, reaction string")
    out = rows_with_matching_child(posts, reactions, "post_id", "post_id",
                                   reactions["reaction"] == "heart")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "b")]


def _review(i, hotel, score, date=D(2021, 5, 1)):
    return (i, hotel, "1 Main St", date, " UK ", score, "Nice", f"negative {i}", 3)


def test_hotel_histogram_counts_null_score_as_zero(spark, root):
    rows = [_review(1, "Hotel Corvana", 9.5), _review(2, "Hotel Corvana", 9.5),
            _review(3, "Hotel Corvana", 7.0), _review(4, "Hotel Corvana", None),
            _review(5, "hotel corvana", 9.5), _review(6, "Hotel Corvana ", 1.0)]
    write_tables(spark, root, {"hotel_reviews": rows})
    got = {tuple(r) for r in hotels.hotel_score_histogram(spark, root).collect()}
    assert got == {("Hotel Corvana", 9.5, 2), ("Hotel Corvana", 7.0, 1), ("Hotel Corvana", None, 0)}


def test_low_scores_include_the_bound(spark, root):
    rows = [_review(1, "Hotel Corvana", 4.9), _review(2, "Hotel Corvana", 5.0),
            _review(3, "Hotel Corvana", 5.1), _review(4, "Hotel Corvana", None),
            _review(5, "hotel corvana", 1.0)]
    write_tables(spark, root, {"hotel_reviews": rows})
    got = sorted(r["negative_review"] for r in hotels.low_scored_reviews_for_hotel(spark, root).collect())
    assert got == ["negative 1", "negative 2"]


def test_hotel_mean_is_exact_in_tenths(spark, root):
    rows = [_review(i, "H", s) for i, s in enumerate([0.1, 0.2, 0.2, None], start=1)]
    rows.append(_review(9, "Empty", None))
    write_tables(spark, root, {"hotel_reviews": rows})
    got = {r["hotel_name"]: (r["avg_score"], r["n_reviews"]) for r in hotels.hotel_avg_score(spark, root).collect()}
    assert got == {"H": (0.5 / 3, 4), "Empty": (None, 1)}
    assert hotels.hotel_avg_score(spark, root).first()["hotel_name"] == "Empty"


def _event(i, user, when, client="desktop", name="login", device="macbook pro"):
    return (i, client, user, name, device, "x", when, when, None)


def test_monthly_distinct_users_merges_years(spark, root):
    events = [_event(1, 1, T(2020, 2, 3)), _event(2, 1, T(2021, 2, 3)), _event(3, 2, T(2021, 2, 9)),
              _event(4, None, T(2021, 2, 9)), _event(5, None, T(2021, 3, 9), client="Desktop")]
    write_tables(spark, root, {"app_events": events})
    got = [tuple(r) for r in app_events.monthly_distinct_users(spark, root).collect()]
    assert got == [("Desktop", 3, 0), ("desktop", 2, 2)]


def test_device_match_with_and_without_case(spark, root):
    events = [_event(1, 1, T(2021, 1, 1), device="macbook pro"),
              _event(2, 1, T(2021, 1, 1), device="MacBook Pro"),
              _event(3, 1, T(2021, 1, 1), device="macbook pro "),
              _event(4, 1, T(2021, 1, 1), device="phone"),
              _event(5, 1, T(2021, 1, 1), device="macbook pro", name=None)]
    write_tables(spark, root, {"app_events": events})
    ignore = [tuple(r) for r in app_events.device_event_counts_ignore_case(spark, root).collect()]
    exact = [tuple(r) for r in app_events.device_event_counts_exact(spark, root).collect()]
    assert ignore == [("login", 2), (None, 0)]
    assert exact == [("login", 1), (None, 0)]


def _customer(i, first, city="Dunmoor", year=2016, pref="email", provided=False):
    return (i, first, "Roe", city, "1 Road", "555", year, pref, provided)


def _order(i, cust, details="Coat", date=D(2022, 1, 5), units=1, cost=10, total=10, product=1):
    return (i, cust, product, date, details, units, cost, total)


def test_customer_listing_order_and_nulls(spark, root):
    customers = [_customer(1, "Ann"), _customer(2, "Ann"), _customer(3, "Bo"), _customer(4, None)]
    orders = [_order(1, 1, "Coat"), _order(2, None, "Hat"), _order(3, 77, "Scarf")]
    write_tables(spark, root, {"shop_customers": customers, "shop_orders": orders})
    got = [(r["first_name"], r["order_details"]) for r in shop.customer_order_listing(spark, root).collect()]
    assert got == [("Ann", "Coat"), ("Ann", None), ("Bo", None), (None, None)]


def test_named_customer_orders_follow_customer_id(spark, root):
    customers = [_customer(3, "Jill"), _customer(1, "Eva"), _customer(2, "Jill"), _customer(5, "jill"),
                 _customer(4, "Eva")]
    orders = [_order(10, 3, "c3"), _order(11, 1, "c1"), _order(12, 2, "c2"), _order(13, 5, "c5")]
    write_tables(spark, root, {"shop_customers": customers, "shop_orders": orders})
    got = [r["order_details"] for r in shop.orders_for_named_customers(spark, root).collect()]
    assert got == ["c1", "c2", "c3"]
    keep = [(r["first_name"], r["order_details"]) for r in
            shop.orders_for_named_customers_all(spark, root).collect()]
    assert keep == [("Eva", "c1"), ("Jill", "c2"), ("Jill", "c3"), ("Eva", None)]


def test_gap_between_group_maxima(spark):
    fact = spark.createDataFrame([(1, 10), (1, 30), (2, 45), (None, 99), (9, 1000)], "k int, v bigint")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, name string")
    ab = gap_between_group_maxima(fact, dim, "k", "k", "name", "v", "a", "b", "gap").collect()
    ba = gap_between_group_maxima(fact, dim, "k", "k", "name", "v", "b", "a", "gap").collect()
    ac = gap_between_group_maxima(fact, dim, "k", "k", "name", "v", "a", "c", "gap").collect()
    assert [tuple(r) for r in ab] == [(15,)] and [tuple(r) for r in ba] == [(15,)]
    assert [tuple(r) for r in ac] == [(None,)]


def _listing(i, price, ptype="Apartment", city="Valtrin"):
    return (i, f"listing {i}", city, ptype, "Entire home", 2, 1, 1, price, D(2015, 1, 1), 90.0)


def test_top_listing_puts_missing_price_first(spark, root):
    write_tables(spark, root, {"rental_listings": [_listing(1, 5.0), _listing(2, None),
                                                   _listing(3, 900.0, "apartment")]})
    assert [tuple(r) for r in rentals.top_listing_in_type(spark, root).collect()] == [("Valtrin", "listing 2")]


def test_email_flag_must_be_false_not_null(spark, root):
    customers = [_customer(1, "A", "p"), _customer(2, "B", "p"), _customer(3, "C", "q", provided=True),
                 _customer(4, "D", "r", provided=None), _customer(5, "E", "s", pref="Email"),
                 _customer(6, "F", "t", year=2017)]
    write_tables(spark, root, {"shop_customers": customers})
    assert [r["city"] for r in shop.customers_email_missing_cities(spark, root).collect()] == ["p"]


def test_revenue_period_bounds_nulls_ties_and_no_overflow(spark, root):
    orders = [_order(1, 1, date=D(2021, 12, 31), product=1, units=100, cost=100),
              _order(2, 1, date=D(2022, 1, 1), product=2, units=2_000_000_000, cost=3),
              _order(3, 1, date=D(2022, 6, 30), product=3, units=5, cost=5),
              _order(4, 1, date=D(2022, 7, 1), product=4, units=100, cost=100),
              _order(5, 1, date=D(2022, 3, 1), product=5, units=None, cost=5),
              _order(6, 1, date=D(2022, 3, 1), product=6, units=5, cost=5),
              _order(7, 1, date=D(2022, 3, 1), product=7, units=1, cost=1),
              _order(8, 1, date=D(2022, 3, 1), product=8, units=1, cost=2)]
    write_tables(spark, root, {"shop_orders": orders})
    got = [tuple(r) for r in shop.top_products_revenue_h1(spark, root).collect()]
    assert got == [(5, None), (2, 6_000_000_000), (3, 25), (6, 25), (8, 2)]


def test_manifest_text_dates(spark, root):
    texts = ["04/03/2022", "05/03/2022", "31/02/2022", "2022-03-04", "", None, "TBD", "n/a"]
    rows = [(i, 1, 5, D(2022, 3, 1), t) for i, t in enumerate(texts, start=1)]
    write_tables(spark, root, {"shipments": rows})
    got = [tuple(r) for r in shipments.monthly_distinct_shipments_text_dates(spark, root).collect()]
    assert got == [("2022-03", 2), (None, 6)]
    assert shipments.manifest_date_parse_failures(spark, root).first()["unparsed_rows"] == 6
    unparsed = Observation()
    assert [tuple(r) for r in shipments.monthly_distinct_shipments_text_dates(spark, root, unparsed).collect()] == got
    assert unparsed.get == {"unparsed_rows": 6}


def _trip(i, bike, end, start=T(2012, 1, 1, 8)):
    return (i, bike, start, end, 60, "A", "B", "Member", start)


def test_bike_reports_on_open_trips(spark, root):
    trips = [_trip(1, "W1", T(2012, 1, 2)), _trip(2, "W1", None), _trip(3, "W2", T(2012, 1, 3)),
             _trip(4, "W2", T(2012, 1, 1)), _trip(5, "W3", None), _trip(5, "W3", None)]
    write_tables(spark, root, {"bike_trips": trips})
    last_trip = [tuple(r) for r in bikes.bike_last_trip(spark, root).collect()]
    assert last_trip == [("W1", None), ("W3", None), ("W2", T(2012, 1, 3))]
    last_return = [tuple(r) for r in bikes.bike_last_return(spark, root).collect()]
    assert last_return == [("W3", None), ("W2", T(2012, 1, 3)), ("W1", T(2012, 1, 2))]
    counts = {r["bike_number"]: r["trip_count"] for r in bikes.bike_trip_counts(spark, root).collect()}
    assert counts == {"W1": 2, "W2": 2, "W3": 2}
