"""Duplicate accounts, customer scores and products bought together, on hand-worked rows."""

from __future__ import annotations

import random
from datetime import date

import pytest

from tabulon.operators.pairs import pairs_in_common
from tabulon.operators.running import running_totals
from tabulon.plans.customers import customer_rfm_scores, duplicate_customer_accounts
from tests.conftest import write_tables


def account(number, first=None, last=None, city=None, phone=None):
    return (number, first, last, city, None, phone, 2020, None, None)


def duplicates(spark, tmp_path, accounts):
    root = write_tables(spark, str(tmp_path), {"shop_customers": accounts})
    return {tuple(row) for row in duplicate_customer_accounts(spark, root).collect()}


def test_accounts_are_joined_over_chains_of_phones_and_names(spark, tmp_path):
    # Made-up customers: 5 - 3 by phone, 3 - 9 by name and city, 9 - 2 by phone.
    assert duplicates(spark, tmp_path, [
        account(5, "Ann", "Low", "Bern", "111"), account(3, " ana ", "LOW", "bern", "111"),
        account(9, "Ana", "Low ", "Bern", "222"), account(2, "Bo", "Ray", "Rome", "222"),
        account(4, "Bo", "Ray", "Oslo", " 222"), account(4, "Bo", "Ray", "Oslo", " 222"),
    ]) == {(2, 2, 4), (3, 2, 4), (5, 2, 4), (9, 2, 4)}


def test_missing_and_blank_values_join_nothing(spark, tmp_path):
    assert duplicates(spark, tmp_path, [
        account(1, "Ann", "Low", None, "  "), account(2, "Ann", "Low", None, "  "), account(3, "Ann", " ", "Bern", ""),
        account(4, "Ann", " ", "Bern", ""), account(5), account(6)]) == set()


def test_long_chain_and_a_phone_of_thousands(spark, tmp_path):
    chain = [account(i, "Ann", f"L{i // 2}", "Bern", f"p{(i + 1) // 2}") for i in range(1, 41)]
    crowd = [account(i, phone="000") for i in range(1000, 4000)]
    found = duplicates(spark, tmp_path, chain + crowd)
    assert found == {(i, 1, 40) for i in range(1, 41)} | {(i, 1000, 3000) for i in range(1000, 4000)}


@pytest.mark.parametrize("within", [[], ["side"]])
def test_running_totals_over_many_ranges(spark, within):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.randint(-50, 50), rng.randint(-9, 9)) for _ in range(2000)]
    frame = spark.createDataFrame(rows, "side string, place int, amount int").repartition(7)
    found = running_totals(frame, "place", ["amount"], within).collect()
    assert len(found) == len({(row[0] if within else ..., row[1]) for row in rows})
    for row in found:
        mine = [r for r in rows if not within or r[0] == row.side]
        assert row.amount == sum(r[2] for r in mine if r[1] == row.place)
        assert row.amount_so_far == sum(r[2] for r in mine if r[1] <= row.place)


def test_pairs_of_large_baskets_are_split_and_complete(spark):
    rng = random.Random(4)
    owned = {(rng.choice([1, 1, 1, 2, 3, 4]), rng.randint(0, 60)) for _ in range(400)}
    expected = {}
    for a in range(61):
        for b in range(a + 1, 61):
            if both := sum((owner, a) in owned and (owner, b) in owned for owner in range(1, 5)):
                expected[a, b] = both
    frame = spark.createDataFrame(sorted(owned), "owner long, item long")
    for basket_items in (5, 512):
        pairs = pairs_in_common(frame, "owner", "item", basket_items).collect()
        assert {(row.item_a, row.item_b): row.owners for row in pairs} == expected
        assert len(pairs) == len(expected)


def test_equal_customers_score_alike(spark, tmp_path):
    # Nine customers with one order of the same day and amount; another one ordered twice, later, for nothing known.
    day = date(2022, 1, 1)
    orders = [(i, i, 1, day, None, 1, 1, 5) for i in range(9)]
    orders += [(i, 99, 1, date(2022, 1, 2), None, 1, 1, None) for i in (20, 21)] + [(22, None, 1, day, None, 1, 1, 900)]
    root = write_tables(spark, str(tmp_path), {"shop_orders": orders})
    scores = {row.cust_id: tuple(row)[2:] for row in customer_rfm_scores(spark, root).collect()}
    assert scores == {i: (1, 5, 1, 1, 1) for i in range(9)} | {99: (2, 0, 5, 5, 1)}


def test_no_orders_no_scores(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), {"shop_orders": []})
    assert customer_rfm_scores(spark, root).collect() == []
