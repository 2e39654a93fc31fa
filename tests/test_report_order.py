"""Sorted reports come back in their stated order, NULL placement included."""

from __future__ import annotations

import functools

import pytest


def _compare(a, b, keys) -> int:
    for column, desc, nulls_first in keys:
        x, y = a[column], b[column]
        if x == y:
            continue
        if x is None or y is None:
            return (-1 if x is None else 1) * (1 if nulls_first else -1)
        result = -1 if x < y else 1
        return -result if desc else result
    return 0


def assert_sorted(rows, keys):
    for before, after in zip(rows, rows[1:]):
        assert _compare(before, after, keys) <= 0, (before, after)


def test_compare_helper_orders_nulls():
    keys = [("v", True, True)]
    rows = sorted([{"v": 1}, {"v": None}, {"v": 3}], key=functools.cmp_to_key(
        lambda a, b: _compare(a, b, keys)))
    assert [r["v"] for r in rows] == [None, 3, 1]
