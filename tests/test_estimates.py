"""Approximate distinct counts stay within their stated error of the exact counts."""

from __future__ import annotations

import pytest

from tabulon.plans import app_events, shipments
from tabulon.sources.tables import load
from tabulon.operators.counts import distinct_per_period

PAIRS = [
    (app_events.approx_monthly_distinct_users, app_events.monthly_distinct_users,
     ["client_id", "month"], "users_num"),
    (shipments.approx_monthly_distinct_shipments, shipments.monthly_distinct_shipments,
     ["year_month"], "shipment_count"),
]


def _by_key(rows, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("approx, exact, keys, value", PAIRS)
def test_estimates_within_error(spark, data_dir, folder, approx, exact, keys, value):
    root = f"{data_dir}/{folder}"
    estimated = _by_key(approx(spark, root).collect(), keys, value)
    truth = _by_key(exact(spark, root).collect(), keys, value)
    assert set(estimated) == set(truth)
    errors = [abs(estimated[k] - truth[k]) / truth[k] if truth[k] else float(estimated[k])
              for k in truth]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_repeated_deliveries_do_not_raise_estimate(spark, data_dir):
    events = load(spark, f"{data_dir}/sf0.01", "app_events")
    once = distinct_per_period(events, ["client_id"], "event_time", "month", "user_id", "n",
                               relative_error=0.01)
    twice = distinct_per_period(events.unionByName(events), ["client_id"], "event_time", "month",
                                "user_id", "n", relative_error=0.01)
    assert sorted(once.collect()) == sorted(twice.collect())
