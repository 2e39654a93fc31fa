"""Operators against brute-force Python versions on generated rows with NULLs, ties and repeats."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabulon.operators.counts import distinct_keys_per_year_month

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

small = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
salary_rows = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["A", "B"]), st.just("L"),
                                 small, small), min_size=1, max_size=12)


def _first_by_pg_desc(rows):
    """Brute force: per id, highest salary, then department id, NULL first; then names descending."""
    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in (r[4], r[3])) + ((r[2],), (r[1],))
    best = {}
    for r in rows:
        if r[0] not in best or key(r) > key(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values())


pairs = st.lists(st.tuples(small, small, st.sampled_from([None, dt.date(2022, 1, 5), dt.date(2022, 2, 1)])),
                 min_size=1, max_size=15)


@SETTINGS
@given(rows=pairs)
def test_composite_distinct_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "a bigint, b int, d date")
    got = {r[0]: r[1] for r in distinct_keys_per_year_month(df, ["a", "b"], "d", "n").collect()}
    expected = {}
    for a, b, d in rows:
        expected.setdefault(None if d is None else d.strftime("%Y-%m"), set()).add((a, b))
    assert got == {k: len(v) for k, v in expected.items()}
