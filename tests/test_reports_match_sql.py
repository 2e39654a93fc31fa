"""Every report with a SQL statement returns the same rows as DuckDB running that statement."""

from __future__ import annotations

import pytest

from tabulon.plans.catalog import REPORT_SQL, ALL_REPORTS
from tests.conftest import as_bag, duck_for

NAMES = sorted(REPORT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got = ALL_REPORTS[name](spark, root).collect()
    expected = duck_for(root).execute(REPORT_SQL[name]).fetchall()
    assert as_bag(got) == as_bag(expected)
