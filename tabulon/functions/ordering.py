"""Sort keys with stated NULL placement.

Reports follow the SQL-standard default: an ascending key puts NULLs last and
a descending key puts NULLs first.  Spark's own defaults are the opposite, and
the choice decides which row a top-1 or top-k keeps, so every sort key in the
library is built here with its NULL placement spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascending(c: str | Column, nulls_first: bool = False) -> Column:
    """Ascending sort key; NULLs last unless ``nulls_first``."""
    c = _col(c)
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def descending(c: str | Column, nulls_first: bool = True) -> Column:
    """Descending sort key; NULLs first unless ``nulls_first`` is false."""
    c = _col(c)
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
