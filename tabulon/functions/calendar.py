"""Calendar labels and date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark datetime pattern of the year-month label, e.g. 2022-03.
YEAR_MONTH_PATTERN = "yyyy-MM"

_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(c: str | Column) -> Column:
    """``YYYY-MM`` text label of a date or timestamp; NULL stays NULL."""
    return F.date_format(_col(c), YEAR_MONTH_PATTERN)


def date_part(c: str | Column, part: str) -> Column:
    """Calendar part of a date or timestamp as ``int``: ``year``, ``month`` (1-12) or ``day`` (1-31)."""
    try:
        return _PARTS[part](_col(c))
    except KeyError:
        raise ValueError(f"unknown date part {part!r}; use one of {sorted(_PARTS)}") from None


def parse_date_text(c: str | Column, pattern: str) -> Column:
    """Parse hand-typed date text with a Spark datetime ``pattern``.

    Parsing is strict: text that is empty, in another layout, or names a day
    that does not exist (``31/02/2022``) gives NULL instead of failing the job.
    """
    return F.try_to_date(_col(c), pattern)
