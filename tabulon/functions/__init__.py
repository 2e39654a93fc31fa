"""Column expressions with explicit NULL, precision and calendar rules."""

from tabulon.functions.calendar import date_part, parse_date_text, year_month
from tabulon.functions.numeric import exact_mean, exact_sum, widened_product
from tabulon.functions.ordering import ascending, descending

__all__ = [
    "ascending", "descending", "exact_mean", "exact_sum", "widened_product",
    "date_part", "parse_date_text", "year_month",
]
