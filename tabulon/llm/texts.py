"""Text rules that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than the space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` does just that to a text of ASCII characters and is much faster
    than ``translate``, which is left for the rest.
    """
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")
