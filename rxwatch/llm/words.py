"""Words of a text as column expressions: runs of characters other than space and tab to carriage return."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GAP_CHARS = " \t\n\x0b\f\r"
GAP_PATTERN = "[\\x20\\x09-\\x0D]+"
#: The same words for Python's ``re``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words of a text in order; an empty array for null, empty and all-blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(GAP_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP_PATTERN))


def count_of(text: Column, chars: str) -> Column:
    """How many characters of a non-null text are in ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))
