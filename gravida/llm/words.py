"""Words of texts as array columns, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"  # space, tab, line feed, vertical tab, form feed, carriage return


def split_words(text: Column) -> Column:
    """The runs of characters other than white space, in order; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def indexes(n: Column) -> Column:
    """The numbers from 0 to ``n`` - 1; none when ``n`` is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
