"""Column expressions that turn raw cohort text into numbers.

Every expression here is a built-in Spark expression, so parsing stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_SYSTOLIC, MISSING_TOKENS

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c) -> Column:
    """NULL when the cell is NULL, empty or one of the standard missing-value tokens."""
    c = _col(c)
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_missing(c) -> Column:
    """True when the cell is NULL or a missing-value token."""
    c = _col(c)
    return c.isNull() | c.isin(MISSING_TOKENS)


def to_number(c) -> Column:
    """Trimmed text read as a decimal number; anything else, missing tokens included, is NULL."""
    text = F.trim(missing_to_null(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def systolic(c) -> Column:
    """Systolic pressure from text such as ``110/82``, ``135`` or `` 120 / 80``.

    A missing reading gives the default 120; text that does not read as a number gives NULL
    (see :func:`systolic_malformed`).
    """
    head = F.trim(F.substring_index(_col(c), "/", 1))
    parsed = F.when(head.rlike(NUMBER_PATTERN), head.cast("double"))
    return F.when(is_missing(c), F.lit(DEFAULT_SYSTOLIC)).otherwise(parsed)


def systolic_malformed(c) -> Column:
    """True when a pressure reading is present but unreadable."""
    head = F.trim(F.substring_index(_col(c), "/", 1))
    return ~is_missing(c) & ~F.coalesce(head.rlike(NUMBER_PATTERN), F.lit(False))


def nan_to_null(c) -> Column:
    """NaN compares greater than every number in Spark; treat it as missing instead."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def ntz_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a naive datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
