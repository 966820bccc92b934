"""Null-safe numeric expressions.

Spark treats NaN as a value (``NaN > 0`` is true) and ``ln`` of a value
<= 0 as NULL, so "undefined" has to be spelled out before logs are taken.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_defined(c: Column) -> Column:
    """Not NULL and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass through as double."""
    d = c.cast("double")
    return F.when(is_defined(d), d)


def safe_ln(c: Column) -> Column:
    """Natural log, NULL when the argument is NULL, NaN or <= 0."""
    d = c.cast("double")
    return F.when(is_defined(d) & (d > 0), F.ln(d))


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Decimal rounding half away from zero (``round`` on decimals)."""
    return F.round(c, scale)


def strict_int(c: Column) -> Column:
    """Cast to int; under ANSI mode a value that is not an integer raises instead of becoming NULL."""
    return c.cast("int")
