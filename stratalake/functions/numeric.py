"""Numeric parsing expressions that never throw under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_comma(c: Column | str) -> Column:
    """Read text as a 32-bit float after turning every comma into a point.

    Surrounding spaces are allowed; unreadable text gives NULL.  The float is
    returned as is (callers widen it), so "35.25738891" keeps its float rounding.
    """
    return F.translate(_c(c), ",", ".").try_cast("float")


def range_guard(c: Column | str, lo: float, hi: float) -> Column:
    """Widen to double and replace NaN, infinities and values outside [lo, hi] by 0.0.

    NULL stays NULL.  NaN compares greater than every number in Spark, so the
    BETWEEN test already sends it to 0.0.
    """
    col = _c(c).cast("double")
    return F.when(col.isNull(), F.lit(None).cast("double")) \
        .when(col.between(lo, hi), col) \
        .otherwise(F.lit(0.0))


def coordinate(c: Column | str, limit: float) -> Column:
    """Silver coordinate: comma-decimal text -> float -> double within [-limit, limit]."""
    return range_guard(parse_decimal_comma(c), -limit, limit)


def lenient_double(c: Column | str) -> Column:
    """Text read as double with surrounding spaces allowed; anything else is NULL."""
    return F.trim(_c(c)).try_cast("double")
