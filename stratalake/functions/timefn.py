"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MICROS_PER_DAY = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_seconds(end: Column | str, start: Column | str) -> Column:
    """Whole epoch seconds of ``end`` minus whole epoch seconds of ``start``.

    Each side is cut down to the second first, so 00:00:00.9 -> 00:00:01.1 is 1.
    """
    return F.unix_seconds(_c(end)) - F.unix_seconds(_c(start))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_text_timestamp(text: Column | str) -> Column:
    """Read 'YYYY-MM-DD HH:MM:SS[.ffffff]' text as a UTC instant."""
    return F.to_timestamp(F.concat(F.trim(_c(text)), F.lit("Z")))
