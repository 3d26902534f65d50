"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def normalize_text(c: Column | str) -> Column:
    """Keep only ASCII letters, digits and spaces, then trim and lower-case.

    Accented letters and hyphens are deleted, not transliterated
    ("Winston-Salem" -> "winstonsalem"); inner runs of spaces stay.  NULL stays NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(col, r"[^A-Za-z0-9 ]", "")))


def join_text_parts(sep: str, *parts: Column | str) -> Column:
    """Join parts with ``sep``, skipping NULL parts (empty strings are kept)."""
    return F.concat_ws(sep, *[F.col(p) if isinstance(p, str) else p for p in parts])
