"""Which rows a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

FOLDS = 3
TEST_FOLD = 1


def held_out(id_column: str) -> Column:
    """True for the third of all ids that models are measured on and never learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == TEST_FOLD, F.lit(False))


def hash_sample(rows: DataFrame, label: str, per_label: int, seed: int = 5) -> DataFrame:
    """At most ``per_label`` rows of each value of ``label``, drawn by the hash of doc_id.

    Needs few distinct labels.  Each value is cut down by its own threshold first, so no
    task sorts more than a few times ``per_label`` rows.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) / F.lit(float(1 << 53))
    parts = None
    for value, count in [tuple(r) for r in rows.groupBy(label).count().orderBy(label).collect()]:
        share = min(1.0, 1.2 * per_label / count + 0.001)
        part = rows.where(F.col(label).eqNullSafe(F.lit(value)) & (draw < share)).orderBy(draw, "doc_id").limit(per_label)
        parts = part if parts is None else parts.unionByName(part)
    return rows.limit(0) if parts is None else parts
