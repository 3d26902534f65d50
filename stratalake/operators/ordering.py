"""Sorting, top-k and positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

_ROW_BITS = 33   # monotonically_increasing_id keeps the row number in its low 33 bits


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order``: each task keeps only its own k best rows
    (TakeOrderedAndProject), so no full sort or shuffle of the input happens."""
    return df.orderBy(*order).limit(k)


def sort_desc(df: DataFrame, column: str, *tie_breakers: str) -> DataFrame:
    """All rows sorted by ``column`` descending (a range-partitioned global sort)."""
    return df.orderBy(F.desc(column), *[F.asc_nulls_first(t) for t in tie_breakers])


def with_position(spark: SparkSession, df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position``: the 1-based place of each row in a total order.

    A plain ``row_number()`` over an unpartitioned window would pull every row
    into one task.  Instead the rows are range-partitioned and sorted, each
    task numbers its own rows, and per-partition counts (one row per
    partition, so their size is bounded) give each partition's offset.  The
    sorted rows are checkpointed to the shared folder so both passes see the
    same partitioning.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_rows.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright("_mid", _ROW_BITS)
    rn = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    tagged = tagged.withColumn("_pid", pid).withColumn("_rn", rn)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    positioned = tagged.join(F.broadcast(offsets), "_pid")
    return positioned.withColumn("position", (F.col("_offset") + F.col("_rn") + 1).cast("bigint")) \
        .drop("_mid", "_pid", "_rn", "_offset")
