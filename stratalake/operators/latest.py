"""Latest-row-per-key reductions and their incremental upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str], values: list[Column | str],
                   count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the values of the row greatest in ``order``.

    ``max_by`` over a struct is a plain aggregate, so a key holding a large
    share of rows is reduced map-side before the shuffle.  ``count_as`` adds
    the number of rows per key.
    """
    vals = [F.col(v) if isinstance(v, str) else v for v in values]
    aggs = [F.max_by(F.struct(*vals), F.struct(*order)).alias("_latest"),
            F.max(F.struct(*order)).alias("_order")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(key).agg(*aggs)


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str,
                 count_as: str | None = None) -> DataFrame:
    """Upsert a reduced batch into a reduced table: the greater order wins, counts add up."""
    if current is None:
        return batch
    aggs = [F.max_by("_latest", "_order").alias("_latest"), F.max("_order").alias("_order")]
    if count_as:
        aggs.append(F.sum(count_as).alias(count_as))
    return current.unionByName(batch).groupBy(key).agg(*aggs)


def latest_view(reduced: DataFrame, key: str, count_as: str | None = None) -> DataFrame:
    cols = [key, "_latest.*"] + ([count_as] if count_as else [])
    return reduced.select(*cols)
