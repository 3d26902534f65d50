"""Keyed history over daily loads: current snapshot, validity intervals, changes.

All three are incremental merges keyed by id.  Each merge is a grouped
aggregation or a join on the key, so work is spread by id; per-id state is a
handful of rows whatever the load size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

ORDER_COLUMNS = ("load_date", "fetched_at", "page", "pos")


# --------------------------------------------------------------------------- current snapshot

def snapshot_batch(listings: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Reduce cleaned listings of one or more load dates to one row per id.

    The winning record is the one with the latest load date, then fetched_at,
    then page, then pos.  ``_order`` keeps that sort key so later merges can
    compare against it; first_seen / last_seen span the ids' load dates.
    """
    order = F.struct(*ORDER_COLUMNS)
    return listings.groupBy("id").agg(
        F.max_by(F.struct(*[c for c in fields if c != "id"]), order).alias("_rec"),
        F.max(order).alias("_order"),
        F.min("load_date").alias("first_seen"),
        F.max("load_date").alias("last_seen"),
    )


def merge_snapshot(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a reduced batch into the current snapshot.

    Changed listings are updated, new ids inserted, ids absent from the batch
    kept.  Merging the same batch twice gives the same table.
    """
    if current is None:
        return batch
    both = current.unionByName(batch)
    return both.groupBy("id").agg(
        F.max_by("_rec", "_order").alias("_rec"),
        F.max("_order").alias("_order"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def snapshot_view(snapshot: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    return snapshot.select("id", *[F.col(f"_rec.{c}").alias(c) for c in fields if c != "id"],
                           "first_seen", "last_seen")


# --------------------------------------------------------------------------- validity intervals

def day_versions(listings_day: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Per id at one load date: its version, the sorted set of distinct records."""
    distinct = listings_day.select(*fields).distinct()
    return distinct.groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct(*[c for c in fields if c != "id"]))).alias("content"))


def extend_history(history: DataFrame | None, versions: DataFrame, day: dt.date,
                   previous_day: dt.date | None) -> DataFrame:
    """Merge one load date's versions into the validity history (SCD type 2).

    An id whose latest run ended at the previous load date with the same
    content has that run extended to ``day``; otherwise a new run starts with
    the next version number.  Runs of ids absent on ``day`` stay closed.  Ids
    merged up to ``day`` or later already stay as they are, so a repeated merge
    changes nothing.
    """
    day_lit = F.lit(day).cast("date")
    if history is None:
        return versions.select("id", day_lit.alias("valid_from"), day_lit.alias("valid_to"),
                               F.lit(1).alias("version"), "content")
    latest = history.groupBy("id").agg(
        F.max_by(F.struct("valid_from", "valid_to", "version", "content"), "version").alias("_l"))
    joined = versions.join(latest, "id", "left").where(F.col("_l").isNull() | (F.col("_l.valid_to") < day_lit))
    prev = F.lit(previous_day).cast("date")
    continues = (F.col("_l.valid_to") == prev) & (F.col("_l.content") == F.col("content"))
    continues = F.coalesce(continues, F.lit(False))
    updates = joined.select(
        "id",
        F.when(continues, F.col("_l.valid_from")).otherwise(day_lit).alias("valid_from"),
        day_lit.alias("valid_to"),
        F.when(continues, F.col("_l.version"))
         .otherwise(F.coalesce(F.col("_l.version"), F.lit(0)) + 1).alias("version"),
        "content")
    kept = history.join(updates.select("id", "version"), ["id", "version"], "left_anti")
    return kept.unionByName(updates)


def history_view(history: DataFrame) -> DataFrame:
    return history.select("id", "valid_from", "valid_to", F.col("version").cast("int"),
                          F.size("content").cast("int").alias("records"))


# --------------------------------------------------------------------------- changes

def changes_between(listings: DataFrame, fields: tuple[str, ...], d1: dt.date, d2: dt.date) -> DataFrame:
    """Ids added, removed or changed between two load dates.

    A version is the set of distinct cleaned records of an id at a date; two
    versions differ when either set holds a record the other lacks (set
    difference with NULL-safe equality).
    """
    a = listings.where(F.col("load_date") == F.lit(d1)).select(*fields).distinct()
    b = listings.where(F.col("load_date") == F.lit(d2)).select(*fields).distinct()
    differing = a.exceptAll(b).select("id").unionByName(b.exceptAll(a).select("id")).distinct()
    ids_a = a.select("id").distinct().withColumn("_in_a", F.lit(True))
    ids_b = b.select("id").distinct().withColumn("_in_b", F.lit(True))
    flagged = differing.join(ids_a, "id", "left").join(ids_b, "id", "left")
    change = (F.when(F.col("_in_a").isNull(), "added")
              .when(F.col("_in_b").isNull(), "removed")
              .otherwise("changed"))
    return flagged.select("id", change.alias("change"))
