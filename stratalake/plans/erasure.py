"""Erase users from the bronze, silver and gold tables of the subscriber pipeline.

The rows to keep are written beside each table first and then replace it, so a stop at any
point loses nothing: a journal tells the next run which tables it must still replace.  The
copy beside the table is emptied once it has served.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratalake.operators.repeated_text import restore_texts, text_digest
from stratalake.sinks.tables import overwrite_table

#: Layer, table, column that holds the user, and column that partitions the table.
USER_TABLES = (
    ("bronze", "users", "user_id", None), ("bronze", "subscriptions", "user_id", None), ("bronze", "credit_cards", "user_id", None),
    ("bronze", "movies", "user_id", None), ("silver", "subscribers", "user_id", None), ("silver", "voters", "user_id", None),
    ("gold", "subscribers", "id", "date"), ("gold", "voters", "id", "date"))
_JOURNAL = "layer string, table_name string, state string, rows_before bigint, rows_left bigint"


def _last_state(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    try:
        found = spark.read.schema(_JOURNAL).parquet(path).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return (found["state"], found["rows_before"], found["rows_left"]) if found else None


def _replace(spark: SparkSession, kept: str, path: str, partition: str | None) -> None:
    rows = spark.read.parquet(kept)
    if partition is None:
        overwrite_table(rows, path)
    else:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition).parquet(path)


def _without(table: DataFrame, user: str, listed: DataFrame) -> DataFrame:
    """Rows of ``table`` whose user is not listed, unchanged; schema texts stay out of the shuffle."""
    schemas = {c: c for c in table.columns if c.endswith("schema")}
    kept = table.withColumns({c: text_digest(c) for c in schemas}).join(listed, F.col(user) == F.col("_erased"), "left_anti")
    return restore_texts(kept, table, schemas)


def erase_users(spark: SparkSession, users: DataFrame, base: str) -> DataFrame:
    """Remove all rows of ``users`` (a column user_id) from the eight tables under ``base``.

    Returns layer, table_name, rows_before, rows_erased and rows_left.  Rows without a user
    stay, as do all others, unchanged.  No file that held an erased row is left.  After a
    stop midway, the next call first finishes the tables that were ready to be replaced.
    """
    listed = users.select(F.col("user_id").alias("_erased")).where(F.col("_erased").isNotNull()).distinct()
    report = []
    for layer, name, user, partition in USER_TABLES:
        path, kept, journal = f"{base}/{layer}/{name}", f"{base}/erasure/kept/{layer}/{name}", f"{base}/erasure/journal/{layer}/{name}"

        def note(state: str, before: int, left: int) -> None:
            spark.createDataFrame([(layer, name, state, before, left)], _JOURNAL).coalesce(1).write.mode("overwrite").parquet(journal)

        last = _last_state(spark, journal)
        resumed = last is not None and last[0] == "replacing"
        if resumed:
            _replace(spark, kept, path, partition)
        table = spark.read.parquet(path)
        before = table.count()
        _without(table, user, listed).write.mode("overwrite").parquet(kept)
        left = spark.read.parquet(kept).count()
        if left < before:
            note("replacing", last[1] if resumed else before, left)
            _replace(spark, kept, path, partition)
        spark.read.parquet(path).limit(0).write.mode("overwrite").parquet(kept)
        before = last[1] if resumed else before
        note("done", before, left)
        report.append((layer, name, before, before - left, left))
    return spark.createDataFrame(report, "layer string, table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")
