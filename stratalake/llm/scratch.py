"""Intermediate tables of the corpus operators, kept in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stratalake.session import run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Stored:
    """A table written by ``store_parts``, whose parts can be dropped once they have served."""

    def __init__(self, spark: SparkSession, path: str, column: str, table: DataFrame):
        self.spark, self.path, self.column, self.table = spark, path, column, table

    def drop(self, value: int) -> None:
        """Delete the rows with ``value`` in the part column; they must not be read again."""
        part = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{self.column}={value}")
        part.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(part, True)


def store_parts(spark: SparkSession, df: DataFrame, name: str, column: str, folder: str | None = None) -> Stored:
    """As ``store``, with one folder for each value of ``column``; below ``folder`` if given, for tables that last."""
    path = f"{folder}/{name}-{uuid.uuid4().hex}" if folder else run_dir(spark, name)
    return Stored(spark, path, column, _write(spark, df, path, [column]))


def store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The copy survives lost executors and cuts the lineage.  Shuffle files of
    the write are freed as soon as it ends, since the copy replaces them.
    """
    return _write(spark, df, run_dir(spark, name), [])


def _write(spark: SparkSession, df: DataFrame, path: str, parts: list[str]) -> DataFrame:
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.partitionBy(*parts).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
