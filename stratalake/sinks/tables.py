"""Table writers: whole-table and partitioned overwrites, declared tables, dated marts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from stratalake.functions.timefn import utc_date


class SchemaMismatch(ValueError):
    """A write whose schema differs from the declared table schema."""


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``."""
    df.write.format(fmt).mode("overwrite").save(path)


def overwrite_partitioned(df: DataFrame, path: str, column: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``, partitioned by ``column``.

    Static overwrite: partitions the new data does not touch disappear too.
    Rows are rebalanced on the partition column first, so a country holding a
    large share of rows is split over several tasks instead of one, and small
    countries do not produce one file per task.
    """
    (df.hint("rebalance", column)
       .write.format(fmt).mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .partitionBy(column).save(path))


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table with its declared schema (partition values keep their types)."""
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())


def _schema_signature(schema: T.StructType):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def ensure_declared_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> None:
    """Create an empty table with ``schema`` at ``path`` unless one exists.

    An existing table whose stored schema differs is refused.
    """
    if table_exists(spark, path, fmt):
        stored = spark.read.format(fmt).load(path).schema
        if _schema_signature(stored) != _schema_signature(schema):
            raise SchemaMismatch(f"table at {path} has schema {stored.simpleString()}, "
                                 f"declared {schema.simpleString()}")
        return
    spark.createDataFrame([], schema).write.format(fmt).mode("overwrite").save(path)


def overwrite_declared(df: DataFrame, path: str, schema: T.StructType, fmt: str = "parquet") -> None:
    """Replace a declared table, refusing a DataFrame whose columns or types differ."""
    if _schema_signature(df.schema) != _schema_signature(schema):
        raise SchemaMismatch(f"refusing write of {df.schema.simpleString()} "
                             f"into table declared {schema.simpleString()}")
    ensure_declared_table(df.sparkSession, path, schema, fmt)
    overwrite_table(df, path, fmt)


def write_dated_mart(df: DataFrame, path: str, time_column: str = "event_time",
                     date_column: str = "date", fmt: str = "parquet") -> None:
    """Replace a mart partitioned by the UTC calendar date of ``time_column``.

    The writer derives the date itself, so callers never supply it.
    """
    dated = df.withColumn(date_column, utc_date(time_column))
    (dated.write.format(fmt).mode("overwrite")
          .option("partitionOverwriteMode", "static")
          .partitionBy(date_column).save(path))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table's contents with ``df`` (truncate keeps its definition)."""
    (df.write.format("jdbc").mode("overwrite")
       .option("url", url).option("dbtable", table).option("truncate", "true")
       .options(**(properties or {})).save())


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The version of the table at ``path`` that was published last, or None before the first."""
    try:
        last = spark.read.schema("version string").parquet(f"{path}/published").agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return spark.read.parquet(f"{path}/versions/{last}")


def merged_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Names of the deliveries (``delivery``) that versions of the table at ``path`` were published for."""
    try:
        return spark.read.schema("delivery string").parquet(f"{path}/published").where("delivery is not null")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "delivery string")


def write_version(spark: SparkSession, df: DataFrame, path: str, delivery: str | None = None) -> DataFrame:
    """Publish ``df`` as the next version of the table at ``path`` and read it back.

    ``df`` may read the version before it.  Readers see the new one only once it is whole.
    ``delivery`` names what was merged and is published in the same step, so a repeated job
    can tell whether it was merged already.
    """
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{path}/versions/{version}")
    published = spark.range(1).select(F.lit(version).alias("version"), F.lit(delivery).cast("string").alias("delivery"))
    published.coalesce(1).write.mode("append").parquet(f"{path}/published")
    return spark.read.parquet(f"{path}/versions/{version}")
