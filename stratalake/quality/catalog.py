"""A stored data catalog: every column of every table with its type, nulls and distinct values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratalake.sinks.tables import write_version

#: Base-2 logarithm of a sketch's buckets; 14 keeps nearly all estimates within 3 percent.
SKETCH_BITS = 14


def column_profile(table: DataFrame) -> DataFrame:
    """column_name, data_type, rows, nulls and distinct_values for each top-level column.

    The table is read once.  Each column's different values are estimated with a small sketch,
    so no column is shuffled.  A struct counts as one value, and one of nulls is not null.  An
    empty table gives all its columns with zeros.  Columns of maps cannot be profiled.
    """
    measures = []
    for i, field in enumerate(table.schema.fields):
        column = F.col("`" + field.name.replace("`", "``") + "`")
        digest = F.when(column.isNotNull(), F.xxhash64(column))
        measures += [F.count(column).alias(f"filled_{i}"), F.hll_sketch_estimate(F.hll_sketch_agg(digest, F.lit(SKETCH_BITS))).alias(f"distinct_{i}")]
    totals = table.agg(F.count(F.lit(1)).alias("rows"), *measures)
    lines = [F.struct(F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"), F.col("rows"),
                      (F.col("rows") - F.col(f"filled_{i}")).alias("nulls"), F.coalesce(F.col(f"distinct_{i}"), F.lit(0)).cast("double").alias("distinct_values"))
             for i, field in enumerate(table.schema.fields)]
    return totals.select(F.inline(F.array(*lines)))


def publish_catalog(spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame], path: str) -> DataFrame:
    """Store the profiles of ``tables``, given by layer and name, as the catalog's next version and return it."""
    profiles = [column_profile(table).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*")
                for (layer, name), table in tables.items()]
    return write_version(spark, reduce(DataFrame.unionByName, profiles), path)
