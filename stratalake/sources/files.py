"""File scans and listings: JSON arrays with a fixed schema, inferred JSON lines,
Parquet trees, file manifests and folder sizes."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from stratalake.contract import CONTRACT_FIELDS
from stratalake.session import allow_repeated_keys
from stratalake.sources.landing import without_replaced_landings

RAW_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in CONTRACT_FIELDS])


def _glob_for_suffix(suffix: str) -> str:
    return "*" + suffix.replace("[", "[[]").replace("*", "[*]").replace("?", "[?]") if suffix else "*"


def file_manifest(spark: SparkSession, prefix: str, suffix: str = "") -> DataFrame:
    """Files under ``prefix`` at any depth whose name ends in ``suffix``, with sizes.

    Only file metadata is read: selecting path and length lets the binary
    file source skip file contents.  Paths are relative to the prefix.
    Where loads were landed under the prefix, files of replaced landings do not count.
    """
    listing = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", "true")
               .option("pathGlobFilter", _glob_for_suffix(suffix))
               .load(prefix)
               .select("path", "length", F.col("_metadata.file_path").alias("uri")))
    listing = without_replaced_landings(spark, listing, prefix, "uri")
    base = prefix.rstrip("/")
    if base.startswith("file:"):
        base = "/" + base[len("file:"):].lstrip("/")
    pattern = "^(file:)?/*" + re.escape(base.lstrip("/")) + "/"
    return listing.select(F.regexp_replace("path", pattern, "").alias("path"),
                          F.col("length").cast("bigint").alias("length"))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Total bytes of the data files directly in ``folder`` (a scalar for lineage)."""
    total = (spark.read.format("binaryFile").load(folder)
             .agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])
    return int(total)


def json_array_scan(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Read JSON-array files with a fixed schema, one row per object element.

    Returns (rows, unparsable_files).  A JSON string is kept as is; a number
    or object becomes its compact JSON text (object keys in their original
    order); an absent key or null gives NULL.  Files that do not parse as a
    JSON array, and elements that are not objects, give no rows; the files
    are listed in the second DataFrame.

    Of loads landed under ``path``, only the landing published last counts.
    Each file is read whole (files are bounded by the landing size) and
    parsed twice: as a variant, to know each element's JSON type, and as an
    array of element texts, which keeps objects byte-order faithful.
    """
    allow_repeated_keys(spark)
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
             .text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))
    files = without_replaced_landings(spark, files, path)
    v = F.try_parse_json("text")
    is_array = F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))
    checked = files.withColumn("_ok", is_array)
    elements = F.arrays_zip(
        F.transform(F.expr("try_variant_get(try_parse_json(text), '$', 'array<variant>')"),
                    lambda e: F.schema_of_variant(e).startswith("OBJECT")).alias("is_object"),
        F.from_json("text", T.ArrayType(T.StringType())).alias("element"))
    exploded = (checked.where("_ok")
                .select(F.explode(elements).alias("e"))
                .where(F.col("e.is_object")))
    rows = exploded.select(F.from_json("e.element", schema).alias("r")).select("r.*")
    bad = checked.where(~F.col("_ok")).select("path")
    return rows, bad


def json_inferred_scan(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """JSON read with an inferred schema: JSON lines by default, arrays with ``multi_line``."""
    return spark.read.option("multiLine", str(multi_line).lower()).json(path)


def parquet_tree_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every ``.parquet`` file under ``root`` at any depth, as one table.

    Folder names are not read as partition values (recursive lookup), so no
    column is added; other files are ignored.
    """
    return (spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(root))


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current contents of a table stored at ``path``."""
    return spark.read.format(fmt).load(path)
