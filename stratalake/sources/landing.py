"""Read landed bronze JSON-array files back as records."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratalake.contract import CONTRACT_FIELDS
from stratalake.functions.jsonfields import contract_struct

LANDED_SCHEMA = "value string, source string, load_date date, attempt string"
LOAD = ["source", "load_date", "attempt"]


def published_loads(spark: SparkSession, root: str) -> DataFrame:
    """source, load_date and attempt of every landed load: the attempt published last."""
    published = spark.read.schema("source string, load_date date, attempt string").parquet(f"{root}/published")
    return published.groupBy("source", "load_date").agg(F.max("attempt").alias("attempt"))


def without_replaced_landings(spark: SparkSession, files: DataFrame, root: str, uri: str = "path") -> DataFrame:
    """``files`` (with the URI of each in a column) without those of landings that a later one replaced or that never ended.

    A ``root`` without landed loads keeps all its files.
    """
    try:
        loads = published_loads(spark, root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return files
    folder = r"/files/source=([^/]*)/load_date=([^/]*)/attempt=([^/]*)/[^/]*$"

    def decoded(text: F.Column | str) -> F.Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    parts = [F.regexp_extract(decoded(uri), folder, i) for i in (1, 2, 3)]
    placed = files.withColumns({"_source": decoded(parts[0]), "_day": parts[1], "_attempt": parts[2]})
    loads = loads.select(F.col("source").alias("_source"), F.col("load_date").cast("string").alias("_day"), F.col("attempt").alias("_attempt"))
    current = placed.join(loads, ["_source", "_day", "_attempt"], "left_semi")
    return placed.where(F.col("_attempt") == "").unionByName(current).select(*files.columns)


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed file: source, load_date, file_name, text.

    Partition folders give source and load_date with fixed types, so a source
    named like a number keeps its text.  Only the attempt published last counts for
    each load.  A root that no load has reached yet has no files.
    """
    try:
        loads = published_loads(spark, root)
        df = (spark.read.schema(LANDED_SCHEMA).option("pathGlobFilter", "*.json")
              .text(f"{root}/files", wholetext=True))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "source string, load_date date, file_name string, text string")
    files = df.select(*LOAD, F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))
    return files.join(loads, LOAD, "left_semi").drop("attempt")


def split_landed_text(files: DataFrame) -> DataFrame:
    """Split landed file text into (record_index, record) rows.

    Landed files put one element per line between '[' and ']', separated by
    ",<newline>".  Raw records never hold a line break, so the separator is
    unambiguous and element order is kept -- also for files whose JSON is broken.
    """
    body = F.regexp_replace(F.col("text"), r"^\[\n|\n?\]\n?$", "")
    elements = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, ",\n"))
    exploded = files.select("source", "load_date", "file_name",
                            F.posexplode(elements).alias("record_index", "record"))
    return exploded.withColumn("record_index", F.col("record_index").cast("int"))


def read_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed records: source, load_date, file_name, record_index, record."""
    return split_landed_text(read_landed_files(spark, root))


def parse_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw record text -> the 16 contract fields as text, one parse per row.

    Rows whose record is not a JSON object (unparsable, ``null``, ``42``,
    ``"x"``, arrays) are dropped.  ``keep`` names input columns to carry along.
    """
    # The parse runs inside a generator so the optimizer cannot copy it into the
    # filter below: each record is parsed exactly once.
    parsed = records.select(*keep, F.inline(F.array(F.struct(contract_struct("record").alias("_r")))))
    return (parsed.where(F.col("_r").isNotNull())
            .select(*keep, *[F.col(f"_r.{k}").alias(k) for k in CONTRACT_FIELDS]))


def read_landed_listings(spark: SparkSession, root: str) -> DataFrame:
    """Landed records by field: where each lies, then its contract fields as text.

    One row per record that is a JSON object, whatever else its file holds.
    """
    return parse_records(read_landed_records(spark, root), ("source", "load_date", "file_name", "record_index"))
