"""Append daily landing batches into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

#: What Spark says of a batch whose own files are at fault.
UNREADABLE = ("CANNOT_READ_FILE_FOOTER", "FAILED_READ_FILE", "is not a Parquet file", "UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND")


def append_batches(spark: SparkSession, batch_paths: list[str], fmt: str = "parquet") -> tuple[DataFrame, list[str]]:
    """Union batches in the given order; the first readable batch fixes the schema.

    Later batches are matched by column position and cast to the first
    batch's types; duplicates are kept.  A batch with a file that cannot be read is
    reported (second result) and skipped as a whole; any other error, such as
    missing access, stops the job.  Only schemas are read here; the
    data is scanned once by the resulting plan.
    """
    first = None
    same: list[str] = []
    others: list[DataFrame] = []
    skipped: list[str] = []
    for path in batch_paths:
        try:
            schema = spark.read.option("mergeSchema", "true").format(fmt).load(path).schema   # reads every footer
        except Exception as error:
            if not any(sign in str(error) for sign in UNREADABLE):   # no access, or storage down
                raise
            skipped.append(path)
            continue
        if first is None:
            first = schema
        if schema == first:
            same.append(path)
        elif len(schema.fields) == len(first.fields):
            df = spark.read.format(fmt).schema(schema).load(path)
            others.append(df.select(*[F.col(f"`{src.name}`").cast(dst.dataType).alias(dst.name)
                                      for src, dst in zip(schema.fields, first.fields)]))
        else:
            skipped.append(path)
    if first is None:
        raise ValueError("no readable batch")
    # Batches with the first batch's exact schema are read in one multi-path scan.
    result = spark.read.format(fmt).schema(first).load(same)
    for df in others:
        result = result.unionByName(df)
    return result, skipped
