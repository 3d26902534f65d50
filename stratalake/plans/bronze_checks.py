"""Bronze landing and validation jobs over the raw brewery records.

``land_bronze_load`` writes the files; the validation reports describe exactly
those files.  The reports place each raw row in its file with
:func:`stratalake.operators.records.assign_files` -- the same placement the
landing writer uses -- so they need no second pass over storage, while the
daily refresh (:mod:`stratalake.plans.locations`) validates the files it has
just landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratalake.operators.records import assign_files, meta_totals
from stratalake.plans.locations import check_landed, land_loads
from stratalake.quality import validation as V
from stratalake.session import read_input, run_dir
from stratalake.sinks.landing import LANDED_COLUMNS
from stratalake.sources.files import json_array_scan
from stratalake.sources.landing import LOAD, published_loads, read_landed_records


def placed_records(records: DataFrame, api_meta: DataFrame | None = None) -> DataFrame:
    """Raw rows placed in their landed files; with ``api_meta``, only loads that have a total."""
    if api_meta is not None:
        with_total = meta_totals(api_meta).where(F.col("total").isNotNull()).select("source", "load_date")
        records = records.join(with_total, ["source", "load_date"], "left_semi")
    return assign_files(records).select(*LANDED_COLUMNS)


def validate_loads(records: DataFrame, api_meta: DataFrame) -> DataFrame:
    """Score of every (source, load_date) in the raw records."""
    checked = check_landed(placed_records(records))
    return V.load_scores(checked, meta_totals(api_meta), records)


def _checked_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_input(spark, tables_dir, "brewery_records")
    api_meta = read_input(spark, tables_dir, "api_meta")
    return check_landed(placed_records(records, api_meta))


def run_land_bronze_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every extract that has a total, then read the landed records back."""
    records = read_input(spark, tables_dir, "brewery_records")
    api_meta = read_input(spark, tables_dir, "api_meta")
    root = f"{run_dir(spark, 'land_bronze_load')}/bronze"
    land_loads(spark, records, api_meta, root)
    return read_landed_records(spark, root)


def run_validate_bronze_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_input(spark, tables_dir, "brewery_records")
    api_meta = read_input(spark, tables_dir, "api_meta")
    return validate_loads(records, api_meta)


def run_records_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.records_per_file(_checked_landed(spark, tables_dir))


def run_file_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.file_count_histogram(V.records_per_file(_checked_landed(spark, tables_dir)))


def run_missing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.missing_fields(_checked_landed(spark, tables_dir))


def run_type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.type_violations(_checked_landed(spark, tables_dir))


def run_unreadable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.unreadable_files(_checked_landed(spark, tables_dir))


def run_quarantine_invalid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every distinct raw row; accepted and quarantined rows go to two tables."""
    records = read_input(spark, tables_dir, "brewery_records")
    classified = V.quarantine_reasons(records)
    base = run_dir(spark, "quarantine_invalid_records")
    classified.write.mode("overwrite").parquet(f"{base}/classified")
    classified = spark.read.parquet(f"{base}/classified")
    classified.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{base}/accepted")
    classified.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{base}/quarantine")
    return classified.select("source", "load_date", "page", "pos", "fetched_at", "copies", "reason")


def run_json_array_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every extract that has a total, then read all landed folders with the raw schema."""
    records = read_input(spark, tables_dir, "brewery_records")
    api_meta = read_input(spark, tables_dir, "api_meta")
    root = f"{run_dir(spark, 'json_array_scan')}/bronze"
    land_loads(spark, records, api_meta, root)
    rows, _unparsable = json_array_scan(spark, root)
    return rows


def source_load_scorecard(scores: DataFrame) -> DataFrame:
    """Per source across its loads: how many loads, how many passed, the first
    failing load date and the share of loads promoted.

    A grouped aggregation over one row per (source, load date).
    """
    failing = F.when(F.col("score") > 0, F.col("load_date"))
    return scores.groupBy("source").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum((F.col("score") == 0).cast("long")).alias("passed"),
        F.sum(F.col("count_flag").cast("long")).alias("count_failures"),
        F.sum(F.col("type_flag").cast("long")).alias("type_failures"),
        F.min(failing).alias("first_failed_load"),
    ).withColumn("pass_share", (F.col("passed") / F.col("loads")).cast("double"))


def run_source_load_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources keep failing validation, and since when?"""
    records = read_input(spark, tables_dir, "brewery_records")
    api_meta = read_input(spark, tables_dir, "api_meta")
    return source_load_scorecard(validate_loads(records, api_meta))


DELIVERED_TABLES = ("brewery_records", "api_meta", "users", "subscriptions", "credit_cards", "movies")


def run_total_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every delivered input table, one row per table.

    Each count is a plain aggregate (Parquet row counts need no column data);
    the per-table results are unioned, nothing is collected.
    """
    parts = [read_input(spark, tables_dir, t).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in DELIVERED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_folder_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and files per landed (source, load_date) folder after landing every extract with a total."""
    records = read_input(spark, tables_dir, "brewery_records")
    api_meta = read_input(spark, tables_dir, "api_meta")
    root = f"{run_dir(spark, 'folder_bytes')}/bronze"
    land_loads(spark, records, api_meta, root)
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(f"{root}/files")
               .select("length", *LOAD).join(published_loads(spark, root), LOAD, "left_semi"))
    return listing.groupBy("source", "load_date").agg(
        F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files"))
