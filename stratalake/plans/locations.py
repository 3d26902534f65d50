"""Brewery locations: land, validate, clean to silver, count to gold.

The daily flow for one load date D:

1. land each source's extract as dated JSON-array files (``land_loads``);
2. score each landed load (``score_landed``): 0 means the record count matches
   the API total and every record keeps the 16-field string contract;
3. promote: rebuild silver from the passing sources' landed records
   (``silver_locations``), partitioned by country, and gold from silver
   (``gold_locations``).  A date where nothing passes leaves both tables as
   they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from stratalake.contract import CONTRACT_FIELDS, GOLD_KEYS, NORMALIZED_FIELDS, SILVER_FIELDS
from stratalake.functions.numeric import coordinate
from stratalake.functions.text import normalize_text
from stratalake.operators.records import assign_files, meta_totals
from stratalake.quality import validation as V
from stratalake.session import read_input, run_dir
from stratalake.sinks import landing as landing_sink
from stratalake.sinks.tables import ensure_declared_table, overwrite_declared, overwrite_partitioned, read_table
from stratalake.sources.landing import parse_records, read_landed_records

SILVER_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c in ("longitude", "latitude") else T.StringType())
     for c in SILVER_FIELDS]
    + [T.StructField("last_updated_silver", T.TimestampType())]
)

GOLD_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in GOLD_KEYS]
    + [T.StructField("breweries_count", T.IntegerType()),
       T.StructField("last_updated_gold", T.TimestampType())]
)


# --------------------------------------------------------------------------- cleaning

def clean_fields(fields: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver cleaning of the contract fields (no run time, no deduplication).

    state_province is dropped; address, city, country, state and street keep
    only ASCII letters, digits and spaces, trimmed and lower-cased (an empty
    country becomes NULL so it matches what a partitioned table reads back);
    coordinates become range-guarded doubles.
    """
    out = []
    for c in SILVER_FIELDS:
        if c == "country":
            out.append(F.nullif(normalize_text(c), F.lit("")).alias(c))
        elif c in NORMALIZED_FIELDS:
            out.append(normalize_text(c).alias(c))
        elif c == "latitude":
            out.append(coordinate(c, 90.0).alias(c))
        elif c == "longitude":
            out.append(coordinate(c, 180.0).alias(c))
        else:
            out.append(F.col(c))
    return fields.select(*keep, *out)


def clean_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows -> cleaned silver fields (one row per object record, repeats kept)."""
    return clean_fields(parse_records(records, keep), keep)


def silver_rows(records: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Distinct cleaned rows of ``records`` stamped with ``last_updated_silver``."""
    cleaned = clean_records(records).distinct()
    return cleaned.withColumn("last_updated_silver", F.lit(run_ts).cast("timestamp"))


def records_of(records: DataFrame, load_date: dt.date, sources: DataFrame | list[str] | None = None) -> DataFrame:
    """Raw rows of one load date, optionally only from some sources.

    ``sources`` may be a list of names or a one-column DataFrame (semi-joined,
    so the set of sources never has to reach the driver).
    """
    rows = records.where(F.col("load_date") == F.lit(load_date))
    if sources is None:
        return rows
    if isinstance(sources, DataFrame):
        return rows.join(sources.select("source").distinct(), "source", "left_semi")
    return rows.where(F.col("source").isin(list(sources)))


def silver_locations(records: DataFrame, load_date: dt.date, run_ts: dt.datetime,
                     sources: DataFrame | list[str] | None = None) -> DataFrame:
    """Silver rows for load date D: cleaned, whole-row deduplicated, stamped with T."""
    return silver_rows(records_of(records, load_date, sources), run_ts)


def gold_locations(silver: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Silver rows counted per (brewery_type, country, state, city), NULL a group."""
    counted = silver.groupBy(*GOLD_KEYS).agg(F.count(F.lit(1)).cast("int").alias("breweries_count"))
    return counted.withColumn("last_updated_gold", F.lit(run_ts).cast("timestamp"))


# --------------------------------------------------------------------------- tables

def write_silver(silver: DataFrame, path: str) -> None:
    """Replace the silver table, partitioned by country."""
    overwrite_partitioned(silver.select(*SILVER_SCHEMA.fieldNames()), path, "country")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SILVER_SCHEMA)


def write_gold(gold: DataFrame, path: str) -> None:
    """Replace the gold table, created with its declared schema if absent."""
    overwrite_declared(gold.select(*GOLD_SCHEMA.fieldNames()), path, GOLD_SCHEMA)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    ensure_declared_table(spark, path, GOLD_SCHEMA)
    return read_table(spark, path, GOLD_SCHEMA)


# --------------------------------------------------------------------------- land and validate

class MissingTotal(ValueError):
    """The /meta reply that planned a load gave no total."""


def land_load(spark: SparkSession, records: DataFrame, api_meta: DataFrame,
              source: str, load_date: dt.date, root: str) -> DataFrame:
    """Land one source's extract of one day under ``root``; returns the placed rows.

    Fails, landing nothing, when the planning reply has no total.
    """
    totals = meta_totals(api_meta.where((F.col("source") == source) & (F.col("load_date") == F.lit(load_date))))
    found = totals.select("total").limit(1).collect()
    if not found or found[0]["total"] is None:
        raise MissingTotal(f"no total for source {source} on {load_date}")
    rows = records.where((F.col("source") == source) & (F.col("load_date") == F.lit(load_date)))
    placed = assign_files(rows)
    landing_sink.write_landed(spark, placed, root, totals)
    return placed


def land_loads(spark: SparkSession, records: DataFrame, api_meta: DataFrame,
               root: str, load_date: dt.date | None = None) -> None:
    """Land every (source, load_date) extract that has a total, in one job.

    Pairs whose planning reply lacks a total are not landed (validation then
    scores them as failed).  Neither are those with a record that holds a line break,
    since landed files hold one record per line; what was landed for them before stays.
    If that leaves no pair to land, it is an error.
    """
    with_total = meta_totals(api_meta).where(F.col("total").isNotNull()).select("source", "load_date")
    if load_date is not None:
        records, with_total = (df.where(F.col("load_date") == F.lit(load_date)) for df in (records, with_total))
    broken = records.where(F.contains("record", F.lit("\n"))).select("source", "load_date").distinct()
    whole = with_total.join(broken, ["source", "load_date"], "left_anti").persist()
    try:
        if whole.count() == 0 and not with_total.isEmpty():
            raise ValueError("every load has a record that holds a line break; landed files hold one record per line")
        rows = records.join(whole, ["source", "load_date"], "left_semi")
        landing_sink.write_landed(spark, assign_files(rows), root, whole)
    finally:
        whole.unpersist()


def check_landed(landed: DataFrame) -> DataFrame:
    """Per-record contract checks of landed records (file readability is derived per file)."""
    return V.record_checks(landed)


def score_landed(spark: SparkSession, root: str, records: DataFrame, api_meta: DataFrame,
                 load_date: dt.date | None = None) -> DataFrame:
    """Validation scores of the landed loads under ``root`` (one row per pair in ``records``).

    Loads whose planning reply had no total were never landed; their rows are
    checked as they would have been placed, so their type flag is still known
    (their count flag is 1 in any case).
    """
    landed = read_landed_records(spark, root)
    rows = records
    if load_date is not None:
        landed = landed.where(F.col("load_date") == F.lit(load_date))
        rows = rows.where(F.col("load_date") == F.lit(load_date))
    totals = meta_totals(api_meta)
    with_total = totals.where(F.col("total").isNotNull()).select("source", "load_date")
    unlanded = assign_files(rows.join(with_total, ["source", "load_date"], "left_anti")) \
        .select(*landed.columns)
    checked = check_landed(landed.unionByName(unlanded))
    return V.load_scores(checked, totals, rows.select("source", "load_date"))


def promote(spark: SparkSession, landing_root: str, scores: DataFrame, load_date: dt.date,
            run_ts: dt.datetime, silver_path: str, gold_path: str) -> bool:
    """Rebuild silver and gold from the landed loads of D that scored 0.

    Returns False, writing nothing, when no load of D passed.
    """
    passed = scores.where((F.col("load_date") == F.lit(load_date)) & (F.col("score") == 0)).select("source")
    if passed.limit(1).count() == 0:
        return False
    landed = read_landed_records(spark, landing_root).where(F.col("load_date") == F.lit(load_date))
    silver = silver_locations(landed, load_date, run_ts, passed)
    write_silver(silver, silver_path)
    gold = gold_locations(read_silver(spark, silver_path), run_ts)
    write_gold(gold, gold_path)
    return True


# --------------------------------------------------------------------------- jobs

def default_run_time(load_date: dt.date) -> dt.datetime:
    """Run time used when a job is not given one: midnight UTC after the load date."""
    return dt.datetime.combine(load_date + dt.timedelta(days=1), dt.time(0, 0), tzinfo=dt.timezone.utc)


def latest_load_date(records: DataFrame) -> dt.date | None:
    """The most recent load date present (one scalar to the driver)."""
    return records.agg(F.max("load_date")).first()[0]


def full_refresh(spark: SparkSession, records: DataFrame, api_meta: DataFrame,
                 load_date: dt.date, run_ts: dt.datetime, base: str) -> DataFrame:
    """Daily refresh of one load date under ``base``; returns the gold table after the run.

    Lands every source's extract of D, scores the landed files and records the
    scores (``<base>/scores``), and rebuilds silver and gold from the sources
    that scored 0.  Each step replaces what it writes, so a rerun after a stop
    at any step reaches the same end state.
    """
    landing_root, silver_path, gold_path = f"{base}/bronze", f"{base}/silver", f"{base}/gold"
    land_loads(spark, records, api_meta, landing_root, load_date)
    scores_path = f"{base}/scores/load_date={load_date.isoformat()}"
    score_landed(spark, landing_root, records, api_meta, load_date).drop("load_date") \
        .write.mode("overwrite").parquet(scores_path)
    scores = spark.read.parquet(scores_path).withColumn("load_date", F.lit(load_date).cast("date"))
    ensure_declared_table(spark, gold_path, GOLD_SCHEMA)
    promote(spark, landing_root, scores, load_date, run_ts, silver_path, gold_path)
    return read_gold(spark, gold_path)


def gated_promotion(spark: SparkSession, records: DataFrame, api_meta: DataFrame,
                    base: str, run_ts_for=default_run_time) -> DataFrame:
    """Replay daily loads in date order, promoting each date's passing sources.

    Returns one row per (source, load_date): score and promoted.  After each
    date, silver and gold hold that date's promoted sources, or keep their
    previous contents when none passed.
    """
    landing_root, silver_path, gold_path = f"{base}/bronze", f"{base}/silver", f"{base}/gold"
    land_loads(spark, records, api_meta, landing_root)
    scores = score_landed(spark, landing_root, records, api_meta)
    scores_path = f"{base}/scores"
    scores.write.mode("overwrite").parquet(scores_path)
    scores = spark.read.parquet(scores_path)
    ensure_declared_table(spark, gold_path, GOLD_SCHEMA)
    # Load dates with at least one passing source (one row per day, a short list).
    passing = [r[0] for r in scores.where(F.col("score") == 0).select("load_date").distinct()
               .orderBy("load_date").collect()]
    for day in passing:
        promote(spark, landing_root, scores, day, run_ts_for(day), silver_path, gold_path)
    return scores.select("source", "load_date", "score", (F.col("score") == 0).alias("promoted"))


def run_silver_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver table for the latest load date, written partitioned by country and read back."""
    records = read_input(spark, tables_dir, "brewery_records")
    day = latest_load_date(records)
    path = f"{run_dir(spark, 'silver_locations')}/silver"
    write_silver(silver_locations(records, day, default_run_time(day)), path)
    return read_silver(spark, path)


def run_gold_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table for the latest load date over all sources."""
    records = read_input(spark, tables_dir, "brewery_records")
    day = latest_load_date(records)
    run_ts = default_run_time(day)
    base = run_dir(spark, "gold_locations")
    write_silver(silver_locations(records, day, run_ts), f"{base}/silver")
    write_gold(gold_locations(read_silver(spark, f"{base}/silver"), run_ts), f"{base}/gold")
    return read_gold(spark, f"{base}/gold")


def run_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the latest load date from empty silver and gold tables."""
    records = read_input(spark, tables_dir, "brewery_records")
    api_meta = read_input(spark, tables_dir, "api_meta")
    day = latest_load_date(records)
    return full_refresh(spark, records, api_meta, day, default_run_time(day),
                        run_dir(spark, "full_refresh"))


def run_gated_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_input(spark, tables_dir, "brewery_records")
    api_meta = read_input(spark, tables_dir, "api_meta")
    return gated_promotion(spark, records, api_meta, run_dir(spark, "gated_promotion"))
