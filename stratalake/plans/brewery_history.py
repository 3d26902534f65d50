"""Cross-load reports on brewery listings: daily counts, snapshots, history, changes,
page completeness and late pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stratalake.contract import PAGE_SIZE, SILVER_FIELDS
from stratalake.functions.timefn import utc_date
from stratalake.functions.text import normalize_text
from stratalake.operators import history as H
from stratalake.operators.records import meta_totals, planned_pages
from stratalake.plans.locations import clean_records, parse_records
from stratalake.session import read_input, run_dir
from stratalake.sinks.tables import merged_deliveries, read_version, write_version

ROW_KEYS = ("source", "load_date", "page", "pos", "fetched_at")
SNAPSHOT_FIELDS = ("id", "name", "brewery_type", "address_1", "city", "state", "country",
                   "postal_code", "latitude", "longitude", "phone", "website_url")


def with_string_id(records: DataFrame) -> DataFrame:
    """Raw rows whose record is a JSON object with a JSON-string ``id``."""
    id_kind = F.schema_of_variant(F.expr("variant_get(try_parse_json(record), '$.id', 'variant')"))
    return records.where(id_kind == "STRING")


def listings(records: DataFrame) -> DataFrame:
    """Cleaned listings with a string id, keeping the row's source, date and position."""
    return clean_records(with_string_id(records), keep=ROW_KEYS)


def current_listings(records: DataFrame) -> DataFrame:
    """One row per id: its latest cleaned listing across all loads, with first and last load date."""
    return H.snapshot_view(H.snapshot_batch(listings(records), SNAPSHOT_FIELDS), SNAPSHOT_FIELDS)


def daily_brewery_counts(records: DataFrame) -> DataFrame:
    """Distinct ids per load date and cleaned country, across all sources.

    COUNT(DISTINCT) is planned as an aggregation on (date, country, id) first,
    so a country holding a large share of listings is spread over many tasks.
    """
    rows = parse_records(with_string_id(records), keep=("load_date",))
    country = F.nullif(normalize_text("country"), F.lit(""))
    return (rows.select("load_date", country.alias("country"), "id")
            .groupBy("load_date", "country").agg(F.countDistinct("id").alias("breweries")))


def approx_distinct_breweries_by_country(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ids per load date and country (1% relative std. error)."""
    rows = parse_records(with_string_id(records), keep=("load_date",))
    country = F.nullif(normalize_text("country"), F.lit(""))
    return (rows.select("load_date", country.alias("country"), "id")
            .groupBy("load_date", "country")
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("breweries_estimate")))


def duplicate_id_conflicts(records: DataFrame) -> DataFrame:
    """(load_date, id) pairs that keep more than one distinct silver row."""
    silver = clean_records(records, keep=("load_date",)).distinct()
    return (silver.groupBy("load_date", "id").agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1))


def page_gaps(records: DataFrame, api_meta: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Planned and stored pages of every load: expected, distinct fetches, stored rows."""
    pair_page = ["source", "load_date", "page"]
    planned = planned_pages(meta_totals(api_meta), page_size).withColumn("expected", F.lit(True))
    stored = records.groupBy(*pair_page).agg(
        F.countDistinct("fetched_at").alias("fetches"), F.count(F.lit(1)).alias("rows"))
    joined = planned.join(stored, pair_page, "full")
    return joined.select(
        *pair_page, F.coalesce("expected", F.lit(False)).alias("expected"),
        F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def late_pages(records: DataFrame) -> DataFrame:
    """Pages fetched on a later UTC day than their load date, with hours past that day."""
    pages = records.select("source", "load_date", "page", "fetched_at").distinct()
    next_day_start = (F.unix_date("load_date").cast("bigint") + 1) * F.lit(86_400_000_000)
    hours = (F.unix_micros("fetched_at") - next_day_start) / F.lit(3_600_000_000.0)
    return (pages.where(utc_date("fetched_at") > F.col("load_date"))
            .select("source", "load_date", "page", "fetched_at", hours.cast("double").alias("hours_late")))


def load_dates(records: DataFrame) -> list[dt.date]:
    """Distinct load dates in ascending order (days of history, a small list)."""
    return [r[0] for r in records.select("load_date").distinct().orderBy("load_date").collect()]


def latest_brewery_snapshot(spark: SparkSession, records: DataFrame, base: str) -> DataFrame:
    """Upsert the delivered load dates into the current table keyed by id and return it.

    All dates are merged in one step: of an id's records the one that ascending merges would
    leave last wins.  Dates merged before may be delivered again.
    """
    path = f"{base}/snapshot"
    merged = H.merge_snapshot(read_version(spark, path), H.snapshot_batch(listings(records), SNAPSHOT_FIELDS))
    return H.snapshot_view(write_version(spark, merged, path), SNAPSHOT_FIELDS)


def brewery_history_intervals(spark: SparkSession, records: DataFrame, base: str) -> DataFrame:
    """Extend the stored validity history per id by the load dates it lacks and return it."""
    path, rows = f"{base}/history", listings(records)
    history = read_version(spark, path)
    merged = {dt.date.fromisoformat(r[0]) for r in merged_deliveries(spark, path).collect()}      # one row per load date
    for day in load_dates(records):
        if day in merged:
            continue
        versions = H.day_versions(rows.where(F.col("load_date") == F.lit(day)), SILVER_FIELDS)
        previous = max((d for d in merged if d < day), default=None)
        history = write_version(spark, H.extend_history(history, versions, day, previous), path, day.isoformat())
        merged.add(day)
    if history is None:
        return spark.createDataFrame([], "id string, valid_from date, valid_to date, version int, records int")
    return H.history_view(history)


def brewery_changes_between_loads(records: DataFrame, d1: dt.date, d2: dt.date) -> DataFrame:
    return H.changes_between(listings(records), SILVER_FIELDS, d1, d2)


# --------------------------------------------------------------------------- jobs

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "brewery_records")


def run_daily_brewery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_brewery_counts(_records(spark, tables_dir))


def run_approx_distinct_breweries_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_breweries_by_country(_records(spark, tables_dir))


def run_duplicate_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_id_conflicts(_records(spark, tables_dir))


def run_page_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_gaps(_records(spark, tables_dir), read_input(spark, tables_dir, "api_meta"))


def run_late_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_pages(_records(spark, tables_dir))


def run_latest_brewery_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_brewery_snapshot(spark, _records(spark, tables_dir), run_dir(spark, "latest_brewery_snapshot"))


def run_brewery_history_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brewery_history_intervals(spark, _records(spark, tables_dir), run_dir(spark, "brewery_history_intervals"))


def run_brewery_changes_between_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes between the two most recent load dates."""
    records = _records(spark, tables_dir)
    days = load_dates(records)
    if len(days) < 2:
        return spark.createDataFrame([], "id string, change string")
    return brewery_changes_between_loads(records, days[-2], days[-1])


def country_listing_trend(records: DataFrame) -> DataFrame:
    """Distinct listings per country and load date with the change since the
    country's previous load date.

    The window runs per country over its daily counts (one row per load
    date), so its partitions hold days, not listings.
    """
    counts = daily_brewery_counts(records)
    by_country = Window.partitionBy("country").orderBy("load_date")
    previous = F.lag("breweries").over(by_country)
    return counts.select("load_date", "country", "breweries",
                         (F.col("breweries") - previous).alias("change"))


def run_country_listing_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_listing_trend(_records(spark, tables_dir))
