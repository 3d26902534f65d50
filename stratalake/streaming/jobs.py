"""Streaming jobs over landed brewery records and legacy deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stratalake.contract import GOLD_KEYS, SILVER_FIELDS
from stratalake.functions.jsonfields import first_json_name
from stratalake.functions.timefn import utc_text_timestamp
from stratalake.operators.latest import latest_per_key
from stratalake.plans.bronze_checks import validate_loads
from stratalake.plans.locations import clean_records
from stratalake.plans.subscriber_reports import profile_values
from stratalake.session import read_input, run_dir
from stratalake.streaming.common import BatchTable, run_available, stream_files

ROW_KEYS = ["source", "load_date", "page", "pos", "fetched_at"]


def _trigger(df_writer, checkpoint: str):
    return df_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)


# --------------------------------------------------------------------------- record dedup

def dedup_records(records: DataFrame) -> DataFrame:
    """Each fetched record once: copies share source, load date, page, pos and fetch time.

    There is no watermark: a backfill may deliver any load date at any time, so the
    state store keeps the keys of all records seen.
    """
    return records.dropDuplicates(ROW_KEYS)


def start_record_dedup(records: DataFrame, out: str, checkpoint: str):
    return _trigger(dedup_records(records).writeStream.format("parquet").option("path", out)
                    .outputMode("append"), checkpoint).start()


# --------------------------------------------------------------------------- silver and gold

def silver_stream(records: DataFrame) -> DataFrame:
    """Cleaned silver rows per load date; rows equal in every column within a date once.

    Rows count however late their load date arrives, so no state expires.
    """
    return clean_records(records, keep=("load_date",)).dropDuplicates(["load_date", *SILVER_FIELDS])


def start_bronze_to_silver(records: DataFrame, out: str, checkpoint: str):
    rows = silver_stream(records).select("load_date", *SILVER_FIELDS)
    return _trigger(rows.writeStream.format("parquet").option("path", out)
                    .partitionBy("load_date").outputMode("append"), checkpoint).start()


def start_gold_locations(records: DataFrame, table: BatchTable, checkpoint: str):
    counts = silver_stream(records).groupBy("load_date", *GOLD_KEYS).agg(
        F.count(F.lit(1)).alias("breweries_count"))
    return _trigger(counts.writeStream.outputMode("update").foreachBatch(table.write), checkpoint).start()


# --------------------------------------------------------------------------- load counts

def start_load_counts(records: DataFrame, table: BatchTable, checkpoint: str):
    """Rows, distinct pages and last fetch time per (source, load_date).

    The distinct pages are kept as a set per load, whose size is the load's
    page count (total / 100), not its row count.
    """
    counts = records.groupBy("source", "load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("page")).cast("bigint").alias("pages"),
        F.max("fetched_at").alias("last_fetched_at"))
    return _trigger(counts.writeStream.outputMode("update").foreachBatch(table.write), checkpoint).start()


# --------------------------------------------------------------------------- late loads

def start_fetch_counts(records: DataFrame, table: BatchTable, checkpoint: str):
    """Rows per fetched page; the state holds one row per fetch, however late it arrives."""
    fetches = records.groupBy("source", "load_date", "page", "fetched_at").agg(F.count(F.lit(1)).alias("rows"))
    return _trigger(fetches.writeStream.outputMode("update").foreachBatch(table.write), checkpoint).start()


def late_loads(fetches: DataFrame) -> DataFrame:
    """Loads with pages fetched after a newer load of their source had begun, and by how much.

    ``overtaken_at`` is when the first newer load began; ``delay_hours`` runs from there to
    the load's last fetch.  Each source is compared with itself only, one row per load.
    """
    load = ["source", "load_date"]
    newer = Window.partitionBy("source").orderBy(F.desc("load_date")).rowsBetween(Window.unboundedPreceding, -1)
    overtaken = fetches.groupBy(*load).agg(F.min("fetched_at").alias("begun"), F.max("fetched_at").alias("ended")) \
        .withColumn("overtaken_at", F.min("begun").over(newer)).where("ended > overtaken_at").drop("begun")
    late = F.col("fetched_at") > F.col("overtaken_at")
    counted = fetches.join(overtaken, load).groupBy(*load, "overtaken_at", "ended").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(late, F.col("rows"))).alias("late_rows"), F.countDistinct(F.when(late, F.col("page"))).alias("late_pages"))
    hours = (F.unix_micros("ended") - F.unix_micros("overtaken_at")) / F.lit(3_600_000_000.0)
    return counted.select(*load, "overtaken_at", "rows", "late_rows", "late_pages", hours.alias("delay_hours"))


# --------------------------------------------------------------------------- users

def start_user_upsert(users: DataFrame, table: BatchTable, checkpoint: str):
    """Current profile per user: latest delivery wins (ties to greatest uid), deliveries counted."""
    reduced = latest_per_key(users, "user_id", ["dt_current_timestamp", "uid"], profile_values(),
                             count_as="deliveries")
    rows = reduced.select("user_id", "_latest.*", "deliveries")
    return _trigger(rows.writeStream.outputMode("update").foreachBatch(table.write), checkpoint).start()


# --------------------------------------------------------------------------- votes

def start_votes_by_genre_hourly(movies: DataFrame, table: BatchTable, checkpoint: str):
    """Distinct vote ids per hourly event-time window and first genre.

    No watermark: every vote counts however late it arrives, so the dedup
    state keeps every id seen (a state store on disk holds it).
    """
    votes = (movies.dropDuplicates(["id"])
             .select(utc_text_timestamp("dt_current_timestamp").alias("event_time"),
                     first_json_name("genres").alias("genre")))
    counts = votes.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "genre") \
        .agg(F.count(F.lit(1)).alias("votes"))
    return _trigger(counts.writeStream.outputMode("update").foreachBatch(table.write), checkpoint).start()


# --------------------------------------------------------------------------- validation

class LoadValidator:
    """``foreachBatch`` handler: keep raw rows, rescore only the loads a batch touched.

    A late page changes its load's files, so a load is rescored from all of
    its stored rows whenever new rows for it arrive; the newest score wins.
    """

    def __init__(self, spark: SparkSession, api_meta: DataFrame, raw: BatchTable, scores: BatchTable):
        self.spark, self.api_meta, self.raw, self.scores = spark, api_meta, raw, scores

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Raw rows are stored per batch and load date, so rescoring reads only
        # the load dates this batch touched (today's, and a late page's day).
        batch.write.mode("overwrite").partitionBy("load_date").parquet(f"{self.raw.path}/batch_id={batch_id}")
        this_batch = self.spark.read.parquet(f"{self.raw.path}/batch_id={batch_id}")
        touched = this_batch.select("source", "load_date").distinct()
        days = [r[0] for r in this_batch.select("load_date").distinct().collect()]
        if not days:
            return
        stored = self.raw.read_all(self.spark).where(F.col("load_date").isin(days)).drop("batch_id")
        rows = stored.join(touched, ["source", "load_date"], "left_semi")
        self.scores.write(validate_loads(rows, self.api_meta), batch_id)


def start_load_validation(spark: SparkSession, records: DataFrame, api_meta: DataFrame,
                          raw: BatchTable, scores: BatchTable, checkpoint: str):
    handler = LoadValidator(spark, api_meta, raw, scores)
    return _trigger(records.writeStream.foreachBatch(handler), checkpoint).start()


# --------------------------------------------------------------------------- jobs

def _records_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_files(spark, tables_dir, "brewery_records.parquet")


def run_stream_record_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_record_dedup")
    run_available(start_record_dedup(_records_stream(spark, tables_dir), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select(*ROW_KEYS, "record")


def run_stream_bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_bronze_to_silver")
    run_available(start_bronze_to_silver(_records_stream(spark, tables_dir), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select("load_date", *SILVER_FIELDS)


def run_stream_gold_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_gold_locations")
    table = BatchTable(f"{base}/gold")
    run_available(start_gold_locations(_records_stream(spark, tables_dir), table, f"{base}/checkpoint"))
    return table.read_latest(spark, ["load_date", *GOLD_KEYS])


def run_stream_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_load_counts")
    table = BatchTable(f"{base}/counts")
    run_available(start_load_counts(_records_stream(spark, tables_dir), table, f"{base}/checkpoint"))
    return table.read_latest(spark, ["source", "load_date"])


def run_late_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources backfill older load dates, and how late?"""
    base = run_dir(spark, "late_load_report")
    table = BatchTable(f"{base}/fetches")
    run_available(start_fetch_counts(_records_stream(spark, tables_dir), table, f"{base}/checkpoint"))
    return late_loads(table.read_latest(spark, ["source", "load_date", "page", "fetched_at"]))


def run_stream_user_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_user_upsert")
    table = BatchTable(f"{base}/users")
    run_available(start_user_upsert(stream_files(spark, tables_dir, "users.parquet"), table, f"{base}/checkpoint"))
    return table.read_latest(spark, ["user_id"])


def run_stream_votes_by_genre_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_votes_by_genre_hourly")
    table = BatchTable(f"{base}/votes")
    run_available(start_votes_by_genre_hourly(stream_files(spark, tables_dir, "movies.parquet"), table,
                                              f"{base}/checkpoint"))
    return table.read_latest(spark, ["window_start", "genre"])


def run_stream_load_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_load_validation")
    raw, scores = BatchTable(f"{base}/raw"), BatchTable(f"{base}/scores")
    api_meta = read_input(spark, tables_dir, "api_meta")
    run_available(start_load_validation(spark, _records_stream(spark, tables_dir), api_meta, raw, scores,
                                        f"{base}/checkpoint"))
    return scores.read_latest(spark, ["source", "load_date"])
