"""Streams give the batch result, and a restart neither loses nor repeats rows."""

import datetime as dt

from pyspark.sql import functions as F

from stratalake.plans.bronze_checks import validate_loads
from stratalake.plans.locations import clean_records
from stratalake.contract import SILVER_FIELDS
from stratalake.streaming import jobs as S
from stratalake.streaming.common import BatchTable, run_available, stream_files
from tests.conftest import as_bag
from tests.helpers import DAY, META_SCHEMA, RECORDS_SCHEMA, listing, meta_for, rows_for


def _write_parts(spark, folder, parts):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, RECORDS_SCHEMA).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/tmp{i}")
    return folder


def _place(spark, folder, i):
    """Move one prepared part into the streamed folder (as a delivery would arrive)."""
    import glob
    import os
    import shutil
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    src = glob.glob(f"{local}/tmp{i}/*.parquet")[0]
    os.makedirs(f"{local}/in", exist_ok=True)
    shutil.copy(src, f"{local}/in/records-{i:03d}.parquet")


def test_dedup_and_silver_survive_restart(spark, scratch):
    day2 = DAY + dt.timedelta(days=1)
    part1 = rows_for([listing(i) for i in range(20)]) * 2                      # a page held twice
    part2 = rows_for([listing(i) for i in range(5)]) + rows_for([listing(i) for i in range(8)], day=day2)
    _write_parts(spark, scratch, [part1, part2])
    _place(spark, scratch, 0)
    out, ckpt = f"{scratch}/dedup", f"{scratch}/ckpt"
    silver_out, silver_ckpt = f"{scratch}/silver", f"{scratch}/silver_ckpt"
    run_available(S.start_record_dedup(stream_files(spark, f"{scratch}/in", "*.parquet"), out, ckpt))
    run_available(S.start_bronze_to_silver(stream_files(spark, f"{scratch}/in", "*.parquet"), silver_out, silver_ckpt))
    _place(spark, scratch, 1)   # the stream stopped; more data arrives; restart with the same checkpoints
    run_available(S.start_record_dedup(stream_files(spark, f"{scratch}/in", "*.parquet"), out, ckpt))
    run_available(S.start_bronze_to_silver(stream_files(spark, f"{scratch}/in", "*.parquet"), silver_out, silver_ckpt))
    everything = spark.createDataFrame(part1 + part2, RECORDS_SCHEMA)
    assert as_bag(spark.read.parquet(out).select(*everything.columns).collect()) == \
        as_bag(everything.distinct().collect())
    expected_silver = clean_records(everything, keep=("load_date",)).distinct()
    got_silver = spark.read.parquet(silver_out).select("load_date", *SILVER_FIELDS)
    assert as_bag(got_silver.collect()) == as_bag(expected_silver.collect())


def test_load_validation_stream_matches_batch(spark, scratch):
    part1 = rows_for([listing(i) for i in range(150)])[:100]        # page 2 arrives late
    part2 = rows_for([listing(i) for i in range(150)])[100:]
    _write_parts(spark, scratch, [part1, part2])
    meta = spark.createDataFrame(meta_for(150), META_SCHEMA)
    raw, scores = BatchTable(f"{scratch}/raw"), BatchTable(f"{scratch}/scores")
    ckpt = f"{scratch}/ckpt"
    _place(spark, scratch, 0)
    run_available(S.start_load_validation(spark, stream_files(spark, f"{scratch}/in", "*.parquet"), meta, raw, scores, ckpt))
    first = scores.read_latest(spark, ["source", "load_date"]).first()
    assert (first["landed"], first["score"]) == (100, 1)
    _place(spark, scratch, 1)
    run_available(S.start_load_validation(spark, stream_files(spark, f"{scratch}/in", "*.parquet"), meta, raw, scores, ckpt))
    final = scores.read_latest(spark, ["source", "load_date"]).collect()
    batch = validate_loads(spark.createDataFrame(part1 + part2, RECORDS_SCHEMA), meta).collect()
    assert as_bag(final) == as_bag(batch)
    assert final[0]["score"] == 0


def test_votes_by_genre_hourly_counts_each_id_once(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = S.run_stream_votes_by_genre_hourly(spark, tables)
    movies = spark.read.parquet(f"{tables}/movies.parquet")
    from stratalake.functions import first_json_name, utc_text_timestamp
    expected = (movies.dropDuplicates(["id"])
                .select(F.window(utc_text_timestamp("dt_current_timestamp"), "1 hour").start.alias("window_start"),
                        first_json_name("genres").alias("genre"))
                .groupBy("window_start", "genre").count())
    assert as_bag(got.select("window_start", "genre", "votes").collect()) == as_bag(expected.collect())


def test_a_load_date_delivered_a_week_late_counts(spark, scratch):
    """Three deliveries, the oldest load date last; the table is a folder of part files."""
    days = [DAY, DAY + dt.timedelta(days=1), DAY - dt.timedelta(days=7)]
    parts = [rows_for([listing(i) for i in range(7)], day=d, fetched=dt.datetime.combine(d, dt.time(2), dt.timezone.utc)) for d in days]
    for rows in parts:
        spark.createDataFrame(rows, RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/brewery_records.parquet")
    records = stream_files(spark, scratch, "brewery_records.parquet", max_files_per_trigger=1)
    run_available(S.start_record_dedup(records, f"{scratch}/dedup", f"{scratch}/c1"))
    run_available(S.start_bronze_to_silver(records, f"{scratch}/silver", f"{scratch}/c2"))
    gold = BatchTable(f"{scratch}/gold")
    run_available(S.start_gold_locations(records, gold, f"{scratch}/c3"))
    assert spark.read.parquet(f"{scratch}/dedup").count() == 21
    assert spark.read.parquet(f"{scratch}/silver").count() == 21
    assert gold.read_latest(spark, ["load_date", "brewery_type", "country", "state", "city"]).groupBy().sum("breweries_count").first()[0] == 21
