"""Load scoring: count reconciliation and the record contract."""

import pytest

from stratalake.operators.records import assign_files
from stratalake.plans.bronze_checks import validate_loads
from stratalake.plans.locations import land_loads
from stratalake.sources.landing import read_landed_records
from tests.helpers import META_SCHEMA, RECORDS_SCHEMA, listing, meta_for, rows_for


def score(spark, records, total):
    recs = spark.createDataFrame(rows_for(records), RECORDS_SCHEMA)
    meta = spark.createDataFrame(meta_for(total), META_SCHEMA)
    row = validate_loads(recs, meta).first()
    return row["count_flag"], row["type_flag"], row["score"]


N = 5


@pytest.mark.parametrize("records,total,expected", [
    ([listing(i) for i in range(N)], N, (0, 0, 0)),
    ([listing(i, phone=None) for i in range(N)], N, (0, 0, 0)),
    ([dict(listing(i), updated_at="x") for i in range(N)], N, (0, 0, 0)),
    ([listing(i) for i in range(N - 1)], N, (1, 0, 1)),
    ([listing(i) for i in range(N + 1)], N, (1, 0, 1)),
    ([{k: v for k, v in listing(i).items() if k != "phone"} for i in range(N)], N, (0, 1, 1)),
    ([listing(i, city=None if i == 2 else "c") for i in range(N)], N, (0, 1, 1)),
    ([listing(i, latitude=45.5 if i == 0 else "1") for i in range(N)], N, (0, 1, 1)),
    # a made-up truncated record breaks its whole file
    ([listing(i) for i in range(N - 1)] + ['{"id": "broken", "na'], N, (1, 0, 1)),
    ([listing(i) for i in range(N - 2)] + [listing(9, name=7)], N, (1, 1, 2)),
    ([listing(i) for i in range(N - 1)] + ["null"], N, (0, 1, 1)),
    ([listing(i) for i in range(N)], None, (1, 0, 1)),
])
def test_scores(spark, records, total, expected):
    assert score(spark, records, total) == expected


def test_files_hold_a_thousand_records(spark):
    recs = spark.createDataFrame(rows_for([listing(i) for i in range(2350)]), RECORDS_SCHEMA)
    placed = assign_files(recs)
    sizes = {r["file_name"]: r["count"] for r in placed.groupBy("file_name").count().collect()}
    assert sizes == {"PART_1_AT_2026_11_01.json": 1000, "PART_2_AT_2026_11_01.json": 1000,
                     "PART_3_AT_2026_11_01.json": 350}
    idx = placed.where("file_name = 'PART_3_AT_2026_11_01.json'").agg({"record_index": "max"}).first()[0]
    assert idx == 349


def test_shorter_extract_replaces_the_longer_one(spark, scratch):
    root = f"{scratch}/bronze"
    meta = spark.createDataFrame(meta_for(1200), META_SCHEMA)
    long, short = (spark.createDataFrame(rows_for([listing(i) for i in range(n)]), RECORDS_SCHEMA) for n in (1200, 900))
    land_loads(spark, long, meta, root)
    land_loads(spark, short, meta, root)
    assert read_landed_records(spark, root).count() == 900
    land_loads(spark, short.limit(0), meta, root)
    assert read_landed_records(spark, root).count() == 0


def test_stopped_landing_changes_nothing(spark, scratch):
    root = f"{scratch}/bronze"
    meta = spark.createDataFrame(meta_for(3), META_SCHEMA)
    land_loads(spark, spark.createDataFrame(rows_for([listing(i) for i in range(3)]), RECORDS_SCHEMA), meta, root)
    broken = [listing(i) for i in range(1500)] + ["{\n}"]        # made up: a record over two lines cannot be landed
    with pytest.raises(Exception, match="line break"):
        land_loads(spark, spark.createDataFrame(rows_for(broken), RECORDS_SCHEMA), meta, root)
    assert read_landed_records(spark, root).count() == 3
