import datetime as dt

from pyspark.sql import functions as F

from stratalake.functions.jsonfields import json_number_field
from stratalake.plans.bronze_checks import validate_loads
from stratalake.plans.locations import land_loads, silver_locations
from stratalake.sources.files import file_manifest, json_array_scan
from stratalake.sources.landing import read_landed_records
from tests.helpers import DAY, META_SCHEMA, RECORDS_SCHEMA, listing, meta_for, rows_for


def tables(spark, records, total=None, source="s1"):
    total = len(records) if total is None else total
    return (spark.createDataFrame(rows_for(records, source), RECORDS_SCHEMA), spark.createDataFrame(meta_for(total, source), META_SCHEMA))


def test_a_repeated_key_is_valid_json_everywhere(spark, scratch):
    import json
    twice = json.dumps(listing(2))[:-1] + ', "name": "made-up second name"}'
    records, meta = tables(spark, [listing(1), twice])
    score = validate_loads(records, meta).first()
    assert (score["landed"], score["score"]) == (2, 0)
    land_loads(spark, records, meta, scratch)
    rows, unparsable = json_array_scan(spark, scratch)
    assert {r["name"] for r in rows.collect()} == {"name-1", "made-up second name"} and unparsable.count() == 0
    silver = silver_locations(records, DAY, dt.datetime(2026, 11, 2))
    assert {r["name"] for r in silver.collect()} == {"name-1", "made-up second name"}


def test_a_shorter_landing_leaves_only_its_own_rows_and_files(spark, scratch):
    for source in ("s1", "s 2+%20"):
        for count in (1500, 3):
            land_loads(spark, *tables(spark, [listing(i) for i in range(count)], source=source), scratch)
    rows, _ = json_array_scan(spark, scratch)
    assert rows.count() == 6
    assert file_manifest(spark, scratch, ".json").count() == 2


def test_a_line_break_fails_its_own_load_only(spark, scratch):
    good, broken = tables(spark, [listing(1)]), tables(spark, ['{"id":\n"x"}'], source="s2")
    land_loads(spark, *(a.unionByName(b) for a, b in zip(good, broken)), scratch)
    assert [r["source"] for r in read_landed_records(spark, scratch).collect()] == ["s1"]


def test_only_whole_numbers_are_totals(spark):
    bodies = ['{"total": 170}', '{"total": "170"}', '{"total": 170.0}', '{"total": 170.5}', '{"total": "x"}', "{}", '{"total": 1e3}', '{"total": " 7 "}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    found = [r[0] for r in rows.orderBy("i").select(json_number_field(F.col("body"), "total")).collect()]
    assert found == [170, 170, 170, None, None, None, 1000, 7]
