"""Refresh, gate, overwrite and layer behaviour of the location pipeline."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratalake.plans import locations as L
from stratalake.plans.layer_jobs import partitioned_overwrite
from stratalake.plans.location_reports import gold_sorted_by_count, top_type_location_groups
from stratalake.query.layers import UnknownLayer, layer_sql
from stratalake.sinks.tables import SchemaMismatch
from stratalake.session import read_input
from tests.conftest import as_bag
from tests.helpers import DAY, META_SCHEMA, RECORDS_SCHEMA, listing, meta_for, rows_for

T = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def test_silver_rules(spark):
    records = [listing(0, city="Rineld"), listing(0, city=" RINELD "),   # letter case: one row
               listing(1, phone="1"), listing(1, phone="2"),             # same id, two rows
               listing(2, country="서울"), "[1]",
               '{"id": "broken']                                         # made-up truncated record
    recs = spark.createDataFrame(rows_for(records), RECORDS_SCHEMA)
    silver = L.silver_locations(recs, DAY, T).collect()
    assert len(silver) == 4
    assert {r["country"] for r in silver} == {"peber", None}
    assert {r["latitude"] for r in silver} == {45.5}


def test_full_refresh_rerun_and_counts(spark, scratch):
    recs = spark.createDataFrame(rows_for([listing(i, city=f"c{i % 3}") for i in range(30)]), RECORDS_SCHEMA)
    meta = spark.createDataFrame(meta_for(30), META_SCHEMA)
    first = as_bag(L.full_refresh(spark, recs, meta, DAY, T, scratch).collect())
    second = as_bag(L.full_refresh(spark, recs, meta, DAY, T, scratch).collect())
    assert first == second
    assert sum(r[4] for r in first.elements()) == 30
    silver = L.read_silver(spark, f"{scratch}/silver")
    assert silver.count() == 30


def test_failed_gate_keeps_previous_tables(spark, scratch):
    good = rows_for([listing(i) for i in range(10)])
    day2 = DAY + dt.timedelta(days=1)
    bad = rows_for([listing(i) for i in range(9)], day=day2)          # one record short
    recs = spark.createDataFrame(good + bad, RECORDS_SCHEMA)
    meta = spark.createDataFrame(meta_for(10) + meta_for(10, day=day2), META_SCHEMA)
    scores = {r["load_date"]: (r["score"], r["promoted"])
              for r in L.gated_promotion(spark, recs, meta, scratch).collect()}
    assert scores == {DAY: (0, True), day2: (1, False)}
    silver = L.read_silver(spark, f"{scratch}/silver")
    assert silver.count() == 10
    assert {r[0] for r in silver.select("last_updated_silver").distinct().collect()} == \
        {dt.datetime(2026, 11, 2, 0, 0)}


def test_partitioned_overwrite_drops_countries(spark, scratch):
    day2 = DAY + dt.timedelta(days=1)
    recs = spark.createDataFrame(
        rows_for([listing(i, country="Aland") for i in range(3)] + [listing(9, country="Peber")])
        + rows_for([listing(i, country="Peber") for i in range(2)] + [listing(8, country="!!")], day=day2),
        RECORDS_SCHEMA)
    table = partitioned_overwrite(spark, recs, f"{scratch}/silver", DAY, day2)
    assert sorted((r["country"] or "") for r in table.collect()) == ["", "peber", "peber"]


def test_gold_refuses_other_schema(spark, scratch):
    path = f"{scratch}/gold"
    L.ensure_declared_table(spark, path, L.GOLD_SCHEMA)
    bad = spark.createDataFrame([("micro", 1)], "brewery_type string, breweries_count long")
    with pytest.raises(SchemaMismatch):
        L.write_gold(bad.select("brewery_type", F.lit(None).cast("string").alias("country"),
                                F.lit(None).cast("string").alias("state"), F.lit(None).cast("string").alias("city"),
                                "breweries_count", F.current_timestamp().alias("last_updated_gold")), path)


def test_positions_and_top_k(spark, data_root):
    records = read_input(spark, f"{data_root}/sf0.01", "brewery_records")
    gold = L.gold_locations(L.silver_locations(records, L.latest_load_date(records), T), T)
    ranked = gold_sorted_by_count(spark, gold).orderBy("position").collect()
    assert [r["position"] for r in ranked] == list(range(1, len(ranked) + 1))
    counts = [r["breweries_count"] for r in ranked]
    assert counts == sorted(counts, reverse=True)
    top = top_type_location_groups(gold).collect()
    assert [tuple(r) for r in top] == [tuple(r)[1:] for r in ranked[:10]]


def test_layer_sql(spark, scratch):
    spark.createDataFrame([("micro", 2), ("nano", 3)], "brewery_type string, breweries_count int") \
        .write.mode("overwrite").parquet(f"{scratch}/gold")
    layers = {"gold": (f"{scratch}/gold", "parquet")}
    out = layer_sql(spark, layers, "GoLd", "SELECT sum(breweries_count) AS n FROM {{table}}").first()
    assert out["n"] == 5
    again = layer_sql(spark, layers, "gold", "SELECT count(*) AS n FROM {{ table }}").first()
    assert again["n"] == 2
    with pytest.raises(UnknownLayer):
        layer_sql(spark, layers, "platinum", "SELECT 1")


def test_layer_sql_on_every_layer(spark, scratch):
    """Odd elements, made up here, hide neither their neighbours nor the columns."""
    odd = ["null", "42", '{"id": "trunc']
    recs = spark.createDataFrame(rows_for([listing(0), *odd, listing(1)]), RECORDS_SCHEMA)
    L.land_loads(spark, recs, spark.createDataFrame(meta_for(5), META_SCHEMA), f"{scratch}/bronze")
    L.write_silver(L.silver_locations(recs, DAY, T), f"{scratch}/silver")
    L.write_gold(L.gold_locations(L.read_silver(spark, f"{scratch}/silver"), T), f"{scratch}/gold")
    layers = {"bronze": (f"{scratch}/bronze", "landed"), "silver": (f"{scratch}/silver", "parquet"), "gold": (f"{scratch}/gold", "parquet")}
    for layer in ("Bronze", "silver"):
        assert {r["id"] for r in layer_sql(spark, layers, layer, "SELECT id FROM {{table}}").collect()} == {"id-0", "id-1"}
    assert layer_sql(spark, layers, "GOLD", "SELECT breweries_count FROM {{table}}").first()[0] == 2


def test_refresh_without_totals_gives_an_empty_gold_table(spark, scratch):
    recs = spark.createDataFrame(rows_for([listing(0)]), RECORDS_SCHEMA)
    meta = spark.createDataFrame(meta_for(None), META_SCHEMA)
    assert L.full_refresh(spark, recs, meta, DAY, T, scratch).count() == 0
    assert [tuple(r) for r in L.gated_promotion(spark, recs, meta, f"{scratch}/replay").collect()] == [("s1", DAY, 1, False)]
