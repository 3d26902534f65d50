import pytest

from stratalake.quality.catalog import publish_catalog


def test_catalog_counts_nulls_and_values(spark, scratch):
    many = spark.range(30_000).selectExpr("id % 20000 AS id", "IF(id % 3 = 0, NULL, 'a') AS text", "struct(IF(id % 2 = 0, 1, NULL) AS x) AS `a.b`")
    got = {(r["layer"], r["table_name"], r["column_name"]): tuple(r)[3:] for r in publish_catalog(
        spark, {("silver", "many"): many, ("gold", "many"): many.limit(0)}, f"{scratch}/catalog").collect()}
    assert got["silver", "many", "id"] == ("bigint", 30_000, 0, pytest.approx(20_000, rel=0.05))
    assert got["silver", "many", "text"] == ("string", 30_000, 10_000, 1.0)
    assert got["silver", "many", "a.b"] == ("struct<x:int>", 30_000, 0, 2.0)
    assert len(got) == 6 and got["gold", "many", "text"] == ("string", 0, 0, 0.0)
