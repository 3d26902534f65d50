import itertools
import math
import random

from pyspark.sql import functions as F

from stratalake.plans import erasure, nearest_breweries, title_recommendations
from stratalake.plans.erasure import USER_TABLES, erase_users


def distance(a, b):
    (p, q), (r, s) = ((math.radians(a[1]), math.radians(a[2])), (math.radians(b[1]), math.radians(b[2])))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def test_nearest_places_are_those_of_all_pairs(spark, scratch):
    rng = random.Random(3)
    places = [(f"b{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    places += [(f"c{i}", 48 + rng.gauss(0, 0.01), 11 + rng.gauss(0, 0.01)) for i in range(60)]
    places += [("pole", 90.0, 5.0), ("near pole", 89.9, -170.0), ("east", 10.0, 179.99), ("west", 10.0, -179.99), ("edge", 10.0, 180.0), ("edge 2", 10.0, -180.0),
               ("one", 48.0, 11.0), ("two", 48.0, 11.0), ("three", 48.0, 11.0), ("b1", 48.0, 11.0), ("b2", 48.0001, 11.0), ("b2", 48.0002, 11.0), ("south", -90.0, 1.0)]
    rows = spark.createDataFrame([(*p, 1) for p in places + places[:9]], "id string, latitude double, longitude double, x int")
    found = {(r["id"], r["latitude"], r["longitude"]): r for r in nearest_breweries.nearest_other(spark, rows, scratch).collect()}
    assert len(found) == len(set(places))
    for place in places:
        row = found[place]
        assert math.isclose(row["distance_km"], min(distance(place, p) for p in places if p[0] != place[0]), rel_tol=1e-9, abs_tol=1e-6)
        assert any(p[0] == row["nearest_id"] != place[0] and math.isclose(distance(place, p), row["distance_km"], rel_tol=1e-9, abs_tol=1e-6) for p in places)


def test_one_id_alone_has_no_neighbour(spark, scratch):
    rows = spark.createDataFrame([("a", 1.0, 2.0), ("a", -50.0, 2.0)], "id string, latitude double, longitude double")
    assert nearest_breweries.nearest_other(spark, rows, f"{scratch}/a").count() == 0
    assert nearest_breweries.nearest_other(spark, rows.limit(0), f"{scratch}/b").count() == 0


def test_recommendations_are_those_of_all_pairs(spark):
    rng = random.Random(5)
    titles = [f"t{i:02}" for i in range(40)] + ["É", "日本", "T01"]
    votes = [(u, t) for u in range(60) for t in rng.sample(titles, rng.randint(0, 4))]
    votes += [(u, t) for u, share in ((100, 0.9), (101, 0.5), (102, 0.3)) for t in titles if rng.random() < share]
    votes += [(None, "t01"), (7, None), (7, "  "), (8, " t02 "), (100, " t03"), (500, "alone")] + votes[:20]
    rows = spark.createDataFrame([(*v, 1) for v in votes], "user_id long, title string, voters int").repartition(3)
    audience = {}
    for user, title in votes:
        if user is not None and title and title.strip(" "):
            audience.setdefault(title.strip(" "), set()).add(user)
    expected = set()
    for title, own in audience.items():
        rated = sorted((-len(own & a) / len(own | a), t, len(own & a)) for t, a in audience.items() if t != title and own & a)
        expected |= {(title, i + 1, t, n, -s) for i, (s, t, n) in enumerate(rated[:10])}
    for many in (1000, 10, 0):          # none, some and all accounts vote for many titles
        assert set(map(tuple, title_recommendations.title_recommendations(rows, many_titles=many).collect())) == expected


def write_tables(spark, base):
    rows = spark.createDataFrame([(u, u, f"made-up {i}") for i, u in enumerate([1, 1, 2, 3, None, 4, 2])], "user_id long, id long, name string")
    for layer, name, user, partition in USER_TABLES:
        table = rows.select(user, "name", F.lit("2026-11-09").cast("date").alias("date"))
        (table.write.partitionBy(partition) if partition else table.write).parquet(f"{base}/{layer}/{name}")
    return spark.createDataFrame([(1,), (3,), (3,), (9,), (None,)], "user_id long")


def names_left(spark, base):
    return {(layer, name): sorted(r["name"] for r in spark.read.parquet(f"{base}/{layer}/{name}").collect()) for layer, name, *_ in USER_TABLES}


def test_erased_users_leave_no_row_and_no_file(spark, scratch):
    listed = write_tables(spark, scratch)
    assert {tuple(r)[2:] for r in erase_users(spark, listed, scratch).collect()} == {(7, 3, 4)}
    assert set(map(tuple, names_left(spark, scratch).values())) == {("made-up 2", "made-up 4", "made-up 5", "made-up 6")}
    stored = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").option("mergeSchema", "true").parquet(scratch)
    assert stored.where(F.col("name").isin("made-up 0", "made-up 1", "made-up 3")).count() == 0
    assert {tuple(r)[2:] for r in erase_users(spark, listed, scratch).collect()} == {(4, 0, 4)}


def test_a_stop_midway_is_made_good(spark, scratch, monkeypatch):
    listed = write_tables(spark, scratch)
    calls = itertools.count()
    replace = erasure._replace

    def stopping(spark, kept, path, partition):
        if next(calls) == 4:            # the table is gone and its replacement not yet written
            spark.read.parquet(path).limit(0).write.mode("overwrite").parquet(path)
            raise RuntimeError("stopped")
        replace(spark, kept, path, partition)

    monkeypatch.setattr(erasure, "_replace", stopping)
    try:
        erase_users(spark, listed, scratch)
        raise AssertionError("not stopped")
    except RuntimeError:
        pass
    report = erase_users(spark, listed, scratch).collect()
    assert set(map(tuple, names_left(spark, scratch).values())) == {("made-up 2", "made-up 4", "made-up 5", "made-up 6")}
    assert {r["rows_before"] - r["rows_erased"] for r in report} == {4}


def test_erasing_keeps_schema_texts_out_of_the_join(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "b", None), (3, None, "y")], "user_id long, schema string, name string")
    left = erasure._without(rows, "user_id", spark.createDataFrame([(1,)], "_erased long"))
    assert left.schema == rows.schema
    assert sorted(map(str, left.collect())) == sorted(map(str, rows.where("user_id IS NULL OR user_id > 1").collect()))
    assert "sha2" in left._jdf.queryExecution().optimizedPlan().toString().split("Join LeftAnti")[1]
