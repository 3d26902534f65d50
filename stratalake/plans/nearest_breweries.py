"""Find the closest other brewery to each one, anywhere on the globe.

Places are points in space, on a sphere around the origin, so neither the poles nor the
180th meridian need care.  Space is cut into cubes.  Whatever lies within one cube's width of
a place lies in its cube or one of the 26 around it.  Places without a neighbour that near
go on to cubes eight times as wide.  They lie apart from each other, so few of them share a
wide cube, and no step pairs all places with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stratalake.plans.locations import clean_records, latest_load_date, records_of
from stratalake.session import read_input, run_dir

RADIUS_KM = 6371.0
#: Width of the first cubes in radii, about 250 m.
FIRST_WIDTH = 4e-5
WIDENING = 8
AXES = ("x", "y", "z")


def half_chord_squared(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Square of half the straight distance between two places on a sphere of radius 1."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))

    return half_sine(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half_sine(longitude, other_longitude)


def nearest_other(spark: SparkSession, places: DataFrame, work: str) -> DataFrame:
    """id, latitude, longitude, nearest_id and distance_km for every distinct row of ``places``.

    The closest place has another id; of several equally close ones it is any.  With fewer
    than two ids there are no rows.  Intermediate tables are written below ``work``.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    places = stored(places.select("id", "latitude", "longitude").distinct(), "places")
    # Two ids of a spot are enough: one of them differs from any third.
    spots = places.groupBy("latitude", "longitude").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    spots = stored(spots.withColumns({"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}), "spots")
    shared = F.col("first_id") != F.col("last_id")
    together = places.join(spots.where(shared), ["latitude", "longitude"]).select(
        "id", "latitude", "longitude", F.when(F.col("id") == F.col("first_id"), F.col("last_id")).otherwise(F.col("first_id")).alias("nearest_id"), F.lit(0.0).alias("distance_km"))
    found, waiting, width, step = [together], spots.where(~shared).select("latitude", "longitude", F.col("first_id").alias("id"), *AXES), FIRST_WIDTH, 0
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    while not waiting.isEmpty():
        cubes = {f"c{a}": F.floor(F.col(a) / width) for a in AXES}
        asking = waiting.withColumns(cubes)
        for cube in cubes:
            asking = asking.withColumn("_by", F.explode(around)).withColumn(cube, F.col(cube) + F.col("_by")).drop("_by")
        known = spots.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "first_id", "last_id", *AXES).withColumns(cubes).drop(*AXES)
        half = half_chord_squared(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
        other = F.when(F.col("first_id") != F.col("id"), F.col("first_id")).otherwise(F.col("last_id"))
        near = asking.join(known, list(cubes)).select("id", "latitude", "longitude", other.alias("nearest_id"), half.alias("half"))
        near = near.where((F.col("nearest_id") != F.col("id")) & (2 * F.sqrt("half") <= width))
        closest = stored(near.groupBy("id", "latitude", "longitude").agg(F.min(F.struct("half", "nearest_id")).alias("closest")), f"within-{step}")
        found.append(closest.select("id", "latitude", "longitude", "closest.nearest_id",
                                    (2 * RADIUS_KM * F.asin(F.least(F.sqrt("closest.half"), F.lit(1.0)))).alias("distance_km")))
        if width > 2:                   # the whole sphere was searched
            break
        waiting = stored(waiting.join(closest, ["id", "latitude", "longitude"], "left_anti"), f"waiting-{step}")
        width, step = width * WIDENING, step + 1
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def run_nearest_breweries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest competitor of every place that the latest load lists."""
    records = read_input(spark, tables_dir, "brewery_records")
    listed = clean_records(records_of(records, latest_load_date(records)))
    known = [F.col(c).isNotNull() & (F.col(c) != 0.0) for c in ("latitude", "longitude")]
    return nearest_other(spark, listed.where(F.col("id").isNotNull() & known[0] & known[1]), run_dir(spark, "nearest_breweries"))
