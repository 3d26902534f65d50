"""Recommend titles that share most of their voters with a title.

An account that votes for hundreds of titles links them all with each other.  Its pairs are
never written out: titles that share only such accounts are alike in all but the size of
their audience, so the few smallest audiences of each kind are all that can be recommended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stratalake.session import read_input

TOP = 10
#: Accounts with votes for more titles than this do not pair their titles one by one.
MANY_TITLES = 200


def _first(rows: DataFrame, count: int, by: str, *order: Column | str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("position", place).where(F.col("position") <= count)


def title_recommendations(movies: DataFrame, top: int = TOP, many_titles: int = MANY_TITLES) -> DataFrame:
    """title, position, recommended_title, shared_voters and similarity, ``top`` rows a title at most.

    similarity is the share of the voters of either title that voted for both.  Ties go to the
    first title by code points.  Votes without a user or a title do not count, and repeated
    ones count once.  Titles that share no voter are not recommended.
    """
    votes = movies.select("user_id", F.trim("title").alias("title")).where(F.col("user_id").isNotNull() & (F.col("title") != "")).distinct()
    busy = votes.groupBy("user_id").count().where(F.col("count") > many_titles).select("user_id", F.lit(True).alias("busy"))
    votes = votes.join(busy, "user_id", "left")
    titles = votes.groupBy("title").agg(F.count(F.lit(1)).alias("voters"), F.array_sort(F.collect_set(F.when(F.col("busy"), F.col("user_id")))).alias("busy_voters"))
    few = votes.where(F.col("busy").isNull()).select("user_id", "title")
    other = few.withColumnRenamed("title", "recommended_title")
    pairs = few.join(other, "user_id").where(F.col("title") != F.col("recommended_title")).groupBy("title", "recommended_title").agg(F.count(F.lit(1)).alias("others"))

    # One more than can be recommended, as a title does not recommend itself.
    smallest = _first(titles.where(F.size("busy_voters") > 0), top + 1, "busy_voters", "voters", "title").select(
        "busy_voters", F.col("title").alias("recommended_title"))
    kinds = titles.select("busy_voters").distinct().select(F.col("busy_voters").alias("kind"), F.explode("busy_voters").alias("user_id"))
    meeting = kinds.join(kinds.withColumnRenamed("kind", "busy_voters"), "user_id").select("kind", "busy_voters").distinct()
    through_busy = (titles.select("title", F.col("busy_voters").alias("kind")).join(meeting, "kind").join(smallest, "busy_voters")
                    .where(F.col("title") != F.col("recommended_title")).select("title", "recommended_title", F.lit(0).cast("bigint").alias("others")))

    found = pairs.unionByName(through_busy).groupBy("title", "recommended_title").agg(F.max("others").alias("others"))
    found = found.join(titles, "title").join(titles.select(F.col("title").alias("recommended_title"), F.col("voters").alias("their_voters"),
                                                           F.col("busy_voters").alias("their_busy")), "recommended_title")
    shared = F.col("others") + F.size(F.array_intersect("busy_voters", "their_busy"))
    found = found.select("title", "recommended_title", shared.alias("shared_voters"), (shared / (F.col("voters") + F.col("their_voters") - shared)).alias("similarity"))
    return _first(found, top, "title", F.desc("similarity"), "recommended_title").select("title", "position", "recommended_title", "shared_voters", "similarity")


def run_title_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten recommendations for each title of the delivered votes."""
    return title_recommendations(read_input(spark, tables_dir, "movies"))
