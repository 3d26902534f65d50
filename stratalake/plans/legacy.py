"""Legacy subscriber chain: JSON-lines landing -> bronze with lineage -> two wide
silver joins -> two date-partitioned gold marts.

Bronze keeps every delivered row with eight lineage columns.  Silver builds
one block per entity (projected, renamed, deduplicated) and inner-joins the
blocks on user id, so a user with m subscriptions and n cards gives m x n
subscriber rows.  Gold selects the mart columns and adds time-to-process.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratalake.functions.jsonfields import first_json_name, release_year
from stratalake.functions.numeric import lenient_double
from stratalake.functions.text import join_text_parts
from stratalake.functions.timefn import elapsed_seconds, utc_date
from stratalake.operators.repeated_text import restore_texts, text_digest
from stratalake.query.layers import sql_over_view
from stratalake.functions.plan_rules import register_plan_functions
from stratalake.sinks.tables import overwrite_table, write_dated_mart
from stratalake.sources.files import folder_bytes

ENTITIES = ("users", "subscriptions", "credit_cards", "movies")
LINEAGE = ("ingestion_time", "source_system", "user_name", "ingestion_type",
           "base_format", "file_size", "rows_written", "schema")


# --------------------------------------------------------------------------- bronze

def read_landing_entity(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-lines landing files read with an inferred schema."""
    return spark.read.json(folder)


def add_lineage(df: DataFrame, ingestion_time: dt.datetime, user_name: str,
                file_size: int, rows_written: int, source_system: str = "local") -> DataFrame:
    """Append the eight lineage columns; ``schema`` is the schema before them."""
    return df.withColumns({
        "ingestion_time": F.lit(ingestion_time).cast("timestamp"),
        "source_system": F.lit(source_system),
        "user_name": F.lit(user_name),
        "ingestion_type": F.lit("spark"),
        "base_format": F.lit("json"),
        "file_size": F.lit(file_size).cast("bigint"),
        "rows_written": F.lit(rows_written).cast("bigint"),
        "schema": F.lit(df.schema.json()),
    })


def bronze_entity(spark: SparkSession, folder: str, out_path: str,
                  ingestion_time: dt.datetime, user_name: str) -> dict:
    """Land one entity's JSON-lines folder as a bronze table (replacing it).

    The two counts are scalars computed before the write: the bytes of the
    entity's own folder and its row count.  The parsed rows are kept for the
    write, so the JSON is parsed once after schema inference.
    """
    raw = read_landing_entity(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    size = folder_bytes(spark, folder)
    rows = raw.count()
    bronze = add_lineage(raw, ingestion_time, user_name, size, rows)
    overwrite_table(bronze, out_path)
    raw.unpersist()
    return {"ingestion_time": ingestion_time, "source_system": "local", "user_name": user_name,
            "ingestion_type": "spark", "base_format": "json", "file_size": size,
            "rows_written": rows, "schema": raw.schema.json()}


def bronze_entities(spark: SparkSession, landing_root: str, bronze_root: str,
                    ingestion_time: dt.datetime, user_name: str,
                    entities: tuple[str, ...] = ENTITIES) -> DataFrame:
    """Bronze table per entity; returns one summary row per entity with its lineage."""
    summary = []
    for entity in entities:
        info = bronze_entity(spark, f"{landing_root}/{entity}", f"{bronze_root}/{entity}",
                             ingestion_time, user_name)
        summary.append({"entity": entity, **info})
    schema = ("entity string, ingestion_time timestamp, source_system string, user_name string, "
              "ingestion_type string, base_format string, file_size bigint, rows_written bigint, "
              "schema string")
    return spark.createDataFrame([tuple(r[c] for c in ["entity", *LINEAGE]) for r in summary], schema)


def read_bronze(spark: SparkSession, bronze_root: str, entity: str) -> DataFrame:
    return spark.read.parquet(f"{bronze_root}/{entity}")


# --------------------------------------------------------------------------- silver blocks

def _lineage(prefix: str) -> list:
    """Prefixed lineage; the schema, a long text that all rows of an ingestion share, as its digest."""
    return [(text_digest(c) if c == "schema" else F.col(c)).alias(f"{prefix}{c}") for c in LINEAGE]


def user_block(users: DataFrame) -> DataFrame:
    """user_id, full name, full address, job and prefixed lineage; distinct rows."""
    return users.select(
        F.col("user_id"),
        join_text_parts(" ", "first_name", "last_name").alias("user_complete_name"),
        join_text_parts(", ", "address.street_address", "address.city", "address.state",
                        "address.zip_code", "address.country").alias("user_complete_address"),
        F.col("employment.title").alias("user_job"),
        *_lineage("user_"),
    ).distinct()


SUBSCRIPTION_SQL = """
SELECT DISTINCT
  user_id AS subscription_user_id,
  plan AS subscription_plan,
  fn_subscription_price(plan) AS subscription_price,
  status AS subscription_status,
  fn_subscription_importance(plan) AS subscription_importance,
  dt_current_timestamp AS subscription_event_time
FROM {view}
"""


def subscription_block(spark: SparkSession, subscriptions: DataFrame) -> DataFrame:
    """Plan, price, status, importance and delivery time per subscription; distinct rows.

    Written as SQL over a view with the SQL-callable plan rules, which Spark
    inlines as native expressions.
    """
    register_plan_functions(spark)
    return sql_over_view(spark, subscriptions, "bronze_subscriptions", SUBSCRIPTION_SQL)


def card_block(cards: DataFrame) -> DataFrame:
    return cards.select(
        F.col("user_id").alias("credit_card_user_id"),
        F.col("credit_card_number"),
        F.col("credit_card_expiry_date"),
        F.col("credit_card_type"),
        F.col("dt_current_timestamp").alias("credit_card_event_time"),
        *_lineage("credit_card_"),
    ).distinct()


def movie_block(movies: DataFrame) -> DataFrame:
    """Vote columns with lenient popularity, release year text and first genre; distinct rows."""
    return movies.select(
        F.col("user_id").alias("movies_user_id"),
        F.col("adult").cast("boolean").alias("movies_adult"),
        F.col("title").alias("movies_title"),
        lenient_double("popularity").alias("movies_popularity"),
        F.col("vote_average").cast("double").alias("movies_vote_average"),
        F.col("vote_count").cast("double").alias("movies_vote_count"),
        release_year("release_date").alias("movies_release_date"),
        first_json_name("genres").alias("movies_genres_name"),
        F.col("dt_current_timestamp").alias("movies_event_time"),
        *_lineage("movies_"),
    ).distinct()


# --------------------------------------------------------------------------- silver joins

def silver_subscribers(spark: SparkSession, users: DataFrame, subscriptions: DataFrame,
                       cards: DataFrame, processing_time: dt.datetime) -> DataFrame:
    """Users x their subscriptions x their cards (inner joins on user id)."""
    u = user_block(users)
    s = subscription_block(spark, subscriptions)
    c = card_block(cards)
    joined = (u.join(s, u["user_id"] == s["subscription_user_id"], "inner")
               .join(c, u["user_id"] == c["credit_card_user_id"], "inner"))
    joined = restore_texts(restore_texts(joined, users, {"user_schema": "schema"}), cards, {"credit_card_schema": "schema"})
    return joined.withColumn("processing_time", F.lit(processing_time).cast("timestamp"))


def silver_voters(users: DataFrame, movies: DataFrame, processing_time: dt.datetime) -> DataFrame:
    """Users x their movie votes (inner join on user id; NULL ids never match)."""
    u = user_block(users)
    m = movie_block(movies)
    # A join keeps the right side's rows of one user in memory: few of users, but maybe millions of votes.
    joined = m.join(u, u["user_id"] == m["movies_user_id"], "inner").select(*u.columns, *m.columns)
    joined = restore_texts(restore_texts(joined, users, {"user_schema": "schema"}), movies, {"movies_schema": "schema"})
    return joined.withColumn("processing_time", F.lit(processing_time).cast("timestamp"))


# --------------------------------------------------------------------------- gold marts

def _delivery(delivery_time: dt.datetime):
    t = F.lit(delivery_time).cast("timestamp")
    return [elapsed_seconds(t, "user_ingestion_time").cast("bigint").alias("time_to_process"),
            t.alias("event_time"), utc_date(t).alias("date")]


def gold_subscribers(silver: DataFrame, delivery_time: dt.datetime) -> DataFrame:
    """Subscriber mart: one row per silver row, no deduplication."""
    return silver.select(
        F.col("user_id").alias("id"),
        F.col("user_complete_name").alias("name"),
        F.col("user_complete_address").alias("address"),
        F.col("subscription_plan").alias("plan"),
        F.col("subscription_importance").alias("importance"),
        F.col("subscription_status").alias("status"),
        F.col("credit_card_type").alias("card"),
        *_delivery(delivery_time))


def gold_voters(silver: DataFrame, delivery_time: dt.datetime) -> DataFrame:
    """Voter mart: one row per silver row, no deduplication."""
    return silver.select(
        F.col("user_id").alias("id"),
        F.col("user_complete_name").alias("name"),
        F.col("movies_title").alias("title"),
        F.col("movies_popularity").alias("popularity"),
        F.col("movies_vote_average").alias("average"),
        F.col("movies_vote_count").alias("count"),
        F.col("movies_release_date").alias("release"),
        F.col("movies_genres_name").alias("genre"),
        *_delivery(delivery_time))


def write_mart(mart: DataFrame, path: str) -> None:
    """Replace a mart, partitioned by the date of its event time."""
    write_dated_mart(mart.drop("date"), path)


def read_mart(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


SUBSCRIBER_MART_COLUMNS = ["id", "name", "address", "plan", "importance", "status", "card",
                           "time_to_process", "event_time", "date"]
VOTER_MART_COLUMNS = ["id", "name", "title", "popularity", "average", "count", "release", "genre",
                      "time_to_process", "event_time", "date"]


# --------------------------------------------------------------------------- reports on the chain

def mart_importance_by_card(mart: DataFrame) -> DataFrame:
    """Mart rows and distinct users per (importance, card)."""
    return mart.groupBy("importance", "card").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("users"))


def subscriber_card_fanout(spark: SparkSession, users: DataFrame, subscriptions: DataFrame,
                           cards: DataFrame) -> DataFrame:
    """Per user: distinct rows of each block and the product the join produces.

    Each block is counted per user before joining, so the join sees one row per
    user and side instead of the m x n product.
    """
    u = user_block(users).groupBy("user_id").agg(F.count(F.lit(1)).alias("users"))
    s = (subscription_block(spark, subscriptions)
         .groupBy(F.col("subscription_user_id").alias("user_id")).agg(F.count(F.lit(1)).alias("subscriptions")))
    c = (card_block(cards)
         .groupBy(F.col("credit_card_user_id").alias("user_id")).agg(F.count(F.lit(1)).alias("cards")))
    joined = u.join(s, "user_id").join(c, "user_id")
    return joined.withColumn("silver_rows", F.col("users") * F.col("subscriptions") * F.col("cards"))


# --------------------------------------------------------------------------- whole chain

def legacy_refresh(spark: SparkSession, landing_root: str, base: str,
                   ingestion_time: dt.datetime, processing_time: dt.datetime,
                   delivery_time: dt.datetime, user_name: str) -> DataFrame:
    """Landing files -> four bronze tables -> two silver tables -> two dated marts.

    Each stage reads what the previous stage wrote and replaces its own
    tables, so a rerun replaces every table.  Returns rows and date
    partitions per mart.
    """
    bronze_root = f"{base}/bronze"
    bronze_entities(spark, landing_root, bronze_root, ingestion_time, user_name)
    users = read_bronze(spark, bronze_root, "users")
    subs = silver_subscribers(spark, users, read_bronze(spark, bronze_root, "subscriptions"),
                              read_bronze(spark, bronze_root, "credit_cards"), processing_time)
    overwrite_table(subs, f"{base}/silver/subscribers")
    voters = silver_voters(users, read_bronze(spark, bronze_root, "movies"), processing_time)
    overwrite_table(voters, f"{base}/silver/voters")
    write_mart(gold_subscribers(spark.read.parquet(f"{base}/silver/subscribers"), delivery_time),
               f"{base}/gold/subscribers")
    write_mart(gold_voters(spark.read.parquet(f"{base}/silver/voters"), delivery_time),
               f"{base}/gold/voters")
    marts = []
    for mart in ("subscribers", "voters"):
        df = spark.read.parquet(f"{base}/gold/{mart}")
        marts.append(df.agg(F.lit(mart).alias("mart"), F.count(F.lit(1)).alias("rows"),
                            F.countDistinct("date").alias("dates")))
    return marts[0].unionByName(marts[1])
