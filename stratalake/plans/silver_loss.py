"""Count what the silver tables would drop, blank or price at zero, before they are built."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stratalake.functions.jsonfields import first_json_name
from stratalake.functions.numeric import lenient_double
from stratalake.functions.plan_rules import plan_price
from stratalake.session import read_input


def _losses(rows: DataFrame, entity: str, own: dict[str, Column], unmatched: dict[str, list[DataFrame]]) -> DataFrame:
    """One row per problem: those seen in a row itself, and users missing from any of the given tables.

    Rows are counted per user before their users are looked up, so an account that holds a
    large share of the rows is looked up once.
    """
    flags = [F.count_if(problem).alias(name) for name, problem in own.items()]
    users = rows.distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"), *flags)
    for name, tables in unmatched.items():
        known = tables[0].select("user_id").distinct()
        for table in tables[1:]:
            known = known.join(table.select("user_id"), "user_id", "left_semi")
        users = users.join(known.withColumn("_known", F.lit(True)), "user_id", "left") \
            .withColumn(name, F.when(F.col("_known").isNull(), F.col("rows")).otherwise(0)).drop("_known")
    problems = [*own, *unmatched]
    totals = users.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", *problems)])
    each = F.explode(F.array(*[F.struct(F.lit(p).alias("problem"), F.col(p).alias("affected")) for p in problems]))
    return totals.select("rows", each.alias("found")).select(F.lit(entity).alias("entity"), "found.problem", "rows", "found.affected")


def silver_loss_report(users: DataFrame, subscriptions: DataFrame, cards: DataFrame, movies: DataFrame) -> DataFrame:
    """entity, problem, rows (distinct rows of the entity) and affected, also where nothing is affected.

    A row can have several problems and counts in each.  A row without a user id has no user.
    """
    unknown = {"unknown_user": [users]}
    unpriced = F.col("plan").isNull() | ((F.col("plan") != "Free Trial") & (plan_price("plan") == 0))
    lost = {"popularity_lost": F.col("popularity").isNotNull() & lenient_double("popularity").isNull(),
            "genre_lost": F.col("genres").isNotNull() & first_json_name("genres").isNull()}
    return (_losses(users, "users", {}, {"not_subscriber": [subscriptions, cards], "not_voter": [movies]})
            .unionByName(_losses(subscriptions, "subscriptions", {"unknown_plan": unpriced}, unknown))
            .unionByName(_losses(cards, "credit_cards", {}, unknown))
            .unionByName(_losses(movies, "movies", lost, unknown)))


def run_silver_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would go missing without notice between the delivered tables and silver?"""
    return silver_loss_report(*[read_input(spark, tables_dir, t) for t in ("users", "subscriptions", "credit_cards", "movies")])
