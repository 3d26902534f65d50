"""Reports over the delivered legacy tables: plans, votes, profiles and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stratalake.functions.jsonfields import first_json_name, release_year
from stratalake.functions.numeric import lenient_double
from stratalake.functions.plan_rules import plan_importance, plan_price, register_plan_functions
from stratalake.functions.text import join_text_parts
from stratalake.operators import latest as LT
from stratalake.operators.graph import connected_components
from stratalake.query.layers import sql_over_view
from stratalake.session import read_input, run_dir
from stratalake.sinks.tables import merged_deliveries, read_version, write_version


# --------------------------------------------------------------------------- subscriptions

def plan_mix_by_status(subscriptions: DataFrame) -> DataFrame:
    """Distinct subscriptions per (plan, status) with price, importance and revenue."""
    counts = subscriptions.distinct().groupBy("plan", "status").agg(
        F.count(F.lit(1)).alias("subscriptions"))
    price = plan_price("plan")
    return counts.select(
        "plan", "status", plan_importance("plan").alias("importance"), price.alias("price"),
        "subscriptions",
        (price * F.col("subscriptions")).cast("decimal(24,2)").alias("revenue"))


PLAN_RULES_SQL = """
SELECT plan,
       fn_subscription_price(plan) AS price,
       fn_subscription_importance(plan) AS importance
FROM (SELECT DISTINCT plan FROM {view})
"""


def plan_price_importance(spark: SparkSession, subscriptions: DataFrame) -> DataFrame:
    """Price and importance of every distinct delivered plan, through the SQL functions."""
    register_plan_functions(spark)
    return sql_over_view(spark, subscriptions.select("plan"), "delivered_plans", PLAN_RULES_SQL)


def current_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Reduced table of each user's current subscription (latest delivery, then highest id)."""
    return LT.latest_per_key(subscriptions, "user_id", ["dt_current_timestamp", "id"],
                             ["plan", "status"])


def current_subscription_per_user(spark: SparkSession, subscriptions: DataFrame, base: str) -> DataFrame:
    """Upsert the current subscription per user into a table, then count users per plan and status."""
    path = f"{base}/current_subscriptions"
    merged = LT.merge_latest(read_version(spark, path), current_subscriptions(subscriptions), "user_id")
    current = LT.latest_view(write_version(spark, merged, path), "user_id")
    return current.groupBy("plan", "status").agg(F.count(F.lit(1)).alias("users"))


def daily_revenue_movement(subscriptions: DataFrame) -> DataFrame:
    """day, subscribers, revenue, gained and lost for every day from the first to the last delivery.

    A user brings the plan's price while the latest subscription is active, else nothing.
    Only days on which a user's subscription was delivered can change what the user brings, so
    changes are added up per day and then over the days, whose number does not grow with the users.
    """
    day = F.substring("dt_current_timestamp", 1, 10).cast("date")
    latest = subscriptions.groupBy("user_id", day.alias("day")).agg(
        F.max_by(F.struct("plan", "status"), F.struct("dt_current_timestamp", "id")).alias("held"))
    active = F.coalesce(F.col("held.status") == "Active", F.lit(False))
    brings = latest.select("user_id", "day", active.cast("int").alias("active"),
                           F.when(active, plan_price("held.plan")).otherwise(F.lit(0).cast("decimal(4,2)")).alias("price"))
    earlier = Window.partitionBy("user_id").orderBy("day")
    moved = brings.select("day", *[(F.col(c) - F.coalesce(F.lag(c).over(earlier), F.lit(0))).alias(c) for c in ("active", "price")])
    zero = F.lit(0).cast("decimal(24,2)")
    changes = moved.groupBy("day").agg(F.sum("active").alias("joined"), F.sum(F.greatest("price", zero)).alias("gained"),
                                       F.sum(F.greatest(-F.col("price"), zero)).alias("lost"))
    span = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(changes, "day", "left").fillna(0)
    so_far = Window.orderBy("day")
    return days.select("day", F.sum("joined").over(so_far).alias("subscribers"),
                       F.sum(F.col("gained") - F.col("lost")).over(so_far).cast("decimal(24,2)").alias("revenue"),
                       F.col("gained").cast("decimal(24,2)").alias("gained"), F.col("lost").cast("decimal(24,2)").alias("lost"))


def payments_at_risk(subscriptions: DataFrame, cards: DataFrame) -> DataFrame:
    """Users who pay an active subscription by credit card and have no card left that is valid.

    The billing date is the day of the latest subscription delivery.  An expiry date that is
    missing or no YYYY-MM-DD date counts as expired.  ``cards`` counts a user's card numbers.
    """
    latest = subscriptions.agg(F.max("dt_current_timestamp")).first()[0]
    billing = F.substring(F.lit(latest), 1, 10).cast("date")
    current = LT.latest_view(LT.latest_per_key(subscriptions, "user_id", ["dt_current_timestamp", "id"], ["plan", "status", "payment_method"]), "user_id")
    paying = current.where((F.col("status") == "Active") & (F.col("payment_method") == "Credit card"))
    expiry = F.when(F.rlike("credit_card_expiry_date", F.lit(r"^\d{4}-\d{2}-\d{2}$")), F.col("credit_card_expiry_date").try_cast("date"))
    held = cards.groupBy("user_id").agg(F.countDistinct("credit_card_number").alias("cards"), F.max(expiry).alias("last_expiry"))
    at_risk = paying.join(held, "user_id", "left").where(F.col("last_expiry").isNull() | (F.col("last_expiry") < billing))
    return at_risk.select("user_id", "plan", plan_price("plan").alias("price"), F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"), "last_expiry")


# --------------------------------------------------------------------------- users

def profile_values() -> list:
    """Profile columns kept per user."""
    return [
        F.col("uid"),
        join_text_parts(" ", "first_name", "last_name").alias("full_name"),
        F.col("email"),
        F.col("address.city").alias("city"),
        F.col("address.country").alias("country"),
        F.col("employment.title").alias("job"),
        F.col("dt_current_timestamp"),
    ]


def user_profiles_batch(users: DataFrame) -> DataFrame:
    """Reduced per-user profile: latest delivery wins, ties to the greatest uid."""
    return LT.latest_per_key(users, "user_id", ["dt_current_timestamp", "uid"], profile_values(),
                             count_as="deliveries")


def delivery_name(users: DataFrame) -> str:
    """Name of a delivery by its rows, the same in whatever order they come."""
    digest = F.xxhash64("user_id", *profile_values()).cast("decimal(38,0)")
    rows, total = users.agg(F.count(F.lit(1)), F.sum(digest)).first()
    return f"{rows}-{total or 0}"


def latest_user_profiles(spark: SparkSession, users: DataFrame, base: str, delivery: str | None = None) -> DataFrame:
    """Upsert a delivery into the current users table keyed by user_id and return the table.

    A delivery that was merged before changes nothing.  It is known by its name, or by its
    rows if it has none.
    """
    path, delivery = f"{base}/current_users", delivery or delivery_name(users)
    current = read_version(spark, path)
    if current is None or merged_deliveries(spark, path).where(F.col("delivery") == delivery).isEmpty():
        merged = LT.merge_latest(current, user_profiles_batch(users), "user_id", count_as="deliveries")
        current = write_version(spark, merged, path, delivery)
    return LT.latest_view(current, "user_id", "deliveries")


# --------------------------------------------------------------------------- votes

def votes_with_genre(movies: DataFrame) -> DataFrame:
    """Distinct movie rows with the first listed genre."""
    return movies.distinct().withColumn("genre", first_json_name("genres"))


def genre_vote_summary(movies: DataFrame) -> DataFrame:
    return votes_with_genre(movies).groupBy("genre").agg(
        F.count(F.lit(1)).alias("votes"),
        F.avg("vote_average").alias("avg_vote"),
        F.sum("vote_count").alias("vote_count_sum"))


def release_year_distribution(movies: DataFrame) -> DataFrame:
    return (movies.distinct().select(release_year("release_date").alias("release"))
            .groupBy("release").agg(F.count(F.lit(1)).alias("votes")))


def user_vote_activity(movies: DataFrame) -> DataFrame:
    """Per account: votes, distinct titles, first and last vote time.

    The distinct-title count is planned as an aggregation on (user, title)
    first, so the account holding a tenth of all votes is spread out.
    """
    votes = movies.distinct().where(F.col("user_id").isNotNull())
    return votes.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("votes"),
        F.countDistinct("title").alias("titles"),
        F.min("dt_current_timestamp").alias("first_vote"),
        F.max("dt_current_timestamp").alias("last_vote"))


def votes_by_user_country(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Votes per voter country and first genre, joined to each user's current profile.

    Votes are first counted per (user, genre), so the join sees at most one
    row per user and genre even for the account casting a tenth of all votes.
    """
    profiles = LT.latest_view(
        LT.latest_per_key(users, "user_id", ["dt_current_timestamp", "uid"],
                          [F.col("address.country").alias("country")]), "user_id")
    per_user = (votes_with_genre(movies).where(F.col("user_id").isNotNull())
                .groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("_n")))
    joined = per_user.join(profiles, "user_id")
    return joined.groupBy("country", "genre").agg(F.sum("_n").cast("bigint").alias("votes"))


def approx_popularity_quantiles(movies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of popularity per first genre.

    ``percentile_approx`` returns values present in the group, with rank error
    at most n / accuracy.
    """
    votes = votes_with_genre(movies).withColumn("pop", lenient_double("popularity"))
    q = votes.where(F.col("pop").isNotNull()).groupBy("genre").agg(
        F.percentile_approx("pop", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("genre", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_voters(movies: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts casting at least ``share`` of all votes (rows with a user id, repeats kept).

    Counts are exact: a grouped count combines map-side, so even the hottest
    account costs one partial count per task.  The total is one scalar.
    """
    votes = movies.where(F.col("user_id").isNotNull()).select("user_id")
    total = votes.count()
    per_user = votes.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_user.where(F.col("_n") >= F.lit(share * total))
            .select("user_id", F.col("_n").cast("double").alias("votes_estimate")))


# --------------------------------------------------------------------------- links

def orphan_entity_rows(users: DataFrame, entities: dict[str, DataFrame]) -> DataFrame:
    """Rows whose user_id is NULL or matches no delivered user, per entity.

    A left anti join keeps NULL keys (they never match), exactly the rows the
    chain's inner joins drop.
    """
    known = users.select("user_id").distinct()
    parts = [df.select("id", "user_id").join(known, "user_id", "left_anti")
             .select(F.lit(name).alias("entity"), "id", "user_id")
             for name, df in entities.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def shared_card_user_groups(cards: DataFrame) -> DataFrame:
    """Users linked, directly or transitively, by sharing a card number.

    Each card number links its users to the card's smallest user (a star, not
    all pairs), then connected components merge the stars.
    """
    holders = cards.where(F.col("credit_card_number").isNotNull()) \
        .select("credit_card_number", "user_id").distinct()
    first = holders.groupBy("credit_card_number").agg(F.min("user_id").alias("_first"))
    edges = holders.join(first, "credit_card_number") \
        .select(F.col("user_id").alias("src"), F.col("_first").alias("dst"))
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (components.join(sizes, "component")
            .select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size"))


# --------------------------------------------------------------------------- jobs

def run_payments_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom should billing ask for a new card, and how much is at stake?"""
    return payments_at_risk(read_input(spark, tables_dir, "subscriptions"), read_input(spark, tables_dir, "credit_cards"))


def run_daily_revenue_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How does monthly revenue move from day to day, and do gains or losses drive it?"""
    return daily_revenue_movement(read_input(spark, tables_dir, "subscriptions"))


def run_plan_mix_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_mix_by_status(read_input(spark, tables_dir, "subscriptions"))


def run_plan_price_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_price_importance(spark, read_input(spark, tables_dir, "subscriptions"))


def run_current_subscription_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_subscription_per_user(spark, read_input(spark, tables_dir, "subscriptions"),
                                         run_dir(spark, "current_subscription_per_user"))


def run_latest_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_user_profiles(spark, read_input(spark, tables_dir, "users"),
                                run_dir(spark, "latest_user_profiles"))


def run_genre_vote_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_vote_summary(read_input(spark, tables_dir, "movies"))


def run_release_year_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release_year_distribution(read_input(spark, tables_dir, "movies"))


def run_user_vote_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_vote_activity(read_input(spark, tables_dir, "movies"))


def run_votes_by_user_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return votes_by_user_country(read_input(spark, tables_dir, "users"), read_input(spark, tables_dir, "movies"))


def run_approx_popularity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_popularity_quantiles(read_input(spark, tables_dir, "movies"))


def run_approx_top_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_voters(read_input(spark, tables_dir, "movies"))


def run_orphan_entity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_entity_rows(read_input(spark, tables_dir, "users"), {
        name: read_input(spark, tables_dir, name) for name in ("subscriptions", "credit_cards", "movies")})


def run_shared_card_user_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_card_user_groups(read_input(spark, tables_dir, "credit_cards"))
