"""Legacy chain blocks, joins and marts on small made-up deliveries."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratalake.plans import legacy as L
from stratalake.plans.subscriber_reports import orphan_entity_rows, shared_card_user_groups

UTC = dt.timezone.utc
T1 = dt.datetime(2026, 11, 9, 6, 0, 0, 900000, tzinfo=UTC)
T3 = dt.datetime(2026, 11, 9, 8, 0, 0, 100000, tzinfo=UTC)

USERS_SCHEMA = ("user_id long, first_name string, last_name string, "
                "address struct<street_address:string,city:string,state:string,zip_code:string,country:string>, "
                "employment struct<title:string>, dt_current_timestamp string")


def _lineage(df, rows=1):
    return L.add_lineage(df, T1, "tester", 100, rows)


def test_subscriber_fanout_and_mart(spark):
    users = _lineage(spark.createDataFrame([
        (1, "Ana", None, ("1 Main", "Town", None, "00001", "Peber"), ("Chef",), "2026-10-01 00:00:00"),
        (2, None, None, None, None, "2026-10-01 00:00:00")], USERS_SCHEMA))
    subs = _lineage(spark.createDataFrame([
        (1, "Gold", "Active", "2026-10-02 00:00:00"), (1, "gold", "Idle", "2026-10-03 00:00:00"),
        (1, "Gold", "Active", "2026-10-02 00:00:00"), (2, "Basic", "Active", "2026-10-02 00:00:00"),
        (None, "Gold", "Active", "2026-10-02 00:00:00")],
        "user_id long, plan string, status string, dt_current_timestamp string"))
    cards = _lineage(spark.createDataFrame([
        (1, "C-1", "2030-01-01", "visa", "2026-10-01 00:00:00"),
        (1, "C-2", "2030-01-01", "jcb", "2026-10-01 00:00:00"),
        (1, "C-3", "2030-01-01", "visa", "2026-10-01 00:00:00")],
        "user_id long, credit_card_number string, credit_card_expiry_date string, "
        "credit_card_type string, dt_current_timestamp string"))
    silver = L.silver_subscribers(spark, users, subs, cards, T3)
    assert len(silver.columns) == 32
    rows = silver.collect()
    assert len(rows) == 6                      # 2 distinct subscriptions x 3 cards; user 2 has no card
    assert {r["user_complete_name"] for r in rows} == {"Ana"}
    assert {r["user_complete_address"] for r in rows} == {"1 Main, Town, 00001, Peber"}
    assert {(r["subscription_plan"], str(r["subscription_price"]), r["subscription_importance"]) for r in rows} == \
        {("Gold", "25.00", "High"), ("gold", "0.00", "Low")}
    mart = L.gold_subscribers(silver, T3).collect()
    assert len(mart) == 6
    assert {r["time_to_process"] for r in mart} == {7200}
    assert {r["date"] for r in mart} == {dt.date(2026, 11, 9)}
    fanout = L.subscriber_card_fanout(spark, users, subs, cards).collect()
    assert [(r["user_id"], r["users"], r["subscriptions"], r["cards"], r["silver_rows"]) for r in fanout] == [(1, 1, 2, 3, 6)]


def test_voter_block_parsing(spark):
    users = _lineage(spark.createDataFrame([(7, "Bo", "Li", None, None, "2026-10-01 00:00:00")], USERS_SCHEMA))
    movies = _lineage(spark.createDataFrame([
        (7, True, "T", " 3.5 ", 7.0, 10.0, "1995-10-30", "[{'id': 16, 'name': 'Animation'}]", "x"),
        (7, False, "U", "3,5", None, None, "30/10/1995", "[]", "x"),
        (None, False, "V", "1", 1.0, 1.0, "2000", "[]", "x")],
        "user_id long, adult boolean, title string, popularity string, vote_average double, "
        "vote_count double, release_date string, genres string, dt_current_timestamp string"))
    silver = L.silver_voters(users, movies, T3)
    assert len(silver.columns) == 30
    got = sorted((r["movies_title"], r["movies_popularity"], r["movies_release_date"], r["movies_genres_name"])
                 for r in silver.collect())
    assert got == [("T", 3.5, "1995", "Animation"), ("U", None, "30/10/1995", None)]


def test_orphans_and_card_groups(spark):
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    subs = spark.createDataFrame([(10, 1), (11, 3), (12, None), (11, 3)], "id long, user_id long")
    out = sorted(tuple(r) for r in orphan_entity_rows(users, {"subscriptions": subs}).collect())
    assert out == [("subscriptions", 11, 3), ("subscriptions", 12, None)]
    cards = spark.createDataFrame([(5, "A"), (6, "A"), (6, "B"), (9, "B"), (7, "C"), (8, None), (4, None)],
                                  "user_id long, credit_card_number string")
    groups = sorted(tuple(r) for r in shared_card_user_groups(cards).collect())
    assert groups == [(5, 5, 3), (6, 5, 3), (9, 5, 3)]


def test_votes_are_joined_without_their_schema_text(spark):
    users = _lineage(spark.createDataFrame([(7, "Bo", "Li", None, None, "2026-10-01 00:00:00")], USERS_SCHEMA))
    votes = spark.createDataFrame([(7, True, "T", "3.5", 7.0, 10.0, "1995-10-30", "[]", "x")],
                                  "user_id long, adult boolean, title string, popularity string, vote_average double, "
                                  "vote_count double, release_date string, genres string, dt_current_timestamp string")
    movies = _lineage(votes).unionByName(_lineage(votes).withColumns({"schema": F.lit("older")})) \
        .unionByName(_lineage(votes).withColumns({"schema": F.lit(None).cast("string")}))
    assert L.movie_block(movies).schema["movies_schema"].dataType == T.BinaryType()
    silver = L.silver_voters(users, movies, T3)
    assert silver.schema["movies_schema"].dataType == silver.schema["user_schema"].dataType == T.StringType()
    assert {(r["movies_schema"], r["user_schema"]) for r in silver.collect()} == \
        {(schema, users.first()["schema"]) for schema in (votes.schema.json(), "older", None)}
    # Votes are the left side, whose rows pass by one at a time however many one user has.
    joins = silver._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")
    assert len(joins) == 2 and joins[1].index("movies_user_id") < joins[1].index("user_complete_name")
