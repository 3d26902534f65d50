"""A later delivery joins the tables that earlier ones built."""

import datetime as dt

from stratalake.operators import history as H
from stratalake.plans import brewery_history as B
from stratalake.plans import subscriber_reports as S
from tests.conftest import as_bag
from tests.helpers import RECORDS_SCHEMA, listing, rows_for

USERS = ("user_id long, uid string, first_name string, last_name string, email string, "
         "address struct<city string, country string>, employment struct<title string>, dt_current_timestamp string")


def test_second_delivery_keeps_earlier_users(spark, scratch):
    def delivery(*rows):
        return spark.createDataFrame([(u, f"{u}-{at}", name, None, None, None, None, at) for u, name, at in rows], USERS)

    S.latest_user_profiles(spark, delivery((1, "Ada", "2026-01-02"), (2, "Bo", "2026-01-02")), scratch)
    got = S.latest_user_profiles(spark, delivery((2, "Bea", "2026-01-03"), (1, "Old", "2026-01-01")), scratch)
    expected = {(1, "Ada", 2), (2, "Bea", 2)}
    assert {(r["user_id"], r["full_name"], r["deliveries"]) for r in got.collect()} == expected
    again = S.latest_user_profiles(spark, delivery((1, "Old", "2026-01-01"), (2, "Bea", "2026-01-03")), scratch)
    assert {(r["user_id"], r["full_name"], r["deliveries"]) for r in again.collect()} == expected


def test_second_delivery_keeps_earlier_subscriptions(spark, scratch):
    schema = "id long, user_id long, plan string, status string, dt_current_timestamp string"
    first = spark.createDataFrame([(1, 1, "Gold", "Active", "2026-01-01"), (2, 2, "Gold", "Active", "2026-01-01")], schema)
    second = spark.createDataFrame([(3, 2, "Basic", "Idle", "2026-01-02")], schema)
    S.current_subscription_per_user(spark, first, scratch)
    got = S.current_subscription_per_user(spark, second, scratch)
    assert {tuple(r) for r in got.collect()} == {("Gold", "Active", 1), ("Basic", "Idle", 1)}


def test_snapshot_and_history_continue_from_the_stored_tables(spark, scratch):
    """Load dates that arrive one by one, the second of them twice, end in the tables of one call over all of them."""
    def load(day, *listed):
        return spark.createDataFrame(rows_for([listing(i, name=name) for i, name in listed], day=dt.date(2026, 11, day)), RECORDS_SCHEMA)

    loads = [load(1, (1, "Oak"), (2, "Elm")), load(2, (1, "Oak"), (3, "Ash")), load(3, (1, "Oak Two"), (2, "Elm"))]
    every = loads[0].unionByName(loads[1]).unionByName(loads[2])
    for job in (B.latest_brewery_snapshot, B.brewery_history_intervals):
        for part in (loads[0], loads[1], loads[1], loads[2]):
            got = job(spark, part, f"{scratch}/parts")
        assert as_bag(got.collect()) == as_bag(job(spark, every, f"{scratch}/whole").collect())
    assert got.count() == 5


def test_merging_a_date_again_changes_nothing(spark):
    days = [dt.date(2026, 11, d) for d in (1, 2)]
    versions = [spark.createDataFrame([("a", [(text,)]), *extra], "id string, content array<struct<name: string>>")
                for text, extra in (("x", [("b", [("y",)])]), ("z", []))]
    history = H.extend_history(None, versions[0], days[0], None).checkpoint()
    history = H.extend_history(history, versions[1], days[1], days[0]).checkpoint()
    expected = sorted(map(tuple, H.history_view(history).collect()))
    assert expected == [("a", days[0], days[0], 1, 1), ("a", days[1], days[1], 2, 1), ("b", days[0], days[0], 1, 1)]
    for day, version, previous in ((days[1], versions[1], days[0]), (days[0], versions[0], None)):
        history = H.extend_history(history, version, day, previous).checkpoint()
        assert sorted(map(tuple, H.history_view(history).collect())) == expected
