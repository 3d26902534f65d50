"""Incremental history operators and connected components against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from stratalake.operators import history as H
from stratalake.operators.graph import connected_components
from stratalake.plans.brewery_history import SNAPSHOT_FIELDS, brewery_history_intervals, latest_brewery_snapshot
from stratalake.contract import SILVER_FIELDS
from tests.helpers import DAY, RECORDS_SCHEMA, listing, rows_for


def _day(n):
    return DAY + dt.timedelta(days=n)


def test_history_and_snapshot(spark, scratch):
    rows = (rows_for([listing(1), listing(2)], day=_day(0))
            + rows_for([listing(1), listing(2, phone="new")], day=_day(1))
            + rows_for([listing(2, phone="new")], day=_day(2))
            + rows_for([listing(1)], day=_day(3)))
    recs = spark.createDataFrame(rows, RECORDS_SCHEMA)
    hist = {(r["id"], r["valid_from"]): (r["valid_to"], r["version"], r["records"])
            for r in brewery_history_intervals(spark, recs, f"{scratch}/h").collect()}
    assert hist == {
        ("id-1", _day(0)): (_day(1), 1, 1),
        ("id-1", _day(3)): (_day(3), 2, 1),
        ("id-2", _day(0)): (_day(0), 1, 1),
        ("id-2", _day(1)): (_day(2), 2, 1),
    }
    snap = {r["id"]: (r["phone"], r["first_seen"], r["last_seen"])
            for r in latest_brewery_snapshot(spark, recs, f"{scratch}/s").collect()}
    assert snap == {"id-1": ("phone-1", _day(0), _day(3)), "id-2": ("new", _day(0), _day(2))}


def test_snapshot_merge_is_idempotent(spark):
    from stratalake.plans.brewery_history import listings
    recs = spark.createDataFrame(rows_for([listing(1), listing(2)]), RECORDS_SCHEMA)
    batch = H.snapshot_batch(listings(recs), SNAPSHOT_FIELDS)
    once = H.merge_snapshot(None, batch)
    twice = H.merge_snapshot(once, batch)
    view = lambda df: sorted(tuple(r) for r in H.snapshot_view(df, SNAPSHOT_FIELDS).collect())
    assert view(once) == view(twice)


def test_changes_between_loads(spark):
    from stratalake.plans.brewery_history import listings
    rows = (rows_for([listing(1), listing(2), listing(3, city="X")], day=_day(0))
            + rows_for([listing(2, phone="p"), listing(3, city=" x "), listing(4)], day=_day(1)))
    got = {r["id"]: r["change"] for r in
           H.changes_between(listings(spark.createDataFrame(rows, RECORDS_SCHEMA)), SILVER_FIELDS,
                             _day(0), _day(1)).collect()}
    assert got == {"id-1": "removed", "id-2": "changed", "id-4": "added"}


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(400, 460)]           # a long chain
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == union_find(edges)
