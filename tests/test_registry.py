"""Registry entries are found as a comparison of all pairs finds them; types are learned from them."""

import pytest
from pyspark.sql import functions as F

from stratalake.ml import type_classifier as C
from stratalake.plans import registry_match as R
from stratalake.plans.brewery_history import current_listings
from stratalake.session import read_input

BREWERIES = "id string, name string, address_1 string, city string, state string, country string"
ENTRIES = "listing_id long, name string, street string, city string, state string, country string, brewery_type string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def by_comparing_all(breweries, entries) -> dict:
    """id -> (name_edits, same_street) of the best entry, with every pair of one place compared."""
    places: dict = {}
    for e in entries:
        places.setdefault((e["city"], e["state"], e["country"]), set()).add(((e["name"] or "").lower().strip(" "), e["street"]))
    out = {}
    for b in breweries:
        name, best = (b["name"] or "").lower().strip(" "), None
        for other, street in places.get((b["city"], b["state"], b["country"]), ()):
            if name and other and 5 * abs(len(name) - len(other)) <= max(len(name), len(other)):
                n = edits(name, other)
                if 5 * n <= max(len(name), len(other)):
                    rank = (not (street and street == b["address_1"]), n)
                    best = rank if best is None else min(best, rank)
        out[b["id"]] = (None, None) if best is None else (best[1], not best[0])
    return out


@pytest.mark.parametrize("block", [500, 3])
def test_matches_a_comparison_of_all_pairs(spark, data_root, monkeypatch, block):
    monkeypatch.setattr(R, "BLOCK_NAMES", block)
    tables = f"{data_root}/sf0.01"
    breweries, registry = current_listings(read_input(spark, tables, "brewery_records")), read_input(spark, tables, "registry_listings")
    got = R.registry_match(breweries, registry).collect()
    cleaned = registry.select("name", *[R.normalize_text(c).alias(c) for c in ("street", "city", "state")],
                              F.nullif(R.normalize_text("country"), F.lit("")).alias("country")).collect()
    expected = by_comparing_all(breweries.collect(), cleaned)
    assert len(got) == len(expected) and {r["id"]: (r["name_edits"], r["same_street"]) for r in got} == expected
    assert sum(r["name_edits"] is not None for r in got) > 0


def test_street_comes_before_spelling_and_nulls_agree(spark):
    breweries = spark.createDataFrame([
        ("street", "Oak Brewing", "1 a st", "x", None, None), ("name", "Oak Brewing", None, "x", None, None), ("empty street", "Oak Brewing", "", "x", None, None),
        ("accent", "Café", None, "x", None, None), ("no name", None, "1 a st", "x", None, None), ("blank", "  ", "1 a st", "x", None, None),
        ("elsewhere", "Oak Brewing", "1 a st", "", None, None)], BREWERIES)
    registry = spark.createDataFrame([
        (1, " OAK BREWERY ", "1 A St.", "X", None, None, None), (2, "oak brewing", "", "X", None, "", None), (2, "oak brewing", "", "X", None, "", None),
        (3, "Cafe", None, "X", None, None, None), (4, None, "1 a st", "X", None, None, None), (5, " ", "1 a st", "X", None, None, None)], ENTRIES)
    got = {r["id"]: tuple(r)[1:] for r in R.registry_match(breweries, registry).collect()}
    none = (None, None, None)
    assert got == {"street": (2, 0, False), "name": (2, 0, False), "empty street": (2, 0, False), "accent": none, "no name": none, "blank": none, "elsewhere": none}
    close = registry.where("listing_id > 1").unionByName(spark.createDataFrame([(9, "Oak Brewin", "1 A St.", "X", None, None, None)], ENTRIES))
    assert {r["id"]: tuple(r)[1:] for r in R.registry_match(breweries, close).collect()}["street"] == (9, 1, True)
    assert {tuple(r)[1:] for r in R.registry_match(breweries, registry.limit(0)).collect()} == {none}


def test_types_are_learned_from_the_registry(spark, data_root):
    tables = f"{data_root}/sf0.1"
    registry = C.registry_types(read_input(spark, tables, "registry_listings"))
    scored, accuracy = C.score_missing_types(read_input(spark, f"{data_root}/sf0.01", "brewery_records"), registry)
    counts = [r["count"] for r in C.labeled(registry).groupBy("brewery_type").count().collect()]
    assert accuracy > max(counts) / sum(counts) + 0.1
    assert scored.where("predicted_type is null").isEmpty() and scored.select("predicted_type").distinct().count() > 1
