"""Find each listed brewery's entry in a trade registry despite different spelling.

Names are compared within one place only (city, state and country), and each distinct name
of a place once, however many breweries or entries carry it.  A place's names are dealt out
in blocks on both sides, so the comparisons of a crowded place are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stratalake.functions.text import normalize_text
from stratalake.plans.brewery_history import current_listings
from stratalake.session import read_input

#: One edit is allowed for this many characters of the longer name.
LETTERS_PER_EDIT = 5
#: Names of a place that are compared in one block.
BLOCK_NAMES = 500


def _searchable(rows: DataFrame, street: str, *keep: Column | str) -> DataFrame:
    """``keep``, the compared name (null if there is nothing to compare), place and street (null if empty)."""
    name = F.nullif(F.trim(F.lower("name")), F.lit(""))
    return rows.select(*keep, name.alias("name"), F.struct("city", "state", "country").alias("place"),
                       F.nullif(F.col(street), F.lit("")).alias("street"))


def closest_names(asked: DataFrame, entries: DataFrame, within: list[str]) -> DataFrame:
    """``within``, name and ``match`` (name_edits, listing_id) for every name of ``asked`` that an entry resembles.

    Only names that agree in all columns of ``within`` are compared.
    """
    complete = F.col("name").isNotNull()
    for column in within:
        complete = complete & F.col(column).isNotNull()
    names = asked.where(complete).select(*within, "name").distinct()
    known = entries.where(complete).groupBy(*within, F.col("name").alias("entry_name")).agg(F.min("listing_id").alias("listing_id"))

    def blocks(rows: DataFrame, count: str) -> DataFrame:
        return rows.groupBy(*within).agg(F.ceil(F.count(F.lit(1)) / BLOCK_NAMES).cast("int").alias(count))

    sizes = blocks(names, "ask_blocks").join(blocks(known, "entry_blocks"), within)

    def dealt(rows: DataFrame, name: str, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other side."""
        rows = rows.join(sizes, within).withColumn(own, F.pmod(F.hash(name), F.col(f"{own}s")))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("ask_blocks", "entry_blocks")

    pairs = dealt(names, "name", "ask_block", "entry_block").join(
        dealt(known, "entry_name", "entry_block", "ask_block"), [*within, "ask_block", "entry_block"])
    allowed = F.floor(F.greatest(F.char_length("name"), F.char_length("entry_name")) / LETTERS_PER_EDIT).cast("int")
    edits = F.call_function("levenshtein", F.col("name"), F.col("entry_name"), allowed)      # -1 beyond what is allowed
    near = pairs.select(*within, "name", edits.alias("name_edits"), "listing_id").where("name_edits >= 0")
    return near.groupBy(*within, "name").agg(F.min(F.struct("name_edits", "listing_id")).alias("match"))


def registry_match(breweries: DataFrame, registry: DataFrame) -> DataFrame:
    """id, listing_id, name_edits and same_street for every row of ``breweries``.

    Breweries have cleaned location fields and their street in address_1; entries are cleaned
    here.  City, state and country must agree (two nulls do), and the names may differ by one
    edit per five characters of the longer one.  An entry in the same street comes first, then
    the closest name, then the smallest listing_id.  Without an entry the last three are null,
    as they are for a null or blank name.
    """
    cleaned = registry.select("listing_id", "name", *[normalize_text(c).alias(c) for c in ("street", "city", "state")],
                              F.nullif(normalize_text("country"), F.lit("")).alias("country"))
    entries, asked = _searchable(cleaned, "street", "listing_id"), _searchable(breweries, "address_1", "id")
    in_street = closest_names(asked, entries, ["place", "street"]).withColumnRenamed("match", "near")
    in_place = closest_names(asked, entries, ["place"])
    found = asked.join(in_street, ["place", "street", "name"], "left").join(in_place, ["place", "name"], "left")
    best = F.coalesce("near", "match")
    return found.select("id", best["listing_id"].alias("listing_id"), best["name_edits"].alias("name_edits"),
                        F.when(best.isNotNull(), F.col("near").isNotNull()).alias("same_street"))


def run_registry_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry entry of every brewery ever listed; unregistered ones have none."""
    return registry_match(current_listings(read_input(spark, tables_dir, "brewery_records")),
                          read_input(spark, tables_dir, "registry_listings"))
