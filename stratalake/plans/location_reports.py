"""Reports over the silver and gold location layers.

Each report takes a silver (or gold) DataFrame, so it runs on a table read
from storage or on rows computed in the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stratalake.contract import GOLD_KEYS
from stratalake.operators.ordering import top_k, with_position

def gold_order() -> list[Column]:
    """Largest count first; ties by the group keys ascending, NULL first."""
    return [F.desc("breweries_count")] + [F.asc_nulls_first(k) for k in GOLD_KEYS]


def top_type_location_groups(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k largest gold groups; ties broken by the group keys, NULL first."""
    return top_k(gold, gold_order(), k).select(*GOLD_KEYS, "breweries_count")


def gold_sorted_by_count(spark: SparkSession, gold: DataFrame) -> DataFrame:
    """Every gold group with its 1-based position, largest count first."""
    ranked = with_position(spark, gold.select(*GOLD_KEYS, "breweries_count"), gold_order())
    return ranked.select(F.col("position").cast("int"), *GOLD_KEYS, "breweries_count")


def distinct_countries(silver: DataFrame) -> DataFrame:
    return silver.select("country").distinct()


def _share(count: Column, total: Column) -> Column:
    return (count / total).cast("double")


def breweries_per_country(silver: DataFrame) -> DataFrame:
    """Silver rows per country and the country's share of all silver rows.

    The grand total is a window over the per-country aggregate, whose size is
    the number of countries, not the number of rows.
    """
    per_country = silver.groupBy("country").agg(F.count(F.lit(1)).alias("breweries"))
    total = F.sum("breweries").over(Window.partitionBy())
    return per_country.select("country", "breweries", _share(F.col("breweries"), total).alias("share"))


def type_share_by_country(silver: DataFrame) -> DataFrame:
    """Each brewery type's share of the silver rows of its country."""
    counts = silver.groupBy("country", "brewery_type").agg(F.count(F.lit(1)).alias("breweries"))
    total = F.sum("breweries").over(Window.partitionBy("country"))
    return counts.select("country", "brewery_type", "breweries",
                         _share(F.col("breweries"), total).alias("share"))


def coordinate_quality_report(silver: DataFrame) -> DataFrame:
    """Per country and coordinate: usable, zeroed by the range guard, missing."""
    aggs = []
    for c in ("latitude", "longitude"):
        aggs += [
            F.sum((F.col(c).isNotNull() & (F.col(c) != 0.0)).cast("long")).alias(f"{c}_usable"),
            F.sum((F.col(c) == 0.0).cast("long")).alias(f"{c}_zeroed"),
            F.sum(F.col(c).isNull().cast("long")).alias(f"{c}_missing"),
        ]
    per_country = silver.groupBy("country").agg(*aggs)
    return per_country.select(
        "country",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("coordinate"),
                     F.coalesce(F.col(f"{c}_usable"), F.lit(0)).alias("usable"),
                     F.coalesce(F.col(f"{c}_zeroed"), F.lit(0)).alias("zeroed"),
                     F.coalesce(F.col(f"{c}_missing"), F.lit(0)).alias("missing"))
            for c in ("latitude", "longitude")])))


def type_location_rollup(silver: DataFrame) -> DataFrame:
    """Counts at every level: 0 all rows, 1 type, 2 +country, 3 +state, 4 +city.

    One ROLLUP aggregation; ``grouping_id`` tells a rolled-up column from a
    NULL key value.
    """
    rolled = silver.rollup(*GOLD_KEYS).agg(
        F.count(F.lit(1)).alias("breweries_count"), F.grouping_id().alias("_gid"))
    level = (F.lit(len(GOLD_KEYS)) - F.bit_count("_gid")).cast("int")
    return rolled.select(level.alias("level"), *GOLD_KEYS, "breweries_count")


def layer_preview(layer: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows of a layer, for a quick look."""
    return layer.limit(n)


# --------------------------------------------------------------------------- jobs

def latest_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the latest load date over all sources, computed in the plan."""
    from stratalake.plans.locations import default_run_time, latest_load_date, silver_locations
    from stratalake.session import read_input

    records = read_input(spark, tables_dir, "brewery_records")
    day = latest_load_date(records)
    return silver_locations(records, day, default_run_time(day))


def latest_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stratalake.plans.locations import default_run_time, gold_locations, latest_load_date, silver_locations
    from stratalake.session import read_input

    records = read_input(spark, tables_dir, "brewery_records")
    day = latest_load_date(records)
    run_ts = default_run_time(day)
    return gold_locations(silver_locations(records, day, run_ts), run_ts)


def run_top_type_location_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ten type-and-location combinations have the most breweries?"""
    return top_type_location_groups(latest_gold(spark, tables_dir))


def run_gold_sorted_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_sorted_by_count(spark, latest_gold(spark, tables_dir))


def run_distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_countries(latest_silver(spark, tables_dir))


def run_breweries_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breweries_per_country(latest_silver(spark, tables_dir))


def run_type_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_share_by_country(latest_silver(spark, tables_dir))


def run_coordinate_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coordinate_quality_report(latest_silver(spark, tables_dir))


def run_type_location_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_location_rollup(latest_silver(spark, tables_dir))


def run_layer_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layer_preview(latest_silver(spark, tables_dir))
