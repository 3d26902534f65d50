"""Jobs that publish layers and query them: partitioned overwrite and layer SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratalake.plans.brewery_history import load_dates
from stratalake.plans.locations import (
    default_run_time, gold_locations, land_loads, latest_load_date, read_silver, silver_locations,
    write_gold, write_silver,
)
from stratalake.query.layers import layer_sql
from stratalake.session import read_input, run_dir


def partitioned_overwrite(spark: SparkSession, records: DataFrame, path: str, d1, d2) -> DataFrame:
    """Write silver of D1, then overwrite it with silver of D2; read the table back."""
    write_silver(silver_locations(records, d1, default_run_time(d1)), path)
    write_silver(silver_locations(records, d2, default_run_time(d2)), path)
    return read_silver(spark, path)


def run_partitioned_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of the second-latest load date replaced by the latest one."""
    records = read_input(spark, tables_dir, "brewery_records")
    days = load_dates(records)
    path = f"{run_dir(spark, 'partitioned_overwrite')}/silver"
    return partitioned_overwrite(spark, records, path, days[-2] if len(days) > 1 else days[-1], days[-1])


def publish_layers(spark: SparkSession, tables_dir: str, base: str) -> dict[str, tuple[str, str]]:
    """Land, clean and count the latest load; returns the layer map for ``layer_sql``."""
    records = read_input(spark, tables_dir, "brewery_records")
    api_meta = read_input(spark, tables_dir, "api_meta")
    day = latest_load_date(records)
    run_ts = default_run_time(day)
    land_loads(spark, records, api_meta, f"{base}/bronze", day)
    write_silver(silver_locations(records, day, run_ts), f"{base}/silver")
    write_gold(gold_locations(read_silver(spark, f"{base}/silver"), run_ts), f"{base}/gold")
    return {"bronze": (f"{base}/bronze", "landed"), "silver": (f"{base}/silver", "parquet"),
            "gold": (f"{base}/gold", "parquet")}


BREWERIES_BY_TYPE = """
SELECT brewery_type, SUM(breweries_count) AS breweries, COUNT(*) AS locations
FROM {{table}}
GROUP BY brewery_type
"""


def run_layer_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries and locations per type, asked of the gold layer through a SQL template."""
    layers = publish_layers(spark, tables_dir, run_dir(spark, "layer_sql"))
    return layer_sql(spark, layers, "Gold", BREWERIES_BY_TYPE)
