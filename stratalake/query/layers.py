"""SQL over named layers and over DataFrames in mid-pipeline."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from stratalake.sources.landing import read_landed_listings

LAYERS = ("bronze", "silver", "gold")
_TEMPLATE = re.compile(r"\{\{\s*table\s*\}\}")


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, sql: str) -> DataFrame:
    """Expose ``df`` as a temporary view and run ``sql`` on it; ``{view}`` in the text names it."""
    df.createOrReplaceTempView(view)
    return spark.sql(sql.replace("{view}", view))


class UnknownLayer(ValueError):
    pass


def layer_sql(spark: SparkSession, layers: dict[str, tuple[str, str]], layer: str, template: str) -> DataFrame:
    """Run a SQL template against a layer registered as ``<layer>_data``.

    ``layers`` maps a layer name to (path, format), where ``landed`` is the format of
    landed bronze loads and gives every record that is a JSON object.  The layer name is matched
    in any letter case; ``{{table}}`` in the template is replaced by the view
    name before Spark parses it.  The view is lazy, so filters and column
    choices of the query still reach the scan, and it is replaced on every
    call.  Errors propagate to the caller.
    """
    key = layer.strip().lower()
    known = {k.lower(): v for k, v in layers.items()}
    if key not in known:
        raise UnknownLayer(f"unknown layer {layer!r}; known: {sorted(known)}")
    path, fmt = known[key]
    view = f"{key}_data"
    fmt = fmt.lower()
    if fmt == "landed":
        data = read_landed_listings(spark, path)
    else:
        reader = spark.read.option("multiLine", "true") if fmt == "json" else spark.read
        data = reader.format(fmt).load(path)
    data.createOrReplaceTempView(view)
    return spark.sql(_TEMPLATE.sub(view, template))
