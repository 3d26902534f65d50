"""Long texts that nearly every row of a table repeats, such as the schema of its ingestion.

Such a text costs little in a stored table, which keeps it once per file, but a shuffle writes
it again with every row.  Rows therefore travel with its digest and get the text back afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def text_digest(column: Column | str) -> Column:
    """SHA-256 of a text as 32 bytes; null stays null."""
    return F.unhex(F.sha2(column, 256))


def restore_texts(rows: DataFrame, source: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace digests by their texts: ``columns`` gives, for each digest column of ``rows``, the column of ``source`` it was made from.

    The different texts of a column are broadcast, so they should be few.
    """
    for column, text in columns.items():
        texts = source.select(F.col(text).alias("_text")).distinct().select(text_digest("_text").alias("_digest"), "_text")
        rows = rows.join(F.broadcast(texts), F.col(column) == F.col("_digest"), "left").withColumn(column, F.col("_text")).drop("_digest", "_text")
    return rows
