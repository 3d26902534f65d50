"""Exact duplicate removal that no group of copies can overload.

Copies are combined in three steps, each comparing the full text: within the
task that read them, within salted digest groups, and across the salts.  A text
held by a third of all rows thus reaches the last step once per salt.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stratalake.llm.scratch import store
from stratalake.session import read_input

SALTS = 16
#: Groups holding more than one row in HOT_SHARE are broadcast: there are fewer than HOT_SHARE of them.
HOT_SHARE = 1000


def sha256_bytes(body: Column) -> Column:
    return F.unhex(F.sha2(body, 256))


def normalized(text: Column) -> Column:
    """Null as empty text, every run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def copy_groups(spark: SparkSession, docs: DataFrame, digest: Callable[[Column], Column] = sha256_bytes,
                salts: int = SALTS) -> DataFrame:
    """One row per distinct normalised text: digest, keep_id, n and body.

    ``body`` is null unless another text has the same digest; ``digest`` then
    does not identify the text.
    """
    body = normalized(F.col("text"))
    rows = docs.select("doc_id", body.alias("body"), digest(body).alias("digest"),
                       (F.spark_partition_id() % salts).alias("salt"))
    salted = rows.groupBy("digest", "salt", "body").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    texts = (salted.repartition("digest").groupBy("digest", "body")
             .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n")))
    same_digest = texts.groupBy("digest").agg(F.collect_list(F.struct("keep_id", "n", "body")).alias("texts"))
    each = same_digest.select("digest", F.size("texts").alias("n_texts"), F.explode("texts").alias("t"))
    return store(spark, each.select("digest", "t.keep_id", "t.n", F.when(F.col("n_texts") > 1, F.col("t.body")).alias("body")),
                 "copy-groups")


def label_copies(spark: SparkSession, docs: DataFrame, digest: Callable[[Column], Column] = sha256_bytes,
                 salts: int = SALTS) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs``.

    Reads doc_id and text only; other columns may have any name.  Of equal texts the
    smallest doc_id stays.  A null text equals an empty one.  Rows that repeat an id and
    its text count separately and share their verdict.  A null id is kept only where the
    whole group has none.  An empty table gives an empty result.
    """
    groups = copy_groups(spark, docs, digest, salts)
    total = groups.agg(F.sum("n")).first()[0] or 0
    single = groups.where(F.col("body").isNull()).drop("body")
    hot = single.where(F.col("n") * HOT_SHARE > total).select(
        F.col("digest").alias("hot_digest"), F.col("keep_id").alias("hot_keep"), F.col("n").alias("hot_n"))
    body = normalized(F.col("text"))
    rows = docs.select("doc_id", body.alias("body"), digest(body).alias("digest"))
    # A row of a hot group has its answer here; its own id then spreads it over the next join.
    rows = rows.join(F.broadcast(hot), F.col("digest") == F.col("hot_digest"), "left")
    key = F.when(F.col("hot_n").isNull(), F.col("digest")).otherwise(F.encode(F.col("doc_id").cast("string"), "UTF-8"))
    slim = rows.select("doc_id", F.sha2("body", 256).alias("text_sha256"), key.alias("key"), "hot_keep", "hot_n")
    found = slim.join(single.withColumnRenamed("digest", "key"), "key", "left")
    labels = found.select("doc_id", F.when(F.col("hot_n").isNull(), F.col("keep_id")).otherwise(F.col("hot_keep")).alias("keep_id"),
                          F.coalesce("hot_n", "n").alias("group_size"), "text_sha256")
    clashing = groups.where(F.col("body").isNotNull())
    if not clashing.isEmpty():
        exact = docs.select("doc_id", body.alias("body"), digest(body).alias("digest")).join(clashing, ["digest", "body"])
        labels = labels.where(F.col("group_size").isNotNull()).unionByName(
            exact.select("doc_id", "keep_id", F.col("n").alias("group_size"), F.sha2("body", 256).alias("text_sha256")))
    return labels.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(spark: SparkSession, docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row of ``docs`` for each text, that with the smallest doc_id, all columns kept.

    Of rows that repeat an id and its text, any one stays.  Rows without an id stay only
    where all copies lack one.  The rows travel with their texts, so the table is read once.
    """
    body, digest = normalized(F.col("text")), sha256_bytes(normalized(F.col("text")))
    changed = F.when(~F.col("text").eqNullSafe(body), F.struct("text"))       # null where the normalised text will do
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"], changed.alias("text"))
    rows = docs.select(row.alias("row"), F.struct(F.col("doc_id").isNull(), "doc_id").alias("rank"), body.alias("body"), digest.alias("digest"),
                       (F.spark_partition_id() % salts).alias("salt"))
    for key in (["digest", "salt", "body"], ["digest", "body"]):
        rows = rows.groupBy(*key).agg(F.min_by("row", "rank").alias("row"), F.min("rank").alias("rank"))
    text = F.when(F.col("row.text").isNull(), F.col("body")).otherwise(F.col("row.text.text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every document of the corpus with the copy that stays."""
    return label_copies(spark, read_input(spark, tables_dir, "documents"))
