"""Near-duplicate embeddings by iterative quantisation and multi-index tables.

A rotation is learned that turns vectors into balanced binary codes (iterative
quantisation).  Each code is cut into short keys, one per hash table; vectors that
share a key in any table are compared by their original values.  The number of
tables follows from the recall wanted at the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, FloatType

from stratalake.llm.scratch import store
from stratalake.operators.graph import connected_components
from stratalake.session import read_input, ship_package

THRESHOLD = 0.9
RECALL = 0.97
#: Least length of a key; keys grow with the table, so that a bucket has about BUCKET vectors at any size.
KEY_BITS = 12
BUCKET = 32
#: Vectors from which the rotations are learned.
SAMPLE = 10_000
#: Rows of one key compared within a task; a larger bucket is dealt out as pairs of blocks.
BLOCK = 2048


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 30, seed: int = 0) -> np.ndarray:
    """Projection (dimensions x bits) whose signs quantise ``sample`` with the least error.

    Alternates between the codes of the rotated principal components and the rotation that
    fits them best.
    """
    _, _, axes = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)
    bits = min(bits, len(axes))
    projected = sample @ axes[:bits].T
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        codes = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(projected.T @ codes)
        rotation = left @ right
    return axes[:bits].T @ rotation


def key_length(rows: int, least: int = KEY_BITS) -> int:
    """Bits of a key for a table of ``rows`` vectors."""
    return max(least, math.ceil(math.log2(max(rows, 1) / BUCKET)))


def table_count(threshold: float, recall: float, key_bits: int) -> int:
    """Tables needed so that a pair at the threshold shares a key with probability ``recall``.

    A random hyperplane parts two vectors with probability angle / pi.
    """
    same_key = (1 - math.acos(threshold) / math.pi) ** key_bits
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - same_key)))


def learn_projections(sample: np.ndarray, tables: int, key_bits: int) -> np.ndarray:
    """As many learned rotations as the tables need, side by side (dimensions x tables * key_bits)."""
    found, width, seed = [], 0, 0
    while width < tables * key_bits:
        part = learn_rotation(sample, 1 << 10, seed=seed)
        if part.shape[1] >= key_bits:
            part = part[:, :part.shape[1] // key_bits * key_bits]
        found.append(part)
        width += part.shape[1]
        seed += 1
    return np.concatenate(found, axis=1)[:, :tables * key_bits]


def table_keys(vectors: np.ndarray, projections: np.ndarray, key_bits: int) -> np.ndarray:
    """Key of each vector in each table (vectors x tables)."""
    bits = (vectors @ projections >= 0).reshape(len(vectors), -1, key_bits)
    return (bits @ (1 << np.arange(key_bits))).astype(np.int32)


def unit(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` at length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def directed_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(positions, vectors) of the rows that have a direction."""
    rows = column.to_pylist()
    usable = [i for i, v in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    widths = {len(rows[i]) for i in usable}
    if len(widths) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(widths)}")
    if not usable:
        return np.zeros(0, np.int64), np.zeros((0, 0))
    return np.array(usable), np.array([rows[i] for i in usable], np.float64)


def join_rows(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of each row in ``a`` and the one beside it in ``b``; ``root`` has every row's first one."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def bucket_links(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, keys: np.ndarray, table: int, side: np.ndarray,
                 threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(links of each row, smallest id of its component) within one bucket or pair of blocks.

    A pair counts only in the first table where its keys meet.  ``side`` is 0 for rows that
    meet each other, else 1 and 2 for blocks that meet across.
    """
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    left = np.flatnonzero(side < 2)
    right = np.flatnonzero(side != 1)
    for low in range(0, len(left), 512):
        rows = left[low:low + 512]
        a, b = np.nonzero(vectors[rows] @ vectors[right].T >= threshold)
        a, b = rows[a], right[b]
        fresh = a != b
        if table:
            fresh &= ~(keys[a, :table] == keys[b, :table]).any(axis=1)
        a, b = a[fresh], b[fresh]
        np.add.at(links, a, copies[b])
        if side.any():
            np.add.at(links, b, copies[a])
        join_rows(root, a, b)
    smallest = ids.copy()
    np.minimum.at(smallest, root, ids)
    return links, smallest[root]


def link_vectors(spark: SparkSession, embeddings: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL,
                 key_bits: int | None = None) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row; reads vec_id and embedding only.

    Links join vectors with a cosine of at least ``threshold``.  Null, zero and non-finite
    vectors link with nothing and stay.  Equal vectors are compared once and counted each.
    ``key_bits`` follows from the number of vectors unless given.
    """
    ship_package(spark)
    sent = np.float32 if embeddings.schema["embedding"].dataType == ArrayType(FloatType()) else np.float64
    rows = embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding"))
    distinct = rows.where(F.col("embedding").isNotNull()).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = store(spark, distinct, "distinct-vectors")
    sample = distinct.select("embedding").orderBy(F.xxhash64("first_id"), "first_id").limit(SAMPLE).toArrow().column(0).combine_chunks()
    _, vectors = directed_rows(sample)
    if len(vectors) == 0:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if key_bits is None:
        key_bits = key_length(distinct.count())
    tables = table_count(threshold, recall, key_bits)
    projections = learn_projections(unit(vectors), tables, key_bits)

    def code(batches):
        for batch in batches:
            usable, vectors = directed_rows(batch.column(2))
            keys = table_keys(unit(vectors), projections, key_bits) if len(usable) else np.zeros((0, tables), np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(usable)), batch.column(1).take(pa.array(usable)),
                 pa.array([v.tobytes() for v in vectors.astype(sent)], pa.binary()), pa.array(keys.tolist(), pa.list_(pa.int32()))],
                ["id", "copies", "vector", "keys"])

    coded = store(spark, distinct.select("first_id", "copies", "embedding").mapInArrow(
        code, "id bigint, copies bigint, vector binary, keys array<int>"), "vector-codes")
    entries = coded.select("*", F.posexplode("keys").alias("table", "key"))
    full = entries.groupBy("table", "key").count().where(F.col("count") > BLOCK).select("table", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    dealt = entries.join(full, ["table", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "with"), F.greatest("own", "with")
    side = F.when(low == high, 0).when(F.col("own") == low, 1).otherwise(2)
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.select("id", "copies", "vector", "keys", "table", F.struct("table", "key", low.alias("low"), high.alias("high")).alias("bucket"), side.alias("side")) \
        .withColumn("bucket", F.xxhash64("bucket")).withColumn("shard", F.pmod("bucket", F.lit(shards)))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("bucket")
        ids, copies, side = (group.column(c).to_numpy() for c in ("id", "copies", "side"))
        table, bucket = group.column("table").to_numpy(), group.column("bucket").to_numpy()
        cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1)), len(bucket))
        keys = np.array(group.column("keys").to_pylist(), np.int32)
        vectors = group.column("vector")
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end - start > 1:
                part = slice(start, end)
                held = unit(np.frombuffer(b"".join(vectors[start:end].to_pylist()), sent).reshape(end - start, -1))
                links[part], root[part] = bucket_links(ids[part], copies[part], held, keys[part], table[start], side[part], threshold)
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked], "root": root[linked]})

    found = store(spark, dealt.groupBy("shard").applyInArrow(compare, "id bigint, links bigint, root bigint"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    classes = (distinct.join(coded.select(F.col("id").alias("first_id"), F.lit(True).alias("usable")), "first_id", "left")
               .join(counts.withColumnRenamed("id", "first_id"), "first_id", "left").join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
               .where("usable").select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                                       F.coalesce("component", "first_id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return rows.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def run_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link the corpus's near-duplicate embeddings and keep one of each group."""
    return link_vectors(spark, read_input(spark, tables_dir, "embeddings"))
