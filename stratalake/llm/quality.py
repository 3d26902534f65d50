"""Text quality by logistic regression over hashed word n-grams.

Tokens are runs of word characters and runs of other signs; their 1-grams and
2-grams are hashed to a fixed number of weights.  The weights are learned with
follow-the-regularised-leader updates, whose L1 term leaves most of them zero.
A text's score is the sparse dot product of its n-gram shares and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratalake.llm.folds import hash_sample, held_out
from stratalake.llm.wordhash import TOKEN_CLASSES, byte_codes, mix64, text_slices, word_hashes
from stratalake.session import read_input, ship_package

BUCKET_BITS = 18
#: Labelled texts per class from which the weights are learned.
TEXTS_PER_LABEL = 4000
#: n-gram shares are scaled by this before they meet the weights.
SCALE = 20.0


@dataclass
class Weights:
    values: np.ndarray
    bias: float


def ngram_buckets(tokens: np.ndarray) -> np.ndarray:
    """Bucket of each token and of each pair of neighbours in one text.

    A token that repeats the last or last but one is written as "again", so repetition
    looks the same whatever word is repeated.
    """
    again = np.zeros(len(tokens), np.uint64)
    again[2:][tokens[2:] == tokens[:-2]] = 2
    again[1:][tokens[1:] == tokens[:-1]] = 1
    tokens = np.where(again > 0, mix64(again), tokens)
    pairs = mix64(tokens[:-1] * np.uint64(3) + tokens[1:])
    return (np.concatenate([tokens, pairs]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def each_text(texts: pa.Array) -> Iterator[np.ndarray]:
    """The token hashes of every text in turn; none for a null or empty one."""
    codes = byte_codes(seed=1, lower=False)
    for _, data, offsets in text_slices(texts):
        hashes, before = word_hashes(data, offsets, codes, TOKEN_CLASSES)
        for low, high in zip(before[:-1], before[1:]):
            yield hashes[low:high]


def fit(examples: list[np.ndarray], labels: np.ndarray, epochs: int = 4, alpha: float = 0.1, beta: float = 1.0,
        l1: float = 1.0, l2: float = 0.1, seed: int = 3) -> Weights:
    """FTRL-proximal logistic regression; classes weigh alike whatever their counts.

    ``examples`` are the n-gram buckets of each text.
    """
    size = (1 << BUCKET_BITS) + 1                       # the last weight is the bias
    z, n = np.zeros(size), np.zeros(size)
    sparse = []
    for buckets in examples:
        index, counts = np.unique(buckets, return_counts=True)
        sparse.append((np.append(index, size - 1), np.append(SCALE * counts / max(1, len(buckets)), 1.0)))
    share = labels.mean() if 0 < labels.sum() < len(labels) else 0.5
    rng = np.random.default_rng(seed)

    def weights(index: np.ndarray) -> np.ndarray:
        zi = z[index]
        return np.where(np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(n[index])) / alpha + l2))

    for _ in range(epochs):
        for i in rng.permutation(len(sparse)):
            index, x = sparse[i]
            w = weights(index)
            chance = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
            gradient = (chance - labels[i]) * x * (0.5 / share if labels[i] else 0.5 / (1 - share))
            squared = gradient * gradient
            z[index] += gradient - (np.sqrt(n[index] + squared) - np.sqrt(n[index])) / alpha * w
            n[index] += squared
    learned = weights(np.arange(size))
    return Weights(learned[:-1].astype(np.float32), float(learned[-1]))


def learn_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str = "quality",
                  per_label: int = TEXTS_PER_LABEL) -> Weights:
    """Learn from at most ``per_label`` texts of each class, drawn by hash outside the held-out fold.

    Without labelled texts all weights are zero and every text scores 0.5.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out("doc_id")).select("doc_id", F.col(label).cast("int").alias("label"))
    picked = F.broadcast(hash_sample(known, "label", per_label))     # bounded by per_label

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [ngram_buckets(tokens).tobytes() for tokens in each_text(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], ["doc_id", "label", "buckets"])

    ship_package(spark)
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("doc_id", "label", "text") \
        .mapInArrow(buckets, "doc_id bigint, label int, buckets binary").collect()
    rows.sort(key=lambda r: r["doc_id"])
    return fit([np.frombuffer(r["buckets"], np.int32) for r in rows], np.array([r["label"] for r in rows], float))


def score_quality(spark: SparkSession, docs: DataFrame, weights: Weights) -> DataFrame:
    """doc_id and score (0 to 1) for every row of ``docs``; reads doc_id and text only.

    Null and empty texts have no n-grams and get the score of the bias alone.
    """
    ship_package(spark)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.full(len(batch), weights.bias)
            for i, tokens in enumerate(each_text(batch.column(1))):
                if len(tokens):
                    sums[i] += SCALE * weights.values[ngram_buckets(tokens)].mean(dtype=np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn quality from the labelled documents and score every document."""
    docs, labels = read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "labels")
    scored = score_quality(spark, docs, learn_quality(spark, docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
