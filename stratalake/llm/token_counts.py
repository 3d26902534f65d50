"""Token counts of texts of any length, equal to encoding each text in one piece.

A huge text is encoded in overlapping chunks with token offsets.  Two chunks are
spliced at a boundary that both show and that is proven stable: a space after
another character.  No piece of the vocabulary spans such a place (checked when
the model loads), so what is merged on one side cannot depend on the other.
Where an overlap shows no such boundary, it is widened.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratalake.session import read_input, ship_package

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
LIMIT = 4096
MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"


def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """Load a model; fail if a piece could join text across the start of a space run."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i in range(processor.get_piece_size()):
        if SPACE_MARK in processor.id_to_piece(i).lstrip(SPACE_MARK):
            raise ValueError("this model has pieces across spaces, so chunks cannot be spliced at spaces")
    return processor


def token_starts(processor: sentencepiece.SentencePieceProcessor, text: str) -> list[int]:
    """Character offset at which each token of ``text`` begins."""
    begins = [piece.begin for piece in processor.encode(text, return_type="proto").pieces]   # in bytes
    if text.isascii():
        return begins
    data = np.frombuffer(text.encode(), np.uint8)
    return (np.cumsum(data & 0xC0 != 0x80) - 1)[begins].tolist()


def common_boundary(text: str, left: list[int], left_at: int, right: list[int], right_at: int, end: int) -> int | None:
    """First stable place after ``right_at`` and before ``end`` where both encodings begin a token.

    ``right_at`` itself is no such place: encoding puts a space in front of the chunk there.
    """
    seen = {left_at + start for start in left[bisect_left(left, right_at - left_at):]}
    for start in right:
        at = right_at + start
        if at >= end:
            return None
        if start and at in seen and text[at] == " " and text[at - 1] not in (" ", SPACE_MARK):
            return at
    return None


def spliced_count(text: str, starts_of: Callable[[str], list[int]], chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, encoded in chunks of ``chunk`` characters and an overlap."""
    total = 0
    first = begin = 0               # the present chunk is encoded from ``first`` and counted from ``begin``
    end = min(chunk + overlap, len(text))
    starts = starts_of(text[:end])
    while end < len(text):
        reach, width = max(first + chunk, begin), overlap
        while True:
            next_end = min(reach + chunk + width, len(text))
            following = starts_of(text[reach:next_end])
            splice = common_boundary(text, starts, first, following, reach, end)
            if splice is not None or end == len(text):
                break
            width *= 2
            end = min(reach + width, len(text))
            starts = starts_of(text[first:end])
        if splice is None:
            break
        total += bisect_left(starts, splice - first) - bisect_left(starts, begin - first)
        first, begin, starts, end = reach, splice, following, next_end
    return total + len(starts) - bisect_left(starts, begin - first)


def count_tokens(spark: SparkSession, docs: DataFrame, model: bytes, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for every row of ``docs``.

    Reads doc_id and text only.  A null text counts as empty: no bytes, no tokens.
    Repeated rows are counted one by one.
    """
    ship_package(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load_model(model)
        for batch in batches:
            texts = ["" if t is None else t for t in batch.column(1).to_pylist()]
            counts = [0] * len(texts)
            short = [i for i, t in enumerate(texts) if len(t) <= CHUNK_CHARS]
            for at in range(0, len(short), 256):
                rows = short[at:at + 256]
                for i, ids in zip(rows, processor.encode([texts[i] for i in rows], num_threads=1)):
                    counts[i] = len(ids)
            for i, text in enumerate(texts):
                if len(text) > CHUNK_CHARS:
                    counts[i] = spliced_count(text, lambda part: token_starts(processor, part))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    slim = docs.select(F.col("doc_id").cast("bigint"), "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"))
    counted = slim.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """The bytes of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens and flag those beyond the context limit."""
    return count_tokens(spark, read_input(spark, tables_dir, "documents"), read_model())
