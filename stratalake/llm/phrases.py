"""Find phrases whose words keep company more often than chance, per language.

Texts are cut into chunks wherever a word of the content asks for it, so repeated passages
give equal chunks.  Each distinct chunk is kept once with the number of times it was seen.
A chunk runs on for a few words into the next one, so every phrase lies whole in the chunk
in which it begins and is counted there alone, as often as that chunk was seen.

Phrases are first counted as 64-bit values.  Those of common ones mark bits in a filter of
fixed size, which lets every common phrase pass, so only these are counted as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stratalake.llm.scratch import store
from stratalake.llm.wordhash import byte_codes, mix64, text_slices, word_hashes
from stratalake.session import read_input, ship_package

LONGEST = 5
LEAST = 100
TOP = 2000
NO_LANGUAGE = "und"
#: One word in TRIGGER begins a new chunk.
TRIGGER = 16
#: Bits of the filter, whatever the size of the corpus.
FILTER_BITS = 26
SLICE_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: 0 for space and tab, 1 for signs that end a piece, 2 for bytes of words.
_KIND = np.full(256, 2, np.uint8)
_KIND[[0x20, 0x09]] = 0
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_spans(word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends, given which bytes belong to words; none spans two rows."""
    edge = np.zeros(len(word) + 1, bool)
    edge[offsets] = True
    before, after = np.concatenate([[False], word[:-1]]), np.concatenate([word[1:], [False]])
    return np.flatnonzero(word & (edge[:-1] | ~before)), np.flatnonzero(word & (edge[1:] | ~after)) + 1


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """(row, text, phrases begun) of each chunk of the rows that ``offsets`` cut from ``data``."""
    codes = byte_codes()
    codes[_KIND < 2] = 0
    hashes, before = word_hashes(data, offsets, codes, (_KIND == 2).astype(np.uint8))
    if len(hashes) == 0:
        return np.zeros(0, np.int64), [], np.zeros(0, np.int32)
    kind = _KIND[data]
    word = kind == 2
    starts, ends = word_spans(word, offsets)
    row = np.repeat(np.arange(len(before) - 1), np.diff(before))
    stops = np.cumsum(kind == 1, dtype=np.int32)[starts]
    piece = np.ones(len(starts), bool)
    piece[1:] = (np.diff(row) > 0) | (np.diff(stops) > 0)
    first = np.flatnonzero(piece | (hashes % np.uint64(TRIGGER) == 0))
    begun = np.diff(np.append(first, len(starts)))
    piece_ends = np.append(np.flatnonzero(piece), len(starts))
    last = np.minimum(first + begun + LONGEST - 1, piece_ends[np.searchsorted(piece_ends, first, "right")]) - 1
    sizes = ends - starts                                   # words are set next to each other, one space apart
    line = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
    line[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = _LOWER[data[word]]
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = line.tobytes()
    return row[first], [text[a:b] for a, b in zip(begins[first].tolist(), (begins + sizes)[last].tolist())], begun.astype(np.int32)


def parse_texts(docs: DataFrame) -> DataFrame:
    """The dictionary of chunks: lang, chunk, begun (how many of its words begin phrases of its own) and n."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                owners, chunks, begun = cut_chunks(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners + row)), pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(begun)],
                                                 ["lang", "chunk", "begun"])

    slim = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    return slim.mapInArrow(parse, "lang string, chunk string, begun int").groupBy("lang", "chunk", "begun").agg(F.count(F.lit(1)).alias("n"))


class ChunkPhrases:
    """The phrases that begin in each of some chunks, as 64-bit values, in order of length."""

    def __init__(self, langs: pa.Array, begun: np.ndarray, times: np.ndarray, data: np.ndarray, offsets: np.ndarray):
        self.langs, self.text = langs, data
        self.begins, self.ends = word_spans(data != 0x20, offsets)
        self.words, before = word_hashes(data, offsets, byte_codes())
        counts = np.diff(before)
        place = np.arange(len(self.words)) - np.repeat(before[:-1], counts)
        self.row = np.repeat(np.arange(len(counts)), counts)
        self.times = times[self.row]
        self.room = np.where(place < begun[self.row], counts[self.row] - place, 0)     # words up to the chunk's end; 0 past its own
        coded = langs.dictionary_encode()
        seeds = [int.from_bytes(hashlib.blake2b(l.encode(), digest_size=8).digest(), "little") for l in coded.dictionary.to_pylist()]
        self.seed = np.array(seeds, np.uint64)[coded.indices.to_numpy()][self.row]

    def by_length(self, longest: int, marks: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, places, values) of the phrases up to ``longest`` words.

        Those of three words and more come only if all their neighbouring words are marked as common pairs.
        """
        value = mix64(self.words ^ self.seed)
        yield 1, (places := np.flatnonzero(self.room)), value[places]
        for size in range(2, min(longest, len(value)) + 1):
            value = mix64(value[:len(self.words) - size + 1] * _BASE + self.words[size - 1:])
            fits = self.room[:len(value)] >= size
            if size == 2:
                pairs = _passes(marks, value)
            else:
                common = pairs[:len(value)] if size == 3 else common[:len(value)]
                common = common & pairs[size - 2:]
                fits &= common
            yield size, (places := np.flatnonzero(fits)), value[places]


def _chunk_phrases(batch: pa.RecordBatch) -> Iterator[ChunkPhrases]:
    begun, times = batch.column(2).to_numpy(), batch.column(3).to_numpy()
    for row, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
        rows = slice(row, row + len(offsets) - 1)
        yield ChunkPhrases(batch.column(0).slice(row, len(offsets) - 1), begun[rows], times[rows], data, offsets)


def _passes(marks: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values >> np.uint64(64 - FILTER_BITS)
    return marks[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1) > 0


def mark_common(chunks: DataFrame, sizes: range, least: int, marks: np.ndarray) -> np.ndarray:
    """``marks`` with the bits of all phrases of these lengths that occur ``least`` times or more.

    Phrases of three words and more are counted only where all their pairs are marked.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for phrases in _chunk_phrases(batch):
                found = [(value, phrases.times[places]) for size, places, value in phrases.by_length(sizes[-1], marks) if size in sizes]
                values, times = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0))
                distinct, at = np.unique(values, return_inverse=True)
                total = np.bincount(at, times, len(distinct)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(total)], ["value", "n"])

    common = chunks.mapInArrow(count, "value bigint, n bigint").groupBy("value").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.shiftrightunsigned("value", 64 - FILTER_BITS)
    bits = common.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(value, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    found = bits.toArrow()                                  # at most 2^(FILTER_BITS - 6) rows
    marks = marks.copy()
    marks[found.column("word").to_numpy()] |= found.column("bits").to_numpy().view(np.uint64)
    return marks


def common_phrases(spark: SparkSession, chunks: DataFrame, least: int) -> DataFrame:
    """lang, phrase, size and f of every phrase of up to LONGEST words that occurs ``least`` times or more."""
    marks = mark_common(chunks, range(1, 3), least, np.zeros(1 << (FILTER_BITS - 6), np.uint64))
    marks = mark_common(chunks, range(3, LONGEST + 1), least, marks)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for phrases in _chunk_phrases(batch):
                text = phrases.text.tobytes()
                for size, places, value in phrases.by_length(LONGEST, marks):
                    common = _passes(marks, value)
                    places, value = places[common], value[common]
                    _, one, at = np.unique(value, return_index=True, return_inverse=True)
                    total = np.bincount(at, phrases.times[places], len(one)).astype(np.int64)
                    first = places[one]
                    spelled = [text[a:b] for a, b in zip(phrases.begins[first].tolist(), phrases.ends[first + size - 1].tolist())]
                    yield pa.RecordBatch.from_arrays([phrases.langs.take(pa.array(phrases.row[first])), pa.array(spelled, pa.binary()).cast(pa.string()),
                                                      pa.array(np.full(len(first), size, np.int32)), pa.array(total)], ["lang", "phrase", "size", "n"])

    spelled = chunks.mapInArrow(spell, "lang string, phrase string, size int, n bigint")
    return store(spark, spelled.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("f")).where(F.col("f") >= least), "common-phrases")


def score_phrases(common: DataFrame, totals: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n and score of the common phrases of two words and more.

    The score is 1000 times how much more often the phrase occurs than its two parts would meet
    by chance, rounded down, at the cut where that is lowest.  Phrases that occur only inside a
    longer common one are left out.
    """
    phrases = common.where("size > 1")
    words = F.split("phrase", " ")

    def joined(first: Column, length: Column) -> Column:
        return F.array_join(F.slice(words, first, length), " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("*", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(common.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    cuts = cuts.join(F.broadcast(totals), "lang")           # one row a language
    score = F.expr("(1000 * cast(f as decimal(18, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "n", F.col("f").alias("a"))).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda first: joined(first, length)))))
    inside = phrases.where("size > 2").select("lang", "f", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("inside"))
    found = lowest.select("lang", "phrase", "cut.*").join(inside, ["lang", "phrase"], "left")
    return found.where(F.coalesce(F.col("inside") < F.col("a"), F.lit(True))).drop("inside", "k")


def mine_phrases(spark: SparkSession, docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: the ``top`` phrases of each language.

    Reads lang and text only; every row counts, repeated ones too.  A null lang is ``und``,
    a null text is empty.  ``a`` is how often the phrase occurs, ``l`` and ``r`` its parts, ``n``
    all words.  Ties go to the more frequent phrase, then to the first by bytes.
    """
    ship_package(spark)
    chunks = store(spark, parse_texts(docs), "text-chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("begun") * F.col("n")).alias("n"))
    scored = score_phrases(common_phrases(spark, chunks, least), totals)
    order = F.col("score").desc(), F.col("a").desc(), F.col("phrase")
    # Each part of a language gives its best first, so no task sorts a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(32))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases that hold together best in each language of the corpus."""
    return mine_phrases(spark, read_input(spark, tables_dir, "documents"))
