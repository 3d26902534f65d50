"""Align the tokens of two tokenizers on the bytes of the same text.

Places where both encodings end a token cut a text into groups of tokens that spell the
same bytes.  The libraries tell which characters a token covers, which is exact but for
tokens that end inside a character or are single bytes; the bytes they decode to refine
those.  In ASCII texts every character is a byte, so the decoded bytes alone give the cuts.

Neither encoding joins characters across a single space between two words, so the words of
a text are aligned alone, and only once each while a task remembers them.

The last tokens of a group end together: they are linked.  How often two ids are linked in
the whole corpus tells how well they correspond.  Of two linked tokens the shorter is the
end of the longer, so the vocabularies bound the number of pairs, whatever the corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratalake.llm.scratch import store
from stratalake.llm.token_counts import load_model, read_model
from stratalake.session import read_input, ship_package

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
ROWS = 500
#: Single spaces between characters that are no spaces in either library.
_BETWEEN_WORDS = re.compile("(?<=[^\\s\x85\u180e▁]) (?=[^\\s\x85\u180e▁])")
#: Words of up to WORD characters are remembered, up to KNOWN_WORDS at a time.
WORD = 64
KNOWN_WORDS = 150_000
WORDS_AT_ONCE = 2000


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class Alignment:
    """Token ids of both encodings, the byte at which each token ends, and the bytes where both end one."""

    left: np.ndarray
    right: np.ndarray
    left_ends: np.ndarray
    right_ends: np.ndarray
    cuts: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the tokens that end together."""
        return self.left[np.searchsorted(self.left_ends, self.cuts)], self.right[np.searchsorted(self.right_ends, self.cuts)]

    def groups(self) -> list[tuple[list[int], list[int]]]:
        """For each run of bytes between cuts, the ids that spell it in either encoding."""
        a, b = (np.searchsorted(ends, self.cuts, "right")[:-1] for ends in (self.left_ends, self.right_ends))
        return [(x.tolist(), y.tolist()) for x, y in zip(np.split(self.left, a), np.split(self.right, b))] if len(self.cuts) else []


#: Number of left and right tokens, written groups, and links as packed 64-bit values (left id above right id).
Word = tuple[int, int, str, bytes]


class TokenAligner:
    """Encodes texts with a ``tokenizers`` file (left) and a SentencePiece model (right)."""

    def __init__(self, left: bytes, right: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # a task has one core
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_str(left.decode())
        self.tokenizer.encode_special_tokens = True         # their strings in a text are plain text
        self.processor = load_model(right)
        alphabet, size = byte_alphabet(), self.tokenizer.get_vocab_size()
        spelled = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.left_bytes = [bytes(map(alphabet.__getitem__, t)) if alphabet.keys() >= set(t) else t.encode() for t in spelled]
        pieces = range(self.processor.get_piece_size())
        self.right_bytes = [bytes([int(self.processor.id_to_piece(i)[3:5], 16)]) if self.processor.is_byte(i)
                            else self.processor.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.single = np.array([self.processor.is_byte(i) for i in pieces])
        self.left_sizes, self.right_sizes = (np.array([len(b) for b in table]) for table in (self.left_bytes, self.right_bytes))
        self._written = [f"{i}{sign}" for sign in ",|;" for i in range(max(size, len(pieces)))]

    def align(self, texts: Sequence[str | None]) -> Iterator[Alignment | None]:
        """The alignment of each text after a space; None if it is null, empty, or not what its tokens spell."""
        plain = [t for t in texts if t and t.isascii()]
        known = zip(self.tokenizer.encode_batch_fast([" " + t for t in plain], add_special_tokens=False), self.processor.encode(plain, num_threads=1)) if plain else iter(())
        for text in texts:
            if not text:
                yield None
                continue
            if text.isascii():
                encoding, right = next(known)
                left = encoding.ids
            else:
                encoding = self.tokenizer.encode(" " + text, add_special_tokens=False)
                pieces = [(p.id, p.end) for p in self.processor.encode(text, return_type="proto").pieces]
                left, right = encoding.ids, [i for i, _ in pieces]
            data = b" " + text.encode()
            if b"".join(map(self.left_bytes.__getitem__, left)) != data or b"".join(map(self.right_bytes.__getitem__, right)) != data:
                yield None
                continue
            left, right = np.array(left), np.array(right)
            left_ends, right_ends = self.left_sizes[left].cumsum(), self.right_sizes[right].cumsum()
            if not text.isascii():
                left_ends = self._character_ends(data, np.array(encoding.offsets), left_ends)
                right_ends = np.where(self.single[right], right_ends, np.array([end for _, end in pieces]) + 1)
            yield Alignment(left, right, left_ends, right_ends, np.intersect1d(left_ends, right_ends, assume_unique=True))

    @staticmethod
    def _character_ends(data: bytes, spans: np.ndarray, decoded_ends: np.ndarray) -> np.ndarray:
        """Byte ends of tokens that cover the characters ``spans``; those inside a character end where their bytes do."""
        starts = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        inside = np.append(spans[1:, 0] < spans[:-1, 1], False)
        return np.where(inside, decoded_ends, starts[spans[:, 1]])

    def written_groups(self, found: Alignment) -> list[str]:
        """Every group as ``a1,a2|b1,b2``, ids in order."""
        group, other = np.searchsorted(found.cuts, found.left_ends), np.searchsorted(found.cuts, found.right_ends)
        ids = np.empty(len(group) + len(other), np.int64)
        size = len(self._written) // 3
        ids[np.arange(len(group)) + np.searchsorted(other, group)] = found.left + size * (found.left_ends == found.cuts[group])
        ids[np.arange(len(other)) + np.searchsorted(group, other, "right")] = found.right + 2 * size * (found.right_ends == found.cuts[other])
        return "".join(map(self._written.__getitem__, ids.tolist()))[:-1].split(";")

    def align_words(self, words: Sequence[str]) -> list[Word | None]:
        """Each word on its own; None for one that is not what its tokens spell."""
        found, = self.align([" ".join(words)])
        if found is None:
            half = len(words) // 2
            return self.align_words(words[:half]) + self.align_words(words[half:]) if half else [None]
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        left, right, cut = ([0, *np.searchsorted(e, ends, "right").tolist()] for e in (found.left_ends, found.right_ends, found.cuts))
        groups, (a, b) = self.written_groups(found), found.links()
        links = (a << 32 | b).tobytes()
        return [(left[i + 1] - left[i], right[i + 1] - right[i], ";".join(groups[cut[i]:cut[i + 1]]), links[8 * cut[i]:8 * cut[i + 1]]) for i in range(len(words))]

    def align_all(self, texts: Sequence[str | None], known: dict[str, Word | None]) -> Iterator[Word]:
        """Each text as one long word, without tokens where it has none; ``known`` carries words from call to call."""
        split = [_BETWEEN_WORDS.split(t) if t else [] for t in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = {w for words in split for w in words}.difference(known)
        long = {w for w in new if len(w) > WORD}
        for alike in ([w for w in new - long if w.isascii()], [w for w in new - long if not w.isascii()]):
            for words in batched(alike, WORDS_AT_ONCE):
                known.update(zip(words, self.align_words(words)))
        known.update((w, self.align_words([w])[0]) for w in long)
        for words in split:
            found = list(map(known.__getitem__, words))
            if not found or None in found:
                yield 0, 0, "", b""
            else:
                left, right, written, links = zip(*found)
                yield sum(left), sum(right), ";".join(written), b"".join(links)
        for word in long:
            del known[word]


def _distinct_links(links: list[bytes]) -> pa.Array:
    """For each row's packed links, the distinct ones with the times they occur."""
    found = [np.unique(np.frombuffer(each, np.int64), return_counts=True) for each in links]
    ends = np.cumsum([0, *(len(pairs) for pairs, _ in found)])
    pairs, times = (np.concatenate(column) for column in zip(*found))
    fields = (pairs >> 32, pairs & 0xFFFFFFFF, times)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(f, pa.int32()) for f in fields], ["a", "b", "times"]))


def align_texts(spark: SparkSession, docs: DataFrame, left: bytes, right: bytes) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, groups_sha256, links and row for every row of ``docs``, as a stored table.

    ``links`` has each pair of linked ids once, with the times it occurs; ``row`` tells rows
    apart.  Reads doc_id and text only.  Null and empty texts, and those that a tokenizer
    changes, have no tokens and an empty groups_sha256.
    """
    ship_package(spark)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, known = TokenAligner(left, right), {}
        for batch in batches:
            for low in range(0, len(batch), ROWS):
                part = batch.slice(low, ROWS)
                n_left, n_right, written, links = zip(*aligner.align_all(part.column(1).to_pylist(), known))
                prints = [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written]
                counts = (n_left, n_right, [len(each) // 8 for each in links])
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.int32()) for c in counts), pa.array(prints), _distinct_links(links)],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    slim = docs.select(F.col("doc_id").cast("bigint"), "text")
    aligned = slim.mapInArrow(align, "doc_id bigint, n_a int, n_b int, n_groups int, groups_sha256 string, links array<struct<a int, b int, times int>>")
    return store(spark, aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")


def count_links(aligned: DataFrame) -> DataFrame:
    """a, b and n: how often each two ids are linked in all rows of ``aligned``."""
    return aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("n"))


def rate_links(spark: SparkSession, aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows of ``aligned`` with n_links, n_best (links whose count is the highest of their b) and count_sum.

    ``counts`` is broadcast; vocabularies of 50,000 ids have some 600,000 possible pairs.
    """
    counts = store(spark, counts, "link-counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("most"))
    rated = counts.join(highest, "b").select("a", "b", "n", (F.col("n") == F.col("most")).cast("bigint").alias("best"))
    links = aligned.select("row", F.inline("links")).join(F.broadcast(rated), ["a", "b"])
    sums = {"n_links": F.col("times"), "n_best": F.col("times") * F.col("best"), "count_sum": F.col("times") * F.col("n")}
    rates = links.groupBy("row").agg(*(F.sum(each).alias(name) for name, each in sums.items()))
    return aligned.drop("links").join(rates, "row", "left").drop("row").fillna(0, list(sums))


def run_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align every document's tokens in two vocabularies and rate the links between their ids."""
    aligned = align_texts(spark, read_input(spark, tables_dir, "documents"), read_model(name=BYTE_LEVEL_FILE), read_model(name=PIECE_FILE))
    counts = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return rate_links(spark, aligned, count_links(aligned)).select("doc_id", *(F.col(c).cast("bigint") for c in counts), "groups_sha256")
