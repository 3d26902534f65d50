"""Unigram piece encoding: the best-scored way to spell a text with pieces.

Pieces lie in a double-array trie: from state s the byte c leads to
``base[s] + c`` if ``check`` there names s.  A Viterbi pass over the text's
bytes keeps the best score at each place.  Characters that no piece covers are
spelled as byte pieces.  Spaces are written as a marker, so decoding restores them.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratalake.llm.token_counts import read_model
from stratalake.session import read_input, ship_package

SPACE_MARK = "▁"
#: Lower than any piece's score by this much, so bytes are used only where pieces fail.
BYTE_PENALTY = 10.0
#: Words of fewer than LONG_WORD characters are remembered within a task, up to this many at a time.
CACHED_WORDS = 100_000
LONG_WORD = 64


@dataclass
class DoubleArray:
    """Trie over byte strings; ``value[s]`` is the key ending at state s, or -1."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, keys: Sequence[bytes]) -> DoubleArray:
        """Place the sorted distinct ``keys``; a state's children take the first gap that fits them all."""
        order = sorted(range(len(keys)), key=keys.__getitem__)
        size = 1024 + 2 * sum(map(len, keys))
        base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        check[0] = 0
        search = 256
        todo = [(0, 0, len(order), 0)]
        while todo:
            state, low, high, depth = todo.pop()
            if len(keys[order[low]]) == depth:
                value[state] = order[low]
                low += 1
            children = []
            while low < high:
                byte, start = keys[order[low]][depth], low
                while low < high and keys[order[low]][depth] == byte:
                    low += 1
                children.append((byte, start, low))
            if not children:
                continue
            codes = np.array([c[0] for c in children])
            window = search
            while True:
                if window + 1024 >= len(check):
                    base = np.pad(base, (0, size))
                    check, value = (np.pad(a, (0, size), constant_values=-1) for a in (check, value))
                at = np.flatnonzero(check[window:window + 512] < 0) + window - codes[0]
                fits = (check[at[:, None] + codes] < 0).all(axis=1)
                if fits.any():
                    break
                window += 512
            at = int(at[fits.argmax()])
            base[state] = at
            check[at + codes] = state
            while (check[search:search + 64] >= 0).all():
                search += 64
            todo.extend((at + byte, start, end, depth + 1) for byte, start, end in children)
        last = int(np.flatnonzero(check >= 0)[-1]) + 257
        return cls(base[:last].copy(), check[:last].copy(), value[:last].copy())


class PieceCodec:
    """Encode and decode with a vocabulary of (piece, log score); ``byte_ids`` spell bytes."""

    def __init__(self, pieces: Sequence[tuple[str, int, float]], byte_ids: Sequence[int]):
        self.ids = [piece[1] for piece in pieces]
        self.scores = [piece[2] for piece in pieces]
        self.trie = DoubleArray.build([piece[0].encode() for piece in pieces])
        self.byte_ids = list(byte_ids)
        self.byte_score = min(self.scores) - BYTE_PENALTY
        self.spelling = {i: text.replace(SPACE_MARK, " ").encode() for text, i, _ in pieces}
        self.spelling.update((i, bytes([b])) for b, i in enumerate(self.byte_ids))
        # Pieces hold markers only in front, so the best spelling of a text joins those of its marked
        # words; a character in no piece stands alone for the same reason.
        if any(SPACE_MARK in text.lstrip(SPACE_MARK) for text, _, _ in pieces):
            raise ValueError("a piece spans the start of a space run")
        held = {c for text, _, _ in pieces for c in text}
        alone = "".join(c for c in "\n\t\r" if c not in held)
        self._words = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}{alone}]*|[^{SPACE_MARK}{alone}]+" + (f"|[{alone}]" if alone else ""))
        self._lists = None

    def _as_lists(self) -> tuple:
        """The trie as plain arrays, whose single values are read faster than those of numpy."""
        self._lists = *(array("i", a.tobytes()) for a in (self.trie.base, self.trie.check, self.trie.value)), self.scores
        return self._lists

    def best_spelling(self, text: str) -> list[int]:
        """Ids of the pieces with the greatest sum of scores that spell ``text``."""
        data = text.encode()
        base, check, value, scores = self._lists or self._as_lists()
        size = len(data)
        best = [-math.inf] * (size + 1)
        best[0] = 0.0
        origin = [0] * (size + 1)
        used = [-1] * (size + 1)
        for start in range(size):
            so_far = best[start]
            if data[start] & 0xC0 == 0x80:
                continue
            width = 1 if data[start] < 0x80 else 2 if data[start] < 0xE0 else 3 if data[start] < 0xF0 else 4
            covered = False
            state, at = 0, start
            while at < size:
                following = base[state] + data[at]
                if check[following] != state or following == 0:
                    break
                state = following
                at += 1
                key = value[state]
                if key >= 0:
                    covered |= at == start + width
                    score = so_far + scores[key]
                    if score > best[at]:
                        best[at], origin[at], used[at] = score, start, key
            if not covered and so_far + self.byte_score > best[start + width]:
                best[start + width], origin[start + width], used[start + width] = so_far + self.byte_score, start, -1
        found: list[int] = []
        at = size
        while at:
            start = origin[at]
            if used[at] < 0:
                found.extend(self.byte_ids[b] for b in reversed(data[start:at]))
            else:
                found.append(self.ids[used[at]])
            at = start
        return found[::-1]

    def best_spellings(self, words: list[str]) -> list[bytes]:
        """``best_spelling`` of many words at once, as packed 32-bit ids.

        The words advance through the trie together, one array step per place and
        piece length.  Words with characters outside the pieces go one by one.
        """
        data = [w.encode() for w in words]
        sizes = np.array([len(d) for d in data])
        longest = int(sizes.max())
        text = np.frombuffer(b"".join(d.ljust(longest, b"\0") for d in data), np.uint8).reshape(len(words), longest)
        trie, scores, ids = self.trie, np.array(self.scores), np.array(self.ids, np.int32)
        best = np.full((len(words), longest + 1), -np.inf)
        best[:, 0] = 0.0
        origin = np.zeros((len(words), longest + 1), np.int32)
        used = np.full((len(words), longest + 1), -1, np.int32)
        for start in range(longest):
            rows = np.flatnonzero(best[:, start] > -np.inf)
            state = np.zeros(len(rows), np.int32)
            for at in range(start, longest):
                following = trie.base[state] + text[rows, at]
                on = (trie.check[following] == state) & (following > 0)
                rows, state = rows[on], following[on]
                if len(rows) == 0:
                    break
                key = trie.value[state]
                ends = key >= 0
                row, piece = rows[ends], key[ends]
                score = best[row, start] + scores[piece]
                better = score > best[row, at + 1]
                row = row[better]
                best[row, at + 1], origin[row, at + 1], used[row, at + 1] = score[better], start, piece[better]
        every = np.arange(len(words))
        steps, place = [], sizes.copy()
        whole = best[every, sizes] > -np.inf
        place[~whole] = 0
        while place.any():
            piece = np.where(place > 0, used[every, place], -1)
            steps.append(np.where(piece >= 0, ids[piece], -1))
            place = np.where(place > 0, origin[every, place], 0)
        table = np.array(steps[::-1], np.int32).reshape(len(steps), len(words)).T
        packed = table[table >= 0].tobytes()
        ends = np.cumsum((table >= 0).sum(axis=1)) * 4
        begins = np.concatenate([[0], ends[:-1]])
        return [packed[a:b] if fine else array("i", self.best_spelling(w)).tobytes()
                for w, fine, a, b in zip(words, whole.tolist(), begins.tolist(), ends.tolist())]

    def encode_all(self, texts: Sequence[str], known: dict[str, bytes] | None = None) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none.

        ``known`` carries encoded words from call to call.
        """
        known = {} if known is None else known
        split = [self._words.findall(SPACE_MARK + t.replace(" ", SPACE_MARK)) if t else [] for t in texts]
        if len(known) > CACHED_WORDS:
            known.clear()
        new: dict[int, list[str]] = {}
        long = {}
        for word in {w for words in split for w in words}.difference(known):
            if len(word) < LONG_WORD:
                new.setdefault(len(word) // 8, []).append(word)
            else:
                long[word] = array("i", self.best_spelling(word)).tobytes()
        for words in new.values():
            for low in range(0, len(words), 5_000):
                part = words[low:low + 5_000]
                known.update(zip(part, self.best_spellings(part)))
        return [np.frombuffer(b"".join([known.get(w) or long[w] for w in words]), np.int32) for words in split]

    def decode(self, ids: Sequence[int]) -> str:
        """The text that ``ids`` spell, without the space that encoding puts in front."""
        text = b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def codec_from_model(model: bytes) -> PieceCodec:
    """A codec over the pieces of a SentencePiece file.

    Merge models rank their pieces instead of scoring them.  As word frequencies fall with
    rank by Zipf's law, the piece of rank r gets the log score -log(r + 1).
    """
    source = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces, byte_ids = [], {}
    for i in range(source.get_piece_size()):
        text = source.id_to_piece(i)
        if source.is_byte(i):
            byte_ids[int(text[1:-1], 16)] = i
        elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
            pieces.append((text, i, -math.log(1.0 + abs(source.get_score(i)))))
    return PieceCodec(pieces, [byte_ids[b] for b in range(256)])


def encode_texts(spark: SparkSession, docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """doc_id, piece_ids, n_pieces and restored (decoding gives the text back) for every row.

    Reads doc_id and text only.  Null and empty texts have no pieces and count as restored.
    A text that itself holds the space marker decodes with spaces there, so it is not restored.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(codec)      # as large as its vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = shared.value, {}
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                texts = ["" if t is None else t for t in part.column(1).to_pylist()]
                ids = own.encode_all(texts, known)
                restored = [own.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                lengths = np.array([len(i) for i in ids], np.int32)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(lengths), pa.array(restored)],
                                                 ["doc_id", "piece_ids", "n_pieces", "restored"])

    slim = docs.select(F.col("doc_id").cast("bigint"), "text")
    return slim.mapInArrow(encode, "doc_id bigint, piece_ids array<int>, n_pieces int, restored boolean")


def run_piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into pieces and check that they decode to it."""
    return encode_texts(spark, read_input(spark, tables_dir, "documents"), codec_from_model(read_model()))
