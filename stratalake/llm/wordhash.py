"""Vectorised word and shingle fingerprints over Arrow text columns.

A text's words are its maximal runs of non-space bytes.  Every word becomes one
64-bit value; texts are worked through in slices, so memory follows the slice
size and the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Class of each byte; a word is a run of one class other than 0 (white space).
WORD_CLASSES = (~_SPACE).astype(np.uint8)
#: As WORD_CLASSES, but ASCII signs such as ``|`` form words of their own.
TOKEN_CLASSES = np.array([0 if _SPACE[b] else 1 if b >= 0x80 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(seed: int = 0, lower: bool = True) -> np.ndarray:
    """A 64-bit code per byte value: 0 for white space, A-Z as a-z if ``lower``."""
    values = np.arange(256, dtype=np.uint64)
    if lower:
        values[65:91] += np.uint64(32)
    codes = mix64((values + np.uint64(1 + 1000 * seed)) * _BASE)
    codes[_SPACE] = 0
    return codes


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of about ``slice_bytes``.

    Null texts count as empty.  A longer text forms a slice of its own.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, raw[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray,
                classes: np.ndarray = WORD_CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, word count before each row) for the rows of one slice."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    kind = classes[data]
    begins = kind > 0
    begins[1:] &= kind[1:] != kind[:-1]
    row_starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[row_starts] = kind[row_starts] > 0
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    powers = np.cumprod(np.full(int(spans.max()), _BASE | np.uint64(1)))
    values = codes[data[starts[0]:]] * powers[place]
    hashes = mix64(np.add.reduceat(values, starts - starts[0]))
    return hashes, np.searchsorted(starts, offsets, side="left")


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word runs of length ``size`` in one text.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    if len(words) == 0:
        return words
    span = min(size, len(words))
    total = np.full(len(words) - span + 1, np.uint64(span))
    for i in range(span):
        total = mix64(total * _BASE + words[i:len(words) - span + 1 + i])
    return np.unique(total)
