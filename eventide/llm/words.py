"""Hashes of words and word shingles, for whole Arrow batches at a time.

Words are runs of bytes other than space and U+0009 to U+000D; A-Z count as a-z.
A word's hash is a polynomial over its bytes modulo 2**64, read off running sums,
so no Python object is made per word. Texts are taken in windows of about two
million bytes, which keeps the temporary arrays small for texts of any length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WINDOW = 2_000_000
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so different values stay different)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters() -> np.ndarray:
    codes = np.arange(1, 257, dtype=np.uint64)
    table = mixed(codes * np.uint64(BASE))
    table[65:91] = table[97:123]
    return table


LETTERS = _letters()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of many texts; keeps its tables of powers between calls."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def _tables(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            self._up, self._down = _powers(BASE, n), _powers(INVERSE, n)
        return self._up, self._down

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes in order, the index of each text's first word (one more entry
        than texts), and the words' lengths in bytes. Null texts have no words."""
        data, offsets = text_bytes(texts)
        found, starts, sizes = [], [], []
        low, end = int(offsets[0]), int(offsets[-1])
        while low < end:
            high = _window_end(data, offsets, low)
            hashes, begins, lengths = self._window(data[low:high], offsets - low)
            found.append(hashes)
            starts.append(begins + low)
            sizes.append(lengths)
            low = high
        if not found:
            empty = np.zeros(0, dtype=np.int64)
            return empty.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64), empty
        return (np.concatenate(found), np.searchsorted(np.concatenate(starts), offsets),
                np.concatenate(sizes))

    def _window(self, data: np.ndarray, edges: np.ndarray):
        inside = ~SPACE[data]
        edges = edges[(edges > 0) & (edges < len(data))]
        first, last = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
        first[1:] = ~inside[:-1]
        last[:-1] = ~inside[1:]
        first[edges], last[edges - 1] = True, True
        begins, ends = np.flatnonzero(first & inside), np.flatnonzero(last & inside) + 1
        up, down = self._tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(LETTERS[data] * up[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[begins]) * down[begins]), begins, ends - begins


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets at which its texts begin and end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), offsets


def _window_end(data: np.ndarray, offsets: np.ndarray, low: int) -> int:
    """Where the window from ``low`` ends: never inside a word."""
    end, high = int(offsets[-1]), low + WINDOW
    if high >= end:
        return end
    edge = int(offsets[np.searchsorted(offsets, high, side="right") - 1])
    if edge > low:
        return edge
    gaps = np.flatnonzero(SPACE[data[low:high]])
    if gaps.size:
        return low + int(gaps[-1]) + 1
    stop = int(offsets[np.searchsorted(offsets, high)])
    gaps = np.flatnonzero(SPACE[data[high:stop]])
    return high + int(gaps[0]) + 1 if gaps.size else stop


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words; element i begins at word i."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:n].copy()
    for j in range(1, size):
        out *= np.uint64(BASE)
        out ^= words[j:j + n]
    return mixed(out)


def shingle_set(words: np.ndarray, size: int, runs: np.ndarray | None = None) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; fewer words than ``size`` make one shingle.

    ``runs`` are the text's shingle hashes if the caller has them already.
    """
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    if len(words) < size:
        return shingles(words, len(words)) ^ np.uint64(len(words))
    return np.unique(shingles(words, size) if runs is None else runs)
