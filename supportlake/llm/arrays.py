"""Words and shingles of whole texts as numpy arrays, read straight from Arrow's buffers.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than space and
the control characters 9 to 13; the letters A to Z count as lower case. Every
function works on a *piece*: the joined bytes of some consecutive texts, with
``offsets`` (one more than texts) marking where each text begins. A task thus
holds a few numbers per byte of one piece, whatever the size of its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, offsets, bytes) of consecutive texts; a null text is empty.

    A piece holds at most ``limit`` bytes, or one text that is longer.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, at[first:last + 1] - at[first], data[at[first]:at[last]]
        first = last


def joined(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a few texts."""
    texts = list(texts)
    return np.cumsum([0, *map(len, texts)]), np.frombuffer(b"".join(texts), np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can be used."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Hashed:
    """Hash of any stretch of the bytes in constant time: sums of bytes times powers of an odd number."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(1 << max(16, int(len(data) + 1).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self._sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal stretches of bytes give equal values; mix() them before using part of the bits."""
        return (self._sums[end] - self._sums[start]) * self._down[start]


def word_spans(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, bounds): the bytes of each word, and the number of words before each text."""
    space = _IS_SPACE[data]
    word = ~space
    first, last = word.copy(), word.copy()
    first[1:] &= space[:-1]
    last[:-1] &= space[1:]
    cuts = np.unique(offsets)
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = word[cuts]
    last[cuts - 1] = word[cuts - 1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets)


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each lower-cased word, number of words before each text)."""
    start, end, bounds = word_spans(offsets, data)
    return mix(Hashed(_LOWER[data]).between(start, end)), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each shingle, number of shingles before each text).

    A text of fewer than five words has its whole sequence as one shingle; a text without words has none.
    """
    width = SHINGLE_WORDS
    odd = [np.uint64(pow(_BASE, 3 * j + 2, 1 << 64)) for j in range(width + 1)]
    n = np.diff(bounds)
    count = np.where(n >= width, n - width + 1, n > 0)
    after = np.concatenate([[0], np.cumsum(count)])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for j in range(width):
        total += padded[j:j + len(words)] * odd[j]
    out = total[np.repeat(bounds[:-1] - after[:-1], count) + np.arange(after[-1])]
    for i in np.flatnonzero((n > 0) & (n < width)):
        own = words[bounds[i]:bounds[i + 1]]
        out[after[i]] = sum((int(w) * int(o) for w, o in zip(own, odd)), len(own) * int(odd[-1])) % (1 << 64)
    return mix(out), after


def shingle_sets(offsets: np.ndarray, data: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, bounds = shingle_hashes(*word_hashes(offsets, data))
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.unique(hashes[a:b])
