"""Words of whole text columns as numpy arrays, and fingerprints of word runs.

Tasks that look at every word of the corpus work on these arrays instead of on lists of strings. Texts are
taken as UTF-8 bytes; a null text has no words. `text_chunks` hands out a column in pieces of bounded size, so
the memory of a task follows its longest text and not the number of texts in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
STEP = np.uint64(0xD6E8FEB86659FD93)

#: Bytes of words that end at blanks: everything but space, tab, line feed, vertical tab, form feed, return.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of letters and digits: after folding, 0-9, a-z and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: A-Z as a-z, other bytes unchanged.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[0x41:0x5B] += 0x20


class Texts(NamedTuple):
    """Consecutive texts: their bytes, one after the other, and where each begins (with the end of the last)."""

    data: np.ndarray
    bounds: np.ndarray
    first: int


class Words(NamedTuple):
    """Words in text order: number of their text in the chunk, first byte, byte after the last, fingerprint."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def text_chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a column in order, in chunks of about `size` bytes; a longer text is a chunk of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield Texts(data[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first], first)
        first = last


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * STEP
    keys = (keys ^ (keys >> np.uint64(29))) * BASE
    return keys ^ (keys >> np.uint64(32))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, INVERSE)):
            steps = np.full(n, base)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class Spans:
    """Fingerprints of any spans of the same bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(0x1F35)) * up[:-1], out=self.sums[1:])

    def keys(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def split_words(texts: Texts, inside: np.ndarray = NOT_BLANK, fold: bool = False, keys: bool = True) -> Words:
    """The words of a chunk: maximal runs of bytes marked in `inside`, within one text; `fold` lower-cases A-Z."""
    mask = np.zeros(len(texts.data) + 1, bool)
    mask[:-1] = inside[texts.data]
    before = np.zeros(len(mask), bool)
    before[1:] = mask[:-1]
    before[texts.bounds] = False
    start = np.flatnonzero(mask & ~before)
    after = np.zeros(len(mask), bool)
    after[:-1] = mask[1:]
    after[texts.bounds[1:][texts.bounds[1:] > 0] - 1] = False
    end = np.flatnonzero(mask & ~after) + 1
    row = np.searchsorted(texts.bounds, start, "right") - 1
    key = Spans(FOLD[texts.data] if fold else texts.data).keys(start, end) if keys else np.empty(0, np.uint64)
    return Words(row, start, end, key)


def runs_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every n consecutive words of one text, and the index of the first word of each."""
    if len(words.row) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    size, key = 1, words.key
    for bit in bin(n)[3:]:  # n consecutive words from pairs of shorter runs
        key = mixed(key[:-size] * BASE + key[size:])
        size *= 2
        if bit == "1":
            key = mixed(key[:-1] * BASE + words.key[size:])
            size += 1
    at = np.flatnonzero(words.row[: len(words.row) - n + 1] == words.row[n - 1:])
    return key[at], at


def grouped(keys: np.ndarray, *later: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together (ties by `later`), and where in it a new key begins."""
    order = np.lexsort((*reversed(later), keys)) if later else np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    return order, new


def shared(new: np.ndarray) -> np.ndarray:
    """Of sorted keys with marks where a new one begins: those that occur more than once."""
    return ~new | ~np.append(new[1:], True)


def covered(start: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Marks of the n places that the intervals [start, start + length) cover."""
    steps = np.bincount(start, minlength=n + 1).astype(np.int64)
    steps -= np.bincount(start + length, minlength=n + 1)[: n + 1]
    return np.cumsum(steps[:n]) > 0
