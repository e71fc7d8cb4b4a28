"""Remove byte strings that occur more than once in the corpus.

Every byte covered by a 400-byte string that also starts anywhere else is removed. The strings are found by prefix
doubling, as for a suffix array: positions are ranked by the string that follows them, those with a rank of their own
drop out, and the others are ranked again by twice the length, until the length passes what two equal 400-byte
strings must share. Ranks are fingerprints, sorted in buckets, so a round needs no global order.

Only some positions take part: those whose next eight bytes hash lowest among 96 neighbours. Equal strings choose
equal positions, so each 400-byte string has one at a fixed place (its pivot), and around the pivots that are left the
strings are compared in full: first all strings of a pivot at once, and one by one where those differ.

Fingerprints have 64 bits: of n compared strings, about n*n / 2**65 may be taken for equal by chance. A null text is
an empty one. Rows with equal id and text count as one document: they are not each other's repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from speaklake.llm.repeats import BUCKETED, NO_ID, Places, identified, matched, scattered, shares, to_buckets, with_places
from speaklake.llm.words import Spans, Texts, covered, mixed, text_chunks

LENGTH, NEIGHBOURS, GRAM = 400, 96, 8
#: Prefix lengths of the rounds. A string begins 95 to 190 bytes before its pivot, so from 95 bytes before the pivot
#: on, equal strings share at least 400 - 190 + 95 = 305 bytes.
ROUNDS = (152, 304)


class Pivots(NamedTuple):
    """Pivots of a chunk: text number, position, and the first and last start of the strings that they stand for."""

    row: np.ndarray
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray


def sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every `size` consecutive values, from running ones within blocks of that size."""
    n = len(values) - size + 1
    blocks = np.pad(values, (0, -len(values) % size), mode="edge").reshape(-1, size)
    ahead = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:n], ahead[size - 1: size - 1 + n])


def pivots(texts: Texts) -> Pivots:
    data, n = texts.data, len(texts.data) - GRAM + 1
    if n < LENGTH - GRAM + 1:
        return Pivots(*(np.empty(0, np.int64) for _ in range(4)))
    grams = np.ndarray(n, "<u8", np.ascontiguousarray(data), strides=(1,))
    order = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    lowest = np.pad(sliding(order, NEIGHBOURS, np.minimum), NEIGHBOURS - 1)
    at = np.flatnonzero(sliding(lowest, NEIGHBOURS, np.maximum) == order)
    row = np.searchsorted(texts.bounds, at, "right") - 1
    before = np.append(-NEIGHBOURS, at[:-1])
    low = np.maximum(before - NEIGHBOURS + 2, texts.bounds[row])
    high = np.minimum(at - NEIGHBOURS + 1, texts.bounds[row + 1] - LENGTH)
    some = low <= high
    return Pivots(row[some], at[some], low[some], high[some])


def places_at(b: pa.RecordBatch | pa.Table, texts: Texts, row: np.ndarray, key: np.ndarray, at: np.ndarray) -> Places:
    return Places(key, b.column("doc").to_numpy()[texts.first + row], b.column("tie").to_numpy()[texts.first + row],
                  (at - texts.bounds[row]).astype(np.int32))


def prefixes(b: pa.RecordBatch | pa.Table, texts: Texts, p: Pivots, length: int) -> Places:
    start = p.at - NEIGHBOURS + 1
    return places_at(b, texts, p.row, Spans(texts.data).keys(start, start + length), p.at)


def known_pivots(b: pa.Table, offsets: np.ndarray, bounds: np.ndarray, ranked: bool) -> Iterator[tuple[Texts, Pivots, np.ndarray]]:
    """The pivots of each chunk that are among the given offsets, with what their rank says: bit 2 that it is shared,
    bit 1 that another is first."""
    for texts in text_chunks(b.column("text")):
        n = len(texts.bounds) - 1
        given = offsets[bounds[texts.first]: bounds[texts.first + n]]
        row = np.repeat(np.arange(n), np.diff(bounds[texts.first: texts.first + n + 1]))
        marks = np.zeros(len(texts.data) + 1, np.uint8)
        rank = given & 3 if ranked else np.zeros_like(given)
        np.bitwise_or.at(marks, texts.bounds[row] + (given >> 2 if ranked else given), (rank | 4).astype(np.uint8))
        p = pivots(texts)
        some = marks[p.at] > 0
        p = Pivots(*(x[some] for x in p))
        yield texts, p, marks[p.at]


def without_repeated_strings(docs: DataFrame, digest: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and the bytes that are left, or with `digest` their SHA-256."""
    buckets, parts = shares(docs)
    rows = identified(docs, parts)
    last, kind = ("kept_sha256", "string") if digest else ("kept", "binary")

    def first_round(b: pa.RecordBatch) -> Iterator[Places]:
        for texts in text_chunks(b.column("text")):
            yield prefixes(b, texts, pivots(texts), ROUNDS[0])

    def next_round(length: int):
        def rank(b: pa.Table, offsets: np.ndarray, bounds: np.ndarray) -> pa.Table:
            return to_buckets([prefixes(b, texts, p, length) for texts, p, _ in known_pivots(b, offsets, bounds, False)], buckets, "likely")
        return rank

    def all_strings(b: pa.Table, offsets: np.ndarray, bounds: np.ndarray) -> pa.Table:
        """Rank pivots by all their strings at once: the bytes from the first string's start to the last one's end."""
        held = []
        for texts, p, _ in known_pivots(b, offsets, bounds, False):
            key = mixed(Spans(texts.data).keys(p.low, p.high + LENGTH) + (p.at - p.low).astype(np.uint64))
            held.append(places_at(b, texts, p.row, key, p.at))
        return to_buckets(held, buckets, "rank")

    def each_string(b: pa.Table, offsets: np.ndarray, bounds: np.ndarray) -> pa.Table:
        """Compare strings one by one, for one pivot of each rank. Where a rank is shared, all its strings repeat, and
        the first and the last cover the bytes of them all."""
        held, sure = [], []
        for texts, p, rank in known_pivots(b, offsets, bounds, True):
            size = np.where(rank & 1, 0, p.high - p.low + 1)
            row = np.repeat(p.row, size)
            start = np.repeat(p.low - (np.cumsum(size) - size), size) + np.arange(size.sum())
            held.append(places_at(b, texts, row, Spans(texts.data).keys(start, start + LENGTH), start))
            whole = (rank & 2) > 0
            row, start = np.tile(p.row[whole], 2), np.concatenate([p.low[whole], p.high[whole]])
            sure.append(places_at(b, texts, row, np.zeros(len(row), np.uint64), start))
        return to_buckets(held, buckets, "any", sure)

    def remove(b: pa.Table, offsets: np.ndarray, bounds: np.ndarray) -> pa.Table:
        out: list[tuple] = []
        for texts in text_chunks(b.column("text")):
            n = len(texts.bounds) - 1
            row = np.repeat(np.arange(n), np.diff(bounds[texts.first: texts.first + n + 1]))
            gone = covered(texts.bounds[row] + offsets[bounds[texts.first]: bounds[texts.first + n]], LENGTH, len(texts.data))
            begins = gone & ~np.append(False, gone[:-1])[: len(gone)]
            heads = texts.bounds[:-1][np.diff(texts.bounds) > 0]
            begins[heads] = gone[heads]
            counts = [np.diff(np.append(0, np.cumsum(x))[texts.bounds]) for x in (gone, begins)]
            left, size = texts.data[~gone].tobytes(), np.append(0, np.cumsum(np.diff(texts.bounds) - counts[0]))
            kept = [left[a:z] for a, z in zip(size[:-1], size[1:], strict=True)]
            out += zip(np.diff(texts.bounds), *counts, [hashlib.sha256(x).hexdigest() for x in kept] if digest else kept, strict=True)
        columns = list(zip(*out, strict=True)) or [[]] * 4
        return pa.table([b.column("doc"), *(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.string() if digest else pa.binary())],
                        ["doc_id", "n_bytes", "n_removed", "n_spans", last])

    found = matched(scattered(rows, first_round, buckets, "likely"), parts, "likely")
    for length in ROUNDS[1:]:
        found = matched(with_places(rows, found, next_round(length), BUCKETED), parts, "likely")
    found = matched(with_places(rows, found, all_strings, BUCKETED), parts, "rank")
    found = matched(with_places(rows, found, each_string, BUCKETED), parts, "any")
    return (with_places(rows, found, remove, f"doc_id long, n_bytes long, n_removed long, n_spans long, {last} {kind}")
            .selectExpr(f"nullif(doc_id, {NO_ID}L) as doc_id", "n_bytes", "n_removed", "n_spans", last))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document of `documents` in strings that the corpus holds more than once, and a digest of the rest."""
    return without_repeated_strings(spark.read.parquet(f"{root}/documents.parquet"), digest=True)
