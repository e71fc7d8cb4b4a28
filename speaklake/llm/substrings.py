"""Remove word runs that the corpus has held before.

A run of twenty words is removed wherever its word sequence also starts earlier: in a document with a smaller id, or
before in the same one. To find them without comparing every position, eight-word anchors are taken only where the
position in the document, modulo 13, is 0, 1, 3 or 9. Any difference between two positions is a difference of two of
these numbers, so two equal twenty-word runs share an anchor at the same place in both, wherever they begin. Only
runs around anchors that occur twice are compared in full.

Fingerprints have 64 bits: of n compared runs, about n*n / 2**65 may be taken for equal by chance. A null text has no
words. Rows without an id come first; rows with equal id and text count as one document and keep their words alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from speaklake.llm.repeats import BUCKETED, NO_ID, Places, identified, matched, scattered, shares, to_buckets, with_places
from speaklake.llm.words import covered, runs_of, split_words, text_chunks

RUN, PERIOD, COVER = 20, 13, (0, 1, 3, 9)
ANCHOR = RUN - PERIOD + 1


def places_of(b: pa.RecordBatch | pa.Table, first: int, row: np.ndarray, key: np.ndarray, place: np.ndarray) -> Places:
    return Places(key, b.column("doc").to_numpy()[first + row], b.column("tie").to_numpy()[first + row], place.astype(np.int32))


def anchors(b: pa.RecordBatch) -> Iterator[Places]:
    chosen = np.isin(np.arange(PERIOD), COVER)
    for texts in text_chunks(b.column("text")):
        words = split_words(texts)
        begin = np.searchsorted(words.row, np.arange(len(texts.bounds)))
        key, at = runs_of(words, ANCHOR)
        place = at - begin[words.row[at]]
        on = chosen[place % PERIOD]
        yield places_of(b, texts.first, words.row[at[on]], key[on], place[on])


def runs_near_anchors(b: pa.Table, offsets: np.ndarray, bounds: np.ndarray) -> Iterator[Places]:
    """Every run of RUN words that holds a repeated anchor in its first PERIOD positions."""
    for texts in text_chunks(b.column("text")):
        n = len(texts.bounds) - 1
        words = split_words(texts)
        begin = np.searchsorted(words.row, np.arange(n + 1))
        size = np.diff(bounds[texts.first: texts.first + n + 1])
        row = np.repeat(np.arange(n), size)
        end = begin[row] + offsets[bounds[texts.first]: bounds[texts.first + n]] + 1
        start = np.maximum(end - PERIOD, begin[row])
        near = covered(start, end - start, len(words.row))
        key, at = runs_of(words, RUN)
        at, key = at[near[at]], key[near[at]]
        yield places_of(b, texts.first, words.row[at], key, at - begin[words.row[at]])


def trimmed(b: pa.Table, offsets: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[bytes]]]:
    """Per chunk: first row, words of each text, words removed, and the remaining words joined by single blanks."""
    for texts in text_chunks(b.column("text")):
        n = len(texts.bounds) - 1
        words = split_words(texts, keys=False)
        begin = np.searchsorted(words.row, np.arange(n + 1))
        row = np.repeat(np.arange(n), np.diff(bounds[texts.first: texts.first + n + 1]))
        gone = covered(begin[row] + offsets[bounds[texts.first]: bounds[texts.first + n]], RUN, len(words.row))
        row, start, end = words.row[~gone], words.start[~gone], words.end[~gone]
        data = np.append(texts.data, np.uint8(0))
        more = end[:-1][row[1:] == row[:-1]]
        data[more] = 0x20
        keep = np.append(covered(start, end - start, len(texts.data)), False)
        keep[more] = True
        cuts = np.append(0, np.cumsum(keep))[texts.bounds]
        left = data[keep].tobytes()
        yield texts.first, np.diff(begin), np.bincount(words.row[gone], minlength=n), [left[a:z] for a, z in zip(cuts[:-1], cuts[1:], strict=True)]


def without_repeated_runs(docs: DataFrame, digest: bool = False) -> DataFrame:
    """doc_id, n_words, n_removed and the text that is left, or with `digest` its SHA-256."""
    buckets, parts = shares(docs)
    rows = identified(docs, parts)
    last = "kept_sha256" if digest else "text"

    def compare(texts: pa.Table, offsets: np.ndarray, bounds: np.ndarray) -> pa.Table:
        return to_buckets(list(runs_near_anchors(texts, offsets, bounds)), buckets, report="later")

    def trim(texts: pa.Table, offsets: np.ndarray, bounds: np.ndarray) -> pa.Table:
        found = list(trimmed(texts, offsets, bounds))
        left = [hashlib.sha256(x).hexdigest() if digest else x.decode() for _, _, _, out in found for x in out]
        total, gone = (np.concatenate([np.empty(0, np.int64), *(x[i] for x in found)]) for i in (1, 2))
        return pa.table([texts.column("doc"), pa.array(total), pa.array(gone), pa.array(left, pa.string())], ["doc_id", "n_words", "n_removed", last])

    near = matched(scattered(rows, anchors, buckets, report="likely"), parts, report="likely")
    again = matched(with_places(rows, near, compare, BUCKETED), parts, report="later")
    return (with_places(rows, again, trim, f"doc_id long, n_words long, n_removed long, {last} string")
            .selectExpr(f"nullif(doc_id, {NO_ID}L) as doc_id", "n_words", "n_removed", last))


def repeated_word_runs(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document of `documents` that repeat earlier text, and a digest of what is left."""
    return without_repeated_runs(spark.read.parquet(f"{root}/documents.parquet"), digest=True)
