"""Find benchmark passages in training text with suffix arrays, and remove the documents that hold them.

Each shard of the training text gets a suffix array over its words. Every suffix of every benchmark item is looked up
in it by binary search, one word at a time: the range of suffixes that still agree shrinks, and where it runs empty
the longest verbatim match ends. A range that lasts for a whole window gives all places of that window in the shard.

Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z folded. A window is ten
consecutive words of an item, or a whole shorter item. Null texts have no words, items without words match nothing,
and items with the same id count as one. The benchmark is read in blocks of bounded size, each searched in the same
pass over the documents, so it may be larger than a task's memory allows at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from speaklake.llm.words import ALPHANUMERIC, covered, split_words, text_chunks

WINDOW = 10
BLOCK_BYTES, SHARD_BYTES = 16_000_000, 2_000_000  # a shard takes about 30 times its size in memory
FOUND = "n_words long, longest long, runs array<int>, items array<string>"


class Block(NamedTuple):
    """Words of some benchmark items: fingerprints, item of each word, words from there to the item's end, item ids,
    and per word the length of the window that begins there (0: none)."""

    key: np.ndarray
    item: np.ndarray
    left: np.ndarray
    ids: list[str]
    window: np.ndarray


def benchmark_blocks(benchmark: DataFrame, window: int = WINDOW, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The benchmark's items as blocks of about `size` bytes of text."""
    ids: list[str] = []
    texts: list[str] = []
    held = 0
    rows = benchmark.selectExpr("coalesce(cast(item_id as string), '') as id", "text").where("text is not null").toLocalIterator()
    for row in rows:
        ids.append(row["id"])
        texts.append(row["text"])
        held += len(row["text"])
        if held >= size:
            yield block_of(ids, texts, window)
            ids, texts, held = [], [], 0
    yield block_of(ids, texts, window)


def block_of(ids: list[str], texts: list[str], window: int) -> Block:
    parts = [(t.first, split_words(t, ALPHANUMERIC, fold=True)) for t in text_chunks(pa.array(texts, pa.string()))]
    item = np.concatenate([np.empty(0, np.int64), *(first + w.row for first, w in parts)])
    key = np.concatenate([np.empty(0, np.uint64), *(w.key for _, w in parts)])
    length = np.bincount(item, minlength=len(ids))
    start = np.cumsum(length) - length
    left = (start + length)[item] - np.arange(len(item))
    whole = left == length[item]
    return Block(key, item, left, ids, np.where(left >= window, window, np.where(whole & (length[item] < window), length[item], 0)))


def suffix_array(word: np.ndarray, row: np.ndarray, depth: int) -> np.ndarray:
    """Places of words ordered by the `depth` words that follow them in their text, by prefix doubling: places that
    are already alone at their rank are left out of later rounds."""
    n = len(word)
    order = np.argsort(word, kind="stable")
    rank = np.empty(n, np.int64)
    new = np.flatnonzero(np.append(True, word[order[1:]] != word[order[:-1]])[:n])
    size = np.diff(np.append(new, n))
    rank[order] = np.repeat(new, size)
    tied = order[np.repeat(size > 1, size)]
    known = 1
    while len(tied) and known < depth:
        after = np.minimum(tied + known, n - 1)
        follows = np.where((tied + known < n) & (row[after] == row[tied]), rank[after] + 1, 0)
        pair = rank[tied] * (n + 1) + follows
        by = np.argsort(pair, kind="stable")
        tied, pair = tied[by], pair[by]
        group = rank[tied]
        first = np.append(True, group[1:] != group[:-1])
        at = np.arange(len(tied))
        place = group + at - np.maximum.accumulate(np.where(first, at, 0))
        order[place] = tied
        new = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        size = np.diff(np.append(new, len(tied)))
        rank[tied] = np.repeat(place[new], size)
        tied = tied[np.repeat(size > 1, size)]
        known *= 2
    return order


def narrow(order: np.ndarray, word: np.ndarray, row: np.ndarray, low: np.ndarray, high: np.ndarray, offset: int,
           wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search in each range [low, high) of the suffix array: the first suffix whose word at `offset` is not
    below `wanted` (`after`: is above it). A suffix that ends before has the lowest word."""
    low, high = low.copy(), high.copy()
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            return low
        middle = (low[open_] + high[open_]) // 2
        at = order[middle]
        there = np.minimum(at + offset, len(word) - 1)
        found = np.where((at + offset < len(word)) & (row[there] == row[at]), word[there], -1)
        go = found <= wanted[open_] if after else found < wanted[open_]
        low[open_[go]] = middle[go] + 1
        high[open_[~go]] = middle[~go]


def search(block: Block, words_key: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Matches of a block in a shard: place, window length and item of each window found; longest match per text."""
    longest = np.zeros(int(row.max(initial=-1)) + 1, np.int64)
    nothing = (np.empty(0, np.int64),) * 3
    if not len(words_key) or not len(block.key):
        return *nothing, longest
    known, word = np.unique(words_key, return_inverse=True)
    at = np.minimum(np.searchsorted(known, block.key), len(known) - 1)
    test = np.where(known[at] == block.key, at, -2)
    order = suffix_array(word, row, int(block.left.max()))
    open_ = np.flatnonzero(test >= 0)
    low, high = np.zeros(len(open_), np.int64), np.full(len(open_), len(word))
    found = [nothing]
    for offset in range(int(block.left.max())):
        inside = block.left[open_] > offset
        open_, low, high = open_[inside], low[inside], high[inside]
        wanted = test[open_ + offset]
        low, high = (narrow(order, word, row, low, high, offset, wanted, after) for after in (False, True))
        some = low < high
        open_, low, high = open_[some], low[some], high[some]
        if not len(open_):
            break
        whole = (block.window[open_] > 0) & (block.window[open_] <= offset + 1)
        size = np.where(whole, high - low, 0)
        places = order[np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        longest[row[places]] = offset + 1
        ends = np.repeat(block.window[open_] == offset + 1, size)
        found.append((places[ends], np.full(ends.sum(), offset + 1), np.repeat(block.item[open_], size)[ends]))
    return *(np.concatenate(x) for x in zip(*found, strict=True)), longest


def with_matches(rows: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to rows with a `text`: its number of words, the longest match in words, the runs of matched words
    (start, end, start, end, ...) and the ids of the matched items."""
    own = [c for c in rows.columns if c not in ("n_words", "longest", "runs", "items")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*own).schema)
    for number, block in enumerate(benchmark_blocks(benchmark, window)):
        shared_block = rows.sparkSession.sparkContext.broadcast(block)

        def match(batches: Iterator[pa.RecordBatch], first: bool = number == 0, held=shared_block) -> Iterator[pa.RecordBatch]:
            block = held.value
            for b in batches:
                before = None if first else b.select(["longest", "runs", "items"]).to_pylist()
                counts, longest, runs, items = [], [], [], []
                for texts in text_chunks(b.column("text"), SHARD_BYTES):
                    n = len(texts.bounds) - 1
                    words = split_words(texts, ALPHANUMERIC, fold=True)
                    place, length, item, far = search(block, words.key, words.row)
                    bounds = np.searchsorted(words.row, np.arange(n + 1))
                    hit = covered(place, length, len(words.row))
                    text = np.searchsorted(bounds, place, "right") - 1
                    matched = {int(t): {block.ids[i] for i in np.unique(item[text == t])} for t in np.unique(text)}
                    for t in range(n):
                        old = before[texts.first + t] if before else {"longest": 0, "runs": [], "items": []}
                        if t in matched:
                            marks = hit[bounds[t]: bounds[t + 1]].copy()
                            for a, z in zip(old["runs"][::2], old["runs"][1::2], strict=True):
                                marks[a:z] = True
                            old = {"longest": max(old["longest"], int(far[t])), "items": sorted(matched[t] | set(old["items"])),
                                   "runs": np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]))).tolist()}
                        longest.append(old["longest"])
                        runs.append(old["runs"])
                        items.append(old["items"])
                    counts.append(np.diff(bounds))
                yield pa.RecordBatch.from_arrays(
                    [*(b.column(c) for c in own), pa.array(np.concatenate([np.empty(0, np.int64), *counts])), pa.array(longest, pa.int64()),
                     pa.array(runs, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))], [*own, "n_words", "longest", "runs", "items"])

        rows = (rows.select(*own) if number == 0 else rows).mapInArrow(match, f"{schema}, {FOUND}")
    return rows


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    packed = docs.selectExpr("text", "struct(*) as kept")
    return with_matches(packed, benchmark).where("size(runs) = 0").select("kept.*")


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in passages of `benchmark`, and the items that they come from."""
    found = with_matches(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    hit = "aggregate(sequence(1, size(runs), 2), 0L, (n, i) -> n + runs[i] - runs[i - 1])"
    return found.selectExpr("doc_id", "n_words", f"if(size(runs) = 0, 0L, {hit}) as n_hit", "cast(size(items) as long) as n_items",
                            "sha2(concat_ws(',', items), 256) as items_sha256", "size(runs) > 0 as contaminated", "longest")
