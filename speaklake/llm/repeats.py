"""Find which places of a corpus hold the same content, for keys of any frequency.

Tasks describe places as arrays: a key (fingerprint of the content), the document and the offset in it. Equal keys
meet in a bucket. A key that a third of the corpus shares doesn't fill its bucket: within a task all but one of its
places are settled at once, and only that one goes on. Places travel as packed arrays, many to a row, since there
may be one for every few words of the corpus.

A document is known by its id and a hash of its text, so rows without an id or with a repeated one keep apart. Rows
that are equal in both count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speaklake.llm.words import mixed

NO_ID = -(2**62)
BUCKET_BYTES, PART_BYTES = 16_000_000, 8_000_000
HELD = 1_500_000
TYPES = {"key": np.uint64, "doc": np.int64, "tie": np.int32, "place": np.int32}


class Places(NamedTuple):
    key: np.ndarray
    doc: np.ndarray
    tie: np.ndarray
    place: np.ndarray


def shares(docs: DataFrame) -> tuple[int, int]:
    """Numbers of buckets and of parts that keep each small, from the bytes of text there are; a dozen at least."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(size / BUCKET_BYTES) + 12, int(size / PART_BYTES) + 12


def identified(docs: DataFrame, parts: int) -> DataFrame:
    """part, doc, tie and text: documents with what tells them apart. A null text is an empty one."""
    text = F.coalesce("text", F.lit(""))
    doc, tie = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.hash(text)
    return docs.select(part_of(doc, tie, parts).alias("part"), doc.alias("doc"), tie.alias("tie"), text.alias("text"))


def joined(parts: list[Places]) -> Places:
    return Places(*(np.concatenate([np.empty(0, t), *x]).astype(t, copy=False)
                    for t, x in zip(TYPES.values(), zip(*parts, strict=True) if parts else [()] * len(TYPES), strict=True)))


def settled(p: Places) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the places by key, then document and offset; in it, marks of each key's first place, and of places
    that are not at the first place's document and offset."""
    order = np.lexsort((p.place, p.tie, p.doc, p.key))
    p = Places(*(x[order] for x in p))
    new = np.append(True, p.key[1:] != p.key[:-1])[: len(p.key)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, new, (p.doc != p.doc[first]) | (p.tie != p.tie[first]) | (p.place != p.place[first])


def repeated(new: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Marks of all places of the keys that have more than one."""
    if not len(new):
        return other
    starts = np.flatnonzero(new)
    return np.repeat(np.logical_or.reduceat(other, starts), np.diff(np.append(starts, len(new))))


def reported(p: Places, report: str) -> tuple[np.ndarray, Places, np.ndarray]:
    """Settle places among themselves. Returns one place of each key, in order of the documents; what to report; and
    which keys of the first result nothing was reported of.

    `report`: "any" reports the places of keys with more than one, "later" all but a key's first. "likely" is "any" for
    candidates that are compared again: across tasks it looks at half of each key. "rank" reports every place as
    4 * offset, plus 2 if its key has more than one place, plus 1 if another is first. "keys" reports the same places
    as "any", with their keys.
    """
    order, new, other = settled(p)
    twice = repeated(new, other)
    found = order[other if report == "later" else twice]
    out = Places(*(x[found] for x in p))
    if report == "rank":
        out = out._replace(place=out.place * 4 + 2 + other[twice])
    return order[new], out, ~twice[new]


def rows_of(groups: np.ndarray, count: int, arrays: list[np.ndarray | None]) -> list[list]:
    """One row per group with its number and its items of each array, packed, in the order in which they stand."""
    order = np.argsort(groups.astype(np.uint32), kind="stable")
    bounds = np.searchsorted(groups[order], np.arange(count + 1))
    arrays = [None if x is None else x[order] for x in arrays]
    return [[g, *(None if x is None else x[bounds[g]: bounds[g + 1]].tobytes() for x in arrays)] for g in np.flatnonzero(np.diff(bounds))]


def table_of(rows: list[list], names: list[str]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.table([pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(columns)], names)


def key_type(report: str) -> type:
    """Half a key serves to mark candidates, as the bucket tells more of it; verdicts compare the whole key."""
    return np.uint32 if report == "likely" else np.uint64


def to_buckets(held: list[Places], buckets: int, report: str, sure: list[Places] | None = None) -> pa.Table:
    """Places as rows for `matched`: one of each key, and in buckets below 0 those that are settled among themselves or
    `sure` to be reported."""
    p = joined(held)
    first, done, _ = reported(p, report)
    first = np.sort(first)  # in order of the documents, which packs better than by key
    key = p.key[first]
    bucket = ((key >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    rows = rows_of(bucket, buckets, [key.astype(key_type(report)), p.doc[first], p.tie[first], p.place[first]])
    done = joined([done, *(sure or [])])
    if len(done.doc):
        by = np.lexsort((done.place, done.tie, done.doc))
        through = int(mixed(done.doc[by[:1]].view(np.uint64))[0] % np.uint64(buckets))
        rows.append([-1 - through, done.key[by].tobytes() if report == "keys" else None, *(x[by].tobytes() for x in done[1:])])
    return table_of(rows, ["bucket", *TYPES])


BUCKETED = "bucket int, key binary, doc binary, tie binary, place binary"


def scattered(rows: DataFrame, find: Callable[[pa.RecordBatch], Iterator[Places]], buckets: int, report: str) -> DataFrame:
    """The places that `find` sees in each batch, as rows for `matched`."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            for p in find(b):
                held.append(p)
                size += len(p.key)
                if size >= HELD:
                    yield from to_buckets(held, buckets, report).to_batches()
                    held, size = [], 0
        yield from to_buckets(held, buckets, report).to_batches()

    return rows.mapInArrow(scatter, BUCKETED)


def matched(rows: DataFrame, parts: int, report: str) -> DataFrame:
    """The places that the whole corpus has to report, by part; see `reported`. With keys, a row for each: key, doc, tie."""

    def gather(table: pa.Table) -> pa.Table:
        open_, known = [], []
        for row in table.to_pylist():
            own = [np.frombuffer(row[c], t) for c, t in list(TYPES.items())[1:]]
            key = np.zeros(len(own[0]), np.uint64) if row["key"] is None else np.frombuffer(row["key"], np.uint64 if row["bucket"] < 0 else key_type(report))
            (known if row["bucket"] < 0 else open_).append(Places(key, *own))
        p = joined(open_)
        first, found, alone = reported(p, report)
        if report == "rank":
            found = joined([found, Places(*(x[first[alone]] for x in p._replace(place=p.place * 4)))])
        p = joined([found, *known])
        if report == "keys":
            return pa.table({"key": p.key.view(np.int64), "doc": p.doc, "tie": p.tie})
        return table_of(rows_of(part_number(p.doc, p.tie, parts), parts, list(p[1:])), ["part", "doc", "tie", "place"])

    return rows.groupBy("bucket").applyInArrow(gather, "key long, doc long, tie int" if report == "keys" else "part int, doc binary, tie binary, place binary")


def part_of(doc: Column, tie: Column, parts: int) -> Column:
    return F.pmod(doc + tie, F.lit(parts)).cast("int")


def part_number(doc: np.ndarray, tie: np.ndarray, parts: int) -> np.ndarray:
    """The same as `part_of`, in a task."""
    return (doc + tie) % parts


def with_places(docs: DataFrame, places: DataFrame, use: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Call `use` on each part's documents with the offsets found in them: those of document i are
    offsets[bounds[i]: bounds[i + 1]]. `places` has packed columns, as `matched` gives them, or plain ones."""

    def column(found: pa.Table, name: str) -> np.ndarray:
        values = found.column(name)
        return np.frombuffer(b"".join(values.to_pylist()), TYPES[name]) if pa.types.is_binary(values.type) else values.to_numpy()

    def apply(texts: pa.Table, found: pa.Table) -> pa.Table:
        doc, tie, place = (column(found, c) for c in ("doc", "tie", "place"))
        code = mixed(doc.view(np.uint64)) + tie.astype(np.uint64)
        order = np.argsort(code, kind="stable")
        wanted = mixed(texts.column("doc").to_numpy().view(np.uint64)) + texts.column("tie").to_numpy().astype(np.uint64)
        low, high = (np.searchsorted(code[order], wanted, side) for side in ("left", "right"))
        bounds = np.append(0, np.cumsum(high - low))
        at = np.repeat(low - bounds[:-1], high - low) + np.arange(bounds[-1])
        return use(texts, place[order][at].astype(np.int64), bounds)

    return docs.groupBy("part").cogroup(places.groupBy("part")).applyInArrow(apply, schema)
