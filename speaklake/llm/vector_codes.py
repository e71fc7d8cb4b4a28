"""Compress vectors to one small number for each of their parts: the nearest of a few typical parts.

Components become integers, so the typical parts (a codebook for each position) come out alike on every machine. They
start as the parts of the vectors with the smallest ids. Each round gives every part to its nearest entry, the lower one of
equals, and moves each entry to the mean of its parts; an entry without parts stays.

Most distances need not be computed. The distances of each part to a few fixed pivots are taken once and stored. An entry
is at least as far from a part as their distances to a pivot differ. So in every round the entries are tried in order of
that bound, until it exceeds the best exact distance.

Left out are vectors that are null or empty, that hold null or non-finite components, or whose length is not that of the
vector with the smallest id. If a length can't be cut into equal parts, zeros follow. Repeated rows count each by itself. An
empty table gives an empty result. Components must lie within 2**15 of 0, so that all distances fit 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.operators.materialize import keep

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
PIVOTS = 3
ROWS = 4096  # worked on together
SALTS = 32
LARGEST = 2**15


def integers(column: pa.ListArray, parts: int) -> np.ndarray:
    """Scaled integer components of vectors of equal length, by part."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    if (abs(values) > LARGEST).any():
        raise ValueError(f"vector components beyond {LARGEST}")
    values = np.floor(values * SCALE).astype(np.int64)
    return np.pad(values, ((0, 0), (0, -values.shape[1] % parts))).reshape(len(column), parts, -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances along the last axis."""
    return ((a - b) ** 2).sum(-1)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """For each part position some far apart entries: the first, then always the one farthest from those chosen."""
    chosen = []
    for part in entries:
        near, picked = distances(part, part[0]), [0]
        while len(picked) < count:
            picked.append(int(near.argmax()))
            near = np.minimum(near, distances(part, part[picked[-1]]))
        chosen.append(part[picked])
    return np.array(chosen)


def nearest(part: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lower of equals, and the squared distance."""
    between = np.sqrt(distances(entries[:, None], pivots[None]).astype(float))
    # The slack covers the rounding of stored distances.
    bound = (abs(to_pivots[:, None] - between[None]) - 1e-6 * (to_pivots[:, None] + between[None])).max(-1)
    order = np.argsort(bound, axis=1)
    best, entry = np.full(len(part), np.iinfo(np.int64).max), np.zeros(len(part), np.int64)
    open_rows = np.arange(len(part))
    for turn in order.T:
        tried = turn[open_rows]
        least = np.maximum(bound[open_rows, tried], 0)
        within = least * least <= best[open_rows]
        open_rows, tried = open_rows[within], tried[within]
        if not len(open_rows):
            break
        exact = distances(part[open_rows], entries[tried])
        better = (exact < best[open_rows]) | ((exact == best[open_rows]) & (tried < entry[open_rows]))
        best[open_rows[better]], entry[open_rows[better]] = exact[better], tried[better]
    return entry, best


def prepared(rows: DataFrame, column: str, pivots: np.ndarray) -> DataFrame:
    """The rows with `_whole`, their packed integers, and `_far`, the packed distances of parts to pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, b.num_rows, ROWS):
                part = b.slice(start, ROWS)
                values = integers(part.column(column), len(pivots))
                far = np.sqrt(distances(values[:, :, None], pivots[None]).astype(float)).astype(np.float32)
                yield (part.drop_columns([column]).append_column("_whole", pa.array([x.tobytes() for x in values.astype(np.int32)], pa.binary()))
                       .append_column("_far", pa.array([x.tobytes() for x in far], pa.binary())))

    return rows.mapInArrow(measure, rows.drop(column).schema.add("_whole", "binary").add("_far", "binary"))


def assigned(b: pa.RecordBatch, entries: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of a batch with their integers, and the entry and squared distance of each part."""
    for start in range(0, b.num_rows, ROWS):
        block = b.slice(start, ROWS)
        whole = np.frombuffer(b"".join(block.column("_whole").to_pylist()), np.int32).astype(np.int64).reshape(-1, len(entries), entries.shape[2])
        far = np.frombuffer(b"".join(block.column("_far").to_pylist()), np.float32).reshape(len(whole), len(entries), -1)
        found = [nearest(whole[:, i], far[:, i], entries[i], pivots[i]) for i in range(len(entries))]
        yield block, whole, np.stack([x[0] for x in found], 1), np.stack([x[1] for x in found], 1)


def moved(vectors: DataFrame, entries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The entries after one round. Each task adds up its parts; only these sums meet."""
    parts, count, width = entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, count, width + 1), np.int64)  # last in each row: the number of parts
        for b in batches:
            for _, whole, entry, _ in assigned(b, entries, pivots):
                for i in range(parts):
                    np.add.at(sums[i], entry[:, i], np.pad(whole[:, i], ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "total"])

    found = vectors.select("_whole", "_far").mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(parts * count * (width + 1), np.int64)
    sums[found["cell"].to_numpy()] = found["total"].to_numpy()
    sums = sums.reshape(parts, count, width + 1)
    n = sums[:, :, -1:]
    return np.where(n > 0, sums[:, :, :-1] // np.maximum(n, 1), entries)


def compressed(rows: DataFrame, column: str = "embedding", key: str = "vec_id", parts: int = PARTS, size: int = ENTRIES,
               rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The usable rows with `code` (hexadecimal, two digits a part) and `error` (squared distance) in place of the vectors,
    and the codebooks: components by part, entry and position. Columns named code, error, _whole or _far are replaced."""
    rows = rows.drop("code", "error", "_whole", "_far").where(F.size(column) > 0)
    rows = rows.where(~F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    schema = rows.drop(column).schema.add("code", "string").add("error", "long")
    first = rows.select(key, column).orderBy(F.col(key).asc_nulls_last(), column)
    example = first.first()
    if not example:
        return rows.sparkSession.createDataFrame([], schema), np.empty((parts, 0, 0), np.int64)
    alike = F.size(column) == len(example[column])
    entries = integers(first.where(alike).limit(size).toArrow()[column].combine_chunks(), parts).transpose(1, 0, 2)
    pivots = choose_pivots(entries)
    vectors = keep(prepared(rows.where(alike), column, pivots))
    for _ in range(rounds):
        entries = moved(vectors, entries, pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block, _, entry, error in assigned(b, entries, pivots):
                yield (block.drop_columns(["_whole", "_far"]).append_column("code", pa.array([x.tobytes().hex() for x in entry.astype(np.uint8)], pa.string()))
                       .append_column("error", pa.array(error.sum(1))))

    return vectors.mapInArrow(encode, schema), entries


def with_group_sum(rows: DataFrame, group: str, value: str, out: str, spread: str) -> DataFrame:
    """Add the sum of `value` over all rows with an equal `group`, nulls together. Rows of a large group meet copies of
    its sum in many tasks."""
    sums = (rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(out))
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread), F.lit(SALTS)))
    return salted.join(sums, (F.col("_salt") == F.col("_copy")) & F.col(group).eqNullSafe(F.col("_group"))).drop("_salt", "_copy", "_group")


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of each vector in `embeddings`, the error of all with its label, and a digest of the codebooks."""
    coded, books = compressed(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (with_group_sum(keep(coded), "label", "error", "label_error", "vec_id")
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
