"""Draw the documents that look most like a target, by importance weights over hashed word features.

Runs of words are hashed into a fixed number of buckets. How much more frequent a bucket is in the target than in the
corpus gives its gain; a document's weight is the sum over its features. Noise drawn from the id (of Gumbel's distribution)
turns the highest scores into a random sample by weight, which comes out alike each time.

Exact ranks need the whole corpus in order, so the scores are sorted in parallel by regular sampling. Each task sorts its
own run and hands in scores at regular distances. These split all scores into segments of about equal size. The pieces of a
segment meet in one task, which merges them, and the sizes of the segments before it give its first rank. Only ids and
numbers move, never texts.

Null texts and those without words have no features and weight 0. A null id gets the noise of the text "null" and ranks last
among equal scores. Repeated rows are ranked one by one. Columns with the names of results are replaced.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speaklake.operators.materialize import keep

BUCKETS, LONGEST_RUN, SEED = 10_000, 1, 2024
PERCENT, LEAST_WORDS = 10, 20
SEGMENT_ROWS = 2_000_000
MOST_SAMPLES = 1_000_000  # scores sent to the driver; their number only decides how equal segments are
CACHED = 500_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class Buckets(dict):
    """Bucket of each feature, filled on demand and emptied when full."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= CACHED:
            self.clear()
        self[feature] = bucket = crc32(feature) % BUCKETS
        return bucket


def features(text: str | None, known: Buckets, longest: int) -> tuple[np.ndarray, int]:
    """The buckets of all runs of 1 to `longest` words, and the number of words."""
    words = WORD.findall((text or "").encode().lower())
    runs = list(words)
    for n in range(2, longest + 1):
        runs += [b" ".join(words[i: i + n]) for i in range(len(words) - n + 1)]
    return np.fromiter(map(known.__getitem__, runs), np.int64, len(runs)), len(words)


def feature_counts(texts: DataFrame, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = Buckets(), np.zeros(BUCKETS, np.int64)
        for b in batches:
            for text in b.column("text"):
                total += np.bincount(features(text.as_py(), known, longest)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, with one more feature in each."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id: int | None) -> int:
    uniform = (int(hashlib.sha256(f"{SEED}:{'null' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
    return math.floor(-1000 * math.log(-math.log(uniform)))


def scored(docs: DataFrame, gain: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """doc_id, n_features, weight, score and n_words of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Buckets()
        for b in batches:
            ids, rows = b.column("doc_id").to_pylist(), []
            for doc_id, text in zip(ids, b.column("text"), strict=True):
                found, words = features(text.as_py(), known, longest)
                weight = int(gain[found].sum())
                rows.append((len(found), weight, weight + noise(doc_id), words))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_features", "weight", "score", "n_words"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(weigh, "doc_id long, n_features long, weight long, score long, n_words long"))


def splitters(runs: DataFrame, number: int, segments: int) -> list[tuple[int, int]]:
    """Scores and ids that cut a number of sorted runs into segments of about equal size."""
    each = max(1, min(segments, MOST_SAMPLES // max(1, number)))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = list(batches)
        if run:
            run = pa.Table.from_batches(run)
            at = np.unique(np.arange(1, each + 1) * run.num_rows // (each + 1))
            # A sample stands for the rows up to the next one.
            share = np.diff(np.append(at, run.num_rows))
            yield from run.take(pa.array(at)).append_column("rows", pa.array(share)).to_batches()

    found = runs.select("score", "place").mapInArrow(pick, "score long, place long, rows long").toArrow()
    score, place, rows = (found[c].to_numpy() for c in ("score", "place", "rows"))
    order = np.lexsort((place, -score))
    upto = np.cumsum(rows[order])
    cuts = order[np.searchsorted(upto, np.arange(1, segments) * (upto[-1] if len(upto) else 0) / segments)] if len(order) else order
    return sorted({(-int(score[i]), int(place[i])) for i in cuts})


def ranked(rows: DataFrame, out: str = "rank") -> DataFrame:
    """Add the rank of each row by falling `score`, then rising `doc_id`; ranks have no gaps."""
    rows = rows.withColumn("place", F.coalesce("doc_id", F.lit(2**63 - 1)))
    runs = keep(rows.sortWithinPartitions(F.desc("score"), "place"))
    number, total = runs.select(F.spark_partition_id().alias("run")).agg(F.count_distinct("run"), F.count("*")).first()
    cuts = splitters(runs, number, total // SEGMENT_ROWS + rows.sparkSession.sparkContext.defaultParallelism)
    high, low = np.array([c[0] for c in cuts], np.int64), np.array([c[1] for c in cuts], np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            score, place = -b.column("score").to_numpy(), b.column("place").to_numpy()
            # Of splitters with the same score, those with smaller ids come before the row.
            first, last = np.searchsorted(high, score, "left"), np.searchsorted(high, score, "right")
            segment = first.copy()
            for i in np.flatnonzero(last > first):
                segment[i] += np.searchsorted(low[first[i]: last[i]], place[i], "left")
            yield b.append_column("segment", pa.array(segment.astype(np.int32)))

    dealt = runs.mapInArrow(deal, runs.withColumn("segment", F.lit(0)).schema)
    earlier = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("segment").count().select("segment", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), "place"))
    # One row a segment, so some thousands at most.
    return dealt.withColumn("inside", inside).join(F.broadcast(starts), "segment").withColumn(out, F.col("start") + F.col("inside")).drop("segment", "place", "start", "inside")


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = LONGEST_RUN) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; the rank is null unless it is drawn. Drawn are the
    `percent` highest scores of the documents with at least `least_words` words."""
    rows = keep(scored(docs, gains(feature_counts(docs, longest), feature_counts(target, longest)), longest))
    fit = F.col("n_words") >= least_words
    drawn = percent * rows.where(fit).count() // 100
    order = ranked(rows.where(fit)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return order.union(rows.where(~fit).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw the tenth of `documents` that looks most like `benchmark`."""
    return resampled(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
