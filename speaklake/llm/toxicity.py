"""Toxicity scores by weak supervision.

Words and word beginnings that labelled toxic documents have far more often than others form a lexicon. Its
strongest entries and a few patterns are voters: each votes "toxic" or abstains. A generative label model finds
how accurate each voter is from the labelled rows, and which voters repeat each other from how often any two vote
together over the whole corpus. Its posterior labels train a linear classifier over the full lexicon, which scores every document.

Labels are read only from rows outside the held-out quarter. Text is the only input of a score. A null or empty
text has no votes and gets the score of a document without signals. Without labelled rows of both kinds every
score is the share of toxic labels, or 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.llm.quality import labelled
from speaklake.llm.words import ALPHANUMERIC, FOLD, Spans, split_words, text_chunks

LABELLED_ROWS = 20_000
LEXICON_SIZE, VOTERS = 3_000, 256
MIN_TOXIC_DOCS, MIN_ODDS = 4, 5.0
REPEATS = 0.4  # correlation from which voters share their weight
BEGINNINGS = (5, 6, 7)  # bytes
THRESHOLD = 0.3
HELD_OUT = "pmod(crc32(encode(cast(doc_id as string), 'utf-8')), 4) = 2"


class Scorer(NamedTuple):
    """Sorted fingerprints of the lexicon, their weights, and the weight of a document without any."""

    lexicon: np.ndarray
    weights: np.ndarray
    bias: float


def terms(column: pa.Array, lexicon: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per chunk of texts: first text, number of texts, and the distinct (text, term) pairs. A term is the fingerprint
    of a folded word or beginning; with a lexicon, its place there, and other terms are left out."""
    for texts in text_chunks(column):
        words = split_words(texts, ALPHANUMERIC, fold=True)
        spans = Spans(FOLD[texts.data])
        rows, keys = [words.row], [words.key]
        for n in BEGINNINGS:
            long = words.end - words.start > n
            rows.append(words.row[long])
            keys.append(spans.keys(words.start[long], words.start[long] + n))
        row, key = np.concatenate(rows), np.concatenate(keys)
        if lexicon is not None:
            place = np.minimum(np.searchsorted(lexicon, key), max(len(lexicon) - 1, 0))
            known = lexicon[place] == key if len(lexicon) else np.zeros(len(key), bool)
            row, key = row[known], place[known].astype(np.uint64)
        order = np.lexsort((key, row))
        row, key = row[order], key[order]
        first = np.append(True, (row[1:] != row[:-1]) | (key[1:] != key[:-1]))[: len(row)]
        yield texts.first, len(texts.bounds) - 1, row[first], key[first]


def find_lexicon(rows: DataFrame, toxic_docs: int, clean_docs: int) -> np.ndarray:
    """Fingerprints of the terms whose odds in toxic documents are far above those in clean ones, strongest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            toxic = b.column("toxic").to_numpy() == 1
            for first, _, row, key in terms(b.column("text")):
                keys, at = np.unique(key, return_inverse=True)
                bad = np.bincount(at, toxic[first + row], len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(keys)) - bad)],
                                                 ["term", "toxic", "clean"])

    odds = (F.col("toxic") / F.lit(toxic_docs)) / ((F.col("clean") + 1) / F.lit(clean_docs))
    found = (rows.mapInArrow(count, "term long, toxic long, clean long").groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(F.col("toxic") >= MIN_TOXIC_DOCS).where(odds >= MIN_ODDS)
             .orderBy((F.log(odds) * F.col("toxic")).desc(), "term").limit(LEXICON_SIZE).toArrow())
    return found["term"].to_numpy().view(np.uint64)


def votes(row: np.ndarray, place: np.ndarray, n: int, voters: np.ndarray) -> np.ndarray:
    """Per text the votes: each voter's term occurs; two, four and eight terms of the lexicon occur."""
    out = np.zeros((n, len(voters) + 3))
    column = np.full(int(voters.max(initial=-1)) + 1, -1)
    column[voters] = np.arange(len(voters))
    known = place < len(column)
    voted, at = row[known], column[place[known].astype(np.int64)]
    out[voted[at >= 0], at[at >= 0]] = 1
    distinct = np.bincount(row, minlength=n)
    for i, least in enumerate((2, 4, 8)):
        out[:, len(voters) + i] = distinct >= least
    return out


def vote_moments(docs: DataFrame, lexicon: np.ndarray, voters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and covariances of the votes over all documents; tasks send sums whose size depends on the voters only."""
    size = len(voters) + 4

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for b in batches:
            for _, n, row, place in terms(b.column("text"), lexicon):
                v = np.column_stack([votes(row, place, n, voters), np.ones(n)])
                total += v.T @ v
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["at", "total"])

    sums = (docs.select("text").mapInArrow(add, "at long, total double").groupBy("at")
            .agg(F.sum("total").alias("total")).orderBy("at").toArrow())["total"].to_numpy().reshape(size, size)
    n = max(sums[-1, -1], 1)
    mean = sums[-1, :-1] / n
    return mean, sums[:-1, :-1] / n - np.outer(mean, mean)


def label_model(mean: np.ndarray, covariance: np.ndarray, apart: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias of the log odds of "toxic" given the votes.

    `apart` is each voter's accuracy: how much more often it votes on documents of the toxic label; with the mean
    it gives the rates of voting under either label. What the whole corpus shows of voters voting together beyond
    these accuracies is correlation between them. A voter shares its weight with those that it repeats, so ten
    spellings of one signal weigh as much as one.
    """
    within = covariance - prior * (1 - prior) * np.outer(apart, apart)
    spread = np.sqrt(np.maximum(np.diag(within), 1e-9))
    repeats = np.clip(within / np.outer(spread, spread), 0, 1)
    np.fill_diagonal(repeats, 1)
    share = 1 / np.where(repeats > REPEATS, repeats, 0).sum(1)
    clean = np.clip(mean - prior * apart, 2e-4, 0.98)
    toxic = np.clip(mean + (1 - prior) * apart, 2e-4, 0.98)
    silent = np.log((1 - toxic) / (1 - clean)) * share
    return np.log(toxic / clean) * share - silent, float(np.log(prior / (1 - prior)) + silent.sum())


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_linear(rows: np.ndarray, places: np.ndarray, target: np.ndarray, size: int, penalty: float = 1e-3,
               steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on the presence of terms, by accelerated gradient steps."""
    n = len(target)
    w, bias, momentum, drift = np.zeros(size), float(np.log(target.mean() / (1 - target.mean()))), np.zeros(size), 0.0
    reach = np.sqrt(np.maximum(np.bincount(places, minlength=size) / n, 1 / n))  # rare terms take larger steps
    for _ in range(steps):
        off = sigmoid(np.bincount(rows, w[places], n) + bias) - target
        momentum = 0.9 * momentum - 0.5 * (np.bincount(places, off[rows], size) / n + penalty * w) / reach
        drift = 0.9 * drift - 0.5 * off.mean()
        w, bias = w + momentum, bias + drift
    return w, bias


def fit_scorer(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Scorer:
    """Learn from at most `labelled_rows` labelled documents and from the votes on all documents."""
    rows = labelled(docs, labels.where(f"not ({HELD_OUT})"), "toxic", labelled_rows)
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = counts.get(1, 0), counts.get(0, 0)
    if not bad or not good:
        return Scorer(np.empty(0, np.uint64), np.empty(0), 40.0 if bad else -40.0)
    strongest = find_lexicon(rows, bad, good)
    prior = bad / (bad + good)
    if not len(strongest):
        return Scorer(strongest, np.empty(0), float(np.log(prior / (1 - prior))))
    lexicon = np.sort(strongest)
    voters = np.searchsorted(lexicon, strongest[:VOTERS])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, n, row, place in terms(b.column("text"), lexicon):
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), pa.array(place.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([b.column("doc_id").slice(first, n), b.column("toxic").slice(first, n), lists], ["doc_id", "toxic", "places"])

    known = rows.mapInArrow(find, "doc_id long, toxic int, places array<int>").orderBy("doc_id", "places").toPandas()
    place = np.concatenate([np.asarray(x, np.int64) for x in known["places"]])
    row = np.repeat(np.arange(len(known)), known["places"].map(len))
    toxic = known["toxic"].to_numpy() == 1
    cast = votes(row, place, len(known), voters)
    weights, bias = label_model(*vote_moments(docs, lexicon, voters), cast[toxic].mean(0) - cast[~toxic].mean(0), prior)
    w, b = fit_linear(row, place, np.clip(sigmoid(cast @ weights + bias), 1e-3, 1 - 1e-3), len(lexicon))
    scale, shift = calibrate(np.bincount(row, w[place], len(known)) + b, toxic)
    return Scorer(lexicon, w * scale, b * scale + shift)


def calibrate(margin: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Scale and shift that make the margins log odds of the labels (Newton steps); the order of scores stays."""
    x = np.column_stack([margin / (np.abs(margin).max() or 1), np.ones(len(margin))])
    w = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - toxic) + 1e-3 * w)
    return max(float(w[0]), 1e-3) / (np.abs(margin).max() or 1), float(w[1])


def score_documents(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """doc_id, score and the verdict at THRESHOLD for every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = np.zeros(b.num_rows)
            for first, n, row, place in terms(b.column("text"), scorer.lexicon):
                scores[first: first + n] = sigmoid(np.bincount(row, scorer.weights[place.astype(np.int64)], n) + scorer.bias)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of `documents`; the quarter of rows marked held_out took no part in learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scorer = fit_scorer(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_documents(docs, scorer).selectExpr("doc_id", f"coalesce({HELD_OUT}, false) as held_out", "score", "predicted")
