"""Quality filter: fixed length and repetition rules, then an isolation forest over rule statistics.

An isolation forest splits rows at random places of random statistics. Documents that end up alone after few
splits are unlike ordinary prose: symbol junk, shouted lists, torn tables. Each tree is grown on its own random draw
from all documents that people labelled good, as few rows tell odd ones apart best. The path length below which a
document is rejected is set on all labelled rows.
Its statistics are shares and means, so a long document isn't odd for its length.

Null texts have no words and fail the base rules. Repeated rows and repeated ids are judged row by row. Without
labelled rows of both kinds there is nothing to set a threshold on, and the base rules alone decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.llm.words import CHUNK_BYTES, NOT_BLANK, STEP, covered, grouped, mixed, runs_of, shared, split_words, text_chunks
from speaklake.operators.materialize import keep

TREES, TREE_ROWS, DEPTH = 128, 256, 9
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
STEPS = 1000  # path lengths are compared in thousandths when a threshold is set
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def marks(values: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


SYMBOLS = marks(b"#*$%&|<>")
IN_LINE = ~marks(b"\n")
FIRST_OF_CHARACTER = ~marks(range(0x80, 0xC0))
SHARES = (SYMBOLS, marks(range(0x41, 0x5B)), marks(range(0x30, 0x3A)), marks(b"!?.,;:"))


def rule_statistics(column: pa.Array, size: int = CHUNK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Per text the COUNTS, and the statistics that the forest looks at: shares of kinds of characters, word and
    line lengths, shares of repeated words and lines."""
    counts, shapes = [np.empty((0, len(COUNTS)), np.int64)], [np.empty((0, len(SHARES) + 5))]
    for texts in text_chunks(column, size):
        n = len(texts.bounds) - 1

        def total(table: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(table[texts.data]))
            return np.diff(sums[texts.bounds])

        words = split_words(texts)
        n_words = np.bincount(words.row, minlength=n)
        word_chars = total(NOT_BLANK & FIRST_OF_CHARACTER)
        key, at = runs_of(words, 3)
        order, new = grouped(key ^ mixed(words.row[at].astype(np.uint64)))
        again = covered(at[order[shared(new)]], 3, len(words.row))
        n_repeat = np.bincount(words.row[again], minlength=n)
        lines = split_words(texts, IN_LINE)
        filled = np.append(0, np.cumsum(NOT_BLANK[texts.data]))
        with_word = filled[lines.end] > filled[lines.start]
        row = lines.row[with_word]
        order, new = grouped(lines.key[with_word] ^ mixed(row.astype(np.uint64)))
        n_dup = np.bincount(row[order[~new]], minlength=n)
        order, new = grouped(words.key ^ mixed(words.row.astype(np.uint64)))
        most = np.diff(np.append(np.flatnonzero(new), len(order)))
        top = np.zeros(n, np.int64)
        np.maximum.at(top, words.row[order[new]], most)
        n_lines = np.bincount(row, minlength=n)
        counts.append(np.stack([n_words, word_chars, total(SYMBOLS), n_dup, n_repeat], 1))
        chars, some = np.maximum(word_chars, 1), np.maximum(n_words, 1)
        shapes.append(np.stack([*(total(t) / chars for t in SHARES), word_chars / some, n_repeat / some, top / some,
                                n_dup / np.maximum(n_lines, 1), np.log1p(some / np.maximum(n_lines, 1))], 1))
    return np.concatenate(counts), np.concatenate(shapes)


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Too few words, or over half of the words in repeated three-word runs."""
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])


def grow_tree(rows: np.ndarray, rng: np.random.Generator, depth: int = DEPTH) -> dict[str, np.ndarray]:
    """A random tree as arrays over its nodes: split column (-1: leaf), split value, range of the column, path length.

    Children of node i are 2i+1 and 2i+2. A leaf that still holds m rows adds the mean depth of a random tree of m.
    A later row whose value lies well outside the range at a node is alone from there on, so its path ends.
    """
    nodes = 2 ** (depth + 1) - 1
    out = {"column": np.full(nodes, -1, np.int32)} | {k: np.zeros(nodes, np.float32) for k in ("value", "low", "high", "length")}
    waiting = [(0, 0, rows)]
    while waiting:
        node, level, held = waiting.pop()
        m = len(held)
        out["length"][node] = level
        if level == depth or m < 2:
            out["length"][node] += 2 * (np.log(m - 1) + 0.5772) - 2 * (m - 1) / m if m > 2 else max(m - 1, 0)
            continue
        c = rng.integers(rows.shape[1])
        low, high = held[:, c].min(), held[:, c].max()
        value, reach = rng.uniform(low, high), (high - low) / 2 + 1e-6
        for k, v in (("column", c), ("value", value), ("low", low - reach), ("high", high + reach)):
            out[k][node] = v
        left = held[:, c] <= value
        waiting += [(2 * node + 1, level + 1, held[left]), (2 * node + 2, level + 1, held[~left])]
    return out


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, len(SHARES) + 5))


def grow_forest(good: DataFrame, n: int, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> dict[str, np.ndarray]:
    """Grow each tree in a task of its own, on `tree_rows` of the n rows (doc_id, shape): those with the lowest hashes for this tree."""
    enough = np.uint64(min(2 * tree_rows / max(n, 1), 1) * (2**63 - 1))  # twice as many as wanted pass, give or take a few

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_tree = mixed(np.arange(1, trees + 1, dtype=np.uint64) * STEP)
        for b in batches:
            key = mixed(b.column("doc_id").to_numpy().view(np.uint64))
            place = mixed(key ^ of_tree[:, None]) >> np.uint64(1)
            tree, row = np.nonzero(place <= enough)
            yield pa.RecordBatch.from_arrays([pa.array(tree.astype(np.int32)), pa.array(place[tree, row].astype(np.int64)), b.column("shape").take(pa.array(row))],
                                             ["tree", "place", "shape"])

    def grow(table: pa.Table) -> pa.Table:
        place, shapes, tree = table["place"].to_numpy(), matrix(table["shape"]), table["tree"][0].as_py()
        chosen = np.lexsort((*shapes.T, place))[:tree_rows]
        grown = grow_tree(shapes[chosen], np.random.default_rng((seed, tree)))
        return pa.table({"tree": pa.array([tree], pa.int32())} | {k: pa.array([v]) for k, v in grown.items()})

    parts = ", ".join(f"{k} array<float>" for k in ("value", "low", "high", "length"))
    forest = (good.select("doc_id", "shape").mapInArrow(draw, "tree int, place long, shape array<double>")
              .groupBy("tree").applyInArrow(grow, f"tree int, column array<int>, {parts}").orderBy("tree").toArrow())
    return {k: np.stack([np.asarray(v) for v in forest[k].to_pylist()]).astype(t) for k, t in
            (("column", np.int16), ("value", np.float32), ("low", np.float32), ("high", np.float32), ("length", np.float32))}


def path_lengths(forest: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Mean path length of each row over the trees: short paths mark anomalies."""
    total = np.zeros(len(rows))
    for t in range(len(forest["column"])):
        column, value, low, high, length = (forest[k][t] for k in ("column", "value", "low", "high", "length"))
        node, moving = np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(moving):
            at = node[moving]
            x = rows[moving, column[at]]
            stays = (column[at] < 0) | (x < low[at]) | (x > high[at])
            moving, at, x = moving[~stays], at[~stays], x[~stays]
            node[moving] = 2 * at + 1 + (x > value[at])
        total += length[node]
    return total / len(forest["column"])


def best_threshold(step: np.ndarray, good: np.ndarray, bad: np.ndarray, rejected_good: float = 0.005) -> float:
    """The path length below which rows are rejected: the one with the most bad rows and good rows told apart,
    among those that reject at most the given share of good rows. Takes the numbers of good and bad rows whose
    path length lies between step / STEPS and the next step, in ascending order."""
    caught, lost = (np.append(0, np.cumsum(n)) / max(n.sum(), 1) for n in (bad, good))
    at = int(np.argmax(np.where(lost <= rejected_good, caught - lost, -1)))
    if at == 0:
        return -np.inf
    return float(step[at - 1] + 1 + step[min(at, len(step) - 1)]) / 2 / STEPS if at < len(step) else float(step[-1] + 1) / STEPS


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id, text and label (0 or 1) of at most `most` labelled ids, taken by a hash of the id.

    The labelled ids are broadcast: there are never more than `most` of them. An id labelled twice counts as 0
    if any of its labels is 0.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias(label)).dropna()
              .groupBy("doc_id").agg(F.min(label).alias(label))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def measured(docs: DataFrame) -> DataFrame:
    """Per document doc_id, the COUNTS, base_failed, and the statistics that the forest looks at as `shape`."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, shapes = rule_statistics(b.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(shapes) + 1) * shapes.shape[1], pa.int32()), pa.array(shapes.ravel()))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *map(pa.array, counts.T), pa.array(base_failed(counts)), lists],
                                             ["doc_id", *COUNTS, "base_failed", "shape"])

    return docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, shape array<double>")


def fit_rules(measures: DataFrame, labels: DataFrame) -> tuple[dict, float] | None:
    """Grow the forest and set its threshold on all labelled documents that pass the base rules.

    An id labelled twice counts as 0 if any of its labels is 0. None if there is no good or no bad document.
    """
    verdicts = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = keep(measures.where("not base_failed").select("doc_id", "shape").join(verdicts, "doc_id"))
    n, n_good = known.agg(F.count(F.lit(1)), F.count_if(F.col("quality") == 1)).first()
    if n_good in (0, n):
        return None
    forest = grow_forest(known.where("quality = 1"), n_good)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            step = np.floor(path_lengths(forest, matrix(b.column("shape"))) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), b.column("quality")], ["step", "quality"])

    good = F.count_if(F.col("quality") == 1)
    steps = (known.select("shape", "quality").mapInArrow(place, "step long, quality int").groupBy("step")
             .agg(good.alias("good"), (F.count(F.lit(1)) - good).alias("bad")).orderBy("step").toArrow())
    return forest, best_threshold(*(steps[c].to_numpy() for c in ("step", "good", "bad")))


def judge(failed: np.ndarray, shapes: np.ndarray, rules: tuple[dict, float] | None) -> tuple[np.ndarray, np.ndarray]:
    """Path lengths (0 without rules or where the base rules fail) and whether each text is kept."""
    lengths, kept = np.zeros(len(failed)), ~failed
    if rules:
        lengths[~failed] = path_lengths(rules[0], shapes[~failed])
        kept &= lengths >= rules[1]
    return lengths, kept


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its counts, the base verdict, its path length and whether it is kept."""
    measures = keep(measured(docs))
    rules = fit_rules(measures, labels)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths, kept = judge(b.column("base_failed").to_numpy(zero_copy_only=False), matrix(b.column("shape")), rules)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(lengths), pa.array(kept)], [*b.schema.names[:-1], "path_length", "kept"])

    return measures.mapInArrow(
        report, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, path_length double, kept boolean")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    rules = fit_rules(measured(docs), labels)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, shapes = rule_statistics(b.column("text"))
            yield b.filter(pa.array(judge(base_failed(counts), shapes, rules)[1]))

    return docs.mapInArrow(passed, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of `documents` with the quality rules."""
    return quality_report(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
