"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speaklake.operators.materialize import keep

ONE_TASK = 1_000_000  # links that one task can settle; 16 bytes each


class Groups:
    """Groups of numbered items that links join."""

    def __init__(self, labels: np.ndarray):
        self.labels = np.unique(labels, return_inverse=True)[1]

    def join(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Join the groups of items a and b, pair by pair. Returns the places of the pairs that joined two groups."""
        x, y = self.labels[a], self.labels[b]
        _, first = np.unique(np.minimum(x, y) * len(self.labels) + np.maximum(x, y), return_index=True)
        parent, joining = {}, []

        def top(i: int) -> int:
            while i in parent:
                i = parent[i]
            return i

        for k, i, j in zip(first.tolist(), x[first].tolist(), y[first].tolist(), strict=True):
            i, j = top(i), top(j)
            if i != j:
                parent[max(i, j)] = min(i, j)
                joining.append(k)
        if parent:
            names = np.arange(self.labels.max() + 1)
            names[list(parent)] = [top(i) for i in parent]
            self.labels = names[self.labels]
        return np.array(joining, np.int64)



def merged_components(found: DataFrame, more: DataFrame) -> DataFrame:
    """The components that result when further links are added to those already found."""
    known = found.withColumnRenamed("component", "c")

    def side(links: DataFrame, name: str) -> DataFrame:
        return links.join(known.withColumnRenamed("node", name), name, "left").withColumn(name, F.coalesce("c", name)).drop("c")

    joined = components(side(side(more, "a"), "b"))
    inner = found.join(joined.select(F.col("node").alias("component"), F.col("component").alias("c")), "component", "left")
    alone = joined.join(found, "node", "left_anti").select("node", "component")
    return inner.select("node", F.coalesce("c", "component").alias("component")).union(alone)


def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and component of all links of a task."""
    batches = list(batches)
    a, b = (np.concatenate([np.empty(0, np.int64), *(x.column(c).to_numpy() for x in batches)]) for c in "ab")
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    groups = Groups(nodes)
    groups.join(at[: len(a)], at[len(a):])
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[groups.labels])], ["node", "component"])


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node with a link; links have long columns a and b.

    One task settles a bounded number of links at once. More are settled in rounds over all tasks. Each round hangs the larger neighbours of a node, then its smaller ones, on the smallest node around. Chains get
    shorter by half, so the rounds grow with the logarithm of the longest one. Rounds end when nothing changes. The joins
    are told to merge, as dozens of small broadcasts would pile up in the driver.
    """
    links = keep(links.where("a <> b"))
    if links.count() <= ONE_TASK:
        return keep(links.coalesce(1).mapInArrow(settled, "node long, component long"))
    edges = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") / 2**20)).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).where("a <> b").distinct()
        edges = keep(small)
