"""Shards that are balanced in bytes, words and rows at once, with equal texts together.

Groups of equal texts are packed as vectors: the next group, largest first, goes to the shard where the dot product
of its vector with the shard's free capacity is highest. Only groups of over 1/4096 of the corpus in some measure are
placed one by one; there are at most 3 * 4096 of them. The others are first joined into 4096 bundles by a hash of
their text, so the packing sees a bounded table whatever the size of the corpus. A group too large for a shard's fair
share is dealt out over several.

Null and empty texts are one group, of one byte a row. Repeated rows are packed as rows of their own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.llm.mixing import word_count
from speaklake.llm.totals import with_total_before
from speaklake.operators.materialize import keep

SHARDS, BUNDLES = 8, 4096


def pack(vectors: np.ndarray, shards: int) -> list[list[int]]:
    """Shards of each item, given its shares of the corpus in each measure. Items above a shard's whole capacity
    are cut into equal parts, which may land in different shards."""
    free = np.full((shards, vectors.shape[1]), 1 / shards)
    parts = np.maximum(np.ceil(vectors.max(1) * shards).astype(int), 1)
    out: list[list[int]] = [[] for _ in vectors]
    for i in np.argsort(-vectors.max(1) / parts, kind="stable"):
        part = vectors[i] / parts[i]
        for _ in range(parts[i]):
            at = int(np.argmax(free @ part))
            free[at] -= part
            out[i].append(at)
    return out


def assigned(rows: DataFrame, shards: int) -> DataFrame:
    """Add `shard` to rows that have _bytes, _words, _text (hash of the text) and _hash (hash of the row's id)."""
    measures = [F.sum("_bytes").alias("b"), F.sum("_words").alias("w"), F.count("*").alias("n")]
    groups = keep(rows.groupBy("_text").agg(*measures))
    total = groups.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in "bwn")).first()
    if not total["n"]:
        return rows.withColumn("shard", F.lit(0))
    large = F.greatest(*(F.col(c) / max(total[c], 1) for c in "bwn")) > 1 / BUNDLES
    bundle = F.pmod("_text", F.lit(BUNDLES))
    items = (groups.select(F.when(large, F.col("_text")).alias("_text"), F.when(~large, bundle).alias("_bundle"), *"bwn")
             .groupBy("_text", "_bundle").agg(*(F.sum(c).alias(c) for c in "bwn")).orderBy("_text", "_bundle").collect())
    vectors = np.array([[r[c] / max(total[c], 1) for c in "bwn"] for r in items])
    placed = [(r["_text"], r["_bundle"], s) for r, s in zip(items, pack(vectors, shards), strict=True)]
    table = rows.sparkSession.createDataFrame(placed, "_key long, _bundle long, _shards array<int>")
    alone = F.broadcast(table.where("_key is not null").select("_key", F.col("_shards").alias("_alone")))
    bundled = F.broadcast(table.where("_key is null").select("_bundle", F.col("_shards").alias("_together")))
    at = F.coalesce("_alone", "_together")
    return (rows.join(alone, F.col("_text") == F.col("_key"), "left").withColumn("_bundle", bundle).join(bundled, "_bundle", "left")
            .withColumn("shard", F.element_at(at, (F.pmod("_hash", F.size(at)) + 1).cast("int")))
            .drop("_key", "_alone", "_together", "_bundle"))


def measured(docs: DataFrame, *more: Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("_bytes"), word_count(text).alias("_words"),
                       F.crc32(F.encode(text, "utf-8")).alias("_crc"), F.xxhash64(text).alias("_text"), F.xxhash64("doc_id").alias("_hash"),
                       F.lit(1).alias("_one"), *more)


def shard_plan(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size in bytes (with one for the row's end), words, checksum of the text, shard,
    and slot: its place in the shard, counted from 0 without gaps."""
    rows = assigned(keep(measured(docs)), shards)
    return with_total_before(rows, "shard", "_hash", "_one", "slot", "doc_id", "_text").select(
        "doc_id", F.col("_bytes").alias("size"), F.col("_words").alias("words"), F.col("_crc").alias("text_crc32"), "shard", "slot")


def sharded_corpus(docs: DataFrame, shards: int = SHARDS, order: str | None = None) -> DataFrame:
    """The documents with all their columns and their shard, in files that hold little but one shard each.

    Each shard is sorted by the column `order`, if one is named. A column named shard is replaced.
    """
    rows = assigned(measured(docs, F.struct(*(c for c in docs.columns if c != "shard")).alias("_row")), shards)
    place = [F.col(f"_row.{order}")] if order else [F.col("_hash")]
    return rows.repartitionByRange("shard", *place).sortWithinPartitions("shard", *place).select("_row.*", "shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Put all of `documents` into 8 shards of nearly equal size."""
    plan = shard_plan(spark.read.parquet(f"{root}/documents.parquet"))
    return plan.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "words")
