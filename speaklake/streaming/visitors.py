"""Per-visitor streams: browsing sessions and admission control.

Spark's windowed aggregation keeps the state: a summary of each visitor's beacons per slot of time. Beacons may come up to
three days late; once the watermark has passed a slot, Spark removes it. Each batch writes the summaries it has changed to a
result folder under its number, so a batch that Spark repeats after a restart replaces its own rows and nothing counts twice.
No batch reads earlier input again. Sessions and totals follow from the summaries, however the beacons were ordered.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speaklake.operators.beacons import HOUR_S, RATE_LIMIT, mark_busy
from speaklake.operators.partitions import stored

LATENESS = "3 days"
IDLE_S = 1800
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SECOND = 1_000_000  # times are microseconds


def session_slots(beacons: DataFrame) -> DataFrame:
    """First and last time and number of beacons per visitor, slot and page view.

    A slot is as long as the idle time that ends a session, so all beacons of a visitor in one slot share a session.
    """
    at = F.unix_micros("received_at")
    return slotted(beacons, IDLE_S, "pv").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("beacons"))


def hourly_hits(beacons: DataFrame) -> DataFrame:
    """Times of the beacons per visitor and hour."""
    return slotted(beacons, HOUR_S).agg(F.collect_list(F.unix_micros("received_at")).alias("hits"))


def slotted(beacons: DataFrame, seconds: int, *more: str):
    return beacons.withWatermark("received_at", LATENESS).groupBy("vid", F.window("received_at", f"{seconds} seconds").alias("slot"), *more)


def changed_summaries(summaries: DataFrame, base: str) -> DataFrame:
    """Run streamed summaries to the end of their input. Returns all versions of each, with `slot` as its number and batch_id."""
    spark = summaries.sparkSession
    width = F.unix_seconds("slot.end") - F.unix_seconds("slot.start")
    numbered = summaries.withColumn("slot", F.floor(F.unix_seconds("slot.start") / width))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # keeps state on disk
    try:
        (numbered.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
         .foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(f"{base}/changes/batch_id={number}")).start().awaitTermination())
    finally:
        spark.conf.set(STATE_STORE, before)
    found = stored(spark, f"{base}/changes")
    return spark.createDataFrame([], numbered.schema.add("batch_id", "int")) if found is None else found


def current_sessions(changes: DataFrame) -> DataFrame:
    """Join the slots of each visitor that are at most the idle time apart."""
    views = changes.groupBy("vid", "slot", "pv").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("beacons").alias("beacons"))
    by_time = Window.partitionBy("vid").orderBy("slot")
    slots = views.groupBy("vid", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    joined = F.coalesce(F.col("first") - F.lag("last").over(by_time) <= IDLE_S * SECOND, F.lit(False))
    slots = (slots.withColumn("opened", F.when(~joined, F.col("first")))
             .select("vid", "slot", F.last("opened", ignorenulls=True).over(by_time).alias("start")))
    return (views.join(slots, ["vid", "slot"]).groupBy("vid", "start")
            .agg(F.max("last").alias("last"), F.sum("beacons").alias("beacons"), F.countDistinct("pv").alias("pageviews"))
            .select("vid", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros(F.col("last") + IDLE_S * SECOND).alias("session_end"),
                    "beacons", "pageviews"))


def admit(hits: Iterable[tuple[int, int]], accepted: deque, limit: int = RATE_LIMIT) -> tuple[int, int]:
    """Accept or refuse (time, count) hits in order; `accepted` holds the times accepted within the hour. Returns both counts."""
    taken = refused = 0
    for at, n in hits:
        while accepted and accepted[0] <= at - HOUR_S * SECOND:
            accepted.popleft()
        fit = min(n, limit - len(accepted))
        accepted.extend([at] * fit)
        taken, refused = taken + fit, refused + n - fit
    return taken, refused


def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Accepted and refused hits of each hour (vid, hits), given in order; only the last hour's accepted times are held."""
    visitor, accepted = None, deque()
    for batch in batches:
        out = []
        for vid, hits in batch.itertuples(index=False, name=None):
            if vid != visitor:
                visitor, accepted = vid, deque()
            at, n = np.unique(hits, return_counts=True)
            out.append((vid, *admit(zip(at.tolist(), n.tolist()), accepted)))
        yield pd.DataFrame(out, columns=["vid", "accepted", "refused"])


def current_totals(changes: DataFrame) -> DataFrame:
    """Accepted and refused hits per visitor. Only hours in which the limit can be exceeded are replayed."""
    hours = changes.groupBy("vid", F.col("slot").alias("_h")).agg(F.max_by("hits", "batch_id").alias("hits"))
    hours = mark_busy(hours.withColumn("_n", F.size("hits")), RATE_LIMIT)
    busy = (hours.where("_busy").repartition("vid").sortWithinPartitions("vid", "_h").select("vid", "hits")
            .mapInPandas(replay, "vid string, accepted long, refused long"))
    quiet = hours.where("not _busy").select("vid", F.col("_n").cast("long").alias("accepted"), F.lit(0).cast("long").alias("refused"))
    return quiet.unionByName(busy).groupBy("vid").agg(F.sum("accepted").alias("accepted"), F.sum("refused").alias("refused"))
