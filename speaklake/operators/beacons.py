"""Operators over the raw beacon stream: validation, trailing-hour counts, admission control,
session assignment and page-view folding.

A visitor can send a large share of all beacons, so nothing here partitions by visitor alone
when the work grows with the visitor's history:

* trailing-hour counts partition by (visitor, hour bucket); every beacon also enters the next
  bucket, where it expires, so each partition holds at most two hours of one visitor;
* admission control leaves out visitors' quiet hours, where too few beacons meet for any to be refused,
  and replays sequentially only the "dense" beacons (more than the limit of hits in their trailing hour, counting every hit). A beacon with at most `limit` hits in its hour is
  accepted whatever happened before, so dense beacons are cut into clusters that are replayed
  independently, each with the accepted sparse beacons of the hour before it as context.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speaklake.functions.columns import canonical_uuid, is_bot
from speaklake.operators.materialize import keep

HOUR_S = 3600
# Width of the time buckets that split one visitor's history across tasks (one UTC day).
BUCKET_S = 86400
# Beacons a visitor may have accepted in any trailing hour.
RATE_LIMIT = 400
# So many busy hours (about 10 MB) at most are sent whole to every task.
FEW_HOURS = 100_000
# Order of beacons of one visitor: arrival time, then page view, duration and scroll.
ORDER = ("received_at", "pv", "dur", "sc")


def valid_beacons(beacons: DataFrame, ids: tuple[str, ...] = ("pv", "vid", "sid")) -> DataFrame:
    """Drop robot user agents and beacons whose ids are not UUIDs; ids become canonical lower case."""
    b = beacons.where(~is_bot("user_agent"))
    for c in ids:
        b = b.withColumn(c, canonical_uuid(c))
    cond = None
    for c in ids:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return b.where(cond)


def trailing_counts(df: DataFrame, key: str, ts: str, span_s: int, weight: str | None = None,
                    out: str = "n") -> DataFrame:
    """Add `out` = number (or sum of `weight`) of rows with the same key and ts in (ts - span, ts].

    Rows are partitioned by (key, span bucket). Each row also enters the following bucket twice: it counts from its start
    on, and no longer once the span has passed. So one running sum gives all counts, however many rows a span holds.
    """
    span_us = span_s * 1_000_000
    own = (df.withColumn("_us", F.unix_micros(ts)).withColumn("_bk", F.floor(F.col("_us") / span_us))
           .withColumn("_w", (F.col(weight) if weight else F.lit(1)).cast("long")).withColumn("_own", F.lit(True)))
    steps = F.array(F.struct(F.col("_us"), F.col("_w")), F.struct((F.col("_us") + span_us).alias("_us"), (-F.col("_w")).alias("_w")))
    earlier = own.select(key, (F.col("_bk") + 1).alias("_bk"), F.inline(steps))
    running = Window.partitionBy(key, "_bk").orderBy("_us").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (own.unionByName(earlier, allowMissingColumns=True).withColumn(out, F.sum("_w").over(running))
            .where(F.col("_own")).drop("_own", "_bk", "_us", "_w"))


def distinct_beacons(valid: DataFrame) -> DataFrame:
    """Exact repeats collapsed into one row with their number of `copies` (combined map-side)."""
    return valid.groupBy(*valid.columns).agg(F.count(F.lit(1)).alias("copies"))


def mark_busy(counts: DataFrame, limit: int) -> DataFrame:
    """Add `_busy` to the number of beacons _n per visitor and hour _h: more than `limit` of them may lie in a trailing
    hour that ends in this or the next hour.

    A trailing hour lies in two hours of the clock, so hours that hold few beacons together with the one before are quiet.
    """
    hours = Window.partitionBy("vid").orderBy("_h")
    return (counts.withColumn("_two", F.sum("_n").over(hours.rangeBetween(-1, 0)))
            .withColumn("_busy", F.max("_two").over(hours.rangeBetween(0, 1)) > limit).drop("_two"))


def _hour():
    return F.floor(F.unix_seconds("received_at") / HOUR_S)


def by_busy_hours(valid: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Beacons in quiet hours, which are all accepted, and those in busy ones.

    The busy hours are found first. As long as they are few, beacons are told apart where they are read; otherwise Spark
    exchanges all beacons by visitor and hour.
    """
    marked = valid.withColumn("_h", _hour())
    busy = keep(mark_busy(marked.groupBy("vid", "_h").agg(F.count(F.lit(1)).alias("_n")), limit).where("_busy").select("vid", "_h"))
    if busy.count() <= FEW_HOURS:
        busy = F.broadcast(busy)
    return tuple(marked.join(busy, ["vid", "_h"], how).select(*valid.columns) for how in ("left_anti", "left_semi"))


_REFUSED = "vid string, _t long, pv string, dur int, sc int, row long, refused long"


def admission(valid: DataFrame, limit: int = RATE_LIMIT) -> DataFrame:
    """Distinct valid beacons with `copies` and `accepted` (copies not refused by the rate limit).

    A beacon is refused when `limit` beacons of its visitor were already accepted in its trailing
    hour; refused beacons do not count toward later ones.
    """
    quiet, busy = by_busy_hours(valid, limit)
    return replayed(busy, limit).unionByName(distinct_beacons(quiet).withColumn("accepted", F.col("copies")))


def accepted_beacons(valid: DataFrame, limit: int = RATE_LIMIT) -> DataFrame:
    """The valid beacons that the rate limit accepts. Exact repeats may be collapsed into one row."""
    quiet, busy = by_busy_hours(valid, limit)
    return quiet.unionByName(replayed(busy, limit).where(F.col("accepted") > 0).select(*valid.columns))


def replayed(valid: DataFrame, limit: int) -> DataFrame:
    """`admission` of beacons in busy hours."""
    window_us = HOUR_S * 1_000_000

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Sequential admission of clusters in order: dense rows may be refused, context rows are accepted.
        # Only the accepted times of one trailing hour are held, however long a cluster is.
        # Defined here so that it ships to Python workers by value.
        cluster, accepted = None, deque()
        for pdf in batches:
            out = []
            for vid, c, t, pv, dur, sc, row, copies, dense in pdf.itertuples(index=False, name=None):
                if cluster != (vid, c):
                    cluster, accepted = (vid, c), deque()
                while accepted and accepted[0] <= t - window_us:
                    accepted.popleft()
                fit = min(copies, max(limit - len(accepted), 0)) if dense else copies
                accepted.extend([t] * fit)
                if fit < copies:
                    out.append((vid, t, pv, dur, sc, row, copies - fit))
            yield pd.DataFrame(out, columns=["vid", "_t", "pv", "dur", "sc", "row", "refused"])

    # Beacons may be equal in all that orders them; the hash of the whole row tells them apart.
    rows = distinct_beacons(valid).withColumn("row", F.xxhash64(*valid.columns))
    d = trailing_counts(rows, "vid", "received_at", HOUR_S, weight="copies", out="_n")
    d = d.withColumn("_dense", F.col("_n") > limit)
    dense = d.where("_dense").select("vid", "received_at", "pv", "dur", "sc")
    # Dense beacons of a visitor at most an hour apart share a cluster, named by its first time.
    clusters = (run_starts(dense, HOUR_S).groupBy("vid", F.unix_micros("_start").alias("_c"))
                .agg(F.min("received_at").alias("_lo"), F.max("received_at").alias("_hi")))
    # Rows of each cluster's span plus the hour before it, matched through hour buckets.
    hours = F.sequence(F.floor(F.unix_seconds("_lo") / HOUR_S) - 1, F.floor(F.unix_seconds("_hi") / HOUR_S))
    cb = clusters.withColumn("_h", F.explode(hours))
    rows = d.withColumn("_h", _hour())
    members = (rows.join(cb, ["vid", "_h"])
               .where((F.col("received_at") > F.col("_lo") - F.expr(f"INTERVAL {HOUR_S} SECONDS"))
                      & (F.col("received_at") <= F.col("_hi")))
               .select("vid", "_c", F.unix_micros("received_at").alias("_t"), "pv", "dur", "sc", "row", "copies", "_dense"))
    refused = (members.repartition("vid", "_c").sortWithinPartitions("vid", "_c", "_t", "pv", "dur", "sc", "row")
               .mapInPandas(replay, _REFUSED).withColumn("received_at", F.timestamp_micros("_t")))
    keys = ["vid", "received_at", "pv", "dur", "sc", "row"]
    refused = refused.groupBy(*keys).agg(F.max("refused").alias("_ref"))
    return (d.drop("_n").join(refused, keys, "left")
            .withColumn("accepted", F.col("copies") - F.coalesce("_ref", F.lit(0))).drop("_ref", "_dense", "row"))


def _bucketed(df: DataFrame, bucket_s: int) -> DataFrame:
    return df.withColumn("_bk", F.floor(F.unix_seconds("received_at") / bucket_s))


def _prev_buckets(rows_between_end: int = -1):
    """Frame over one visitor's bucket summaries up to the previous (or current) bucket."""
    return Window.partitionBy("vid").orderBy("_bk").rowsBetween(Window.unboundedPreceding, rows_between_end)


def previous_beacon_gap(b: DataFrame, idle_s: int, bucket_s: int = BUCKET_S) -> DataFrame:
    """Add `_bk` and `_gap`: the beacon is the visitor's first or comes more than `idle_s` after the
    visitor's previous beacon. Windows run per (visitor, bucket); the previous bucket's last time
    is carried through a one-row-per-bucket summary."""
    b = _bucketed(b, bucket_s)
    wl = Window.partitionBy("vid", "_bk").orderBy(*ORDER)
    b = b.withColumn("_prev", F.lag("received_at").over(wl))
    last = b.groupBy("vid", "_bk").agg(F.max("received_at").alias("_last"))
    carry = last.select("vid", "_bk", F.lag("_last").over(Window.partitionBy("vid").orderBy("_bk")).alias("_carry"))
    b = b.join(carry, ["vid", "_bk"]).withColumn("_prev", F.coalesce("_prev", "_carry"))
    gap = F.unix_micros("received_at") - F.unix_micros("_prev")
    return b.withColumn("_gap", F.coalesce(gap > idle_s * 1_000_000, F.lit(True))).drop("_prev", "_carry")


def assign_sessions(valid: DataFrame, idle_s: int = 1800, bucket_s: int = BUCKET_S) -> DataFrame:
    """Page loads of each visitor with their session.

    A page load is the first beacon of a (vid, pv). It opens a session when it is the visitor's
    first beacon, when more than `idle_s` passed since the visitor's previous beacon, or when its
    lower-cased utm source is not empty and differs from the source of the session's opener.
    Within a run without idle gaps the current opener's source is the latest non-empty source of
    a page load so far, so the rule needs no sequential replay.

    Windows are partitioned by (visitor, time bucket); what a bucket needs from the visitor's
    earlier history (last beacon time, the open segment's latest source, sessions opened so far,
    the current opener) comes from one-row-per-bucket summaries, so a visitor with a large share
    of the beacons is spread over many tasks.
    Returns vid, pv, received_at, dur, sc, us (lower), uc, ut, ref, ia, session_index,
    session_started, session_source and the opener's uc, ut, ref, ia (open_*).
    """
    b = valid.withColumn("us", F.lower("us"))
    first_of_pv = F.row_number().over(Window.partitionBy("vid", "pv").orderBy(*ORDER)) == 1
    b = b.withColumn("_load", first_of_pv)
    loads = previous_beacon_gap(b, idle_s, bucket_s).where("_load")
    wl = Window.partitionBy("vid", "_bk").orderBy(*ORDER)
    upto = wl.rowsBetween(Window.unboundedPreceding, 0)
    src = F.when(F.col("us") != "", F.col("us"))
    loads = loads.withColumn("_lseg", F.sum(F.col("_gap").cast("int")).over(upto))
    before = Window.partitionBy("vid", "_bk", "_lseg").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    loads = loads.withColumn("_cur", F.last(src, ignorenulls=True).over(before))
    # Latest source of the segment still open at the end of each bucket.
    s1 = loads.groupBy("vid", "_bk").agg(
        F.max("_lseg").alias("_top"), F.max(F.when(src.isNotNull(), F.col("_lseg"))).alias("_srcseg"),
        F.max_by(src, F.when(src.isNotNull(), F.struct("_lseg", *ORDER))).alias("_src"),
        F.max(F.col("_gap").cast("int")).alias("_hasgap"))
    s1 = s1.withColumn("_tail", F.when(F.col("_srcseg") == F.col("_top"), F.col("_src")))
    s1 = s1.withColumn("_cg", F.sum("_hasgap").over(_prev_buckets(0)))
    seg_src = F.last("_tail", ignorenulls=True).over(
        Window.partitionBy("vid", "_cg").orderBy("_bk").rowsBetween(Window.unboundedPreceding, 0))
    s1 = s1.withColumn("_segsrc", seg_src).select(
        "vid", "_bk", F.lag("_segsrc").over(Window.partitionBy("vid").orderBy("_bk")).alias("_carry_src"))
    loads = loads.join(s1, ["vid", "_bk"])
    cur = F.coalesce(F.col("_cur"), F.when(F.col("_lseg") == 0, F.col("_carry_src")))
    loads = loads.withColumn("_open", F.col("_gap") | ((F.col("us") != "") & (F.col("us") != F.coalesce(cur, F.lit("")))))
    opener = F.when(F.col("_open"), F.struct("received_at", "us", "uc", "ut", "ref", "ia"))
    loads = (loads.withColumn("_idx", F.sum(F.col("_open").cast("int")).over(upto))
             .withColumn("_o", F.last(opener, ignorenulls=True).over(upto)))
    # Sessions opened and the current opener at the end of earlier buckets.
    s2 = loads.groupBy("vid", "_bk").agg(F.sum(F.col("_open").cast("int")).alias("_n"),
                                         F.max_by(opener, F.when(F.col("_open"), F.struct(*ORDER))).alias("_lo"))
    s2 = s2.select("vid", "_bk", F.coalesce(F.sum("_n").over(_prev_buckets()), F.lit(0)).alias("_off"),
                   F.last("_lo", ignorenulls=True).over(_prev_buckets()).alias("_carry_o"))
    loads = loads.join(s2, ["vid", "_bk"]).withColumn("_o", F.coalesce("_o", "_carry_o"))
    return loads.select("vid", "pv", "received_at", "dur", "sc", "us", "uc", "ut", "ref", "ia",
                        (F.col("_idx") + F.col("_off")).cast("int").alias("session_index"),
                        F.col("_o.received_at").alias("session_started"), F.col("_o.us").alias("session_source"),
                        F.col("_o.uc").alias("open_uc"), F.col("_o.ut").alias("open_ut"),
                        F.col("_o.ref").alias("open_ref"), F.col("_o.ia").alias("open_ia"))


def run_starts(b: DataFrame, idle_s: int, bucket_s: int = BUCKET_S) -> DataFrame:
    """Add `_start`: start time of the run (beacons at most `idle_s` apart) each beacon belongs to.

    The start is the latest gap beacon at or before the row in its bucket, else the one carried
    from the visitor's earlier buckets.
    """
    b = previous_beacon_gap(b, idle_s, bucket_s)
    upto = Window.partitionBy("vid", "_bk").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    start = F.when(F.col("_gap"), F.col("received_at"))
    b = b.withColumn("_start", F.last(start, ignorenulls=True).over(upto))
    s = b.groupBy("vid", "_bk").agg(F.max(start).alias("_ls"))
    s = s.select("vid", "_bk", F.last("_ls", ignorenulls=True).over(_prev_buckets()).alias("_carry"))
    return b.join(s, ["vid", "_bk"]).withColumn("_start", F.coalesce("_start", "_carry")).drop("_carry", "_bk", "_gap")


def gap_sessions(valid: DataFrame, idle_s: int = 1800, bucket_s: int = BUCKET_S) -> DataFrame:
    """Sessions as maximal runs of a visitor's beacons at most `idle_s` apart (one aggregation per run)."""
    b = run_starts(valid.select("vid", "pv", "received_at", "dur", "sc"), idle_s, bucket_s)
    return b.groupBy("vid", "_start").agg(
        F.min("received_at").alias("session_start"),
        F.timestamp_add("SECOND", F.lit(idle_s), F.max("received_at")).alias("session_end"),
        F.count(F.lit(1)).alias("beacons"), F.countDistinct("pv").alias("pageviews")).drop("_start")
