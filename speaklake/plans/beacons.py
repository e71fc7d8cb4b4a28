"""Reports over the raw beacon stream: online visitors, daily visitors, session assignment,
last-touch attribution, abuse report, admission totals and the page-view upsert.

The streaming forms of these jobs live in `speaklake.streaming`; the functions here are their
batch twins over the whole table.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.functions.columns import device_class, local_date, ts_lit, utc, utm_clean
from speaklake.operators.beacons import (
    HOUR_S, ORDER, RATE_LIMIT, accepted_beacons, admission, assign_sessions, gap_sessions, trailing_counts,
    valid_beacons,
)
from speaklake.operators.materialize import keep
from speaklake.plans.params import ONLINE_AS_OF
from speaklake.sources.tables import Tables

# Relative error allowed for approximate distinct visitors per day.
DAILY_VISITORS_RSD = 0.01
# In-app browsers recorded as such; any other in-app value is stored as ''.
KNOWN_INAPP = ("linkedin", "facebook", "instagram")
MAX_DUR_S = 1800
# A referrer or in-app touch replaces a stored touch only when that one is older than this.
ATTRIBUTION_TTL_S = 2_592_000


def build_online_now(beacons: DataFrame, as_of: datetime = ONLINE_AS_OF, minutes: int = 5) -> DataFrame:
    t = utc(as_of)
    b = beacons.where((F.col("received_at") > ts_lit(t - timedelta(minutes=minutes))) & (F.col("received_at") <= ts_lit(t)))
    return valid_beacons(b).agg(F.countDistinct("vid").alias("online"))


def build_approx_daily_visitors(beacons: DataFrame, rsd: float = DAILY_VISITORS_RSD) -> DataFrame:
    b = valid_beacons(beacons, ("vid",))
    return b.groupBy(local_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("beacons"), F.approx_count_distinct("vid", rsd).alias("visitors"))


def build_sessionize_30m(beacons: DataFrame) -> DataFrame:
    s = assign_sessions(valid_beacons(beacons))
    return s.select("vid", "pv", "session_index", "session_started", "session_source")


def build_attribution_30d(beacons: DataFrame, ttl_s: int = ATTRIBUTION_TTL_S, max_rounds: int = 1000) -> DataFrame:
    """Last attributed touch per visitor.

    A load whose session opener has a campaign source always replaces the touch; other loads
    with a referrer or in-app browser replace it only when none is stored or it is older than
    `ttl_s`. Only referrer touches after the visitor's last campaign touch matter, and each one
    that replaces lies more than `ttl_s` after the previous, so they are found in a few rounds
    of "earliest eligible load after the current touch" per visitor instead of a replay.
    """
    loads = assign_sessions(valid_beacons(beacons))
    attrs = F.struct(F.col("received_at").alias("at"), F.col("session_source").alias("source"),
                     F.col("open_uc").alias("campaign"), F.col("open_ut").alias("content"),
                     F.col("open_ref").alias("ref_host"), F.col("open_ia").alias("inapp"))
    key = F.struct(*[F.col(c) for c in ORDER])
    strong = F.col("session_source") != ""
    weak = ~strong & ((F.col("open_ref") != "") | (F.col("open_ia") != ""))
    # Only loads that can change the touch are kept, once, for the rounds below.
    ev = keep(loads.where(strong | weak).select("vid", key.alias("_k"), attrs.alias("_a"),
                                                          strong.alias("_strong"), weak.alias("_weak")))
    touch = ev.where("_strong").groupBy("vid").agg(F.max_by("_a", "_k").alias("_a"), F.max("_k").alias("_k"))
    touch = keep(touch)
    cand = keep(ev.where("_weak").join(touch.select("vid", F.col("_k").alias("_sk")), "vid", "left")
                 .where(F.col("_sk").isNull() | (F.col("_k") > F.col("_sk"))).select("vid", "_k", "_a"))
    # First referrer touch of visitors without a campaign touch.
    first = cand.join(touch.select("vid"), "vid", "left_anti").groupBy("vid").agg(
        F.min_by("_a", "_k").alias("_a"), F.min("_k").alias("_k"))
    touch = keep(touch.unionByName(first))
    for _ in range(max_rounds):
        nxt = (cand.join(touch.select("vid", F.col("_a.at").alias("_at")), "vid")
               .where(F.col("_a.at") > F.timestamp_add("SECOND", F.lit(ttl_s), F.col("_at")))
               .groupBy("vid").agg(F.min_by("_a", "_k").alias("_na"), F.min("_k").alias("_nk")))
        nxt = keep(nxt)
        if nxt.isEmpty():
            break
        touch = keep(touch.join(nxt, "vid", "left").select(
            "vid", F.coalesce("_na", "_a").alias("_a"), F.coalesce("_nk", "_k").alias("_k")))
    return touch.select("vid", F.col("_a.at").alias("attributed_at"), "_a.source", "_a.campaign", "_a.content",
                        "_a.ref_host", "_a.inapp")


def build_rolling_rate_limit(beacons: DataFrame, limit: int = RATE_LIMIT) -> DataFrame:
    d = trailing_counts(valid_beacons(beacons).groupBy("vid", "received_at").agg(F.count("*").alias("copies")), "vid", "received_at", HOUR_S, weight="copies")
    over = F.col("n") > limit
    g = d.groupBy("vid").agg(
        F.min(F.when(over, F.col("received_at"))).alias("first_over_at"),
        F.sum(F.when(over, F.col("copies")).otherwise(0)).cast("long").alias("over_beacons"),
        F.max("n").alias("max_per_hour"))
    return g.where(F.col("first_over_at").isNotNull())


def build_admission_totals(beacons: DataFrame, limit: int = RATE_LIMIT) -> DataFrame:
    a = admission(valid_beacons(beacons), limit)
    return a.groupBy("vid").agg(F.sum("accepted").cast("long").alias("accepted"),
                                F.sum(F.col("copies") - F.col("accepted")).cast("long").alias("refused"))


def page_view_fields(first: str) -> list[Column]:
    """Columns a page view takes from its first accepted beacon, given as a struct column."""
    b = F.col(first)
    path = F.substring(F.when(b["path"].startswith("/"), b["path"]).otherwise(F.concat(F.lit("/"), b["path"])), 1, 200)
    return [path.alias("path"), utm_clean(b["ref"]).alias("ref_host"), utm_clean(b["us"]).alias("utm_source"),
            utm_clean(b["um"]).alias("utm_medium"), utm_clean(b["uc"]).alias("utm_campaign"), utm_clean(b["ut"]).alias("utm_content"),
            device_class(b["w"]).alias("device"), F.when(b["ia"].isin(*KNOWN_INAPP), b["ia"]).otherwise(F.lit("")).alias("inapp"),
            (b["nw"] != 0).alias("is_new")]


def fold_page_views(accepted: DataFrame) -> DataFrame:
    """One row per pv from accepted beacons: first beacon's fields, maxima over its visitor's beacons.

    Aggregates per (pv, vid) first and then keeps the visitor of the earliest beacon, both
    order-insensitive merges, so beacons may arrive in any order and partial results combine.
    Fields are cleaned once per page view, not per beacon.

    The first merge sorts its rows. They are exchanged before it, so that no task sorts a large file of beacons.
    """
    first = F.struct(*ORDER, "vid", "sid", "path", "ref", "us", "um", "uc", "ut", "w", "ia", "nw")
    per_vid = accepted.repartition("pv", "vid").groupBy("pv", "vid").agg(
        F.min(first).alias("_f"),
        F.max(F.least(F.greatest("dur", F.lit(0)), F.lit(MAX_DUR_S))).alias("dur_s"),
        F.max(F.least(F.greatest("sc", F.lit(0)), F.lit(100))).alias("max_scroll"),
        F.bool_or(F.col("cta") != 0).alias("clicked_cta"), F.max("received_at").alias("updated_at"))
    per_pv = per_vid.groupBy("pv").agg(F.min(F.struct("_f", "dur_s", "max_scroll", "clicked_cta", "updated_at")).alias("_v"))
    return per_pv.select("pv", "_v.*").select(
        "pv", "_f.vid", "_f.sid", F.col("_f.received_at").alias("created_at"), "updated_at", *page_view_fields("_f"),
        F.col("dur_s").cast("int").alias("dur_s"), F.col("max_scroll").cast("int").alias("max_scroll"), "clicked_cta")


def build_visit_beacon_upsert(beacons: DataFrame, limit: int = RATE_LIMIT) -> DataFrame:
    return fold_page_views(accepted_beacons(valid_beacons(beacons), limit))


def build_session_table(beacons: DataFrame) -> DataFrame:
    return gap_sessions(valid_beacons(beacons)).select("vid", "session_start", "session_end", "beacons", "pageviews")


def online_now(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors active in the five minutes before the moment."""
    return build_online_now(Tables(spark, root).beacons)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Beacons and approximate distinct visitors per local day."""
    return build_approx_daily_visitors(Tables(spark, root).beacons)


def sessionize_30m(spark: SparkSession, root: str) -> DataFrame:
    """Session of every page view: 30 idle minutes or a new campaign source start one."""
    return build_sessionize_30m(Tables(spark, root).beacons)


def attribution_30d(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's last attributed touch."""
    return build_attribution_30d(Tables(spark, root).beacons)


def rolling_rate_limit(spark: SparkSession, root: str) -> DataFrame:
    """Visitors exceeding 400 beacons in some sliding hour, counting every hit."""
    return build_rolling_rate_limit(Tables(spark, root).beacons)


def visit_beacon_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One page-view row per pv folded from the beacon stream."""
    return build_visit_beacon_upsert(Tables(spark, root).beacons)
