"""Streaming jobs over the beacon stream and the practice tables.

Sources are the landed Parquet tables read with `readStream`; every job runs with an
availableNow trigger to the end of the available input and can be restarted from its
checkpoint. Late data is accepted, however late: results are recomputed per touched key from the
logged history (see `incremental`), or merged from the sketches of all batches for the windowed count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.functions.columns import local_date
from speaklake.operators.beacons import accepted_beacons, valid_beacons
from speaklake.operators.current import current_attempts, current_users, drop_erased
from speaklake.plans.beacons import fold_page_views
from speaklake.plans.extract import review_events
from speaklake.operators.review import replay_reviews
from speaklake.sources.tables import SCHEMAS, Tables, table_path
from speaklake.streaming.incremental import run_incremental, state_root
from speaklake.streaming.visitors import changed_summaries, current_sessions, current_totals, hourly_hits, session_slots

# Width and distance of the online-visitor windows, and the size (log2) of their sketches: a standard error under 1 %.
ONLINE_WINDOW = "5 minutes"
ONLINE_SLIDE = "1 minute"
SKETCH_SIZE = 14
# Trial audio allowance in ms and the share at which a learner is alerted.
TRIAL_AUDIO_MS = 120 * 60_000
ALERT_SHARE = 0.8


def read_stream(spark: SparkSession, root: str, name: str, files: int | None = None) -> DataFrame:
    """A landed table as a file stream: new files named like the table, and new part files in folders named like it.

    A batch takes so many files, or all new ones. Streams with a watermark need the latter where the files of one landing
    are in no order of time, or they would take some for late; streams that read the history of touched keys again need it to
    read that once a run and not once for every few files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files:
        reader = reader.option("maxFilesPerTrigger", files)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def stream_online_now(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitors in sliding 5-minute windows every minute.

    Each batch writes one sketch per window it touches; reading merges them, so late beacons count in their windows.
    """
    base = state_root(spark, "online_sketches", table_path(root, "beacons"))
    out = f"{base}/out"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(F.window("received_at", ONLINE_WINDOW, ONLINE_SLIDE).alias("w"))
         .agg(F.hll_sketch_agg("vid", SKETCH_SIZE).alias("sketch"))
         .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sketch")
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))

    q = (valid_beacons(read_stream(spark, root, "beacons", 64)).writeStream.foreachBatch(each_batch)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return (spark.read.parquet(out).groupBy("window_start", "window_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors")))


def stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    """30-minute inactivity sessions per visitor, with late beacons joining or merging sessions."""
    base = state_root(spark, "session_slots", table_path(root, "beacons"))
    return current_sessions(changed_summaries(session_slots(valid_beacons(read_stream(spark, root, "beacons"))), base))


def stream_rate_limit(spark: SparkSession, root: str) -> DataFrame:
    """Admission control per visitor (at most 400 accepted beacons in any trailing hour)."""
    base = state_root(spark, "hourly_hits", table_path(root, "beacons"))
    return current_totals(changed_summaries(hourly_hits(valid_beacons(read_stream(spark, root, "beacons"))), base))


def stream_visit_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Page-view rows upserted from the beacon stream (recomputed per touched visitor)."""
    base = state_root(spark, "visit_upsert", table_path(root, "beacons"))
    b = valid_beacons(read_stream(spark, root, "beacons")).drop("user_agent")  # page views don't keep it
    rows = run_incremental(b, base, ["vid"], lambda history: fold_page_views(accepted_beacons(history)))
    # A pv re-sent under another visitor id is folded under each visitor; its earliest beacon's visitor wins.
    cols = [c for c in rows.columns if c != "pv"]
    first = rows.groupBy("pv").agg(F.min_by(F.struct(*cols), F.struct("created_at", "vid")).alias("_r"))
    return first.select("pv", *[F.col(f"_r.{c}").alias(c) for c in cols])


def stream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Page views, visitors and new visitors per local day of the streamed page views."""
    pv = stream_visit_upsert(spark, root)
    return (pv.groupBy(local_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("pageviews"), F.countDistinct("vid").alias("visitors"),
                 F.countDistinct(F.when(F.col("is_new"), F.col("vid"))).alias("new_visitors")))


def stream_quota_alerts(spark: SparkSession, root: str) -> DataFrame:
    """First moment each trial learner's scored audio reaches 80 % of the trial allowance."""
    t = Tables(spark, root)
    base = state_root(spark, "quota_alerts", table_path(root, "attempts"))
    trial = current_users(t.users, t.deleted_users).where(F.col("plan") == "trial").select("user_id")
    a = read_stream(spark, root, "attempts").select("attempt_id", "user_id", "created_at", "engine", "audio_ms", "extracted_at")
    threshold = int(TRIAL_AUDIO_MS * ALERT_SHARE)

    def alerts(history: DataFrame) -> DataFrame:
        from pyspark.sql import Window

        # Only the newest landing of an attempt decides whether its audio counts.
        cur = current_attempts(history).where((F.col("engine") == "azure") & F.col("audio_ms").isNotNull()).join(trial, "user_id", "left_semi")
        w = Window.partitionBy("user_id").orderBy("created_at", "attempt_id").rowsBetween(Window.unboundedPreceding, 0)
        run = cur.withColumn("_run", F.sum("audio_ms").over(w))
        return run.groupBy("user_id").agg(F.min(F.when(F.col("_run") >= threshold, F.col("created_at"))).alias("alert_at"),
                                          F.sum("audio_ms").cast("long").alias("audio_ms_total"))

    return run_incremental(a, base, ["user_id"], alerts).where(F.col("alert_at").isNotNull())


def stream_review_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Spaced-repetition items updated as attempts and their word results arrive."""
    t = Tables(spark, root)
    base = state_root(spark, "review_schedule", table_path(root, "attempts"))
    a = read_stream(spark, root, "attempts").select("attempt_id", "user_id", "created_at", "item_id", "extracted_at")
    history_words = t.attempt_words

    def schedule(history: DataFrame) -> DataFrame:
        words = history_words.join(history.select("attempt_id").distinct(), "attempt_id", "left_semi")
        return replay_reviews(review_events(history, words, t.deleted_users))

    return run_incremental(a, base, ["user_id"], schedule)
