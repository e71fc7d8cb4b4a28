"""The regular lake job: land what is new, merge it into silver, erase deleted accounts, rebuild and test gold.

Landed are declared columns only, with keyed pseudonyms for all ids: no names, addresses, typed phrases or raw payloads.
What the lake needs of a payload (token counts and phoneme scores) is read out of it on the way. A run that finds personal
data in a text column stops before it writes anything.

Silver holds the newest row of each key. Each run rewrites only the partitions that new rows or erasures touch. A repeated
run lands the same rows in the same place and merges them to the same result, so a run that was stopped is simply repeated.
If it was stopped while Spark moved finished files into place, `rebuild=True` merges all landed rows anew.

    <lake>/landing/<table>/landed=<day>    what each run has landed
    <lake>/silver/<table>/<partition>      attempts and visits by day, words by the day of their attempt, users by month of
                                           sign-up, review items by a hash of the account
    <lake>/waiting/attempt_words           words whose attempt hasn't landed yet or is in quarantine
    <lake>/quarantine/attempts/landed=<day>
    <lake>/gold/<table>
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.functions.columns import local_date, to_date
from speaklake.functions.payload import phoneme_list, usage_tokens
from speaklake.operators.current import latest_per_key
from speaklake.operators.materialize import keep
from speaklake.operators.partitions import merge_newest, remove_rows, replace_partitions, stored
from speaklake.operators.quality import enforce, outside
from speaklake.plans import gold
from speaklake.plans.extract import pseudonymizer, session_key
from speaklake.plans.quality import build_dq_pii_scan, gold_tests
from speaklake.session import checkpoint_dir
from speaklake.sources.landing import local_day_window
from speaklake.sources.tables import Tables

# Ids and the names of the pseudonyms that stand for them in the lake.
KEY_NAMES = {"user_id": "user_key", "vid": "visitor_key", "signup_vid": "visitor_key", "pv": "pageview_key", "sid": "session_key"}

# The columns that leave the operational database; the ids among them as pseudonyms.
DECLARED = {
    "attempts": ["attempt_id", "user_id", "created_at", "level", "item_id", "engine", "main_score", "accuracy", "completeness", "confidence",
                 "fluency", "duration_ms", "audio_ms", "word_count", "used_llm", "llm_in_tokens", "llm_out_tokens", "phonemes", "extracted_at"],
    "attempt_words": ["attempt_id", "seq", "position", "expected", "heard", "status", "score", "extracted_at"],
    "visits": ["pv", "vid", "sid", "created_at", "updated_at", "path", "ref_host", "utm_source", "utm_medium", "utm_campaign", "utm_content",
               "device", "inapp", "is_new", "dur_s", "max_scroll", "clicked_cta", "extracted_at"],
    "users": ["user_id", "signup_vid", "level", "plan", "target_level", "email_verified", "created_at", "trial_ends_at", "paid_until",
              "sub_started_at", "mp_status", "wants_subscription_at", "signup_source", "signup_campaign", "signup_content", "is_admin", "snapshot"],
    "review_items": ["user_id", "word", "interval_days", "next_due", "misses", "hits", "updated_at", "snapshot"],
    "deleted_users": ["user_id", "signup_vid", "deleted_at", "snapshot"],
}
COUNTED = ("attempts", "attempt_words", "visits", "users", "review_items")
REVIEW_BUCKETS = 16
RUN_DAYS = (date(2026, 9, 16), date(2026, 9, 23), date(2026, 9, 30))


def declared(name: str, rows: DataFrame, key: str, more: list[str] | None = None) -> DataFrame:
    """The declared columns of a table, with pseudonyms for ids, and further columns that the extract has made."""
    if name == "attempts":
        # Free practice carries the phrase that the learner typed.
        rows = (rows.withColumn("item_id", F.when(F.col("item_id").startswith("f:"), "f:").otherwise(F.col("item_id")))
                .withColumn("llm_in_tokens", usage_tokens(F.col("raw"), "in")).withColumn("llm_out_tokens", usage_tokens(F.col("raw"), "out"))
                .withColumn("phonemes", F.when((F.col("engine") == "azure") & F.col("level").isin(1, 2), phoneme_list(F.col("raw")))))
    attach, pseudonym = pseudonymizer(rows.sparkSession, key)
    return attach(rows).select(*[pseudonym(F.col(c)).alias(KEY_NAMES[c]) if c in KEY_NAMES else F.col(c) for c in DECLARED[name] + (more or [])])


def land(spark: SparkSession, root: str, lake: str, day: date, key: str) -> None:
    """Land every row up to `day` that no earlier run has landed.

    Payloads are parsed and pseudonyms made once: the tested rows stay on the executors' disks until they are written.
    """
    before = stored(spark, f"{lake}/landing/attempts")
    last = before.where(F.col("landed") < F.lit(day)).agg(F.max("landed")).first()[0] if before is not None else None
    tables, new = Tables(spark, root), {}
    for name in DECLARED:
        if "snapshot" in DECLARED[name]:
            fresh = F.col("snapshot") <= F.lit(day) if last is None else F.col("snapshot").between(F.lit(last + timedelta(1)), F.lit(day))
        else:
            fresh = local_day_window(F.col("extracted_at"), date(2000, 1, 1) if last is None else last + timedelta(1), day)
        new[name] = declared(name, getattr(tables, name).where(fresh), key).persist(StorageLevel.DISK_ONLY)
    try:
        enforce(build_dq_pii_scan(new), name_col="column_name")
        for name, rows in new.items():
            rows.write.mode("overwrite").parquet(f"{lake}/landing/{name}/landed={day}")
    finally:
        for rows in new.values():
            rows.unpersist()


def is_fit() -> F.Column:
    """Attempts that may enter silver; the others go to quarantine."""
    ok = F.col("main_score").between(0, 100) & F.col("level").between(1, 5) & F.col("engine").isin("azure", "browser")
    for wrong in (*(outside(F.col(c), 0, 100) for c in ("accuracy", "completeness", "fluency")), F.col("audio_ms") < 0):
        ok = ok & ~F.coalesce(wrong, F.lit(False))
    return F.coalesce(ok, F.lit(False))


def merge_words(spark: SparkSession, lake: str, new: DataFrame, doomed: DataFrame, days: list[date]) -> None:
    """Merge new and waiting words whose attempt is in silver, and remove those of `doomed` attempts.

    `days` are those on which attempts have changed.
    """
    path, waiting = f"{lake}/silver/attempt_words", f"{lake}/waiting/attempt_words"
    attempts = spark.read.parquet(f"{lake}/silver/attempts").select("attempt_id", "attempt_date", F.lit(True).alias("_placed"))
    pool = stored(spark, waiting)
    pool = new if pool is None else new.unionByName(pool)
    pool = latest_per_key(pool, ["attempt_id", "seq"], [F.col("extracted_at").desc()]).join(doomed, "attempt_id", "left_anti")
    pool = keep(pool.join(attempts, "attempt_id", "left"))
    merge_newest(path, pool.where("_placed").drop("_placed"), ["attempt_id", "seq"], F.col("extracted_at"), "attempt_date")
    # An attempt may have gone to quarantine since; its words wait until it is corrected.
    left = keep(spark.read.parquet(path).where(F.col("attempt_date").isin(days)).join(attempts.select("attempt_id"), "attempt_id", "left_anti"))
    rest = pool.where(F.col("_placed").isNull()).drop("_placed", "attempt_date")
    rest.unionByName(left.drop("attempt_date").join(doomed, "attempt_id", "left_anti")).write.mode("overwrite").parquet(waiting)
    remove_rows(spark, path, "attempt_date", left.select("attempt_id").union(doomed).distinct(), "attempt_id")


def merge_silver(spark: SparkSession, lake: str, day: date, rebuild: bool = False) -> None:
    """Merge what `day` has landed (or all that has landed so far) into silver and remove deleted accounts."""

    def landed(name: str, everything: bool = rebuild) -> DataFrame:
        rows = spark.read.parquet(f"{lake}/landing/{name}")
        return rows.where(F.col("landed") <= F.lit(day) if everything else F.col("landed") == F.lit(day)).drop("landed")

    silver = f"{lake}/silver"
    attempts = landed("attempts").withColumn("attempt_date", local_date("created_at"))
    days = merge_newest(f"{silver}/attempts", attempts, ["attempt_id"], F.col("extracted_at"), "attempt_date", is_fit())
    attempts.where(~is_fit()).write.mode("overwrite").parquet(f"{lake}/quarantine/attempts/landed={day}")
    merge_newest(f"{silver}/visits", landed("visits").withColumn("visit_date", local_date("created_at")), ["pageview_key"],
                 F.col("extracted_at"), "visit_date")
    users = landed("users").withColumn("signup_date", local_date("created_at"))
    merge_newest(f"{silver}/users", users.withColumn("signup_month", F.trunc("signup_date", "month")), ["user_key"], F.col("snapshot"), "signup_month")
    bucket = F.pmod(F.hash("user_key"), F.lit(REVIEW_BUCKETS))
    merge_newest(f"{silver}/review_items", landed("review_items").withColumn("bucket", bucket), ["user_key", "word"], F.col("snapshot"), "bucket")

    deleted = landed("deleted_users", True)
    accounts, visitors = (deleted.select(c).where(F.col(c).isNotNull()).distinct() for c in ("user_key", "visitor_key"))
    doomed = keep(landed("attempts", True).join(accounts, "user_key", "left_semi").select("attempt_id").distinct())
    merge_words(spark, lake, landed("attempt_words"), doomed, days)
    for name, part, gone, on in (("attempts", "attempt_date", accounts, "user_key"), ("visits", "visit_date", visitors, "visitor_key"),
                                 ("users", "signup_month", accounts, "user_key"), ("review_items", "bucket", accounts, "user_key")):
        remove_rows(spark, f"{silver}/{name}", part, gone, on)


def rebuild_gold(spark: SparkSession, lake: str) -> None:
    """Derive the gold tables from silver, test them, and write them with the test results. Only a learner who goes back to
    an earlier level may break a test; other violations stop the run before it writes gold."""
    attempts = spark.read.parquet(f"{lake}/silver/attempts").withColumnRenamed("user_key", "user_id")
    users = spark.read.parquet(f"{lake}/silver/users").withColumnRenamed("user_key", "user_id")
    phonemes = attempts.select("user_id", F.inline("phonemes"))
    tables = {"user_daily_progress": gold.user_daily_progress(attempts, users), "phoneme_difficulty": gold.phoneme_difficulty(phonemes),
              "weekly_retention": gold.weekly_retention(users, attempts), "level_progression": gold.level_progression(attempts),
              "funnel_by_source": gold.funnel_by_source(users, attempts), "daily_cost": gold.daily_cost(attempts)}
    tables = {name: keep(rows) for name, rows in tables.items()}
    tests = keep(gold_tests(*[rows for name, rows in tables.items() if name != "daily_cost"]))
    enforce(tests.where("test <> 'progression_valid'"), name_col="test")
    for name, rows in {**tables, "test_results": tests}.items():
        rows = rows.withColumnRenamed("user_id", "user_key") if "user_id" in rows.columns else rows
        rows.write.mode("overwrite").parquet(f"{lake}/gold/{name}")


def refresh(spark: SparkSession, root: str, lake: str, day: date | str, key: str, rebuild: bool = False) -> DataFrame:
    """Run the lake job for one day. Returns the rows landed in this run and the silver rows after it, per table."""
    day = to_date(day)
    land(spark, root, lake, day, key)
    merge_silver(spark, lake, day, rebuild)
    rebuild_gold(spark, lake)
    counts = [(day, name, spark.read.parquet(f"{lake}/landing/{name}/landed={day}").count(), spark.read.parquet(f"{lake}/silver/{name}").count())
              for name in COUNTED]
    return spark.createDataFrame(counts, "run_day date, table_name string, landed long, total long")


def lake_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Three weekly runs of the lake job into a new folder of the shared storage."""
    lake = f"{checkpoint_dir(spark)}/lake-{uuid.uuid4().hex}"
    first, second, third = (refresh(spark, root, lake, day, session_key(spark)) for day in RUN_DAYS)
    return first.union(second).union(third)


# Reference SQL (DuckDB): silver as a rebuild from all rows landed up to each run.
LAKE_REFRESH_SQL = """
WITH runs AS (SELECT unnest([DATE '2026-09-16', DATE '2026-09-23', DATE '2026-09-30']) AS run_day,
                     unnest([DATE '1900-01-01', DATE '2026-09-16', DATE '2026-09-23']) AS last_day),
a AS (SELECT *, (extracted_at AT TIME ZONE 'Etc/GMT+3')::DATE AS day FROM attempts),
w AS (SELECT *, (extracted_at AT TIME ZONE 'Etc/GMT+3')::DATE AS day FROM attempt_words),
v AS (SELECT *, (extracted_at AT TIME ZONE 'Etc/GMT+3')::DATE AS day FROM visits),
landed AS (
  SELECT run_day, 'attempts' AS table_name, count(*) AS landed FROM runs JOIN a ON day > last_day AND day <= run_day GROUP BY ALL
  UNION ALL SELECT run_day, 'attempt_words', count(*) FROM runs JOIN w ON day > last_day AND day <= run_day GROUP BY ALL
  UNION ALL SELECT run_day, 'visits', count(*) FROM runs JOIN v ON day > last_day AND day <= run_day GROUP BY ALL
  UNION ALL SELECT run_day, 'users', count(*) FROM runs JOIN users ON snapshot > last_day AND snapshot <= run_day GROUP BY ALL
  UNION ALL SELECT run_day, 'review_items', count(*) FROM runs JOIN review_items ON snapshot > last_day AND snapshot <= run_day GROUP BY ALL),
gone AS (SELECT DISTINCT run_day, user_id, signup_vid FROM runs JOIN deleted_users ON snapshot <= run_day),
sa AS (SELECT run_day, attempt_id FROM (
         SELECT run_day, a.*, row_number() OVER (PARTITION BY run_day, attempt_id ORDER BY extracted_at DESC) AS rn FROM runs JOIN a ON day <= run_day)
       WHERE rn = 1 AND main_score BETWEEN 0 AND 100 AND level BETWEEN 1 AND 5 AND engine IN ('azure', 'browser')
         AND NOT coalesce(accuracy < 0 OR accuracy > 100, false) AND NOT coalesce(completeness < 0 OR completeness > 100, false)
         AND NOT coalesce(fluency < 0 OR fluency > 100, false) AND NOT coalesce(audio_ms < 0, false)
         AND (run_day, user_id) NOT IN (SELECT (run_day, user_id) FROM gone)),
total AS (
  SELECT run_day, 'attempts' AS table_name, count(*) AS total FROM sa GROUP BY ALL
  UNION ALL SELECT run_day, 'attempt_words', count(*) FROM (
    SELECT DISTINCT run_day, attempt_id, seq FROM runs JOIN w ON day <= run_day) JOIN sa USING (run_day, attempt_id) GROUP BY ALL
  UNION ALL SELECT run_day, 'visits', count(*) FROM (
    SELECT run_day, vid, row_number() OVER (PARTITION BY run_day, pv ORDER BY extracted_at DESC) AS rn FROM runs JOIN v ON day <= run_day)
    WHERE rn = 1 AND (run_day, vid) NOT IN (SELECT (run_day, signup_vid) FROM gone WHERE signup_vid IS NOT NULL) GROUP BY ALL
  UNION ALL SELECT run_day, 'users', count(DISTINCT user_id) FROM runs JOIN users ON snapshot <= run_day
    WHERE (run_day, user_id) NOT IN (SELECT (run_day, user_id) FROM gone) GROUP BY ALL
  UNION ALL SELECT run_day, 'review_items', count(DISTINCT (user_id, word)) FROM runs JOIN review_items ON snapshot <= run_day
    WHERE (run_day, user_id) NOT IN (SELECT (run_day, user_id) FROM gone) GROUP BY ALL)
SELECT run_day, t AS table_name, coalesce(landed, 0)::BIGINT AS landed, coalesce(total, 0)::BIGINT AS total
FROM (SELECT run_day, unnest(['attempts', 'attempt_words', 'visits', 'users', 'review_items']) AS t FROM runs)
LEFT JOIN (SELECT run_day, table_name AS t, landed FROM landed) USING (run_day, t)
LEFT JOIN (SELECT run_day, table_name AS t, total FROM total) USING (run_day, t)
"""
