"""Landing extract of a window of days, bronze ingest of landed rows, and the silver and gold tables as queries.

The extract and the ingest replace whole day partitions. `refresh` holds the regular job that keeps silver and gold up to date.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.functions.columns import local_date, to_date
from speaklake.functions.payload import usage_tokens
from speaklake.operators.current import current_attempts, current_visits, current_words, drop_erased, erased_ids
from speaklake.operators.materialize import keep
from speaklake.operators.partitions import remove_rows, replace_partitions, stored
from speaklake.operators.quality import duplicate_keys, enforce, rule_counts
from speaklake.plans import gold
from speaklake.plans.extract import key_fingerprint
from speaklake.plans.params import PERIOD_FIRST_DAY, PERIOD_LAST_DAY
from speaklake.plans.quality import build_dq_gold_tests, build_dq_pii_scan, erased_attempt_ids, erased_visitors, phoneme_rows, suppress
from speaklake.plans.refresh import declared, is_fit
from speaklake.sources.landing import extract_days, local_day_window
from speaklake.sources.tables import Tables

DAILY = ("attempts", "attempt_words", "visits")
SNAPSHOTS = ("users", "review_items", "deleted_users")


# ---------------------------------------------------------------- silver

SILVER_ATTEMPT_COLUMNS = ["attempt_id", "user_id", "created_at", "level", "engine", "main_score", "audio_ms", "used_llm",
                          "llm_in_tokens", "llm_out_tokens", "attempt_date"]


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Silver attempts: current row per attempt, gated, erased accounts removed, local date."""
    t = Tables(spark, root)
    return (drop_erased(current_attempts(t.attempts), t.deleted_users).where(is_fit())
            .withColumn("llm_in_tokens", usage_tokens(F.col("raw"), "in")).withColumn("llm_out_tokens", usage_tokens(F.col("raw"), "out"))
            .withColumn("attempt_date", local_date("created_at")).select(*SILVER_ATTEMPT_COLUMNS))


# ---------------------------------------------------------------- bronze

def bronze_frames(t: Tables, first: date, last: date) -> dict[str, DataFrame]:
    """Landed rows of the window with ingestion metadata, after removal of erased accounts."""
    now = F.current_timestamp()
    out = {}
    for name in DAILY + SNAPSHOTS:
        df = getattr(t, name)
        part = "dt" if name in DAILY else "snapshot"
        out[name] = (df.where(F.col(part).between(F.lit(first), F.lit(last)))
                     .withColumn("_ingested_at", now).withColumn("_source_file", F.col("_metadata.file_path")))
    kept = suppress({n: out[n] for n in ("attempts", "attempt_words", "visits", "users", "review_items")},
                    t.deleted_users)
    # Words of erased attempts anywhere in the landing, not only in the window, are removed too.
    kept["attempt_words"] = out["attempt_words"].join(erased_attempt_ids(t.attempts, t.deleted_users), "attempt_id", "left_anti")
    kept["deleted_users"] = out["deleted_users"]
    return kept


def bronze_ingest(spark: SparkSession, root: str, first: date | str = PERIOD_FIRST_DAY,
                  last: date | str = PERIOD_LAST_DAY) -> DataFrame:
    """Bronze row count per table after ingesting the window and removing erased accounts."""
    f = bronze_frames(Tables(spark, root), to_date(first), to_date(last))
    out = None
    for name in DAILY + SNAPSHOTS:
        c = f[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        out = c if out is None else out.unionByName(c)
    return out


def run_bronze(spark: SparkSession, root: str, bronze_root: str, first: date | str = PERIOD_FIRST_DAY,
               last: date | str = PERIOD_LAST_DAY) -> None:
    """Replace the window's partitions of every bronze table, then remove erased accounts from all partitions that hold any.

    A day of the window without rows becomes empty; other days keep their files. Daily tables are partitioned by dt,
    snapshot tables by snapshot.
    """
    first, last = to_date(first), to_date(last)
    t = Tables(spark, root)
    for name, rows in bronze_frames(t, first, last).items():
        part, path = "dt" if name in DAILY else "snapshot", f"{bronze_root}/{name}"
        old = stored(spark, path)
        days = [] if old is None else [r[0] for r in old.where(F.col(part).between(F.lit(first), F.lit(last))).select(part).distinct().collect()]
        replace_partitions(rows, path, part, days)
    # Children first: their accounts are known from the attempts.
    ids, doomed = erased_ids(t.deleted_users), erased_attempt_ids(t.attempts, t.deleted_users)
    for name, part, gone, on in (("attempt_words", "dt", doomed, "attempt_id"), ("attempts", "dt", ids, "user_id"),
                                 ("visits", "dt", erased_visitors(t.deleted_users), "vid"), ("users", "snapshot", ids, "user_id"),
                                 ("review_items", "snapshot", ids, "user_id")):
        remove_rows(spark, f"{bronze_root}/{name}", part, gone, on)


# ---------------------------------------------------------------- landing extract

def extract_frames(t: Tables, first: date, last: date) -> dict[str, DataFrame]:
    """Window rows of the daily tables and the newest snapshots. Attempts that break a range rule are split off, with their
    words and phonemes."""
    window = local_day_window(F.col("created_at"), first, last)  # the same in every landing of a row
    good = F.coalesce(F.col("level").between(1, 5) & F.col("main_score").between(0, 100), F.lit(False))
    a = current_attempts(t.attempts.where(window)).withColumn("day", local_date("created_at")).withColumn("_good", good)
    parent = a.where(F.col("level").isin(1, 2) | ~F.col("_good")).select("attempt_id", "day", "_good", F.col("created_at").alias("attempt_created_at"))
    words = current_words(t.attempt_words).drop("dt").join(parent, "attempt_id")
    phonemes = phoneme_rows(t.attempts.where(window)).join(parent.drop("attempt_created_at"), "attempt_id")
    visits = current_visits(t.visits.where(window)).withColumn("day", local_date("created_at"))
    frames = {"visits": visits}
    for name, rows in (("attempts", a), ("attempt_words", words), ("attempt_phonemes", phonemes)):
        frames[name] = rows.where("_good").drop("_good")
        frames[f"{name}_quarantine"] = rows.where("not _good").drop("_good")
    for name in SNAPSHOTS:
        df = getattr(t, name)
        newest = df.agg(F.max("snapshot").alias("snapshot"))
        frames[name] = df.join(F.broadcast(newest), "snapshot").withColumn("day", F.lit(last))
    return frames


def extract_counts(frames: dict[str, DataFrame], first: date, last: date) -> DataFrame:
    spark = frames["attempts"].sparkSession
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    out = None
    for name in ("attempts", "attempt_words", "attempt_phonemes", "visits"):
        n = frames[name].groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
        c = spine.join(n, "day", "left").select(F.lit(name).alias("table_name"), "day",
                                                 F.coalesce("rows", F.lit(0)).alias("rows"))
        out = c if out is None else out.unionByName(c)
    for name in SNAPSHOTS:
        out = out.unionByName(frames[name].agg(F.lit(name).alias("table_name"), F.lit(last).alias("day"),
                                               F.count(F.lit(1)).alias("rows")))
    return out


def daily_extract(spark: SparkSession, root: str, first: date | str = date(2026, 9, 29),
                  last: date | str = date(2026, 9, 30)) -> DataFrame:
    """Rows landed per table and local day of the extract window (zero for empty days)."""
    first, last = to_date(first), to_date(last)
    return extract_counts(extract_frames(Tables(spark, root), first, last), first, last)


def declared_extract(frames: dict[str, DataFrame], key: str) -> dict[str, DataFrame]:
    """The frames with declared columns only, ids as pseudonyms, and the day of each row."""
    out = {}
    for name, rows in frames.items():
        table = name.removesuffix("_quarantine")
        if table == "attempt_phonemes":
            out[name] = rows.select("attempt_id", "word_seq", "phoneme_seq", "phoneme", "score", "attempt_created_at", "day")
        else:
            more = ["attempt_created_at", "day"] if table == "attempt_words" else ["day"]
            out[name] = declared(table, rows, key, more).drop("phonemes", "extracted_at", "snapshot")
    return out


EXTRACT_KEYS = {"attempts": ["attempt_id"], "attempt_words": ["attempt_id", "seq"], "attempt_phonemes": ["attempt_id", "word_seq", "phoneme_seq"],
                "visits": ["pageview_key"], "users": ["user_key"], "review_items": ["user_key", "word"], "deleted_users": ["user_key"]}


def run_extract(spark: SparkSession, root: str, landing_root: str, key: str, first: date | str, last: date | str) -> dict:
    """Extract a window of days into landing partitions `<table>/dt=<day>` and `<table>/snapshot=<last day>`.

    Each table and day gets its own folder, replaced as a whole and holding an empty file when there are no rows. Personal
    data in a text column, a repeated key or a word without an attempt stops the run before it writes anything. The returned manifest, also
    written below `_runs`, counts the rows that lie in the folders afterwards and names the stage that failed.
    """
    first, last = to_date(first), to_date(last)
    manifest = {"status": "failed", "key_id": key_fingerprint(key), "window": [str(first), str(last)], "failed_stage": "extract", "counts": {}}
    try:
        out = {name: keep(rows) for name, rows in declared_extract(extract_frames(Tables(spark, root), first, last), key).items()}
        manifest["failed_stage"] = "quality"
        enforce(build_dq_pii_scan(out), name_col="column_name")
        for name, keys in EXTRACT_KEYS.items():
            enforce(duplicate_keys(out[name], "day", keys).select(F.lit(name).alias("rule"), F.col("duplicate_keys").alias("violations")))
        enforce(rule_counts(out["attempt_words"].join(out["attempts"], "attempt_id", "left_anti"), {"attempt_words.orphans": F.lit(True)}))
        manifest["failed_stage"] = "write"
        for name, rows in out.items():
            for day in [last] if name in SNAPSHOTS else extract_days(first, last):
                path = f"{landing_root}/{name}/{'snapshot' if name in SNAPSHOTS else 'dt'}={day}"
                rows.where(F.col("day") == F.lit(day)).drop("day").write.mode("overwrite").parquet(path)
                manifest["counts"][f"{name}/{day}"] = spark.read.parquet(path).count()
        manifest |= {"status": "ok", "failed_stage": None}
    finally:
        spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode("overwrite") \
            .text(f"{landing_root}/_runs/{first}_{last}")
    return manifest


# ---------------------------------------------------------------- gold

def gold_frames(t: Tables) -> dict[str, DataFrame]:
    return {
        "gold_user_daily_progress": gold.build_user_daily_progress(t.attempts, t.users, t.deleted_users),
        "gold_phoneme_difficulty": gold.build_phoneme_difficulty(t.attempts, t.deleted_users),
        "gold_level_progression": gold.build_level_progression(t.attempts, t.deleted_users),
        "gold_funnel_by_source": gold.build_funnel_by_source(t.users, t.attempts, t.deleted_users),
        "gold_weekly_retention": gold.build_weekly_retention(t.users, t.attempts, t.deleted_users),
        "gold_daily_cost": gold.build_daily_cost(t.attempts, t.deleted_users),
    }


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each gold table and violation count of each gold data test."""
    t = Tables(spark, root)
    out = None
    for name, df in gold_frames(t).items():
        c = df.agg(F.lit("table").alias("kind"), F.lit(name).alias("name"), F.count(F.lit(1)).alias("value"))
        out = c if out is None else out.unionByName(c)
    tests = build_dq_gold_tests(t.attempts, t.users, t.deleted_users).select(
        F.lit("test").alias("kind"), F.col("test").alias("name"), F.col("violations").alias("value"))
    return out.unionByName(tests)



# Reference SQL (DuckDB) for the silver attempts.
SILVER_BUILD_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY extracted_at DESC) AS rn FROM attempts)
  WHERE rn = 1 AND user_id NOT IN (SELECT user_id FROM deleted_users))
SELECT attempt_id, user_id, created_at, level, engine, main_score, audio_ms, used_llm,
       TRY_CAST(json_extract_string(raw, '$.result.llm.usage.in') AS INT) AS llm_in_tokens,
       TRY_CAST(json_extract_string(raw, '$.result.llm.usage.out') AS INT) AS llm_out_tokens,
       (created_at AT TIME ZONE 'Etc/GMT+3')::DATE AS attempt_date
FROM cur
WHERE main_score BETWEEN 0 AND 100 AND level BETWEEN 1 AND 5 AND engine IN ('azure', 'browser')
  AND NOT coalesce(accuracy < 0 OR accuracy > 100, false) AND NOT coalesce(completeness < 0 OR completeness > 100, false)
  AND NOT coalesce(fluency < 0 OR fluency > 100, false) AND NOT coalesce(audio_ms < 0, false)
"""

BRONZE_INGEST_SQL = """
WITH e AS (SELECT DISTINCT user_id FROM deleted_users),
v AS (SELECT DISTINCT signup_vid AS vid FROM deleted_users WHERE signup_vid IS NOT NULL),
d AS (SELECT DISTINCT attempt_id FROM attempts WHERE user_id IN (SELECT user_id FROM e))
SELECT 'attempts' AS table_name, count(*)::BIGINT AS rows FROM attempts
  WHERE dt BETWEEN DATE '2026-06-01' AND DATE '2026-09-30' AND user_id NOT IN (SELECT user_id FROM e)
UNION ALL SELECT 'attempt_words', count(*) FROM attempt_words
  WHERE dt BETWEEN DATE '2026-06-01' AND DATE '2026-09-30' AND attempt_id NOT IN (SELECT attempt_id FROM d)
UNION ALL SELECT 'visits', count(*) FROM visits
  WHERE dt BETWEEN DATE '2026-06-01' AND DATE '2026-09-30' AND (vid IS NULL OR vid NOT IN (SELECT vid FROM v))
UNION ALL SELECT 'users', count(*) FROM users
  WHERE snapshot BETWEEN DATE '2026-06-01' AND DATE '2026-09-30' AND user_id NOT IN (SELECT user_id FROM e)
UNION ALL SELECT 'review_items', count(*) FROM review_items
  WHERE snapshot BETWEEN DATE '2026-06-01' AND DATE '2026-09-30' AND user_id NOT IN (SELECT user_id FROM e)
UNION ALL SELECT 'deleted_users', count(*) FROM deleted_users WHERE snapshot BETWEEN DATE '2026-06-01' AND DATE '2026-09-30'
"""

DAILY_EXTRACT_SQL = """
WITH a0 AS (SELECT * EXCLUDE (rn), (created_at AT TIME ZONE 'Etc/GMT+3')::DATE AS day FROM (
              SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY extracted_at DESC) AS rn FROM attempts) WHERE rn = 1),
a AS (SELECT * FROM a0 WHERE day BETWEEN DATE '2026-09-29' AND DATE '2026-09-30'
      AND level BETWEEN 1 AND 5 AND main_score BETWEEN 0 AND 100),
k AS (SELECT attempt_id, day, raw, engine FROM a WHERE level IN (1, 2)),
w AS (SELECT w.attempt_id, k.day FROM (
        SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY attempt_id, seq ORDER BY extracted_at DESC) AS rn FROM attempt_words) WHERE rn = 1) w
      JOIN k USING (attempt_id)),
p AS (SELECT day, json_extract(pj, '$.score')::DOUBLE AS score FROM (
        SELECT day, unnest(json_extract(wj, '$.phonemes[*]')) AS pj FROM (
          SELECT day, unnest(json_extract(raw, '$.result.words[*]')) AS wj FROM k WHERE engine = 'azure'))),
v AS (SELECT (created_at AT TIME ZONE 'Etc/GMT+3')::DATE AS day FROM (
        SELECT *, row_number() OVER (PARTITION BY pv ORDER BY extracted_at DESC) AS rn FROM visits) WHERE rn = 1),
days AS (SELECT unnest([DATE '2026-09-29', DATE '2026-09-30']) AS day),
c AS (SELECT 'attempts' AS t, day, count(*) AS n FROM a GROUP BY day
      UNION ALL SELECT 'attempt_words', day, count(*) FROM w GROUP BY day
      UNION ALL SELECT 'attempt_phonemes', day, count(*) FROM p WHERE score IS NOT NULL GROUP BY day
      UNION ALL SELECT 'visits', day, count(*) FROM v GROUP BY day),
tb AS (SELECT unnest(['attempts', 'attempt_words', 'attempt_phonemes', 'visits']) AS t)
SELECT tb.t AS table_name, days.day, coalesce(c.n, 0)::BIGINT AS rows FROM tb, days
  LEFT JOIN c ON c.t = tb.t AND c.day = days.day
UNION ALL SELECT 'users', DATE '2026-09-30', count(*) FROM users WHERE snapshot = (SELECT max(snapshot) FROM users)
UNION ALL SELECT 'review_items', DATE '2026-09-30', count(*) FROM review_items WHERE snapshot = (SELECT max(snapshot) FROM review_items)
UNION ALL SELECT 'deleted_users', DATE '2026-09-30', count(*) FROM deleted_users WHERE snapshot = (SELECT max(snapshot) FROM deleted_users)
"""
