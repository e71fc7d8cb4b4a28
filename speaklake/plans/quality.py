"""Quality gates and privacy jobs over the landed tables: range and domain rules, duplicate
keys per batch, orphan word rows, personal-data scan, gold data tests, erasure of deleted
accounts, and row counts per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.functions.columns import count_if
from speaklake.functions.payload import explode_phonemes
from speaklake.operators.current import current_attempts, erased_ids
from speaklake.operators.quality import duplicate_keys, outside, rule_counts
from speaklake.plans import gold
from speaklake.sources.tables import Tables, read_table


def phoneme_rows(attempts: DataFrame) -> DataFrame:
    """attempt_phonemes: scored phonemes of current azure attempts at levels 1-2."""
    a = current_attempts(attempts).where((F.col("engine") == "azure") & F.col("level").isin(1, 2))
    return explode_phonemes(a, ["created_at"]).withColumnRenamed("created_at", "attempt_created_at")


def build_dq_ranges(attempts: DataFrame, words: DataFrame, visits: DataFrame) -> DataFrame:
    s = F.col("main_score")
    a = rule_counts(attempts, {
        "attempts.main_score": s.isNull() | outside(s, 0, 100),
        "attempts.accuracy": outside(F.col("accuracy"), 0, 100),
        "attempts.completeness": outside(F.col("completeness"), 0, 100),
        "attempts.fluency": outside(F.col("fluency"), 0, 100),
        "attempts.level": F.col("level").isNull() | outside(F.col("level"), 1, 5),
        "attempts.engine": F.col("engine").isNull() | ~F.col("engine").isin("browser", "azure"),
        "attempts.audio_ms": F.col("audio_ms") < 0,
    })
    w = rule_counts(words, {"attempt_words.score": outside(F.col("score"), 0, 100)})
    p = rule_counts(phoneme_rows(attempts), {"attempt_phonemes.score": outside(F.col("score"), 0, 100)})
    v = rule_counts(visits, {"visits.dur_s": F.col("dur_s") < 0})
    return a.unionByName(w).unionByName(p).unionByName(v)


# Business key and batch column of each landed table.
UNIQUE_KEYS = {
    "attempts": ("extracted_at", ["attempt_id"]),
    "attempt_words": ("extracted_at", ["attempt_id", "seq"]),
    "visits": ("extracted_at", ["pv"]),
    "users": ("snapshot", ["user_id"]),
    "review_items": ("snapshot", ["user_id", "word"]),
    "deleted_users": ("snapshot", ["user_id"]),
}


def build_dq_unique(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, (batch, keys) in UNIQUE_KEYS.items():
        d = duplicate_keys(tables[name], batch, keys).select(F.lit(name).alias("table_name"), "duplicate_keys",
                                                             "duplicate_rows")
        out = d if out is None else out.unionByName(d)
    return out


def build_dq_orphans(attempts: DataFrame, words: DataFrame) -> DataFrame:
    ids = attempts.select("attempt_id").distinct()
    return (words.join(ids, "attempt_id", "left_anti").groupBy("attempt_id", "seq")
            .agg(F.count(F.lit(1)).alias("rows")))


# Columns holding pseudonymized keys in exports; every other string column is free text.
KEY_COLUMNS = ("user_id", "signup_vid", "pv", "vid", "sid")
# One character on either side is enough to find an address; a run of them would be tried again from each of its characters.
EMAIL_IN_TEXT = r"(?U)[^\s@]@[^\s@]+\.[^\s@]"
WHOLE_UUID = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
PSEUDONYM = r"^[0-9a-f]{32}$"


def build_dq_pii_scan(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        rules = {}
        for c in cols:
            v = F.col(c)
            bad = ~v.rlike(PSEUDONYM) if c in KEY_COLUMNS or c.endswith("_key") else (v.rlike(EMAIL_IN_TEXT) | v.rlike(WHOLE_UUID))
            rules[c] = v.isNotNull() & bad
        r = rule_counts(df, rules, "column_name", "violations").select(F.lit(name).alias("table_name"), "column_name",
                                                                        "violations")
        out = r if out is None else out.unionByName(r)
    return out


def build_dq_gold_tests(attempts: DataFrame, users: DataFrame, deleted: DataFrame) -> DataFrame:
    """Violation counts of the gold data tests over the landed tables."""
    return gold_tests(gold.build_user_daily_progress(attempts, users, deleted), gold.build_phoneme_difficulty(attempts, deleted),
                      gold.build_weekly_retention(users, attempts, deleted), gold.build_level_progression(attempts, deleted),
                      gold.build_funnel_by_source(users, attempts, deleted))


def gold_tests(prog: DataFrame, phon: DataFrame, ret: DataFrame, lvl: DataFrame, fun: DataFrame) -> DataFrame:
    """Violation counts of the data tests of the gold tables; rows are reported, never removed."""

    def excess(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("v"))

    def bad_rows(df: DataFrame, cols: list[str]) -> DataFrame:
        cond = None
        for c in cols:
            x = outside(F.col(c), 0, 100)
            cond = x if cond is None else cond | x
        return df.agg(count_if(F.coalesce(cond, F.lit(False))).alias("v"))

    def total(parts: list[DataFrame], name: str) -> DataFrame:
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        return u.agg(F.lit(name).alias("test"), F.sum("v").cast("long").alias("violations"))

    unique = total([excess(prog, ["user_id", "attempt_date"]), excess(phon, ["phoneme"]),
                    excess(ret, ["cohort_week", "week_offset"]), excess(lvl, ["user_id", "from_level"])], "unique_keys")
    scores = total([bad_rows(prog, ["avg_main_score"]), bad_rows(phon, ["avg_score", "pct_below_80"]),
                    bad_rows(ret, ["retention_pct"])], "scores_in_range")
    funnel = fun.agg(F.lit("funnel_monotonic").alias("test"), count_if(
        (F.col("verified") > F.col("signups")) | (F.col("practiced") > F.col("signups"))
        | (F.col("subscribed") > F.col("signups")) | (F.col("engaged") > F.col("practiced"))).alias("violations"))
    steps = lvl.agg(F.lit("progression_valid").alias("test"), count_if(
        (F.col("days_to_advance") < 0) | (F.col("to_level") != F.col("from_level") + 1)).alias("violations"))
    return unique.unionByName(scores).unionByName(funnel).unionByName(steps)


def erased_visitors(deleted: DataFrame) -> DataFrame:
    return deleted.select(F.col("signup_vid").alias("vid")).where(F.col("vid").isNotNull()).distinct()


def erased_attempt_ids(attempts: DataFrame, deleted: DataFrame) -> DataFrame:
    """attempt_id of any attempts row of an erased account."""
    return attempts.join(erased_ids(deleted), "user_id", "left_semi").select("attempt_id").distinct()


def suppress(tables: dict[str, DataFrame], deleted: DataFrame) -> dict[str, DataFrame]:
    """The tables without rows of erased accounts. Children are resolved from the attempts before
    those are filtered, so words of an erased attempt are removed even in the same run."""
    ids = erased_ids(deleted)
    doomed = erased_attempt_ids(tables["attempts"], deleted)
    return {
        "attempt_words": tables["attempt_words"].join(doomed, "attempt_id", "left_anti"),
        "attempts": tables["attempts"].join(ids, "user_id", "left_anti"),
        "visits": tables["visits"].join(erased_visitors(deleted), "vid", "left_anti"),
        "users": tables["users"].join(ids, "user_id", "left_anti"),
        "review_items": tables["review_items"].join(ids, "user_id", "left_anti"),
    }


def build_suppress_deleted(tables: dict[str, DataFrame], deleted: DataFrame) -> DataFrame:
    ids = erased_ids(deleted).withColumn("_e", F.lit(True))
    doomed = erased_attempt_ids(tables["attempts"], deleted).withColumn("_e", F.lit(True))
    vids = erased_visitors(deleted).withColumn("_e", F.lit(True))
    flagged = {
        "attempts": tables["attempts"].select("user_id").join(ids, "user_id", "left"),
        "attempt_words": tables["attempt_words"].select("attempt_id").join(doomed, "attempt_id", "left"),
        "visits": tables["visits"].select("vid").join(vids, "vid", "left"),
        "users": tables["users"].select("user_id").join(ids, "user_id", "left"),
        "review_items": tables["review_items"].select("user_id").join(ids, "user_id", "left"),
    }
    out = None
    for name, df in flagged.items():
        r = df.agg(F.lit(name).alias("table_name"), count_if(F.col("_e").isNotNull()).alias("removed"),
                   count_if(F.col("_e").isNull()).alias("kept"))
        out = r if out is None else out.unionByName(r)
    return out


LAYER_TABLES = ("attempts", "attempt_words", "attempt_phonemes", "visits", "users", "review_items", "deleted_users")


def build_table_counts(spark: SparkSession, root: str, names=LAYER_TABLES) -> DataFrame:
    """Stored rows per table of a layer folder, 0 for a table that does not exist there."""
    from pyspark.errors import AnalysisException

    out = None
    for name in names:
        try:
            df = read_table(spark, root, name)
            df.schema  # resolves the path
            c = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        except AnalysisException:
            c = spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("rows"))
        out = c if out is None else out.unionByName(c)
    return out


def _landed(t: Tables) -> dict[str, DataFrame]:
    return {n: getattr(t, n) for n in ("attempts", "attempt_words", "visits", "users", "review_items", "deleted_users")}


def dq_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each range and domain rule of the practice tables."""
    t = Tables(spark, root)
    return build_dq_ranges(t.attempts, t.attempt_words, t.visits)


def dq_unique(spark: SparkSession, root: str) -> DataFrame:
    """Business keys repeated within one extract batch or snapshot, per table."""
    return build_dq_unique(_landed(Tables(spark, root)))


def dq_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Word rows pointing at an attempt that never landed."""
    t = Tables(spark, root)
    return build_dq_orphans(t.attempts, t.attempt_words)


def dq_pii_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per string column: values that would leak personal data from an export."""
    t = Tables(spark, root)
    return build_dq_pii_scan({n: getattr(t, n) for n in ("attempts", "attempt_words", "visits", "users")})


def dq_gold_tests(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the gold data tests."""
    t = Tables(spark, root)
    return build_dq_gold_tests(t.attempts, t.users, t.deleted_users)


def suppress_deleted(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed and kept per table when erased accounts are suppressed."""
    t = Tables(spark, root)
    return build_suppress_deleted(_landed(t), t.deleted_users)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows per table of the layer, zero for a missing table."""
    return build_table_counts(spark, root)

# Reference SQL (DuckDB) for orphan word rows and the erasure counts.
DQ_ORPHANS_SQL = """
SELECT attempt_id, seq, count(*)::BIGINT AS rows FROM attempt_words
WHERE attempt_id NOT IN (SELECT attempt_id FROM attempts) GROUP BY attempt_id, seq
"""

SUPPRESS_DELETED_SQL = """
WITH e AS (SELECT DISTINCT user_id FROM deleted_users),
v AS (SELECT DISTINCT signup_vid AS vid FROM deleted_users WHERE signup_vid IS NOT NULL),
d AS (SELECT DISTINCT attempt_id FROM attempts WHERE user_id IN (SELECT user_id FROM e))
SELECT 'attempts' AS table_name, count(*) FILTER (WHERE user_id IN (SELECT user_id FROM e))::BIGINT AS removed,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM e))::BIGINT AS kept FROM attempts
UNION ALL SELECT 'attempt_words', count(*) FILTER (WHERE attempt_id IN (SELECT attempt_id FROM d)),
       count(*) FILTER (WHERE attempt_id NOT IN (SELECT attempt_id FROM d)) FROM attempt_words
UNION ALL SELECT 'visits', count(*) FILTER (WHERE vid IN (SELECT vid FROM v)),
       count(*) FILTER (WHERE vid IS NULL OR vid NOT IN (SELECT vid FROM v)) FROM visits
UNION ALL SELECT 'users', count(*) FILTER (WHERE user_id IN (SELECT user_id FROM e)),
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM e)) FROM users
UNION ALL SELECT 'review_items', count(*) FILTER (WHERE user_id IN (SELECT user_id FROM e)),
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM e)) FROM review_items
"""

DQ_RANGES_SQL = """
WITH p AS (
  SELECT json_extract(pj, '$.score')::DOUBLE AS score FROM (
    SELECT unnest(json_extract(wj, '$.phonemes[*]')) AS pj FROM (
      SELECT unnest(json_extract(raw, '$.result.words[*]')) AS wj FROM (
        SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY extracted_at DESC) AS rn FROM attempts)
        WHERE rn = 1 AND engine = 'azure' AND level IN (1, 2)))))
SELECT 'attempts.main_score' AS rule, count(*) FILTER (WHERE main_score IS NULL OR main_score < 0 OR main_score > 100)::BIGINT AS violations FROM attempts
UNION ALL SELECT 'attempts.accuracy', count(*) FILTER (WHERE accuracy < 0 OR accuracy > 100) FROM attempts
UNION ALL SELECT 'attempts.completeness', count(*) FILTER (WHERE completeness < 0 OR completeness > 100) FROM attempts
UNION ALL SELECT 'attempts.fluency', count(*) FILTER (WHERE fluency < 0 OR fluency > 100) FROM attempts
UNION ALL SELECT 'attempts.level', count(*) FILTER (WHERE level IS NULL OR level < 1 OR level > 5) FROM attempts
UNION ALL SELECT 'attempts.engine', count(*) FILTER (WHERE engine IS NULL OR engine NOT IN ('browser', 'azure')) FROM attempts
UNION ALL SELECT 'attempts.audio_ms', count(*) FILTER (WHERE audio_ms < 0) FROM attempts
UNION ALL SELECT 'attempt_words.score', count(*) FILTER (WHERE score < 0 OR score > 100) FROM attempt_words
UNION ALL SELECT 'attempt_phonemes.score', count(*) FILTER (WHERE score < 0 OR score > 100) FROM p
UNION ALL SELECT 'visits.dur_s', count(*) FILTER (WHERE dur_s < 0) FROM visits
"""

DQ_UNIQUE_SQL = """
WITH k AS (
  SELECT 'attempts' AS t, count(*) AS n FROM attempts GROUP BY extracted_at, attempt_id
  UNION ALL SELECT 'attempt_words', count(*) FROM attempt_words GROUP BY extracted_at, attempt_id, seq
  UNION ALL SELECT 'visits', count(*) FROM visits GROUP BY extracted_at, pv
  UNION ALL SELECT 'users', count(*) FROM users GROUP BY snapshot, user_id
  UNION ALL SELECT 'review_items', count(*) FROM review_items GROUP BY snapshot, user_id, word
  UNION ALL SELECT 'deleted_users', count(*) FROM deleted_users GROUP BY snapshot, user_id)
SELECT t AS table_name, count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_keys,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT AS duplicate_rows
FROM k GROUP BY t
"""

TABLE_COUNTS_SQL = """
SELECT 'attempts' AS table_name, count(*)::BIGINT AS rows FROM attempts
UNION ALL SELECT 'attempt_words', count(*) FROM attempt_words
UNION ALL SELECT 'attempt_phonemes', 0
UNION ALL SELECT 'visits', count(*) FROM visits
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'review_items', count(*) FROM review_items
UNION ALL SELECT 'deleted_users', count(*) FROM deleted_users
"""


def _pii_sql() -> str:
    from speaklake.sources.tables import SCHEMAS

    parts = []
    for table in ("attempts", "attempt_words", "visits", "users"):
        cols = [c.strip().split(" ")[0] for c in SCHEMAS[table].split(",") if c.strip().endswith(" string")]
        for c in cols:
            if c in KEY_COLUMNS:
                bad = f"NOT regexp_full_match({c}, '[0-9a-f]{{32}}')"
            else:
                bad = (f"(regexp_matches({c}, '[^\\s@]+@[^\\s@]+\\.[^\\s@]+') OR regexp_full_match({c}, "
                       f"'[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}'))")
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NOT NULL AND {bad})::BIGINT AS violations FROM {table}")
    return "\nUNION ALL ".join(parts)


# Personal-data scan over every string column of the four exported tables.
DQ_PII_SCAN_SQL = _pii_sql()
