"""The six gold tables: daily progress, phoneme difficulty, level progression, sign-up funnel,
weekly retention and daily running cost.

All are built from the silver view of attempts (current row per attempt, erased accounts and
out-of-range rows dropped) and the current account rows. Aggregations run map-side first; the
few joins are between already aggregated sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.functions.columns import (
    avg_half_up, count_if, dec_div, local_date, minutes_of, ratio_pct, round_half_up, week_start,
)
from speaklake.functions.payload import explode_phonemes, usage_tokens
from speaklake.operators.current import current_users, silver_attempts
from speaklake.plans.sql_views import CURRENT_USERS, LOCAL, SILVER_ATTEMPTS
from speaklake.sources.tables import Tables

# Prices of the running-cost model (USD) and token defaults for calls without measured usage.
AUDIO_USD_PER_HOUR = "1.32"
USD_PER_MILLION_IN = "1.0"
USD_PER_MILLION_OUT = "5.0"
DEFAULT_TOKENS_IN = 800
DEFAULT_TOKENS_OUT = 500
# Attempts a learner needs to count as engaged in the funnel.
ENGAGED_MIN_ATTEMPTS = 5


def build_user_daily_progress(attempts: DataFrame, users: DataFrame, deleted: DataFrame) -> DataFrame:
    return user_daily_progress(silver_attempts(attempts, deleted), current_users(users, deleted))


def user_daily_progress(a: DataFrame, users: DataFrame) -> DataFrame:
    daily = a.groupBy("user_id", "attempt_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        avg_half_up("main_score", 1).alias("avg_main_score"),
        round_half_up(minutes_of(F.sum(F.coalesce("audio_ms", F.lit(0)))), 2).alias("practice_minutes"),
        F.max("level").alias("max_level"),
        count_if(F.col("engine") == "azure").alias("azure_attempts"),
        count_if(F.col("used_llm")).alias("llm_attempts"),
    )
    owners = (users.where(F.col("plan") == "owner")
              .select("user_id", F.lit(True).alias("_owner")))
    return (daily.join(owners, "user_id", "left")
            .select("user_id", "attempt_date", "attempts", "avg_main_score", "practice_minutes", "max_level",
                    "azure_attempts", "llm_attempts", F.coalesce("_owner", F.lit(False)).alias("is_owner")))


def scored_phonemes(attempts: DataFrame, keep: list[str]) -> DataFrame:
    """Phoneme rows of pronunciation-scored attempts (engine azure, levels 1-2)."""
    a = attempts.where((F.col("engine") == "azure") & F.col("level").isin(1, 2))
    return explode_phonemes(a, keep)


def build_phoneme_difficulty(attempts: DataFrame, deleted: DataFrame) -> DataFrame:
    return phoneme_difficulty(scored_phonemes(silver_attempts(attempts, deleted), ["user_id"]))


def phoneme_difficulty(ph: DataFrame) -> DataFrame:
    g = ph.groupBy("phoneme").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("user_id").alias("users_count"),
        avg_half_up("score", 1).alias("avg_score"),
        count_if(F.col("score") < 80).alias("_below"),
    )
    return g.select("phoneme", "attempts", "users_count", "avg_score",
                    round_half_up(ratio_pct(F.col("_below"), F.col("attempts")), 1).alias("pct_below_80"))


def build_level_progression(attempts: DataFrame, deleted: DataFrame) -> DataFrame:
    return level_progression(silver_attempts(attempts, deleted))


def level_progression(a: DataFrame) -> DataFrame:
    first = (a.groupBy("user_id", "level")
             .agg(F.min("attempt_date").alias("first_date")))
    nxt = first.select("user_id", (F.col("level") - 1).alias("level"), F.col("first_date").alias("to_first_date"))
    return (first.join(nxt, ["user_id", "level"])
            .select("user_id", F.col("level").alias("from_level"), (F.col("level") + 1).alias("to_level"),
                    F.col("first_date").alias("from_first_date"), "to_first_date",
                    F.datediff("to_first_date", "first_date").alias("days_to_advance")))


def build_funnel_by_source(users: DataFrame, attempts: DataFrame, deleted: DataFrame,
                           engaged_min: int = ENGAGED_MIN_ATTEMPTS) -> DataFrame:
    return funnel_by_source(current_users(users, deleted), silver_attempts(attempts, deleted), engaged_min)


def funnel_by_source(users: DataFrame, a: DataFrame, engaged_min: int = ENGAGED_MIN_ATTEMPTS) -> DataFrame:
    u = users.where(F.col("plan") != "owner")
    n = a.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    j = u.join(n, "user_id", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    return (j.groupBy(F.coalesce("signup_source", F.lit("sem origem")).alias("signup_source"),
                      F.coalesce("signup_campaign", F.lit("")).alias("signup_campaign"))
            .agg(F.count(F.lit(1)).alias("signups"),
                 count_if(F.col("email_verified")).alias("verified"),
                 count_if(F.col("_n") >= 1).alias("practiced"),
                 count_if(F.col("_n") >= engaged_min).alias("engaged"),
                 count_if(F.col("plan").isin("active", "canceled") | F.col("paid_until").isNotNull())
                 .alias("subscribed")))


def build_weekly_retention(users: DataFrame, attempts: DataFrame, deleted: DataFrame) -> DataFrame:
    return weekly_retention(current_users(users, deleted), silver_attempts(attempts, deleted))


def weekly_retention(users: DataFrame, a: DataFrame) -> DataFrame:
    cohort = (users.where(F.col("plan") != "owner")
              .select("user_id", week_start(local_date("created_at")).alias("cohort_week")))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (a
              .select("user_id", week_start(F.col("attempt_date")).alias("activity_week")).distinct())
    j = (active.join(cohort, "user_id")
         .withColumn("week_offset", (F.datediff("activity_week", "cohort_week") / 7).cast("int"))
         .where(F.col("week_offset") >= 0))
    g = j.groupBy("cohort_week", "week_offset").agg(F.countDistinct("user_id").alias("active_users"))
    return (g.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "active_users",
                    round_half_up(ratio_pct(F.col("active_users"), F.col("cohort_size")), 1).alias("retention_pct")))


def build_daily_cost(attempts: DataFrame, deleted: DataFrame) -> DataFrame:
    return daily_cost(silver_attempts(attempts, deleted).withColumn("llm_in_tokens", usage_tokens(F.col("raw"), "in"))
                      .withColumn("llm_out_tokens", usage_tokens(F.col("raw"), "out")))


def daily_cost(a: DataFrame) -> DataFrame:
    llm = F.coalesce(F.col("used_llm"), F.lit(False))
    g = a.groupBy("attempt_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(F.col("engine") == "azure", F.coalesce("audio_ms", F.lit(0))).otherwise(0)).alias("_ms"),
        count_if(llm).alias("llm_calls"),
        count_if(llm & F.col("llm_in_tokens").isNotNull()).alias("llm_calls_measured"),
        F.sum(F.when(llm, F.coalesce("llm_in_tokens", F.lit(DEFAULT_TOKENS_IN)))).alias("_tin"),
        F.sum(F.when(llm, F.coalesce("llm_out_tokens", F.lit(DEFAULT_TOKENS_OUT)))).alias("_tout"),
    )
    tin = F.coalesce("_tin", F.lit(0)).cast("long")
    tout = F.coalesce("_tout", F.lit(0)).cast("long")
    hours = dec_div(F.col("_ms"), 3_600_000)
    azure_cost = hours * F.lit(AUDIO_USD_PER_HOUR).cast("decimal(4,2)")
    llm_cost = (tin.cast("decimal(20,0)") * F.lit(USD_PER_MILLION_IN).cast("decimal(4,1)")
                + tout.cast("decimal(20,0)") * F.lit(USD_PER_MILLION_OUT).cast("decimal(4,1)")) / F.lit(1_000_000).cast("decimal(12,0)")
    return g.select(
        "attempt_date", "attempts",
        round_half_up(hours, 4).alias("azure_hours"),
        round_half_up(azure_cost, 4).alias("azure_cost_usd"),
        "llm_calls", "llm_calls_measured",
        tin.alias("llm_in_tokens"), tout.alias("llm_out_tokens"),
        round_half_up(llm_cost, 4).alias("llm_cost_usd"),
        round_half_up(azure_cost + llm_cost, 4).alias("total_cost_usd"),
    )


def gold_user_daily_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per learner and local day: attempts, mean score, audio minutes, top level, engine/LLM use, owner flag."""
    t = Tables(spark, root)
    return build_user_daily_progress(t.attempts, t.users, t.deleted_users)


def gold_phoneme_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Per phoneme over all learners: tries, distinct learners, mean score, share below 80."""
    t = Tables(spark, root)
    return build_phoneme_difficulty(t.attempts, t.deleted_users)


def gold_level_progression(spark: SparkSession, root: str) -> DataFrame:
    """Per learner and level: days from first practice at the level to first practice at the next."""
    t = Tables(spark, root)
    return build_level_progression(t.attempts, t.deleted_users)


def gold_funnel_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up funnel per source and campaign, owner excluded."""
    t = Tables(spark, root)
    return build_funnel_by_source(t.users, t.attempts, t.deleted_users)


def gold_weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention per sign-up cohort week, owner excluded."""
    t = Tables(spark, root)
    return build_weekly_retention(t.users, t.attempts, t.deleted_users)


def gold_daily_cost(spark: SparkSession, root: str) -> DataFrame:
    """Daily running cost of speech scoring and language-model calls."""
    t = Tables(spark, root)
    return build_daily_cost(t.attempts, t.deleted_users)


# Reference SQL (DuckDB) for the gold tables, used by the tests as an independent statement.

GOLD_USER_DAILY_PROGRESS_SQL = f"""
WITH {SILVER_ATTEMPTS}, {CURRENT_USERS}
SELECT a.user_id, attempt_date, count(*)::BIGINT AS attempts,
       round(avg(main_score::DECIMAL(28,8)), 1)::DOUBLE AS avg_main_score,
       round(sum(coalesce(audio_ms, 0))::DECIMAL(38,10) / 60000, 2)::DOUBLE AS practice_minutes,
       max(a.level) AS max_level,
       count(*) FILTER (WHERE engine = 'azure')::BIGINT AS azure_attempts,
       count(*) FILTER (WHERE used_llm)::BIGINT AS llm_attempts,
       coalesce(bool_or(u.plan = 'owner'), false) AS is_owner
FROM silver_attempts a LEFT JOIN cur_users u ON u.user_id = a.user_id
GROUP BY a.user_id, attempt_date
"""

GOLD_PHONEME_DIFFICULTY_SQL = f"""
WITH {SILVER_ATTEMPTS},
w AS (SELECT user_id, unnest(json_extract(raw, '$.result.words[*]')) AS wj FROM silver_attempts
      WHERE engine = 'azure' AND level IN (1, 2)),
p AS (SELECT user_id, unnest(json_extract(wj, '$.phonemes[*]')) AS pj FROM w),
s AS (SELECT user_id, json_extract_string(pj, '$.p') AS phoneme, json_extract(pj, '$.score')::DOUBLE AS score FROM p)
SELECT phoneme, count(*)::BIGINT AS attempts, count(DISTINCT user_id)::BIGINT AS users_count,
       round(avg(score::DECIMAL(28,8)), 1)::DOUBLE AS avg_score,
       round(100.0 * count(*) FILTER (WHERE score < 80)::DECIMAL(38,10) / count(*), 1)::DOUBLE AS pct_below_80
FROM s WHERE score IS NOT NULL GROUP BY phoneme
"""

GOLD_LEVEL_PROGRESSION_SQL = f"""
WITH {SILVER_ATTEMPTS},
f AS (SELECT user_id, level, min(attempt_date) AS d FROM silver_attempts GROUP BY ALL)
SELECT a.user_id, a.level AS from_level, b.level AS to_level, a.d AS from_first_date, b.d AS to_first_date,
       (b.d - a.d)::INT AS days_to_advance
FROM f a JOIN f b ON a.user_id = b.user_id AND b.level = a.level + 1
"""

GOLD_FUNNEL_BY_SOURCE_SQL = f"""
WITH {SILVER_ATTEMPTS}, {CURRENT_USERS},
n AS (SELECT user_id, count(*) AS n FROM silver_attempts GROUP BY user_id)
SELECT coalesce(signup_source, 'sem origem') AS signup_source, coalesce(signup_campaign, '') AS signup_campaign,
       count(*)::BIGINT AS signups, count(*) FILTER (WHERE email_verified)::BIGINT AS verified,
       count(*) FILTER (WHERE coalesce(n, 0) >= 1)::BIGINT AS practiced,
       count(*) FILTER (WHERE coalesce(n, 0) >= 5)::BIGINT AS engaged,
       count(*) FILTER (WHERE plan IN ('active', 'canceled') OR paid_until IS NOT NULL)::BIGINT AS subscribed
FROM cur_users u LEFT JOIN n USING (user_id) WHERE plan <> 'owner' GROUP BY ALL
"""

GOLD_WEEKLY_RETENTION_SQL = f"""
WITH {SILVER_ATTEMPTS}, {CURRENT_USERS},
c AS (SELECT user_id, date_trunc('week', (created_at {LOCAL})::DATE)::DATE AS cw FROM cur_users WHERE plan <> 'owner'),
sz AS (SELECT cw, count(*) AS n FROM c GROUP BY cw),
act AS (SELECT DISTINCT user_id, date_trunc('week', attempt_date)::DATE AS aw FROM silver_attempts),
j AS (SELECT c.cw, ((act.aw - c.cw) // 7)::INT AS off, act.user_id FROM act JOIN c USING (user_id) WHERE act.aw >= c.cw)
SELECT j.cw AS cohort_week, off AS week_offset, any_value(sz.n)::BIGINT AS cohort_size,
       count(DISTINCT user_id)::BIGINT AS active_users,
       round(100.0 * count(DISTINCT user_id)::DECIMAL(38,10) / any_value(sz.n), 1)::DOUBLE AS retention_pct
FROM j JOIN sz USING (cw) GROUP BY j.cw, off
"""

GOLD_DAILY_COST_SQL = f"""
WITH {SILVER_ATTEMPTS},
t AS (SELECT *, TRY_CAST(json_extract_string(raw, '$.result.llm.usage.in') AS INT) AS tin,
             TRY_CAST(json_extract_string(raw, '$.result.llm.usage.out') AS INT) AS tout FROM silver_attempts),
g AS (SELECT attempt_date, count(*) AS attempts,
             sum(CASE WHEN engine = 'azure' THEN coalesce(audio_ms, 0) ELSE 0 END)::DECIMAL(38,10) AS ms,
             count(*) FILTER (WHERE used_llm) AS llm_calls,
             count(*) FILTER (WHERE used_llm AND tin IS NOT NULL) AS llm_calls_measured,
             coalesce(sum(coalesce(tin, 800)) FILTER (WHERE used_llm), 0) AS tin,
             coalesce(sum(coalesce(tout, 500)) FILTER (WHERE used_llm), 0) AS tout
      FROM t GROUP BY attempt_date)
SELECT attempt_date, attempts::BIGINT AS attempts, round(ms / 3600000, 4)::DOUBLE AS azure_hours,
       round(ms * 1.32 / 3600000, 4)::DOUBLE AS azure_cost_usd, llm_calls::BIGINT AS llm_calls,
       llm_calls_measured::BIGINT AS llm_calls_measured, tin::BIGINT AS llm_in_tokens, tout::BIGINT AS llm_out_tokens,
       round((tin * 1.0 + tout * 5.0)::DECIMAL(38,10) / 1000000, 4)::DOUBLE AS llm_cost_usd,
       round(ms * 1.32 / 3600000 + (tin * 1.0 + tout * 5.0)::DECIMAL(38,10) / 1000000, 4)::DOUBLE AS total_cost_usd
FROM g
"""
