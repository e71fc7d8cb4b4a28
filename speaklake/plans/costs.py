"""Running cost and allowance reports: month-to-date cost per learner and per segment, top
spenders, unit economics, audio quota use, and the promo-code funnel with its pilot variant.

Costs are carried as exact decimals and only turned into doubles at the end. Per-learner facts
are aggregated first (attempts and interview sessions separately) and then joined on user_id,
one row per side, so no join fans out.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speaklake.functions.columns import (
    account_segment, converted, count_if, dec_div, minutes_of, paying_now, ratio_pct, round_half_up, ts_lit, utc,
    utc_month_start,
)
from speaklake.functions.payload import usage_present, usage_tokens
from speaklake.operators.current import current_attempts, current_users
from speaklake.plans.accounts import access_status, monthly_net, payers
from speaklake.plans.gold import DEFAULT_TOKENS_IN, DEFAULT_TOKENS_OUT
from speaklake.plans.interview import PASS_SCORE, build_small_cohort_suppression, CRITERIA
from speaklake.plans.params import COST_AS_OF, PERIOD_END
from speaklake.plans.sql_views import CURRENT_ATTEMPTS, CURRENT_USERS
from speaklake.sources.tables import Tables

BRL_PER_USD = "5.50"
AUDIO_USD_PER_HOUR = "1.32"
# Order in which segments are listed.
SEGMENT_ORDER = {"paying": 0, "trial": 1, "expired": 2, "churned": 3}
# Audio allowance in minutes by tier for active accounts, other tiers, and trial accounts.
TIER_AUDIO_MINUTES = {"basico": 30, "pro": 60, "intensivo": 120}
OTHER_TIER_AUDIO_MINUTES = 300
TRIAL_AUDIO_MINUTES = 120
# Share of a promo limit from which a learner counts as near it.
NEAR_LIMIT_SHARE = "0.8"


def _d(v: str, p: str = "decimal(10,4)") -> Column:
    return F.lit(v).cast(p)


def cost_facts(attempts: DataFrame, sessions: DataFrame, users: DataFrame, deleted: DataFrame,
               as_of: datetime) -> DataFrame:
    """Per learner month-to-date cost facts with exact decimal costs (columns ending in _dec)."""
    t = utc(as_of)
    m0 = utc_month_start(t)
    in_month = (F.col("created_at") >= ts_lit(m0)) & (F.col("created_at") <= ts_lit(t))
    a = current_attempts(attempts.where(in_month))
    llm = F.coalesce(F.col("used_llm"), F.lit(False))
    pa = a.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(F.col("engine") == "azure", F.coalesce("audio_ms", F.lit(0))).otherwise(0)).alias("_ms"),
        count_if(llm).alias("llm_calls"),
        count_if(llm & usage_present(F.col("raw"))).alias("llm_measured"),
        F.sum(F.when(llm, F.coalesce(usage_tokens(F.col("raw"), "in"), F.lit(DEFAULT_TOKENS_IN)))).alias("tok_in"),
        F.sum(F.when(llm, F.coalesce(usage_tokens(F.col("raw"), "out"), F.lit(DEFAULT_TOKENS_OUT)))).alias("tok_out"))
    ps = sessions.where(in_month).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("iv_sessions"), F.sum("llm_in_tokens").alias("iv_in"),
        F.sum("llm_out_tokens").alias("iv_out"))
    u = current_users(users, deleted).where(F.col("plan") != "owner").select(
        "user_id", account_segment(F.col("plan"), F.col("trial_ends_at"), F.col("paid_until"), as_of).alias("segment"),
        converted(F.col("plan"), F.col("paid_until")).alias("converted"))
    j = pa.join(ps, "user_id", "full").join(u, "user_id")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    j = j.select("user_id", "segment", "converted", z("attempts").alias("attempts"), z("_ms").alias("_ms"),
                 z("llm_calls").alias("llm_calls"), z("llm_measured").alias("llm_measured"), z("tok_in").alias("tok_in"),
                 z("tok_out").alias("tok_out"), z("iv_sessions").alias("iv_sessions"), z("iv_in").alias("iv_in"),
                 z("iv_out").alias("iv_out"))
    az_h = dec_div(F.col("_ms"), 3_600_000)
    azure = az_h * _d(AUDIO_USD_PER_HOUR)
    llm_usd = ((F.col("tok_in") + F.col("iv_in")).cast("decimal(20,0)")
               + (F.col("tok_out") + F.col("iv_out")).cast("decimal(20,0)") * _d("5.0")) / F.lit(1_000_000).cast("decimal(12,0)")
    return (j.withColumn("az_h_dec", az_h).withColumn("azure_dec", azure).withColumn("llm_dec", llm_usd)
            .withColumn("total_dec", F.col("azure_dec") + F.col("llm_dec")))


def build_unit_cost_by_user(attempts, sessions, users, deleted, as_of: datetime = COST_AS_OF) -> DataFrame:
    f = cost_facts(attempts, sessions, users, deleted, as_of)
    return f.select("user_id", "segment", "converted", "attempts", F.col("az_h_dec").cast("double").alias("az_h"),
                    "llm_calls", "llm_measured", "tok_in", "tok_out", "iv_sessions", "iv_in", "iv_out",
                    F.col("azure_dec").cast("double").alias("azure_usd"), F.col("llm_dec").cast("double").alias("llm_usd"),
                    F.col("total_dec").cast("double").alias("total_usd"))


def segment_rank(seg: Column) -> Column:
    e = None
    for name, i in SEGMENT_ORDER.items():
        e = F.when(seg == name, F.lit(i)) if e is None else e.when(seg == name, F.lit(i))
    return e.cast("int")


def build_unit_cost_by_segment(attempts, sessions, users, deleted, as_of: datetime = COST_AS_OF) -> DataFrame:
    f = cost_facts(attempts, sessions, users, deleted, as_of)
    g = f.groupBy("segment").agg(F.count(F.lit(1)).alias("users"), F.sum("azure_dec").alias("a"),
                                 F.sum("llm_dec").alias("l"), F.sum("total_dec").alias("t"))
    return g.select("segment", segment_rank(F.col("segment")).alias("sort_order"), "users",
                    F.col("a").cast("double").alias("azure_usd"), F.col("l").cast("double").alias("llm_usd"),
                    F.col("t").cast("double").alias("total_usd")).orderBy("sort_order")


def build_unit_cost_top10(attempts, sessions, users, deleted, as_of: datetime = COST_AS_OF, top: int = 10) -> DataFrame:
    f = cost_facts(attempts, sessions, users, deleted, as_of)
    order = [F.col("total_dec").desc(), F.col("user_id").asc()]
    t = f.orderBy(*order).limit(top)
    return t.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "segment",
                    round_half_up(F.col("az_h_dec") * F.lit(60), 1).alias("azure_min"), "llm_calls",
                    round_half_up(F.col("total_dec"), 2).alias("usd"),
                    round_half_up(F.col("total_dec") * _d(BRL_PER_USD), 2).alias("brl"))


def build_unit_economics(attempts, sessions, users, deleted, as_of: datetime = COST_AS_OF) -> DataFrame:
    f = cost_facts(attempts, sessions, users, deleted, as_of)
    brl = _d(BRL_PER_USD)
    c = f.agg(
        F.sum("total_dec").alias("_t"), F.sum("az_h_dec").alias("_h"),
        F.sum("llm_calls").alias("llm_calls"), F.sum("iv_sessions").alias("interviews"),
        F.count(F.lit(1)).alias("active_users"), F.sum("llm_measured").alias("_meas"),
        F.sum(F.when(~F.col("converted"), F.col("total_dec"))).alias("_unconv"),
        F.sum(F.when(F.col("segment") == "paying", F.col("total_dec"))).alias("_paycost"),
    ).withColumn("_k", F.lit(1))
    p = payers(users, deleted, as_of).agg(
        F.count(F.lit(1)).alias("paying_users"),
        F.sum(monthly_net(F.col("tier"), F.col("method"))).alias("_net")).withColumn("_k", F.lit(1))
    j = c.join(p, "_k")
    net = round_half_up(F.coalesce(F.col("_net"), F.lit(0)), 2)
    cost = F.round(F.coalesce(F.col("_paycost"), F.lit(0)) * brl, 2)
    net_dec = F.round(F.coalesce(F.col("_net"), F.lit(0)), 2)
    margin = net_dec - cost
    return j.select(
        F.coalesce(F.col("_t"), F.lit(0)).cast("double").alias("total_usd"),
        round_half_up(F.coalesce(F.col("_h"), F.lit(0)), 4).alias("azure_h"),
        F.coalesce("llm_calls", F.lit(0)).cast("long").alias("llm_calls"),
        F.coalesce("interviews", F.lit(0)).cast("long").alias("interviews"),
        "active_users",
        F.round(ratio_pct(F.col("_meas"), F.col("llm_calls")), 0).cast("long").alias("measured_pct"),
        round_half_up(F.coalesce(F.col("_unconv"), F.lit(0)) * brl, 2).alias("unconverted_brl"),
        "paying_users", net.alias("net_brl"), cost.cast("double").alias("cost_brl"),
        margin.cast("double").alias("margin_brl"),
        F.when(net_dec > 0, round_half_up(F.lit(100) * margin / net_dec, 1)).alias("margin_pct"))


def audio_limit_ms(status: Column, tier: Column, promo_minutes: Column) -> Column:
    tier_min = None
    for name, m in TIER_AUDIO_MINUTES.items():
        tier_min = F.when(tier == name, F.lit(m)) if tier_min is None else tier_min.when(tier == name, F.lit(m))
    tier_min = tier_min.otherwise(F.lit(OTHER_TIER_AUDIO_MINUTES))
    minutes = (F.when(status == "owner", F.lit(None).cast("long"))
               .when(status == "active", tier_min)
               .otherwise(F.coalesce(promo_minutes, F.lit(TRIAL_AUDIO_MINUTES))))
    return (minutes.cast("long") * F.lit(60000)).cast("long")


def build_quota_usage(users, attempts, sessions, promo_codes, deleted, as_of: datetime = PERIOD_END) -> DataFrame:
    from datetime import timedelta

    t = utc(as_of)
    m0 = utc_month_start(t)
    a = current_attempts(attempts).where(F.col("created_at") <= ts_lit(t))
    az = F.when(F.col("engine") == "azure", F.coalesce("audio_ms", F.lit(0))).otherwise(0)
    pa = a.groupBy("user_id").agg(
        F.sum(az).alias("_all"), F.sum(F.when(F.col("created_at") >= ts_lit(m0), az)).alias("_month"),
        count_if(F.coalesce(F.col("used_llm"), F.lit(False))
                 & (F.col("created_at") > ts_lit(t - timedelta(hours=24)))).alias("_llm"))
    ps = (sessions.where((F.col("created_at") >= ts_lit(m0)) & (F.col("created_at") <= ts_lit(t)))
          .groupBy("user_id").agg(F.count(F.lit(1)).alias("_sims")))
    u = current_users(users, deleted).select(
        "user_id", "tier", "promo_code",
        access_status(F.col("plan"), F.col("trial_ends_at"), F.col("paid_until"), as_of).alias("status"))
    codes = promo_codes.select(F.col("code").alias("promo_code"), F.col("audio_min").alias("_promo_min"))
    j = u.join(codes, "promo_code", "left").join(pa, "user_id", "left").join(ps, "user_id", "left")
    used = F.when(F.col("status") == "active", F.coalesce("_month", F.lit(0))).otherwise(F.coalesce("_all", F.lit(0))).cast("long")
    limit = audio_limit_ms(F.col("status"), F.col("tier"), F.col("_promo_min"))
    return j.select("user_id", "status", used.alias("audio_ms_used"), limit.alias("audio_ms_limit"),
                    F.coalesce("_llm", F.lit(0)).alias("llm_calls_24h"), F.coalesce("_sims", F.lit(0)).alias("sims_month"),
                    F.coalesce(limit.isNotNull() & (used >= limit), F.lit(False)).alias("over_quota"))


PROMO_COLUMNS = ["code", "label", "active", "trial_days", "max_uses", "used_count", "expires_at", "audio_min", "max_sims"]


def build_promo_report(promo_codes, users, attempts, sessions, deleted, near_audio_minutes: int | None = None,
                       near_sims: int | None = None) -> DataFrame:
    """Per promo code funnel; the optional fixed limits replace each code's own for the near-limit counts."""
    u = current_users(users, deleted).where(F.col("promo_code").isNotNull()) \
        .select("user_id", F.col("promo_code").alias("code"), "email_verified")
    pa = current_attempts(attempts).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("engine") == "azure", F.coalesce("audio_ms", F.lit(0))).otherwise(0)).alias("ms"))
    fin = F.col("status") == "finished"
    ps = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sims"), count_if(fin).alias("fin"),
                                         count_if(fin & (F.col("overall") >= PASS_SCORE)).alias("aprov"))
    per_user = u.join(pa, "user_id", "left").join(ps, "user_id", "left").na.fill(0, ["n", "ms", "sims", "fin", "aprov"])
    codes = promo_codes.select(*PROMO_COLUMNS)
    j = codes.join(per_user, "code", "left")
    audio_min = F.lit(near_audio_minutes) if near_audio_minutes is not None else F.col("audio_min")
    max_sims = F.lit(near_sims) if near_sims is not None else F.col("max_sims")
    share = _d(NEAR_LIMIT_SHARE, "decimal(4,2)")
    has = F.col("user_id").isNotNull()
    g = j.groupBy(*PROMO_COLUMNS).agg(
        count_if(has).alias("signups"),
        count_if(has & F.col("email_verified")).alias("verified"),
        count_if(F.col("n") >= 1).alias("practiced"),
        count_if(F.col("sims") >= 1).alias("started_sim"),
        F.coalesce(F.sum("sims"), F.lit(0)).cast("long").alias("sims"),
        F.coalesce(F.sum("fin"), F.lit(0)).cast("long").alias("finished"),
        count_if(F.col("aprov") > 0).alias("approved"),
        round_half_up(minutes_of(F.coalesce(F.sum("ms"), F.lit(0))), 1).alias("azure_min"),
        count_if(has & audio_min.isNotNull() & (F.col("ms") >= share * audio_min * F.lit(60000))).alias("near_audio"),
        count_if(has & max_sims.isNotNull() & (F.col("sims") >= share * max_sims)).alias("near_sims"))
    return g


# Fixed limits of the pilot report: audio minutes and interview simulations.
PILOT_AUDIO_MINUTES = 36
PILOT_SIMS = 8


def largest_code(promo_codes: DataFrame, users: DataFrame, deleted: DataFrame) -> DataFrame:
    """One-row frame with the promo code used by most current accounts (ties by code)."""
    u = current_users(users, deleted).select(F.col("promo_code").alias("code"))
    n = promo_codes.select("code").join(u.groupBy("code").agg(F.count(F.lit(1)).alias("_n")), "code", "left") \
        .na.fill(0, ["_n"])
    return n.orderBy(F.col("_n").desc(), F.col("code").asc()).limit(1).select("code")


def build_pilot_report(promo_codes, users, attempts, sessions, deleted, code: str | None = None) -> DataFrame:
    pick = (largest_code(promo_codes, users, deleted) if code is None
            else promo_codes.sparkSession.range(1).select(F.lit(code).alias("code")))
    rep = build_promo_report(promo_codes.join(F.broadcast(pick), "code", "left_semi"), users, attempts, sessions,
                             deleted, PILOT_AUDIO_MINUTES, PILOT_SIMS)
    crit = build_small_cohort_suppression(users, sessions, deleted)
    return (rep.join(crit, "code", "left")
            .select("code", "signups", "verified", "practiced", "started_sim", "sims", "finished", "approved", "azure_min",
                    "near_audio", "near_sims", F.coalesce("students", F.lit(0)).alias("students"), *CRITERIA))


def unit_cost_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date running cost per learner."""
    t = Tables(spark, root)
    return build_unit_cost_by_user(t.attempts, t.interview_sessions, t.users, t.deleted_users)


def unit_cost_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date learners and running cost per account segment."""
    t = Tables(spark, root)
    return build_unit_cost_by_segment(t.attempts, t.interview_sessions, t.users, t.deleted_users)


def unit_cost_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten learners with the highest month-to-date running cost."""
    t = Tables(spark, root)
    return build_unit_cost_top10(t.attempts, t.interview_sessions, t.users, t.deleted_users)


def unit_economics(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date unit economics: cost, paying learners' net revenue, margin."""
    t = Tables(spark, root)
    return build_unit_economics(t.attempts, t.interview_sessions, t.users, t.deleted_users)


def quota_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per learner: audio used against the allowance, LLM calls in 24 h, simulations this month."""
    t = Tables(spark, root)
    return build_quota_usage(t.users, t.attempts, t.interview_sessions, t.promo_codes, t.deleted_users)


def promo_report(spark: SparkSession, root: str) -> DataFrame:
    """Per promo code: sign-up funnel, simulations, approvals, audio and near-limit learners."""
    t = Tables(spark, root)
    return build_promo_report(t.promo_codes, t.users, t.attempts, t.interview_sessions, t.deleted_users)


def pilot_report(spark: SparkSession, root: str) -> DataFrame:
    """Pilot cohort report with fixed limits and small-cohort-safe criteria means."""
    t = Tables(spark, root)
    return build_pilot_report(t.promo_codes, t.users, t.attempts, t.interview_sessions, t.deleted_users)


# Reference SQL (DuckDB) for month-to-date cost per learner (as_of 2026-09-30 23:00 UTC) and the promo report.
UNIT_COST_BY_USER_SQL = f"""
WITH {CURRENT_ATTEMPTS}, {CURRENT_USERS},
a AS (SELECT *, json_extract(raw, '$.result.llm.usage') AS u FROM cur_attempts
      WHERE created_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00' AND created_at <= TIMESTAMPTZ '2026-09-30 23:00:00+00'),
pa AS (SELECT user_id, count(*) AS attempts,
              sum(CASE WHEN engine = 'azure' THEN coalesce(audio_ms, 0) ELSE 0 END) AS ms,
              count(*) FILTER (WHERE used_llm) AS llm_calls,
              count(*) FILTER (WHERE used_llm AND json_type(u) = 'OBJECT') AS llm_measured,
              coalesce(sum(coalesce(TRY_CAST(json_extract_string(raw, '$.result.llm.usage.in') AS INT), 800)) FILTER (WHERE used_llm), 0) AS tok_in,
              coalesce(sum(coalesce(TRY_CAST(json_extract_string(raw, '$.result.llm.usage.out') AS INT), 500)) FILTER (WHERE used_llm), 0) AS tok_out
       FROM a GROUP BY user_id),
ps AS (SELECT user_id, count(*) AS iv_sessions, sum(llm_in_tokens) AS iv_in, sum(llm_out_tokens) AS iv_out
       FROM interview_sessions
       WHERE created_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00' AND created_at <= TIMESTAMPTZ '2026-09-30 23:00:00+00'
       GROUP BY user_id),
j AS (SELECT coalesce(pa.user_id, ps.user_id) AS user_id, coalesce(attempts, 0) AS attempts, coalesce(ms, 0) AS ms,
             coalesce(llm_calls, 0) AS llm_calls, coalesce(llm_measured, 0) AS llm_measured, coalesce(tok_in, 0) AS tok_in,
             coalesce(tok_out, 0) AS tok_out, coalesce(iv_sessions, 0) AS iv_sessions, coalesce(iv_in, 0) AS iv_in,
             coalesce(iv_out, 0) AS iv_out
      FROM pa FULL JOIN ps ON pa.user_id = ps.user_id)
SELECT j.user_id,
       CASE WHEN plan IN ('active', 'canceled') AND paid_until > TIMESTAMPTZ '2026-09-30 23:00:00+00' THEN 'paying'
            WHEN plan IN ('active', 'canceled') THEN 'churned'
            WHEN plan = 'trial' AND (trial_ends_at IS NULL OR trial_ends_at > TIMESTAMPTZ '2026-09-30 23:00:00+00') THEN 'trial'
            ELSE 'expired' END AS segment,
       plan IN ('active', 'canceled') OR paid_until IS NOT NULL AS converted,
       attempts::BIGINT AS attempts, (ms::DECIMAL(38,10) / 3600000)::DOUBLE AS az_h, llm_calls::BIGINT AS llm_calls,
       llm_measured::BIGINT AS llm_measured, tok_in::BIGINT AS tok_in, tok_out::BIGINT AS tok_out,
       iv_sessions::BIGINT AS iv_sessions, iv_in::BIGINT AS iv_in, iv_out::BIGINT AS iv_out,
       (ms::DECIMAL(38,10) / 3600000 * 1.32)::DOUBLE AS azure_usd,
       (((tok_in + iv_in) * 1.0 + (tok_out + iv_out) * 5.0)::DECIMAL(38,10) / 1000000)::DOUBLE AS llm_usd,
       (ms::DECIMAL(38,10) / 3600000 * 1.32 + ((tok_in + iv_in) * 1.0 + (tok_out + iv_out) * 5.0)::DECIMAL(38,10) / 1000000)::DOUBLE AS total_usd
FROM j JOIN cur_users u ON u.user_id = j.user_id WHERE plan <> 'owner'
"""

PROMO_REPORT_SQL = f"""
WITH {CURRENT_ATTEMPTS}, {CURRENT_USERS},
pa AS (SELECT user_id, count(*) AS n, sum(CASE WHEN engine = 'azure' THEN coalesce(audio_ms, 0) ELSE 0 END) AS ms
       FROM cur_attempts GROUP BY user_id),
ps AS (SELECT user_id, count(*) AS sims, count(*) FILTER (WHERE status = 'finished') AS fin,
              count(*) FILTER (WHERE status = 'finished' AND overall >= 75) AS aprov FROM interview_sessions GROUP BY user_id),
pu AS (SELECT u.user_id, u.promo_code AS code, u.email_verified, coalesce(n, 0) AS n, coalesce(ms, 0) AS ms,
              coalesce(sims, 0) AS sims, coalesce(fin, 0) AS fin, coalesce(aprov, 0) AS aprov
       FROM cur_users u LEFT JOIN pa USING (user_id) LEFT JOIN ps USING (user_id) WHERE u.promo_code IS NOT NULL)
SELECT c.code, c.label, c.active, c.trial_days, c.max_uses, c.used_count, c.expires_at, c.audio_min, c.max_sims,
       count(pu.user_id)::BIGINT AS signups, count(*) FILTER (WHERE pu.email_verified)::BIGINT AS verified,
       count(*) FILTER (WHERE pu.n >= 1)::BIGINT AS practiced, count(*) FILTER (WHERE pu.sims >= 1)::BIGINT AS started_sim,
       coalesce(sum(pu.sims), 0)::BIGINT AS sims, coalesce(sum(pu.fin), 0)::BIGINT AS finished,
       count(*) FILTER (WHERE pu.aprov > 0)::BIGINT AS approved,
       round(coalesce(sum(pu.ms), 0)::DECIMAL(38,10) / 60000, 1)::DOUBLE AS azure_min,
       count(*) FILTER (WHERE pu.user_id IS NOT NULL AND c.audio_min IS NOT NULL AND pu.ms >= 0.8 * c.audio_min * 60000)::BIGINT AS near_audio,
       count(*) FILTER (WHERE pu.user_id IS NOT NULL AND c.max_sims IS NOT NULL AND pu.sims >= 0.8 * c.max_sims)::BIGINT AS near_sims
FROM promo_codes c LEFT JOIN pu ON pu.code = c.code
GROUP BY c.code, c.label, c.active, c.trial_days, c.max_uses, c.used_count, c.expires_at, c.audio_min, c.max_sims
"""

UNIT_COST_BY_SEGMENT_SQL = f"""
WITH c AS ({UNIT_COST_BY_USER_SQL})
SELECT segment, (CASE segment WHEN 'paying' THEN 0 WHEN 'trial' THEN 1 WHEN 'expired' THEN 2 WHEN 'churned' THEN 3 END)::INT
       AS sort_order, count(*)::BIGINT AS users, sum(azure_usd) AS azure_usd, sum(llm_usd) AS llm_usd,
       sum(total_usd) AS total_usd
FROM c GROUP BY segment
"""

UNIT_COST_TOP10_SQL = f"""
WITH c AS ({UNIT_COST_BY_USER_SQL})
SELECT row_number() OVER (ORDER BY total_usd DESC, user_id)::INT AS rank, user_id, segment,
       round((az_h * 60)::DECIMAL(38,10), 1)::DOUBLE AS azure_min, llm_calls,
       round(total_usd::DECIMAL(38,10), 2)::DOUBLE AS usd, round((total_usd * 5.50)::DECIMAL(38,10), 2)::DOUBLE AS brl
FROM c ORDER BY total_usd DESC, user_id LIMIT 10
"""

QUOTA_USAGE_SQL = f"""
WITH {CURRENT_ATTEMPTS}, {CURRENT_USERS},
a AS (SELECT user_id, sum(CASE WHEN engine = 'azure' THEN coalesce(audio_ms, 0) ELSE 0 END) AS all_ms,
             sum(CASE WHEN engine = 'azure' AND created_at >= TIMESTAMPTZ '2026-10-01 00:00:00+00' THEN coalesce(audio_ms, 0) ELSE 0 END) AS month_ms,
             count(*) FILTER (WHERE used_llm AND created_at > TIMESTAMPTZ '2026-09-30 03:00:00+00') AS llm
      FROM cur_attempts WHERE created_at <= TIMESTAMPTZ '2026-10-01 03:00:00+00' GROUP BY user_id),
s AS (SELECT user_id, count(*) AS sims FROM interview_sessions
      WHERE created_at >= TIMESTAMPTZ '2026-10-01 00:00:00+00' AND created_at <= TIMESTAMPTZ '2026-10-01 03:00:00+00' GROUP BY user_id),
u AS (SELECT u.*, p.audio_min AS promo_min,
        CASE WHEN plan = 'owner' THEN 'owner'
             WHEN plan IN ('active', 'canceled') THEN CASE WHEN paid_until > TIMESTAMPTZ '2026-10-01 03:00:00+00' THEN 'active' ELSE 'expired' END
             WHEN plan = 'trial' THEN CASE WHEN trial_ends_at <= TIMESTAMPTZ '2026-10-01 03:00:00+00' THEN 'expired' ELSE 'trial' END
             ELSE 'expired' END AS status
      FROM cur_users u LEFT JOIN promo_codes p ON p.code = u.promo_code),
j AS (SELECT u.user_id, status,
        (CASE WHEN status = 'active' THEN coalesce(month_ms, 0) ELSE coalesce(all_ms, 0) END)::BIGINT AS used,
        (CASE WHEN status = 'owner' THEN NULL
              WHEN status = 'active' THEN CASE tier WHEN 'basico' THEN 30 WHEN 'pro' THEN 60 WHEN 'intensivo' THEN 120 ELSE 300 END
              ELSE coalesce(promo_min, 120) END * 60000)::BIGINT AS lim,
        coalesce(llm, 0)::BIGINT AS llm, coalesce(sims, 0)::BIGINT AS sims
      FROM u LEFT JOIN a USING (user_id) LEFT JOIN s USING (user_id))
SELECT user_id, status, used AS audio_ms_used, lim AS audio_ms_limit, llm AS llm_calls_24h, sims AS sims_month,
       coalesce(lim IS NOT NULL AND used >= lim, false) AS over_quota
FROM j
"""

UNIT_ECONOMICS_SQL = f"""
WITH c AS ({UNIT_COST_BY_USER_SQL}),
x AS (SELECT sum(total_usd::DECIMAL(38,12)) AS t, sum(az_h::DECIMAL(38,12)) AS h, sum(llm_calls) AS calls,
             sum(iv_sessions) AS iv, count(*) AS n, sum(llm_measured) AS meas,
             sum(total_usd::DECIMAL(38,12)) FILTER (WHERE NOT converted) AS unconv,
             sum(total_usd::DECIMAL(38,12)) FILTER (WHERE segment = 'paying') AS paycost FROM c),
{CURRENT_USERS},
p AS (SELECT count(*) AS payers, sum(CASE
        WHEN tier = 'basico' THEN CASE WHEN m = 'card' THEN 22.90 ELSE 21.90 END
        WHEN tier = 'pro' THEN CASE WHEN m = 'card' THEN 29.90 ELSE 27.90 END
        WHEN tier = 'intensivo' THEN CASE WHEN m = 'card' THEN 40.90 ELSE 38.90 END
        ELSE 29.90 END * (1 - CASE WHEN m = 'card' THEN 4.99 ELSE 0.99 END / 100)) AS net
      FROM (SELECT tier, CASE WHEN mp_status = 'authorized' THEN 'card' ELSE 'pix' END AS m FROM cur_users
            WHERE plan IN ('active', 'canceled') AND paid_until > TIMESTAMPTZ '2026-09-30 23:00:00+00')),
y AS (SELECT *, round(coalesce(net, 0), 2) AS net_r, round(coalesce(paycost, 0) * 5.50, 2) AS cost_r FROM x, p)
SELECT coalesce(t, 0)::DOUBLE AS total_usd, round(coalesce(h, 0), 4)::DOUBLE AS azure_h, coalesce(calls, 0)::BIGINT AS llm_calls,
       coalesce(iv, 0)::BIGINT AS interviews, n::BIGINT AS active_users,
       CASE WHEN calls > 0 THEN round(100 * meas::DECIMAL(38,10) / calls) END::BIGINT AS measured_pct,
       round(coalesce(unconv, 0) * 5.50, 2)::DOUBLE AS unconverted_brl, payers::BIGINT AS paying_users,
       net_r::DOUBLE AS net_brl, cost_r::DOUBLE AS cost_brl, (net_r - cost_r)::DOUBLE AS margin_brl,
       CASE WHEN net_r > 0 THEN round(100 * (net_r - cost_r) / net_r, 1) END::DOUBLE AS margin_pct
FROM y
"""

PILOT_REPORT_SQL = f"""
WITH {CURRENT_ATTEMPTS}, {CURRENT_USERS},
pick AS (SELECT c.code FROM promo_codes c LEFT JOIN (SELECT promo_code, count(*) AS n FROM cur_users GROUP BY promo_code) x
         ON x.promo_code = c.code ORDER BY coalesce(n, 0) DESC, c.code LIMIT 1),
pa AS (SELECT user_id, count(*) AS n, sum(CASE WHEN engine = 'azure' THEN coalesce(audio_ms, 0) ELSE 0 END) AS ms
       FROM cur_attempts GROUP BY user_id),
ps AS (SELECT user_id, count(*) AS sims, count(*) FILTER (WHERE status = 'finished') AS fin,
              count(*) FILTER (WHERE status = 'finished' AND overall >= 75) AS aprov FROM interview_sessions GROUP BY user_id),
pu AS (SELECT u.user_id, u.email_verified, coalesce(n, 0) AS n, coalesce(ms, 0) AS ms, coalesce(sims, 0) AS sims,
              coalesce(fin, 0) AS fin, coalesce(aprov, 0) AS aprov
       FROM cur_users u LEFT JOIN pa USING (user_id) LEFT JOIN ps USING (user_id) WHERE u.promo_code = (SELECT code FROM pick)),
s AS (SELECT u.user_id,
             TRY_CAST(json_extract_string(report, '$.criteria.star') AS DOUBLE) AS star,
             TRY_CAST(json_extract_string(report, '$.criteria.technical') AS DOUBLE) AS technical,
             TRY_CAST(json_extract_string(report, '$.criteria.vocabulary') AS DOUBLE) AS vocabulary,
             TRY_CAST(json_extract_string(report, '$.criteria.grammar') AS DOUBLE) AS grammar,
             TRY_CAST(json_extract_string(report, '$.criteria.clarity') AS DOUBLE) AS clarity
      FROM interview_sessions i JOIN cur_users u ON u.user_id = i.user_id
      WHERE i.status = 'finished' AND i.report IS NOT NULL AND u.promo_code = (SELECT code FROM pick)),
cr AS (SELECT count(DISTINCT user_id) AS students, avg(star::DECIMAL(28,8)) AS star, avg(technical::DECIMAL(28,8)) AS technical,
              avg(vocabulary::DECIMAL(28,8)) AS vocabulary, avg(grammar::DECIMAL(28,8)) AS grammar,
              avg(clarity::DECIMAL(28,8)) AS clarity FROM s)
SELECT (SELECT code FROM pick) AS code, count(pu.user_id)::BIGINT AS signups,
       count(*) FILTER (WHERE pu.email_verified)::BIGINT AS verified, count(*) FILTER (WHERE pu.n >= 1)::BIGINT AS practiced,
       count(*) FILTER (WHERE pu.sims >= 1)::BIGINT AS started_sim, coalesce(sum(pu.sims), 0)::BIGINT AS sims,
       coalesce(sum(pu.fin), 0)::BIGINT AS finished, count(*) FILTER (WHERE pu.aprov > 0)::BIGINT AS approved,
       round(coalesce(sum(pu.ms), 0)::DECIMAL(38,10) / 60000, 1)::DOUBLE AS azure_min,
       count(*) FILTER (WHERE pu.ms >= 0.8 * 36 * 60000)::BIGINT AS near_audio,
       count(*) FILTER (WHERE pu.sims >= 0.8 * 8)::BIGINT AS near_sims,
       any_value(cr.students)::BIGINT AS students,
       CASE WHEN any_value(cr.students) >= 5 THEN round(any_value(cr.star), 1) END::DOUBLE AS star,
       CASE WHEN any_value(cr.students) >= 5 THEN round(any_value(cr.technical), 1) END::DOUBLE AS technical,
       CASE WHEN any_value(cr.students) >= 5 THEN round(any_value(cr.vocabulary), 1) END::DOUBLE AS vocabulary,
       CASE WHEN any_value(cr.students) >= 5 THEN round(any_value(cr.grammar), 1) END::DOUBLE AS grammar,
       CASE WHEN any_value(cr.students) >= 5 THEN round(any_value(cr.clarity), 1) END::DOUBLE AS clarity
FROM pu, cr
"""
