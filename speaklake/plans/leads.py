"""Sales views over prospective and paying learners: the lead table, segment counts, one sorted
page of leads, a spreadsheet-safe CSV export and the one-row business funnel.

The lead table is the current account row joined to one pre-aggregated row of practice per
account, so the join never fans out.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speaklake.functions.columns import (
    account_segment, avg_half_up, converted, count_if, minutes_of, round_half_up, ts_lit, utc,
)
from speaklake.operators.current import current_attempts
from speaklake.plans.accounts import prospects
from speaklake.plans.params import PERIOD_END
from speaklake.plans.sql_views import CURRENT_ATTEMPTS, CURRENT_USERS
from speaklake.sources.tables import Tables

USER_COLUMNS = ["user_id", "name", "email", "email_verified", "plan", "level", "target_level", "created_at",
                "trial_ends_at", "paid_until", "mp_status", "wants_subscription_at", "signup_source",
                "signup_campaign", "signup_content"]
# Trial audio allowance (ms) times 0.8: a trial account at or above it is near its quota.
NEAR_QUOTA_MS = 5_760_000
NEAR_QUOTA_MINUTES = 96.0


def practice_per_user(attempts: DataFrame) -> DataFrame:
    """Per account: attempts, first/last time, raw azure audio ms and mean main score."""
    a = current_attempts(attempts)
    return a.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.sum(F.when(F.col("engine") == "azure", F.coalesce("audio_ms", F.lit(0))).otherwise(0)).alias("azure_ms"),
        avg_half_up("main_score", 1).alias("avg_score"),
    )


def build_lead_table(users: DataFrame, attempts: DataFrame, deleted: DataFrame, as_of: datetime = PERIOD_END,
                     keep_ms: bool = False) -> DataFrame:
    u = prospects(users, deleted).select(*USER_COLUMNS, "sub_started_at")
    j = u.join(practice_per_user(attempts), "user_id", "left")
    ms = F.coalesce("azure_ms", F.lit(0))
    cols = [*USER_COLUMNS, F.coalesce("attempts", F.lit(0)).alias("attempts"), "first_at", "last_at",
            round_half_up(minutes_of(ms), 1).alias("azure_min"), "avg_score",
            account_segment(F.col("plan"), F.col("trial_ends_at"), F.col("paid_until"), as_of).alias("segment")]
    if keep_ms:
        cols += [ms.alias("azure_ms"), "sub_started_at"]
    return j.select(*cols)


def segment_rules(as_of: datetime) -> dict[str, Column]:
    """The twelve overlapping sales segments as predicates over lead-table columns."""
    t = utc(as_of)
    seg = F.col("segment")
    trial = seg == "trial"
    return {
        "all": F.lit(True),
        "trial": trial,
        "trial_expiring": trial & (F.col("trial_ends_at") <= ts_lit(t + timedelta(days=2))),
        "trial_inactive": trial & (F.col("created_at") < ts_lit(t - timedelta(days=3)))
        & (F.col("last_at").isNull() | (F.col("last_at") < ts_lit(t - timedelta(days=3)))),
        "near_quota": trial & (F.col("azure_min") >= NEAR_QUOTA_MINUTES),
        "expired": seg == "expired",
        "expired_engaged": (seg == "expired") & (F.col("attempts") >= 3),
        "paying": seg == "paying",
        "churned": seg == "churned",
        "unverified": ~F.col("email_verified"),
        "want_to_pay": F.col("wants_subscription_at").isNotNull() & (seg != "paying"),
        "never_practiced": F.col("attempts") == 0,
    }


def build_lead_segment_counts(users: DataFrame, attempts: DataFrame, deleted: DataFrame,
                              as_of: datetime = PERIOD_END) -> DataFrame:
    leads = build_lead_table(users, attempts, deleted, as_of)
    rules = segment_rules(as_of)
    wide = leads.agg(*[count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules.items()])
    return wide.unpivot([], list(rules), "segment_name", "leads")


SORTABLE = ("created_at", "last_at", "attempts", "trial_ends_at", "azure_min")


def build_lead_page(users: DataFrame, attempts: DataFrame, deleted: DataFrame, as_of: datetime = PERIOD_END,
                    seg: str = "trial_inactive", q: str = "ka", order: str = "last_at", desc: bool = True,
                    limit: int = 20, offset: int = 20) -> DataFrame:
    if order not in SORTABLE:
        raise ValueError(f"order must be one of {SORTABLE}")
    leads = build_lead_table(users, attempts, deleted, as_of)
    m = leads.where(F.coalesce(segment_rules(as_of)[seg], F.lit(False)))
    if q:
        needle = F.lit(q.lower())
        m = m.where(F.coalesce(F.lower("name").contains(needle), F.lit(False))
                    | F.coalesce(F.lower("email").contains(needle), F.lit(False)))
    key = F.col(order).desc_nulls_last() if desc else F.col(order).asc_nulls_last()
    sort = [key, F.col("created_at").desc(), F.col("user_id").asc()]
    # Only offset+limit rows can reach the page: a bounded top-k, then ranks on that small set.
    top = m.orderBy(*sort).limit(offset + limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*sort)).cast("int"))
    total = m.agg(F.count(F.lit(1)).alias("total")).withColumn("_k", F.lit(1))
    page = ranked.where(F.col("rank") > offset).withColumn("_k", F.lit(1))
    kind = dict(leads.dtypes)[order]
    return (page.join(F.broadcast(total), "_k")
            .select("rank", "user_id", text_of(F.col(order), kind).alias("sort_value"), "total"))


# Export headers in order, each with the lead-table column it shows.
CSV_COLUMNS = [("nome", "name"), ("email", "email"), ("email_confirmado", "email_verified"), ("situacao", "segment"),
               ("nivel", "level"), ("trilha", "target_level"), ("cadastro", "created_at"),
               ("teste_ate", "trial_ends_at"), ("pago_ate", "paid_until"), ("treinos", "attempts"),
               ("primeiro_treino", "first_at"), ("ultimo_treino", "last_at"), ("min_audio", "azure_min"),
               ("nota_media", "avg_score"), ("quer_assinar", "wants_subscription_at"), ("origem", "signup_source"),
               ("campanha", "signup_campaign"), ("post", "signup_content")]
EXPORT_LIMIT = 2000


def _iso_utc(c: Column) -> Column:
    """ISO-8601 text of a UTC instant, fraction only when non-zero, with +00:00 (session time zone free)."""
    us = F.unix_micros(c)
    secs = F.floor(us / 1_000_000)
    sod = F.pmod(secs, F.lit(86400))
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int")).cast("string")
    frac = F.pmod(us, F.lit(1_000_000))
    hms = F.format_string("%02d:%02d:%02d", (sod / 3600).cast("int"), ((sod % 3600) / 60).cast("int"),
                          (sod % 60).cast("int"))
    return F.concat(day, F.lit("T"), hms,
                    F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
                    F.lit("+00:00"))


def _number_text(c: Column) -> Column:
    """Shortest text of a number: 3.0 -> '3', 75.5 -> '75.5'."""
    return F.regexp_replace(c.cast("string"), r"\.0$", "")


def text_of(c: Column, kind: str) -> Column:
    """Text of a value: ISO-8601 UTC for timestamps, true/false, shortest numbers; null stays null."""
    if kind == "timestamp":
        return F.when(c.isNotNull(), _iso_utc(c))
    if kind == "boolean":
        return F.when(c, "true").when(~c, "false")
    if kind in ("double", "int", "bigint"):
        return _number_text(c)
    return c.cast("string")


def _cell(c: Column, kind: str) -> Column:
    v = F.coalesce(text_of(c, kind), F.lit(""))
    return F.when(v.rlike(r"^[=+\-@]"), F.concat(F.lit("'"), v)).otherwise(v)


def build_leads_csv_export(users: DataFrame, attempts: DataFrame, deleted: DataFrame,
                           as_of: datetime = PERIOD_END, limit: int = EXPORT_LIMIT) -> DataFrame:
    leads = build_lead_table(users, attempts, deleted, as_of)
    types = dict(leads.dtypes)
    sort = [F.col("created_at").desc(), F.col("user_id").asc()]
    top = leads.orderBy(*sort).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*sort)).cast("int"))
    return ranked.select("rank", *[_cell(F.col(src), types[src]).alias(name) for name, src in CSV_COLUMNS])


def write_csv_export(export: DataFrame, path: str) -> None:
    """Write the export as one CSV file: UTF-8 with BOM, header, every cell quoted, CRLF line ends.

    The export is bounded (top rows only), so it is written as one ordered partition of text lines.
    """
    names = [n for n, _ in CSV_COLUMNS]

    def q(c: Column) -> Column:
        return F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))

    header = "﻿" + ",".join(f'"{n}"' for n in names)
    spark = export.sparkSession
    lines = export.select(F.col("rank").cast("long").alias("_o"), F.concat_ws(",", *[q(F.col(n)) for n in names]).alias("value"))
    head = spark.range(1).select(F.lit(0).cast("long").alias("_o"), F.lit(header).alias("value"))
    (head.unionByName(lines).orderBy("_o").coalesce(1).select("value")
     .write.mode("overwrite").option("lineSep", "\r\n").text(path))


def build_insights_funnel(users: DataFrame, attempts: DataFrame, deleted: DataFrame,
                          as_of: datetime = PERIOD_END) -> DataFrame:
    leads = build_lead_table(users, attempts, deleted, as_of, keep_ms=True)
    t = utc(as_of)
    rules = segment_rules(as_of)
    paid_ever = converted(F.col("plan"), F.col("paid_until"))
    hours = (F.unix_micros("first_at") - F.unix_micros("created_at")).cast("decimal(20,0)") / F.lit(3_600_000_000).cast("decimal(12,0)")
    days = (F.unix_micros("sub_started_at") - F.unix_micros("created_at")).cast("decimal(20,0)") / F.lit(86_400_000_000).cast("decimal(12,0)")

    def ci(c: Column) -> Column:
        return count_if(F.coalesce(c, F.lit(False)))

    return leads.agg(
        F.count(F.lit(1)).alias("signups"),
        ci(F.col("email_verified")).alias("verified"),
        ci(F.col("attempts") >= 1).alias("practiced"),
        ci(F.col("attempts") >= 5).alias("engaged"),
        ci(paid_ever).alias("paid_ever"),
        ci(F.col("segment") == "paying").alias("paying_now"),
        ci((F.col("trial_ends_at") <= ts_lit(t)) | paid_ever).alias("trial_decided"),
        ci(F.col("first_at") <= F.col("created_at") + F.expr("INTERVAL 24 HOURS")).alias("activated_24h"),
        round_half_up(F.avg(hours), 1).alias("hours_to_first"),
        round_half_up(F.avg(days), 1).alias("days_to_pay"),
        ci(rules["trial_expiring"]).alias("trial_expiring"),
        ci(rules["trial_inactive"]).alias("trial_inactive"),
        ci((F.col("segment") == "trial") & (F.col("azure_ms") >= NEAR_QUOTA_MS)).alias("near_quota"),
        ci(rules["expired_engaged"]).alias("expired_engaged"),
        ci(rules["want_to_pay"]).alias("want_to_pay"),
        ci(rules["unverified"]).alias("unverified"),
        ci(F.col("created_at") > ts_lit(t - timedelta(days=7))).alias("signups_7d"),
        ci((F.col("created_at") > ts_lit(t - timedelta(days=14)))
           & (F.col("created_at") <= ts_lit(t - timedelta(days=7)))).alias("signups_prev_7d"),
    )


def build_insights_active(users: DataFrame, attempts: DataFrame, deleted: DataFrame,
                          as_of: datetime = PERIOD_END) -> DataFrame:
    t = utc(as_of)
    ids = prospects(users, deleted).select("user_id")
    a = (current_attempts(attempts).where(F.col("created_at") > ts_lit(t - timedelta(days=14)))
         .where(F.col("created_at") <= ts_lit(t)).join(ids, "user_id", "left_semi"))
    recent = F.col("created_at") > ts_lit(t - timedelta(days=7))
    return a.agg(F.countDistinct(F.when(recent, F.col("user_id"))).alias("active_7d"),
                 F.countDistinct(F.when(~recent, F.col("user_id"))).alias("active_prev_7d"))


def build_signups_by_source(users: DataFrame, attempts: DataFrame, deleted: DataFrame,
                            as_of: datetime = PERIOD_END, days: int = 30, top: int = 12) -> DataFrame:
    u = prospects(users, deleted).where(F.col("created_at") > ts_lit(utc(as_of) - timedelta(days=days)))
    practiced = current_attempts(attempts).select("user_id").distinct().withColumn("_p", F.lit(True))
    j = u.join(practiced, "user_id", "left")
    g = j.groupBy(F.coalesce("signup_source", F.lit("sem origem")).alias("source")).agg(
        F.count(F.lit(1)).alias("signups"),
        count_if(F.col("email_verified")).alias("verified"),
        count_if(F.col("_p").isNotNull()).alias("practiced"),
        count_if(converted(F.col("plan"), F.col("paid_until"))).alias("paid"))
    return g.orderBy(F.col("signups").desc(), F.col("source").asc()).limit(top)


def build_signups_by_campaign(users: DataFrame, attempts: DataFrame, deleted: DataFrame,
                              as_of: datetime = PERIOD_END, days: int = 30, top: int = 15) -> DataFrame:
    """Top campaigns of recent sign-ups (campaign, content, source) with practised and paying counts."""
    u = prospects(users, deleted).where((F.col("created_at") > ts_lit(utc(as_of) - timedelta(days=days)))
                                        & F.col("signup_campaign").isNotNull())
    practiced = current_attempts(attempts).select("user_id").distinct().withColumn("_p", F.lit(True))
    g = u.join(practiced, "user_id", "left").groupBy(
        F.col("signup_campaign").alias("campaign"), F.coalesce("signup_content", F.lit("")).alias("content"),
        F.coalesce("signup_source", F.lit("")).alias("src")).agg(
        F.count(F.lit(1)).alias("signups"), count_if(F.col("_p").isNotNull()).alias("practiced"),
        count_if(converted(F.col("plan"), F.col("paid_until"))).alias("paid"))
    return g.orderBy(F.col("signups").desc(), "campaign", "content", "src").limit(top)


def build_traffic_signups(users: DataFrame, deleted: DataFrame, as_of: datetime = PERIOD_END, days: int = 30) -> DataFrame:
    """Sign-ups of the window and those carrying a visitor id (tracked back to a visit)."""
    u = prospects(users, deleted).where(F.col("created_at") > ts_lit(utc(as_of) - timedelta(days=days)))
    return u.agg(F.count(F.lit(1)).alias("signups"), count_if(F.col("signup_vid").isNotNull()).alias("signups_tracked"))


def signups_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Top fifteen sign-up campaigns of the last 30 days."""
    t = Tables(spark, root)
    return build_signups_by_campaign(t.users, t.attempts, t.deleted_users)


def traffic_signups(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups of the last 30 days and how many are tracked to a visit."""
    t = Tables(spark, root)
    return build_traffic_signups(t.users, t.deleted_users)


def lead_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per prospective or paying learner with practice totals and sales segment."""
    t = Tables(spark, root)
    return build_lead_table(t.users, t.attempts, t.deleted_users)


def lead_segment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Leads in each of twelve overlapping sales segments, one pass."""
    t = Tables(spark, root)
    return build_lead_segment_counts(t.users, t.attempts, t.deleted_users)


def lead_page(spark: SparkSession, root: str) -> DataFrame:
    """One sorted page of leads for a segment and search text, with the total match count."""
    t = Tables(spark, root)
    return build_lead_page(t.users, t.attempts, t.deleted_users)


def leads_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The lead list as spreadsheet-safe text cells with renamed columns."""
    t = Tables(spark, root)
    return build_leads_csv_export(t.users, t.attempts, t.deleted_users)


def insights_funnel(spark: SparkSession, root: str) -> DataFrame:
    """One-row business funnel, owner excluded."""
    t = Tables(spark, root)
    return build_insights_funnel(t.users, t.attempts, t.deleted_users)


def insights_active(spark: SparkSession, root: str) -> DataFrame:
    """Distinct practising learners in the last 7 days and the 7 days before."""
    t = Tables(spark, root)
    return build_insights_active(t.users, t.attempts, t.deleted_users)


def signups_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Top twelve sign-up sources of recent accounts."""
    t = Tables(spark, root)
    return build_signups_by_source(t.users, t.attempts, t.deleted_users)


# Reference SQL (DuckDB) for the lead table and segment counts at the default moment.
LEAD_TABLE_SQL = f"""
WITH {CURRENT_USERS}, {CURRENT_ATTEMPTS},
p AS (SELECT user_id, count(*) AS attempts, min(created_at) AS first_at, max(created_at) AS last_at,
             sum(CASE WHEN engine = 'azure' THEN coalesce(audio_ms, 0) ELSE 0 END) AS ms,
             round(avg(main_score::DECIMAL(28,8)), 1)::DOUBLE AS avg_score
      FROM cur_attempts GROUP BY user_id)
SELECT u.user_id, name, email, email_verified, plan, level, target_level, created_at, trial_ends_at, paid_until, mp_status,
       wants_subscription_at, signup_source, signup_campaign, signup_content, coalesce(p.attempts, 0)::BIGINT AS attempts,
       first_at, last_at, round(coalesce(ms, 0)::DECIMAL(38,10) / 60000, 1)::DOUBLE AS azure_min, avg_score,
       CASE WHEN plan IN ('active', 'canceled') AND paid_until > TIMESTAMPTZ '2026-10-01 03:00:00+00' THEN 'paying'
            WHEN plan IN ('active', 'canceled') THEN 'churned'
            WHEN plan = 'trial' AND (trial_ends_at IS NULL OR trial_ends_at > TIMESTAMPTZ '2026-10-01 03:00:00+00') THEN 'trial'
            ELSE 'expired' END AS segment
FROM cur_users u LEFT JOIN p USING (user_id) WHERE plan <> 'owner'
"""

LEAD_SEGMENT_COUNTS_SQL = f"""
WITH l AS ({LEAD_TABLE_SQL}),
c AS (SELECT
  count(*) AS "all", count(*) FILTER (WHERE segment = 'trial') AS trial,
  count(*) FILTER (WHERE segment = 'trial' AND trial_ends_at <= TIMESTAMPTZ '2026-10-03 03:00:00+00') AS trial_expiring,
  count(*) FILTER (WHERE segment = 'trial' AND created_at < TIMESTAMPTZ '2026-09-28 03:00:00+00'
                   AND (last_at IS NULL OR last_at < TIMESTAMPTZ '2026-09-28 03:00:00+00')) AS trial_inactive,
  count(*) FILTER (WHERE segment = 'trial' AND azure_min >= 96.0) AS near_quota,
  count(*) FILTER (WHERE segment = 'expired') AS expired,
  count(*) FILTER (WHERE segment = 'expired' AND attempts >= 3) AS expired_engaged,
  count(*) FILTER (WHERE segment = 'paying') AS paying, count(*) FILTER (WHERE segment = 'churned') AS churned,
  count(*) FILTER (WHERE NOT email_verified) AS unverified,
  count(*) FILTER (WHERE wants_subscription_at IS NOT NULL AND segment <> 'paying') AS want_to_pay,
  count(*) FILTER (WHERE attempts = 0) AS never_practiced FROM l)
SELECT segment_name, leads::BIGINT AS leads FROM c UNPIVOT (leads FOR segment_name IN
  ("all", trial, trial_expiring, trial_inactive, near_quota, expired, expired_engaged, paying, churned, unverified,
   want_to_pay, never_practiced))
"""

INSIGHTS_ACTIVE_SQL = f"""
WITH {CURRENT_USERS}, {CURRENT_ATTEMPTS},
a AS (SELECT * FROM cur_attempts WHERE user_id IN (SELECT user_id FROM cur_users WHERE plan <> 'owner')
      AND created_at <= TIMESTAMPTZ '2026-10-01 03:00:00+00')
SELECT count(DISTINCT user_id) FILTER (WHERE created_at > TIMESTAMPTZ '2026-09-24 03:00:00+00')::BIGINT AS active_7d,
       count(DISTINCT user_id) FILTER (WHERE created_at > TIMESTAMPTZ '2026-09-17 03:00:00+00'
                                       AND created_at <= TIMESTAMPTZ '2026-09-24 03:00:00+00')::BIGINT AS active_prev_7d
FROM a
"""

SIGNUPS_BY_SOURCE_SQL = f"""
WITH {CURRENT_USERS}
SELECT coalesce(signup_source, 'sem origem') AS source, count(*)::BIGINT AS signups,
       count(*) FILTER (WHERE email_verified)::BIGINT AS verified,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM attempts))::BIGINT AS practiced,
       count(*) FILTER (WHERE plan IN ('active', 'canceled') OR paid_until IS NOT NULL)::BIGINT AS paid
FROM cur_users WHERE plan <> 'owner' AND created_at > TIMESTAMPTZ '2026-09-01 03:00:00+00'
GROUP BY 1 ORDER BY signups DESC, source LIMIT 12
"""

INSIGHTS_FUNNEL_SQL = f"""
WITH l AS ({LEAD_TABLE_SQL}),
m AS (SELECT user_id, sum(CASE WHEN engine = 'azure' THEN coalesce(audio_ms, 0) ELSE 0 END) AS a FROM (
        SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY extracted_at DESC) AS rn FROM attempts) WHERE rn = 1)
      GROUP BY user_id),
u AS (SELECT user_id, sub_started_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY snapshot DESC) AS rn FROM users) WHERE rn = 1),
j AS (SELECT l.*, coalesce(m.a, 0) AS a, u.sub_started_at,
             plan IN ('active', 'canceled') OR paid_until IS NOT NULL AS paid_ever
      FROM l LEFT JOIN m USING (user_id) LEFT JOIN u USING (user_id))
SELECT count(*)::BIGINT AS signups, count(*) FILTER (WHERE email_verified)::BIGINT AS verified,
       count(*) FILTER (WHERE attempts >= 1)::BIGINT AS practiced, count(*) FILTER (WHERE attempts >= 5)::BIGINT AS engaged,
       count(*) FILTER (WHERE paid_ever)::BIGINT AS paid_ever, count(*) FILTER (WHERE segment = 'paying')::BIGINT AS paying_now,
       count(*) FILTER (WHERE trial_ends_at <= TIMESTAMPTZ '2026-10-01 03:00:00+00' OR paid_ever)::BIGINT AS trial_decided,
       count(*) FILTER (WHERE first_at <= created_at + INTERVAL 24 HOUR)::BIGINT AS activated_24h,
       round(avg(epoch_us(first_at - created_at)::DECIMAL(38,10) / 3600000000), 1)::DOUBLE AS hours_to_first,
       round(avg(epoch_us(sub_started_at - created_at)::DECIMAL(38,10) / 86400000000), 1)::DOUBLE AS days_to_pay,
       count(*) FILTER (WHERE segment = 'trial' AND trial_ends_at <= TIMESTAMPTZ '2026-10-03 03:00:00+00')::BIGINT AS trial_expiring,
       count(*) FILTER (WHERE segment = 'trial' AND created_at < TIMESTAMPTZ '2026-09-28 03:00:00+00'
                        AND (last_at IS NULL OR last_at < TIMESTAMPTZ '2026-09-28 03:00:00+00'))::BIGINT AS trial_inactive,
       count(*) FILTER (WHERE segment = 'trial' AND a >= 5760000)::BIGINT AS near_quota,
       count(*) FILTER (WHERE segment = 'expired' AND attempts >= 3)::BIGINT AS expired_engaged,
       count(*) FILTER (WHERE wants_subscription_at IS NOT NULL AND segment <> 'paying')::BIGINT AS want_to_pay,
       count(*) FILTER (WHERE NOT email_verified)::BIGINT AS unverified,
       count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2026-09-24 03:00:00+00')::BIGINT AS signups_7d,
       count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2026-09-17 03:00:00+00'
                        AND created_at <= TIMESTAMPTZ '2026-09-24 03:00:00+00')::BIGINT AS signups_prev_7d
FROM j
"""

LEAD_PAGE_SQL = f"""
WITH l AS ({LEAD_TABLE_SQL}),
m AS (SELECT * FROM l WHERE segment = 'trial' AND created_at < TIMESTAMPTZ '2026-09-28 03:00:00+00'
        AND (last_at IS NULL OR last_at < TIMESTAMPTZ '2026-09-28 03:00:00+00')
        AND (contains(lower(coalesce(name, '')), 'ka') OR contains(lower(coalesce(email, '')), 'ka'))),
r AS (SELECT *, row_number() OVER (ORDER BY last_at DESC NULLS LAST, created_at DESC, user_id) AS rank,
             count(*) OVER () AS total FROM m)
SELECT rank::INT AS rank, user_id,
       strftime(last_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN microsecond(last_at) % 1000000 <> 0 THEN '.' || lpad((microsecond(last_at) % 1000000)::VARCHAR, 6, '0') ELSE '' END
         || '+00:00' AS sort_value, total::BIGINT AS total
FROM r WHERE rank > 20 AND rank <= 40
"""

SIGNUPS_BY_CAMPAIGN_SQL = f"""
WITH {CURRENT_USERS}
SELECT signup_campaign AS campaign, coalesce(signup_content, '') AS content, coalesce(signup_source, '') AS src,
       count(*)::BIGINT AS signups, count(*) FILTER (WHERE user_id IN (SELECT user_id FROM attempts))::BIGINT AS practiced,
       count(*) FILTER (WHERE plan IN ('active', 'canceled') OR paid_until IS NOT NULL)::BIGINT AS paid
FROM cur_users WHERE plan <> 'owner' AND signup_campaign IS NOT NULL AND created_at > TIMESTAMPTZ '2026-09-01 03:00:00+00'
GROUP BY 1, 2, 3 ORDER BY signups DESC, campaign, content, src LIMIT 15
"""

TRAFFIC_SIGNUPS_SQL = f"""
WITH {CURRENT_USERS}
SELECT count(*)::BIGINT AS signups, count(*) FILTER (WHERE signup_vid IS NOT NULL)::BIGINT AS signups_tracked
FROM cur_users WHERE plan <> 'owner' AND created_at > TIMESTAMPTZ '2026-09-01 03:00:00+00'
"""
