"""Account reports over the current account rows: access status, reminders, sign-ups, revenue.

Each report reads the latest snapshot row per account (erased accounts removed) and is a
single aggregation or projection over it, so the only shuffle is the snapshot dedupe.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.functions.columns import (
    account_segment, converted, count_if, local_date, local_date_of, paying_now, round_half_up, ts_lit, utc,
)
from speaklake.operators.current import current_users, drop_erased
from speaklake.operators.partitions import stored
from speaklake.plans.params import PERIOD_END
from speaklake.plans.sql_views import CURRENT_ATTEMPTS, CURRENT_USERS, LOCAL
from speaklake.sources.tables import Tables

# Monthly price by tier for card / instant-transfer (pix) payers, and the price for other tiers.
TIER_PRICES = {"basico": ("22.90", "21.90"), "pro": ("29.90", "27.90"), "intensivo": ("40.90", "38.90")}
OTHER_TIER_PRICE = "29.90"
# Payment fee in percent by method.
FEE_PCT = {"card": "4.99", "pix": "0.99"}


def access_status(plan, trial_ends_at, paid_until, as_of: datetime):
    """trial / active / expired / owner at `as_of`."""
    t = ts_lit(as_of)
    return (F.when(plan == "owner", "owner")
            .when(plan.isin("active", "canceled"), F.when(F.coalesce(paid_until > t, F.lit(False)), "active")
                  .otherwise("expired"))
            .when(plan == "trial", F.when(F.coalesce(trial_ends_at <= t, F.lit(False)), "expired").otherwise("trial"))
            .otherwise("expired"))


def build_account_status(users: DataFrame, deleted: DataFrame, as_of: datetime = PERIOD_END) -> DataFrame:
    u = current_users(users, deleted)
    status = access_status(F.col("plan"), F.col("trial_ends_at"), F.col("paid_until"), as_of)
    left_us = (F.unix_micros("trial_ends_at") - F.lit(int(utc(as_of).timestamp() * 1_000_000))).cast("decimal(20,0)")
    days = F.greatest(F.ceil(left_us / F.lit(86_400_000_000).cast("decimal(12,0)")), F.lit(0)).cast("int")
    return u.select("user_id", status.alias("status"),
                    F.when((status == "trial") & F.col("trial_ends_at").isNotNull(), days).alias("days_left"),
                    (F.col("plan") == "canceled").alias("canceled"))


def build_admin_account_stats(users: DataFrame, deleted: DataFrame, as_of: datetime = PERIOD_END) -> DataFrame:
    u = current_users(users, deleted).where(F.col("plan") != "owner")
    t = ts_lit(as_of)
    trial = F.col("plan") == "trial"
    return u.agg(
        F.count(F.lit(1)).alias("signups"),
        count_if(F.col("email_verified")).alias("verified"),
        count_if(trial & (F.col("trial_ends_at").isNull() | (F.col("trial_ends_at") > t))).alias("trial_active"),
        count_if(trial & (F.col("trial_ends_at") <= t)).alias("trial_ended"),
        count_if(F.col("wants_subscription_at").isNotNull()).alias("want_to_pay"),
        count_if(paying_now(F.col("plan"), F.col("paid_until"), as_of)).alias("paying"),
    )


def build_interest_list(users: DataFrame, deleted: DataFrame) -> DataFrame:
    u = current_users(users, deleted)
    return (u.where(F.col("email_verified") & F.col("wants_subscription_at").isNotNull()
                    & ~F.coalesce(F.col("plan").isin("active", "owner"), F.lit(False)))
            .select("user_id", "email", "wants_subscription_at"))


def build_trial_reminders(users: DataFrame, deleted: DataFrame, as_of: datetime = PERIOD_END) -> DataFrame:
    u = current_users(users, deleted).where((F.col("plan") == "trial") & F.col("email_verified")
                                            & F.col("email").isNotNull())
    t = ts_lit(as_of)
    soon = u.where(F.col("reminder_2d_at").isNull() & (F.col("trial_ends_at") > t)
                   & (F.col("trial_ends_at") <= ts_lit(utc(as_of) + timedelta(days=2))))
    ended = u.where(F.col("reminder_end_at").isNull() & (F.col("trial_ends_at") <= t))
    cols = ["user_id", "kind", "email", "trial_ends_at"]
    return (soon.withColumn("kind", F.lit("soon")).select(*cols)
            .unionByName(ended.withColumn("kind", F.lit("ended")).select(*cols)))


def unsent(reminders: DataFrame, sent: str) -> DataFrame:
    """Reminders that the table at the path `sent` doesn't list yet, by account and kind."""
    before = stored(reminders.sparkSession, sent)
    return reminders if before is None else reminders.join(before.select("user_id", "kind"), ["user_id", "kind"], "left_anti")


def record_sent(reminders: DataFrame, sent: str, at: datetime) -> None:
    """Add reminders to the table of those sent, with the time, so that a repeated job sends none of them again."""
    reminders.select("user_id", "kind", ts_lit(at).alias("sent_at")).write.mode("append").parquet(sent)


def prospects(users: DataFrame, deleted: DataFrame) -> DataFrame:
    """Current accounts other than erased ones and the owner."""
    return current_users(users, deleted).where(F.col("plan") != "owner")


def build_signups_by_day(users: DataFrame, deleted: DataFrame, as_of: datetime = PERIOD_END, days: int = 30) -> DataFrame:
    last = local_date_of(as_of)
    first = last - timedelta(days=days - 1)
    u = prospects(users, deleted).withColumn("day", local_date("created_at")) \
        .where(F.col("day").between(F.lit(first), F.lit(last)))
    counts = u.groupBy("day").agg(F.count(F.lit(1)).alias("signups"), count_if(F.col("email_verified")).alias("verified"))
    spine = users.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return (spine.join(F.broadcast(counts), "day", "left")
            .select("day", F.coalesce("signups", F.lit(0)).alias("signups"),
                    F.coalesce("verified", F.lit(0)).alias("verified")))


def build_signups_by_track(users: DataFrame, deleted: DataFrame) -> DataFrame:
    return prospects(users, deleted).groupBy("track").agg(
        F.count(F.lit(1)).alias("users"), count_if(converted(F.col("plan"), F.col("paid_until"))).alias("paid"))


def build_users_by_level(users: DataFrame, deleted: DataFrame) -> DataFrame:
    return prospects(users, deleted).groupBy("level").agg(F.count(F.lit(1)).alias("users"))


def monthly_gross(tier, method):
    """Monthly gross price (decimal) by tier and payment method."""
    e = None
    for name, (card, pix) in TIER_PRICES.items():
        price = F.when(method == "card", F.lit(card)).otherwise(F.lit(pix)).cast("decimal(10,2)")
        e = F.when(tier == name, price) if e is None else e.when(tier == name, price)
    return e.otherwise(F.lit(OTHER_TIER_PRICE).cast("decimal(10,2)"))


def payment_method(mp_status):
    return F.when(F.coalesce(mp_status == "authorized", F.lit(False)), "card").otherwise("pix")


def monthly_net(tier, method):
    fee = F.when(method == "card", F.lit(FEE_PCT["card"])).otherwise(F.lit(FEE_PCT["pix"])).cast("decimal(6,2)")
    return monthly_gross(tier, method) * (F.lit(1).cast("decimal(6,2)") - fee / F.lit(100).cast("decimal(6,2)"))


def payers(users: DataFrame, deleted: DataFrame, as_of: datetime) -> DataFrame:
    p = prospects(users, deleted).where(paying_now(F.col("plan"), F.col("paid_until"), as_of))
    return p.withColumn("method", payment_method(F.col("mp_status")))


def build_mrr(users: DataFrame, deleted: DataFrame, as_of: datetime = PERIOD_END) -> DataFrame:
    p = payers(users, deleted, as_of)
    g = p.groupBy("tier", "method").agg(
        F.count(F.lit(1)).alias("payers"),
        F.sum(monthly_gross(F.col("tier"), F.col("method"))).alias("_g"),
        F.sum(monthly_net(F.col("tier"), F.col("method"))).alias("_n"))
    return g.select("tier", "method", "payers", round_half_up(F.col("_g"), 2).alias("gross"),
                    round_half_up(F.col("_n"), 2).alias("net"))


def build_consent_filter(consents: DataFrame, deleted: DataFrame, version: str = "2026-08") -> DataFrame:
    c = drop_erased(consents.where((F.col("version") == version) & F.col("kind").isin("cv_storage", "cv_ai")), deleted)
    g = c.groupBy("user_id").agg(
        F.min(F.when(F.col("kind") == "cv_storage", F.col("accepted_at"))).alias("_s"),
        F.min(F.when(F.col("kind") == "cv_ai", F.col("accepted_at"))).alias("_a"))
    return g.where(F.col("_s").isNotNull() & F.col("_a").isNotNull()) \
        .select("user_id", F.greatest("_s", "_a").alias("accepted_at"))


def build_legacy_account_counts(users: DataFrame, attempts: DataFrame, deleted: DataFrame) -> DataFrame:
    from speaklake.operators.current import current_attempts

    u = current_users(users, deleted).where(F.col("email").isNull()).select("user_id", "name", "created_at")
    n = current_attempts(attempts).groupBy("user_id").agg(F.count(F.lit(1)).alias("attempts"))
    return u.join(n, "user_id", "left").select("user_id", "name", "created_at",
                                               F.coalesce("attempts", F.lit(0)).alias("attempts"))


def build_subscription_sync_due(events: DataFrame, users: DataFrame, deleted: DataFrame,
                                as_of: datetime = PERIOD_END) -> DataFrame:
    from speaklake.operators.current import latest_per_key

    e = drop_erased(events.where((F.col("method") == "card") & (F.col("event_at") <= ts_lit(as_of))), deleted)
    first = e.groupBy("provider_ref").agg(F.min("event_at").alias("first_at"))
    last = latest_per_key(e, ["provider_ref"], [F.col("event_at").desc(), F.col("received_at").desc(),
                                                F.col("status").asc(), F.col("user_id").asc()])
    subs = last.select("provider_ref", "user_id", F.col("status").alias("latest_status")).join(first, "provider_ref")
    plans = current_users(users, deleted).select("user_id", "plan")
    j = subs.join(plans, "user_id", "left")
    due = (F.coalesce(F.col("plan").isin("active", "canceled"), F.lit(False))
           | ((F.col("latest_status") == "pending") & (F.col("first_at") > ts_lit(utc(as_of) - timedelta(days=3)))))
    return j.where(due).select("provider_ref", "user_id", "latest_status")


def build_promo_validity(promo_codes: DataFrame, users: DataFrame, deleted: DataFrame,
                         as_of: datetime = PERIOD_END) -> DataFrame:
    """Per promo code: whether a sign-up could still redeem it at `as_of` (active, not expired, uses
    left), with the stored use count next to the accounts that actually carry the code."""
    n = current_users(users, deleted).where(F.col("promo_code").isNotNull()) \
        .groupBy(F.col("promo_code").alias("code")).agg(F.count(F.lit(1)).alias("accounts"))
    t = ts_lit(as_of)
    valid = (F.col("active") & (F.col("expires_at").isNull() | (F.col("expires_at") > t))
             & (F.col("max_uses").isNull() | (F.col("used_count") < F.col("max_uses"))))
    return (promo_codes.join(n, "code", "left")
            .select("code", "active", "expires_at", "max_uses", "used_count",
                    F.coalesce("accounts", F.lit(0)).alias("accounts"), F.coalesce(valid, F.lit(False)).alias("valid"),
                    (F.col("used_count") != F.coalesce("accounts", F.lit(0))).alias("count_mismatch")))


def promo_validity(spark: SparkSession, root: str) -> DataFrame:
    """Which promo codes can still be redeemed, and whether their use counts match the accounts."""
    t = Tables(spark, root)
    return build_promo_validity(t.promo_codes, t.users, t.deleted_users)


def account_status(spark: SparkSession, root: str) -> DataFrame:
    """Access state of every account: trial, active, expired or owner, with whole trial days left."""
    t = Tables(spark, root)
    return build_account_status(t.users, t.deleted_users)


def admin_account_stats(spark: SparkSession, root: str) -> DataFrame:
    """One-row account counts for the admin page."""
    t = Tables(spark, root)
    return build_admin_account_stats(t.users, t.deleted_users)


def interest_list(spark: SparkSession, root: str) -> DataFrame:
    """Verified accounts asking to subscribe that are neither active nor the owner."""
    t = Tables(spark, root)
    return build_interest_list(t.users, t.deleted_users)


def trial_reminders(spark: SparkSession, root: str) -> DataFrame:
    """Accounts due a 'trial ends soon' or 'trial ended' e-mail not yet sent."""
    t = Tables(spark, root)
    return build_trial_reminders(t.users, t.deleted_users)


def signups_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups per local day over the last 30 days, zero-filled."""
    t = Tables(spark, root)
    return build_signups_by_day(t.users, t.deleted_users)


def signups_by_track(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and paying accounts per learning track."""
    t = Tables(spark, root)
    return build_signups_by_track(t.users, t.deleted_users)


def users_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per current level."""
    t = Tables(spark, root)
    return build_users_by_level(t.users, t.deleted_users)


def mrr(spark: SparkSession, root: str) -> DataFrame:
    """Monthly recurring revenue, gross and net of fees, by tier and payment method."""
    t = Tables(spark, root)
    return build_mrr(t.users, t.deleted_users)


def consent_filter(spark: SparkSession, root: str) -> DataFrame:
    """Accounts holding both resume consents at the current version."""
    t = Tables(spark, root)
    return build_consent_filter(t.user_consents, t.deleted_users)


def legacy_account_counts(spark: SparkSession, root: str) -> DataFrame:
    """Attempts per account without an e-mail address."""
    t = Tables(spark, root)
    return build_legacy_account_counts(t.users, t.attempts, t.deleted_users)


def subscription_sync_due(spark: SparkSession, root: str) -> DataFrame:
    """Card subscriptions to re-check with the payment provider."""
    t = Tables(spark, root)
    return build_subscription_sync_due(t.billing_events, t.users, t.deleted_users)


# Reference SQL (DuckDB) for the account reports at the default moment.
AS_OF_SQL = "TIMESTAMPTZ '2026-10-01 03:00:00+00'"

ACCOUNT_STATUS_SQL = f"""
WITH {CURRENT_USERS},
s AS (SELECT user_id, plan, trial_ends_at,
        CASE WHEN plan = 'owner' THEN 'owner'
             WHEN plan IN ('active', 'canceled') THEN CASE WHEN paid_until > {AS_OF_SQL} THEN 'active' ELSE 'expired' END
             WHEN plan = 'trial' THEN CASE WHEN trial_ends_at <= {AS_OF_SQL} THEN 'expired' ELSE 'trial' END
             ELSE 'expired' END AS status FROM cur_users)
SELECT user_id, status,
       CASE WHEN status = 'trial' AND trial_ends_at IS NOT NULL
            THEN greatest(ceil(epoch_us(trial_ends_at - {AS_OF_SQL}) / 86400000000.0), 0)::INT END AS days_left,
       plan = 'canceled' AS canceled
FROM s
"""

ADMIN_ACCOUNT_STATS_SQL = f"""
WITH {CURRENT_USERS}
SELECT count(*)::BIGINT AS signups, count(*) FILTER (WHERE email_verified)::BIGINT AS verified,
       count(*) FILTER (WHERE plan = 'trial' AND (trial_ends_at IS NULL OR trial_ends_at > {AS_OF_SQL}))::BIGINT AS trial_active,
       count(*) FILTER (WHERE plan = 'trial' AND trial_ends_at <= {AS_OF_SQL})::BIGINT AS trial_ended,
       count(*) FILTER (WHERE wants_subscription_at IS NOT NULL)::BIGINT AS want_to_pay,
       count(*) FILTER (WHERE plan IN ('active', 'canceled') AND paid_until > {AS_OF_SQL})::BIGINT AS paying
FROM cur_users WHERE plan <> 'owner'
"""

SIGNUPS_BY_DAY_SQL = f"""
WITH {CURRENT_USERS},
d AS (SELECT unnest(generate_series(DATE '2026-09-02', DATE '2026-10-01', INTERVAL 1 DAY))::DATE AS day),
u AS (SELECT (created_at {LOCAL})::DATE AS day, email_verified FROM cur_users WHERE plan <> 'owner')
SELECT d.day, count(u.day)::BIGINT AS signups, count(*) FILTER (WHERE u.email_verified)::BIGINT AS verified
FROM d LEFT JOIN u ON u.day = d.day GROUP BY d.day
"""

SIGNUPS_BY_TRACK_SQL = f"""
WITH {CURRENT_USERS}
SELECT track, count(*)::BIGINT AS users,
       count(*) FILTER (WHERE plan IN ('active', 'canceled') OR paid_until IS NOT NULL)::BIGINT AS paid
FROM cur_users WHERE plan <> 'owner' GROUP BY track
"""

USERS_BY_LEVEL_SQL = f"""
WITH {CURRENT_USERS}
SELECT level, count(*)::BIGINT AS users FROM cur_users WHERE plan <> 'owner' GROUP BY level
"""

MRR_SQL = f"""
WITH {CURRENT_USERS},
p AS (SELECT tier, CASE WHEN mp_status = 'authorized' THEN 'card' ELSE 'pix' END AS method FROM cur_users
      WHERE plan IN ('active', 'canceled') AND paid_until > {AS_OF_SQL}),
g AS (SELECT tier, method, CASE
        WHEN tier = 'basico' THEN CASE WHEN method = 'card' THEN 22.90 ELSE 21.90 END
        WHEN tier = 'pro' THEN CASE WHEN method = 'card' THEN 29.90 ELSE 27.90 END
        WHEN tier = 'intensivo' THEN CASE WHEN method = 'card' THEN 40.90 ELSE 38.90 END
        ELSE 29.90 END::DECIMAL(10,2) AS gross FROM p)
SELECT tier, method, count(*)::BIGINT AS payers, round(sum(gross), 2)::DOUBLE AS gross,
       round(sum(gross * (1 - CASE WHEN method = 'card' THEN 4.99 ELSE 0.99 END / 100)), 2)::DOUBLE AS net
FROM g GROUP BY tier, method
"""

INTEREST_LIST_SQL = f"""
WITH {CURRENT_USERS}
SELECT user_id, email, wants_subscription_at FROM cur_users
WHERE email_verified AND wants_subscription_at IS NOT NULL AND plan NOT IN ('active', 'owner')
"""

LEGACY_ACCOUNT_COUNTS_SQL = f"""
WITH {CURRENT_USERS}, {CURRENT_ATTEMPTS},
n AS (SELECT user_id, count(*) AS n FROM cur_attempts GROUP BY user_id)
SELECT u.user_id, u.name, u.created_at, coalesce(n.n, 0)::BIGINT AS attempts
FROM cur_users u LEFT JOIN n USING (user_id) WHERE u.email IS NULL
"""

TRIAL_REMINDERS_SQL = f"""
WITH {CURRENT_USERS},
e AS (SELECT * FROM cur_users WHERE plan = 'trial' AND email_verified AND email IS NOT NULL)
SELECT user_id, 'soon' AS kind, email, trial_ends_at FROM e
WHERE reminder_2d_at IS NULL AND trial_ends_at > {AS_OF_SQL} AND trial_ends_at <= {AS_OF_SQL} + INTERVAL 2 DAY
UNION ALL
SELECT user_id, 'ended', email, trial_ends_at FROM e WHERE reminder_end_at IS NULL AND trial_ends_at <= {AS_OF_SQL}
"""

CONSENT_FILTER_SQL = """
SELECT user_id, greatest(min(accepted_at) FILTER (WHERE kind = 'cv_storage'),
                         min(accepted_at) FILTER (WHERE kind = 'cv_ai')) AS accepted_at
FROM user_consents WHERE version = '2026-08' AND user_id NOT IN (SELECT user_id FROM deleted_users)
GROUP BY user_id
HAVING count(*) FILTER (WHERE kind = 'cv_storage') > 0 AND count(*) FILTER (WHERE kind = 'cv_ai') > 0
"""

SUBSCRIPTION_SYNC_DUE_SQL = f"""
WITH {CURRENT_USERS},
e AS (SELECT * FROM billing_events WHERE method = 'card' AND event_at <= {AS_OF_SQL}
      AND user_id NOT IN (SELECT user_id FROM deleted_users)),
s AS (SELECT provider_ref, min(event_at) AS first_at,
             arg_max(status, (event_at, received_at, -ascii(status))) AS st,
             arg_max(user_id, (event_at, received_at, -ascii(status))) AS user_id FROM e GROUP BY provider_ref)
SELECT provider_ref, s.user_id, st AS latest_status FROM s LEFT JOIN cur_users u ON u.user_id = s.user_id
WHERE coalesce(u.plan IN ('active', 'canceled'), false)
   OR (st = 'pending' AND first_at > {AS_OF_SQL} - INTERVAL 3 DAY)
"""

PROMO_VALIDITY_SQL = f"""
WITH {CURRENT_USERS},
n AS (SELECT promo_code AS code, count(*) AS accounts FROM cur_users WHERE promo_code IS NOT NULL GROUP BY promo_code)
SELECT c.code, c.active, c.expires_at, c.max_uses, c.used_count, coalesce(n.accounts, 0)::BIGINT AS accounts,
       coalesce(c.active AND (c.expires_at IS NULL OR c.expires_at > {AS_OF_SQL})
                AND (c.max_uses IS NULL OR c.used_count < c.max_uses), false) AS valid,
       c.used_count <> coalesce(n.accounts, 0) AS count_mismatch
FROM promo_codes c LEFT JOIN n USING (code)
"""
