"""What the accounts of each sign-up month have paid and cost so far.

Payments, attempts and interviews are first added up by account and month, so a busy account adds one row a month to the join.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speaklake.functions.columns import local_date, local_date_of, ts_lit
from speaklake.functions.payload import usage_tokens
from speaklake.operators.current import current_attempts, current_users
from speaklake.plans.accounts import FEE_PCT
from speaklake.plans.costs import AUDIO_USD_PER_HOUR, BRL_PER_USD
from speaklake.plans.gold import DEFAULT_TOKENS_IN, DEFAULT_TOKENS_OUT
from speaklake.plans.params import COST_AS_OF
from speaklake.plans.sql_views import CURRENT_ATTEMPTS, CURRENT_USERS, LOCAL
from speaklake.sources.tables import Tables


def month_of(moment: str) -> Column:
    return F.trunc(local_date(moment), "month")


def payments(events: DataFrame) -> DataFrame:
    """user_id, month and net amount of every payment, once each, as first received."""
    paid = ((F.col("method") == "pix") & (F.col("status") == "approved")) | ((F.col("method") == "card") & (F.col("status") == "authorized"))
    first = events.where(paid).groupBy("provider_ref").agg(F.min(F.struct("received_at", "amount", "user_id", "method")).alias("p")).select("p.*")
    fee = F.when(F.col("method") == "card", F.lit(FEE_PCT["card"])).otherwise(F.lit(FEE_PCT["pix"])).cast("decimal(6,2)")
    return first.select("user_id", month_of("received_at").alias("month"), (F.col("amount") * (100 - fee)).cast("decimal(28,4)").alias("net_pct"))


def usage(attempts: DataFrame, sessions: DataFrame) -> DataFrame:
    """user_id, month, scored audio and tokens of every attempt and interview."""
    llm = F.coalesce("used_llm", F.lit(False))

    def tokens(field: str, default: int) -> Column:
        return F.when(llm, F.coalesce(usage_tokens(F.col("raw"), field), F.lit(default))).otherwise(0).cast("long").alias(f"tokens_{field}")

    audio = F.when(F.col("engine") == "azure", F.coalesce("audio_ms", F.lit(0))).otherwise(0).cast("long").alias("audio_ms")
    # Payloads are read first, so that only numbers are moved to find the latest landing.
    slim = attempts.select("attempt_id", "extracted_at", "user_id", month_of("created_at").alias("month"), audio,
                           tokens("in", DEFAULT_TOKENS_IN), tokens("out", DEFAULT_TOKENS_OUT))
    interviews = sessions.select("user_id", month_of("created_at"), F.lit(0).cast("long"), F.col("llm_in_tokens").cast("long"), F.col("llm_out_tokens").cast("long"))
    return current_attempts(slim).drop("attempt_id", "extracted_at").union(interviews)


def build_cohort_margin(users: DataFrame, events: DataFrame, attempts: DataFrame, sessions: DataFrame, deleted: DataFrame,
                        as_of: datetime = COST_AS_OF) -> DataFrame:
    """Per sign-up month and month since: accounts, payers, net payments, running cost and the balance so far."""
    created = F.col("created_at") <= ts_lit(as_of)
    accounts = current_users(users, deleted).where(created & (F.col("plan") != "owner")).select("user_id", month_of("created_at").alias("cohort"))
    sums = ["net_pct", "audio_ms", "tokens_in", "tokens_out"]
    facts = payments(events.where(F.col("received_at") <= ts_lit(as_of))).withColumn("payer", F.lit(1)).unionByName(
        usage(attempts.where(created), sessions.where(created)), allowMissingColumns=True)
    month_no = F.greatest(F.months_between("month", "cohort").cast("int"), F.lit(0))
    by_account = (facts.groupBy("user_id", "month").agg(F.max("payer").alias("payer"), *[F.sum(c).alias(c) for c in sums])
                  .join(accounts, "user_id").groupBy("user_id", "cohort", month_no.alias("month_no"))
                  .agg(F.max("payer").alias("payer"), *[F.sum(c).alias(c) for c in sums]))
    months = by_account.groupBy("cohort", "month_no").agg(F.count("payer").alias("payers"), *[F.sum(c).alias(c) for c in sums])
    last = F.months_between(F.trunc(F.lit(local_date_of(as_of)), "month"), "cohort").cast("int")
    cohorts = accounts.groupBy("cohort").agg(F.count("*").alias("accounts")).withColumn("month_no", F.explode(F.sequence(F.lit(0), last)))
    rows = cohorts.join(months, ["cohort", "month_no"], "left").fillna(0, ["payers", *sums])
    so_far = Window.partitionBy("cohort").orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0)

    def net(total: Callable[[str], Column]) -> Column:
        return total("net_pct").cast("double") / 100

    def cost(total: Callable[[str], Column]) -> Column:
        return float(BRL_PER_USD) * (float(AUDIO_USD_PER_HOUR) * total("audio_ms") / 3_600_000 + (total("tokens_in") + 5 * total("tokens_out")) / 1_000_000)

    def running(column: str) -> Column:
        return F.sum(column).over(so_far)

    return rows.select("cohort", "month_no", "accounts", "payers", net(F.col).alias("net_brl"), cost(F.col).alias("cost_brl"),
                       (net(running) - cost(running)).alias("balance_brl"))


def cohort_margin(spark: SparkSession, root: str) -> DataFrame:
    """Month by month, what each month's sign-ups have paid and cost."""
    t = Tables(spark, root)
    return build_cohort_margin(t.users, t.billing_events, t.attempts, t.interview_sessions, t.deleted_users)


COHORT_MARGIN_SQL = f"""
WITH {CURRENT_ATTEMPTS}, {CURRENT_USERS},
acc AS (SELECT user_id, date_trunc('month', created_at {LOCAL})::DATE AS cohort FROM cur_users
        WHERE plan <> 'owner' AND created_at <= TIMESTAMPTZ '2026-09-30 23:00:00+00'),
pay AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provider_ref ORDER BY received_at, amount, user_id) AS k FROM billing_events
                       WHERE (method, status) IN (('pix', 'approved'), ('card', 'authorized')) AND received_at <= TIMESTAMPTZ '2026-09-30 23:00:00+00')
        WHERE k = 1),
facts AS (
  SELECT user_id, received_at AS moment, user_id AS payer, amount::DOUBLE * CASE method WHEN 'card' THEN 0.9501 ELSE 0.9901 END AS net, 0 AS usd FROM pay
  UNION ALL
  SELECT user_id, created_at, NULL, 0, CASE WHEN engine = 'azure' THEN coalesce(audio_ms, 0) * 1.32 / 3600000.0 ELSE 0 END
    + CASE WHEN used_llm THEN (coalesce(TRY_CAST(json_extract_string(raw, '$.result.llm.usage.in') AS INT), 800)
                               + 5.0 * coalesce(TRY_CAST(json_extract_string(raw, '$.result.llm.usage.out') AS INT), 500)) / 1e6 ELSE 0 END
  FROM cur_attempts WHERE created_at <= TIMESTAMPTZ '2026-09-30 23:00:00+00'
  UNION ALL
  SELECT user_id, created_at, NULL, 0, (llm_in_tokens + 5.0 * llm_out_tokens) / 1e6 FROM interview_sessions
  WHERE created_at <= TIMESTAMPTZ '2026-09-30 23:00:00+00'),
grid AS (SELECT cohort, count(*) AS accounts, unnest(range(0, date_diff('month', cohort, DATE '2026-09-01') + 1)) AS month_no FROM acc GROUP BY cohort),
sums AS (SELECT cohort, greatest(date_diff('month', cohort, (moment {LOCAL})::DATE), 0) AS month_no, count(DISTINCT payer) AS payers, sum(net) AS net, sum(usd) AS usd
         FROM facts JOIN acc USING (user_id) GROUP BY ALL)
SELECT cohort, month_no, accounts, coalesce(payers, 0) AS payers, coalesce(net, 0) AS net_brl, coalesce(5.5 * usd, 0) AS cost_brl,
       sum(coalesce(net, 0) - coalesce(5.5 * usd, 0)) OVER (PARTITION BY cohort ORDER BY month_no) AS balance_brl
FROM grid LEFT JOIN sums USING (cohort, month_no)
"""
