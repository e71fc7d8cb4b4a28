"""Everything stored about an account, for people who ask for their data or take it elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.operators.current import current_attempts, current_users, current_visits, current_words, latest_per_key
from speaklake.sources.tables import Tables


def account_records(t: Tables, requested: DataFrame | None = None) -> DataFrame:
    """user_id, table_name and record (JSON) of the newest landing of every record of the requested accounts (all, by default).

    Words and answers belong to the account of their attempt, visits to every account that signed up with that visitor id.
    Erased accounts have no records.
    """
    users = current_users(t.users, t.deleted_users)
    if requested is not None:
        users = users.join(requested.select("user_id").distinct(), "user_id", "left_semi")
    accounts = users.select("user_id")
    attempts = current_attempts(t.attempts).join(accounts, "user_id", "left_semi")
    owners = attempts.select("attempt_id", F.col("user_id").alias("_account"))
    visitors = users.where(F.col("signup_vid").isNotNull()).select(F.col("signup_vid").alias("vid"), F.col("user_id").alias("_account"))

    def own(rows: DataFrame) -> DataFrame:
        return rows.join(accounts, "user_id", "left_semi")

    tables = {
        "users": users,
        "attempts": attempts,
        "attempt_words": current_words(t.attempt_words).join(owners, "attempt_id"),
        "answers": t.answers.join(owners, "attempt_id"),
        "visits": current_visits(t.visits).join(visitors, "vid"),
        "review_items": own(latest_per_key(t.review_items, ["user_id", "word"], [F.desc("snapshot")])),
        "interview_sessions": own(t.interview_sessions).dropDuplicates(["id"]),
        "billing_events": own(latest_per_key(t.billing_events, ["user_id", "provider_ref", "status"], [F.desc("received_at"), F.desc("event_at")])),
        "user_consents": own(t.user_consents).dropDuplicates(["user_id", "kind", "version"]),
        "resumes": own(t.resumes).dropDuplicates(["resume_id"]),
    }
    out = None
    for name, rows in tables.items():
        columns = [c for c in rows.columns if c != "_account"]
        account = "_account" if "_account" in rows.columns else "user_id"
        part = rows.select(F.col(account).alias("user_id"), F.lit(name).alias("table_name"), F.to_json(F.struct(*columns)).alias("record"))
        out = part if out is None else out.union(part)
    return out


def write_exports(records: DataFrame, path: str) -> None:
    """One file per account, in a folder named after it: a JSON object a line, with the table and the record.

    All records of an account lie in one range and so in one task, which writes them as they come, in order of the tables.
    """
    line = F.concat(F.lit('{"table":"'), "table_name", F.lit('","record":'), "record", F.lit("}"))
    (records.repartitionByRange("user_id").sortWithinPartitions("user_id", "table_name", "record")
     .select("user_id", line.alias("value")).write.partitionBy("user_id").text(path))


def personal_data_export(spark: SparkSession, root: str) -> DataFrame:
    """How many records of each table every account has."""
    return account_records(Tables(spark, root)).groupBy("user_id", "table_name").agg(F.count("*").alias("records"))


# Reference SQL (DuckDB).
PERSONAL_DATA_EXPORT_SQL = """
WITH u AS (SELECT user_id, max_by(coalesce(signup_vid, ''), snapshot) AS vid FROM users WHERE user_id NOT IN (SELECT user_id FROM deleted_users) GROUP BY user_id),
a AS (SELECT attempt_id, max_by(user_id, extracted_at) AS user_id FROM attempts GROUP BY attempt_id)
SELECT user_id, table_name, count(*)::BIGINT AS records FROM (
  SELECT user_id, 'users' AS table_name FROM u
  UNION ALL SELECT user_id, 'attempts' FROM a
  UNION ALL SELECT user_id, 'attempt_words' FROM (SELECT DISTINCT attempt_id, seq FROM attempt_words) JOIN a USING (attempt_id)
  UNION ALL SELECT user_id, 'answers' FROM answers JOIN a USING (attempt_id)
  UNION ALL SELECT user_id, 'visits' FROM (SELECT pv, max_by(vid, extracted_at) AS vid FROM visits GROUP BY pv) JOIN u USING (vid)
  UNION ALL SELECT user_id, 'review_items' FROM (SELECT DISTINCT user_id, word FROM review_items)
  UNION ALL SELECT user_id, 'interview_sessions' FROM interview_sessions
  UNION ALL SELECT user_id, 'billing_events' FROM (SELECT DISTINCT user_id, provider_ref, status FROM billing_events)
  UNION ALL SELECT user_id, 'user_consents' FROM user_consents
  UNION ALL SELECT user_id, 'resumes' FROM resumes)
WHERE user_id IN (SELECT user_id FROM u) GROUP BY user_id, table_name
"""
