"""DuckDB SQL fragments stating the current-row views independently of the Spark code.

The report modules compose them into reference SQL that tests run over the same Parquet
tables, registered as views under their table names.
"""

# Local (UTC-3) date of a timestamp column in DuckDB.
LOCAL = "AT TIME ZONE 'Etc/GMT+3'"

CURRENT_ATTEMPTS = """cur_attempts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY extracted_at DESC) AS rn FROM attempts)
  WHERE rn = 1)"""

SILVER_ATTEMPTS = CURRENT_ATTEMPTS + f""",
silver_attempts AS (
  SELECT *, (created_at {LOCAL})::DATE AS attempt_date FROM cur_attempts
  WHERE user_id NOT IN (SELECT user_id FROM deleted_users)
    AND level BETWEEN 1 AND 5 AND main_score BETWEEN 0 AND 100)"""

CURRENT_USERS = """cur_users AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY snapshot DESC) AS rn FROM users)
  WHERE rn = 1 AND user_id NOT IN (SELECT user_id FROM deleted_users))"""

CURRENT_WORDS = """cur_words AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY attempt_id, seq ORDER BY extracted_at DESC) AS rn FROM attempt_words)
  WHERE rn = 1)"""

LIVE_ATTEMPTS = CURRENT_ATTEMPTS + f""",
live_attempts AS (
  SELECT *, (created_at {LOCAL})::DATE AS day FROM cur_attempts
  WHERE user_id NOT IN (SELECT user_id FROM deleted_users)
    AND created_at <= TIMESTAMPTZ '2026-10-01 03:00:00+00')"""
