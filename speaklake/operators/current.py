"""Current-state views of the landed tables.

Landed tables repeat rows: a daily extract lands the same attempt again on later runs (later
`extracted_at`), and snapshot tables hold one copy of each account per snapshot. These views
pick the one current row per business key. `row_number() == 1` is planned by Spark as a
partial window-group limit before the shuffle, so repeats are dropped map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speaklake.functions.columns import local_date


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under `order` (give descending columns for 'newest')."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt_id: the landing with the latest extracted_at."""
    return latest_per_key(attempts, ["attempt_id"], [F.col("extracted_at").desc()])


def current_words(words: DataFrame) -> DataFrame:
    """One row per (attempt_id, seq): the landing with the latest extracted_at."""
    return latest_per_key(words, ["attempt_id", "seq"], [F.col("extracted_at").desc()])


def current_visits(visits: DataFrame) -> DataFrame:
    """One row per page view pv: the landing with the latest extracted_at."""
    return latest_per_key(visits, ["pv"], [F.col("extracted_at").desc()])


def erased_ids(deleted_users: DataFrame) -> DataFrame:
    """Distinct erased account ids over every deleted_users snapshot."""
    return deleted_users.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def drop_erased(df: DataFrame, deleted_users: DataFrame, col: str = "user_id") -> DataFrame:
    """Remove rows of erased accounts (anti join; Spark broadcasts the id set when it is small)."""
    ids = erased_ids(deleted_users)
    if col != "user_id":
        ids = ids.withColumnRenamed("user_id", col)
    return df.join(ids, on=col, how="left_anti")


def current_users(users: DataFrame, deleted_users: DataFrame | None = None) -> DataFrame:
    """One row per account: its row in its own latest snapshot; erased accounts dropped."""
    cur = latest_per_key(users, ["user_id"], [F.col("snapshot").desc()])
    return drop_erased(cur, deleted_users) if deleted_users is not None else cur


def live_attempts(attempts: DataFrame, deleted_users: DataFrame, as_of=None) -> DataFrame:
    """Current attempts of accounts that are not erased, optionally up to `as_of`, with local day."""
    from speaklake.functions.columns import ts_lit

    if as_of is not None:
        # created_at is the attempt's creation time, equal in every landing: filter before the dedupe.
        attempts = attempts.where(F.col("created_at") <= ts_lit(as_of))
    a = drop_erased(current_attempts(attempts), deleted_users)
    return a.withColumn("day", local_date("created_at"))


def silver_attempts(attempts: DataFrame, deleted_users: DataFrame) -> DataFrame:
    """Attempts as the silver layer holds them for gold models.

    Current row per attempt, erased accounts dropped, level 1-5 and main_score within 0-100,
    plus `attempt_date`, the local date of created_at.
    """
    a = drop_erased(current_attempts(attempts), deleted_users)
    a = a.where(F.col("level").between(1, 5) & F.col("main_score").between(0, 100))
    return a.withColumn("attempt_date", local_date("created_at"))


def owner_ids(users: DataFrame) -> DataFrame:
    """Account ids whose plan is 'owner' in their latest snapshot."""
    return current_users(users).where(F.col("plan") == "owner").select("user_id")
