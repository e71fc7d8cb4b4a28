"""Account history: which plan, tier and level an account had on any day, from dated snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speaklake.operators.current import drop_erased, erased_ids
from speaklake.operators.materialize import keep
from speaklake.operators.partitions import remove_rows, replace_partitions, stored
from speaklake.sources.tables import Tables

TRACKED = ("plan", "tier", "level")
OPEN = "open"  # partition of versions that are still valid


def build_account_history(users: DataFrame, deleted: DataFrame) -> DataFrame:
    """One row per unbroken run of snapshots in which an account is present with the same plan, tier and level."""
    dates = users.select("snapshot").distinct()
    order = Window.orderBy("snapshot")  # a row per snapshot date
    dates = dates.select("snapshot", F.row_number().over(order).alias("_at"), F.lead("snapshot").over(order).alias("_next"))
    rows = drop_erased(users.select("user_id", "snapshot", *TRACKED), deleted).dropDuplicates(["user_id", "snapshot"]).join(F.broadcast(dates), "snapshot")
    by_date = Window.partitionBy("user_id").orderBy("snapshot")
    same = F.lag("_at").over(by_date) == F.col("_at") - 1
    for c in TRACKED:
        same = same & F.lag(c).over(by_date).eqNullSafe(F.col(c))
    rows = rows.withColumn("_new", (~F.coalesce(same, F.lit(False))).cast("int"))
    rows = rows.withColumn("version", F.sum("_new").over(by_date).cast("int"))
    return (rows.groupBy("user_id", "version", *TRACKED).agg(F.min("snapshot").alias("valid_from"), F.max_by("_next", "snapshot").alias("valid_to"))
            .select("user_id", "version", *TRACKED, "valid_from", "valid_to"))


def add_snapshot(snapshot: DataFrame, day: date, deleted: DataFrame, path: str) -> None:
    """Bring the history table at `path` up to date with the accounts of a new snapshot.

    The table is partitioned by the date on which versions ended. A snapshot replaces the open versions and adds one
    partition with those it ends; what ended earlier is only read for the version numbers of accounts that return. Erased
    accounts leave all partitions. Adding the latest snapshot again changes nothing.
    """
    spark = snapshot.sparkSession
    now = drop_erased(snapshot.select("user_id", *TRACKED), deleted).dropDuplicates(["user_id"])
    old = stored(spark, path)
    if old is None:
        first = now.withColumns({"version": F.lit(1), "valid_from": F.lit(day), "ended": F.lit(OPEN)})
        return replace_partitions(first, path, "ended")
    ended_now = old.where(F.col("ended") == str(day)).drop("ended")
    before = old.where((F.col("ended") == OPEN) & (F.col("valid_from") < F.lit(day))).drop("ended").union(ended_now)  # as it was before this day
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"n.{c}"))
    both = before.alias("b").join(now.alias("n"), "user_id", "full")
    stays = F.col("b.version").isNotNull() & F.col("n.user_id").isNotNull() & same
    kept = both.where(stays).select("user_id", *[f"b.{c}" for c in (*TRACKED, "version", "valid_from")])
    ended = both.where(F.col("b.version").isNotNull() & ~stays).select("user_id", *[f"b.{c}" for c in (*TRACKED, "version", "valid_from")])
    new = both.where(F.col("n.user_id").isNotNull() & ~stays).select("user_id", *[f"n.{c}" for c in TRACKED])
    past = old.where(F.col("valid_from") < F.lit(day)).groupBy("user_id").agg(F.max("version").alias("last"))
    new = (new.join(past, "user_id", "left").withColumns({"version": F.coalesce(F.col("last") + 1, F.lit(1)), "valid_from": F.lit(day)}).drop("last"))
    rows = keep(kept.union(new).withColumn("ended", F.lit(OPEN)).union(ended.withColumn("ended", F.lit(str(day)))))
    replace_partitions(rows, path, "ended", [OPEN, *([str(day)] if not ended_now.isEmpty() else [])])
    remove_rows(spark, path, "ended", erased_ids(deleted), "user_id")


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every account with the dates between which they were valid."""
    t = Tables(spark, root)
    return build_account_history(t.users, t.deleted_users)


# Reference SQL (DuckDB).
ACCOUNT_HISTORY_SQL = """
WITH d AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS place, lead(snapshot) OVER (ORDER BY snapshot) AS next
           FROM (SELECT DISTINCT snapshot FROM users)),
u AS (SELECT DISTINCT user_id, snapshot, place, next, plan, tier, level FROM users JOIN d USING (snapshot)
      WHERE user_id NOT IN (SELECT user_id FROM deleted_users)),
g AS (SELECT *, place - row_number() OVER (PARTITION BY user_id, plan, tier, level ORDER BY place) AS run FROM u),
v AS (SELECT user_id, plan, tier, level, min(snapshot) AS valid_from, max_by(coalesce(next, DATE '9999-01-01'), place) AS valid_to
      FROM g GROUP BY user_id, plan, tier, level, run)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY valid_from)::INT AS version, plan, tier, level, valid_from,
       nullif(valid_to, DATE '9999-01-01') AS valid_to FROM v
"""
