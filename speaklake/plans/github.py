"""Code-repository traffic from the daily exports (all columns arrive as text).

Each export repeats the last 14 days, so the row of the latest fetch wins per (repo, day).
Counts parse tolerantly (anything that is not an integer after trimming counts as 0) and rows
whose day is not an ISO date are ignored.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.functions.columns import to_date
from speaklake.operators.current import latest_per_key
from speaklake.sources.tables import Tables

DEFAULT_TODAY = date(2026, 9, 30)
DEFAULT_DAYS = 7


def tolerant_int(c: Column) -> Column:
    """Integer after trimming blanks; anything else (empty, 'n/a', '1,234') is 0."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]{1,18}$"), t.cast("long")).otherwise(F.lit(0).cast("long"))


def parsed_traffic(repo_traffic: DataFrame, today: date) -> DataFrame:
    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    r = repo_traffic.where(F.col("day").rlike(iso) & F.col("fetched_on").rlike(iso)).select(
        "repo", F.col("fetched_on").try_cast("date").alias("fetched"), F.col("day").try_cast("date").alias("day"),
        *[tolerant_int(F.col(c)).alias(c) for c in ("views", "uniques", "clones", "stars", "forks")])
    return r.where(F.col("day").isNotNull() & F.col("fetched").isNotNull() & (F.col("fetched") <= F.lit(today)))


def _window(today, days):
    today = to_date(today)
    return today, today - timedelta(days=days - 1)


def build_github_repo_totals(repo_traffic: DataFrame, today: date | str = DEFAULT_TODAY, days: int = DEFAULT_DAYS) -> DataFrame:
    today, first = _window(today, days)
    rows = parsed_traffic(repo_traffic, today)
    daily = latest_per_key(rows, ["repo", "day"], [F.col("fetched").desc()])
    in_win = F.col("day").between(F.lit(first), F.lit(today))
    sums = daily.groupBy("repo").agg(*[F.sum(F.when(in_win, F.col(c)).otherwise(0)).cast("long").alias(c)
                                       for c in ("views", "uniques", "clones")])
    # Stars and forks of each fetch: its row with the latest day.
    fetch = rows.groupBy("repo", "fetched").agg(F.max_by(F.struct("stars", "forks"), "day").alias("_sf"))
    before = F.col("fetched") < F.lit(first)
    per_repo = fetch.groupBy("repo").agg(
        F.max_by("_sf", "fetched").alias("_last"), F.max("fetched").alias("_lf"),
        F.max_by(F.when(before, F.col("_sf")), F.when(before, F.col("fetched"))).alias("_b1"),
        F.max(F.when(before, F.col("fetched"))).alias("_bf1"),
        F.min_by("_sf", "fetched").alias("_b2"), F.min("fetched").alias("_bf2"))
    base = F.coalesce("_b1", "_b2")
    base_f = F.coalesce("_bf1", "_bf2")
    return (per_repo.join(sums, "repo", "left")
            .select("repo", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("views", "uniques", "clones")],
                    F.col("_last.stars").alias("stars"), F.col("_last.forks").alias("forks"),
                    F.when(base_f != F.col("_lf"), F.col("_last.stars") - base.getField("stars")).alias("stars_delta")))


def build_github_by_day(repo_traffic: DataFrame, today: date | str = DEFAULT_TODAY, days: int = DEFAULT_DAYS) -> DataFrame:
    today, first = _window(today, days)
    rows = parsed_traffic(repo_traffic, today).where(F.col("day").between(F.lit(first), F.lit(today)))
    daily = latest_per_key(rows, ["repo", "day"], [F.col("fetched").desc()])
    g = daily.groupBy("day").agg(F.sum("views").alias("views"), F.sum("uniques").alias("uniques"))
    spine = repo_traffic.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(today))).alias("day"))
    return spine.join(g, "day", "left").select("day", F.coalesce("views", F.lit(0)).cast("long").alias("views"),
                                               F.coalesce("uniques", F.lit(0)).cast("long").alias("uniques"))


def github_repo_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: window views, uniques, clones, latest stars and forks, star change."""
    return build_github_repo_totals(Tables(spark, root).repo_traffic)


def github_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily views and unique visitors over all repositories, zero-filled."""
    return build_github_by_day(Tables(spark, root).repo_traffic)

# Reference SQL (DuckDB) for the daily series (today 2026-09-30, 7 days).
GITHUB_BY_DAY_SQL = """
WITH r AS (
  SELECT repo, TRY_CAST(fetched_on AS DATE) AS fetched, TRY_CAST(day AS DATE) AS day,
         CASE WHEN regexp_full_match(trim(views), '[+-]?[0-9]{1,18}') THEN trim(views)::BIGINT ELSE 0 END AS views,
         CASE WHEN regexp_full_match(trim(uniques), '[+-]?[0-9]{1,18}') THEN trim(uniques)::BIGINT ELSE 0 END AS uniques
  FROM repo_traffic WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
l AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY repo, day ORDER BY fetched DESC) AS rn FROM r
        WHERE fetched <= DATE '2026-09-30' AND day BETWEEN DATE '2026-09-24' AND DATE '2026-09-30') WHERE rn = 1),
d AS (SELECT unnest(generate_series(DATE '2026-09-24', DATE '2026-09-30', INTERVAL 1 DAY))::DATE AS day)
SELECT d.day, coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(uniques), 0)::BIGINT AS uniques
FROM d LEFT JOIN l USING (day) GROUP BY d.day
"""

GITHUB_REPO_TOTALS_SQL = """
WITH r AS (
  SELECT repo, TRY_CAST(fetched_on AS DATE) AS fetched, TRY_CAST(day AS DATE) AS day,
         CASE WHEN regexp_full_match(trim(views), '[+-]?[0-9]{1,18}') THEN trim(views)::BIGINT ELSE 0 END AS views,
         CASE WHEN regexp_full_match(trim(uniques), '[+-]?[0-9]{1,18}') THEN trim(uniques)::BIGINT ELSE 0 END AS uniques,
         CASE WHEN regexp_full_match(trim(clones), '[+-]?[0-9]{1,18}') THEN trim(clones)::BIGINT ELSE 0 END AS clones,
         CASE WHEN regexp_full_match(trim(stars), '[+-]?[0-9]{1,18}') THEN trim(stars)::BIGINT ELSE 0 END AS stars,
         CASE WHEN regexp_full_match(trim(forks), '[+-]?[0-9]{1,18}') THEN trim(forks)::BIGINT ELSE 0 END AS forks
  FROM repo_traffic WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
u AS (SELECT * FROM r WHERE fetched <= DATE '2026-09-30'),
l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY repo, day ORDER BY fetched DESC) AS rn FROM u) WHERE rn = 1),
s AS (SELECT repo, sum(views) FILTER (WHERE day BETWEEN DATE '2026-09-24' AND DATE '2026-09-30') AS views,
             sum(uniques) FILTER (WHERE day BETWEEN DATE '2026-09-24' AND DATE '2026-09-30') AS uniques,
             sum(clones) FILTER (WHERE day BETWEEN DATE '2026-09-24' AND DATE '2026-09-30') AS clones FROM l GROUP BY repo),
f AS (SELECT repo, fetched, arg_max(stars, day) AS stars, arg_max(forks, day) AS forks FROM u GROUP BY repo, fetched),
p AS (SELECT repo, max(fetched) AS lf, arg_max(stars, fetched) AS ls, arg_max(forks, fetched) AS lfk,
             coalesce(max(fetched) FILTER (WHERE fetched < DATE '2026-09-24'), min(fetched)) AS bf FROM f GROUP BY repo)
SELECT p.repo, coalesce(s.views, 0)::BIGINT AS views, coalesce(s.uniques, 0)::BIGINT AS uniques,
       coalesce(s.clones, 0)::BIGINT AS clones, ls::BIGINT AS stars, lfk::BIGINT AS forks,
       CASE WHEN bf <> lf THEN ls - (SELECT stars FROM f WHERE f.repo = p.repo AND f.fetched = p.bf) END::BIGINT AS stars_delta
FROM p LEFT JOIN s USING (repo)
"""
