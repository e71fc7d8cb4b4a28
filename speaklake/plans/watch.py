"""Watch the landed tables, so that a silent stop of the pipeline is noticed.

Each day of a table is held against the 14 days before it: its number of records, and the columns that hold values at all.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speaklake.operators.materialize import keep
from speaklake.plans.params import PERIOD_LAST_DAY
from speaklake.sources.tables import Tables

RECORD_KEYS = {"attempts": ["attempt_id"], "attempt_words": ["attempt_id", "seq"], "visits": ["pv"]}
USUAL_DAYS = 14
log = logging.getLogger(__name__)


def watched_days(table: DataFrame, name: str, keys: list[str], last_day: date) -> DataFrame:
    """One row per day from the table's first one to `last_day`, with a verdict on its records and the columns it lost.
    An empty table has no days."""
    columns = sorted(set(table.columns) - {"dt"})
    landed = table.where(F.col("dt") <= F.lit(last_day))
    # A record counts once a day, however often it landed; a column is filled if any landing fills it.
    records = landed.groupBy("dt", *[F.col(k).alias(f"key_{k}") for k in keys]).agg(*[F.max(F.col(c).isNotNull()).alias(c) for c in columns])
    found = records.groupBy(F.col("dt").alias("day")).agg(F.count("*").alias("rows"), *[F.max(c).alias(c) for c in columns])
    days = landed.agg(F.min("dt").alias("first")).where("first is not null").select(F.explode(F.sequence("first", F.lit(last_day))).alias("day"))
    before = Window.partitionBy("table_name").orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    counts = F.array_sort(F.collect_list("rows").over(before))
    middle = (F.element_at("counts", F.floor((F.size("counts") + 1) / 2).cast("int")) + F.element_at("counts", F.floor(F.size("counts") / 2 + 1).cast("int"))) / 2
    lost = [F.when((F.col("rows") > 0) & ~F.col(c) & F.max(c).over(before), F.lit(c)) for c in columns]
    rows = (days.join(found, "day", "left").fillna(0, ["rows"]).withColumn("table_name", F.lit(name))
            .select("table_name", "day", "rows", counts.alias("counts"), F.array_compact(F.array(*lost)).alias("lost_columns"))
            .withColumn("usual", F.when(F.size("counts") > 0, middle)))
    verdict = (F.when(F.col("rows") == 0, "missing").when(F.col("rows") < F.col("usual") / 2, "low")
               .when(F.col("rows") > F.col("usual") * 2, "high").otherwise("ok"))
    return rows.select("table_name", "day", "rows", "usual", verdict.alias("verdict"), "lost_columns")


def alert(days: DataFrame, last_day: date) -> list[str]:
    """Log a warning for each table whose last day has an unusual number of records or lost a column. Returns their names."""
    bad = days.where((F.col("day") == F.lit(last_day)) & ((F.col("verdict") != "ok") | (F.size("lost_columns") > 0))).orderBy("table_name").collect()
    for r in bad:
        log.warning("%s on %s: %s, %d records, usually %s; lost columns: %s", r["table_name"], r["day"], r["verdict"], r["rows"], r["usual"],
                    ", ".join(r["lost_columns"]) or "none")
    return [r["table_name"] for r in bad]


def landing_watch(spark: SparkSession, root: str, last_day: date = PERIOD_LAST_DAY) -> DataFrame:
    """Records per landed table and day against the days before, with warnings about the last day."""
    t = Tables(spark, root)
    days = keep(reduce(DataFrame.union, [watched_days(getattr(t, name), name, keys, last_day) for name, keys in RECORD_KEYS.items()]))
    alert(days, last_day)
    return days
