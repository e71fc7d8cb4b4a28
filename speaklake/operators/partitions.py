"""Parquet tables that are kept up to date by replacing whole partitions.

A merge or an erasure rewrites only the partitions that hold rows it changes. Spark moves the new files of a partition into
place when all of them are written, so a job that fails leaves the table as it was.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from speaklake.operators.current import latest_per_key


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def replace_partitions(rows: DataFrame, path: str, part: str, touched: list | None = None) -> None:
    """Write `rows` in place of the partitions they belong to. Those of `touched` without rows become empty.

    The rows of a partition are brought together first, or every task would leave a small file in each partition. Large
    partitions still take several tasks.
    """
    written = Observation()
    (rows.hint("rebalance", part).observe(written, F.collect_set(part).alias("parts")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path))
    for value in set(touched or ()) - set(written.get["parts"]):
        rows.sparkSession.createDataFrame([], rows.drop(part).schema).write.mode("overwrite").parquet(f"{path}/{part}={value}")


def merge_newest(path: str, new: DataFrame, keys: list[str], newest: Column, part: str, fit: Column | None = None) -> list:
    """Merge `new` into the table at `path`, so that it holds the newest row of each key, if that row is `fit`.

    Returns the partitions it has rewritten: those of the new rows and those where their keys were before.
    """
    old = stored(new.sparkSession, path)
    rows, places = new, new.select(part)
    if old is not None:
        places = places.union(old.join(new.select(*keys).distinct(), keys, "left_semi").select(part))
    touched = [r[0] for r in places.distinct().collect()]
    if old is not None:
        rows = old.where(F.col(part).isin(touched)).unionByName(new)
    rows = latest_per_key(rows, keys, [newest.desc()])
    replace_partitions(rows if fit is None else rows.where(fit), path, part, touched)
    return touched


def remove_rows(spark: SparkSession, path: str, part: str, doomed: DataFrame, on: str) -> None:
    """Remove the rows whose value of `on` is in `doomed`, from the partitions that hold any."""
    rows = stored(spark, path)
    if rows is None:
        return
    touched = [r[0] for r in rows.join(doomed, on, "left_semi").select(part).distinct().collect()]
    if touched:
        replace_partitions(rows.where(F.col(part).isin(touched)).join(doomed, on, "left_anti"), path, part, touched)
