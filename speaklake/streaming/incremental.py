"""Exactly-once incremental results from a stream with `foreachBatch`.

Each micro-batch is appended to a log folder named by its batch id (overwritten when Spark
replays the batch after a failure, so nothing is counted twice), then the result rows of the
keys the batch touched are recomputed from the log and written under the same batch id. The
current result is, per key, the rows of the newest batch that touched it. State lives under the
shared checkpoint folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speaklake.session import checkpoint_dir


def state_root(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job over one source below the session's checkpoint folder."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/speaklake/{job}/{tag}"


def run_incremental(stream: DataFrame, base: str, keys: list[str],
                    recompute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run `stream` to the end of its input (availableNow) and return the current result.

    recompute(history) gets every logged row of the touched keys and returns result rows that
    carry the key columns.
    """
    spark = stream.sparkSession
    log, out, touched = f"{base}/log", f"{base}/out", f"{base}/touched"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
        ks = spark.read.parquet(f"{log}/batch_id={batch_id}").select(*keys).distinct()
        ks.write.mode("overwrite").parquet(f"{touched}/batch_id={batch_id}")
        # All new rows belong to touched keys; only earlier ones are looked up.
        logged, new = spark.read.parquet(log), F.col("batch_id") == batch_id
        history = logged.where(new).unionByName(logged.where(~new).join(ks, keys, "left_semi").select(*logged.columns))
        recompute(history.drop("batch_id")).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    q = (stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return current_result(spark, base, keys)


def current_result(spark: SparkSession, base: str, keys: list[str]) -> DataFrame:
    """Per key, the result rows written by the newest batch that touched it."""
    if not os.path.exists(base.replace("file:", "") + "/out") and base.startswith("/"):
        raise RuntimeError("no batch has run yet")
    newest = spark.read.parquet(f"{base}/touched").groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    rows = spark.read.parquet(f"{base}/out")
    return rows.join(newest, [*keys, "batch_id"]).drop("batch_id")


def newest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
