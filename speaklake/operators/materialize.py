"""Materializing frames that a job reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from speaklake.session import checkpoint_dir


def keep(df: DataFrame) -> DataFrame:
    """Compute `df` once for several later uses, as a reliable checkpoint: it survives the loss of executors.

    The files go to the shared checkpoint folder. Spark removes them once the frame is out of use if
    spark.cleaner.referenceTracking.cleanCheckpoints is on.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()
