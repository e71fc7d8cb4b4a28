"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(rows: DataFrame, group: str, order: str, value: str, out: str, *ties: str) -> DataFrame:
    """Add to each row the sum of `value` over the rows of its group that come before it.

    `order` is a hash: a long spread over its whole range, with `ties` to settle equal ones. Each group is cut
    into 4096 ranges of the hash, so no task sorts a whole group; a small table of range sums gives each range its
    start. `group` must not be null.
    """
    ranged = rows.withColumn("_range", F.shiftright(F.col(order), 52))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
              .select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_range").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(starts, [group, "_range"])
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("_range", "_start"))
