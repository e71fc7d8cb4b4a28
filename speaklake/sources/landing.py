"""Landing and operational sources: partitioned landing folders, day-window extracts from the
operational database over JDBC, text exports, and layer consistency checks.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.functions.columns import local_day_start, to_date, ts_lit


def read_landing(spark: SparkSession, landing_root: str, table: str, schema: str | None = None) -> DataFrame:
    """All partitions of a landed table (`<table>/dt=…/` or `<table>/snapshot=…/`), unioned by name.

    Files written on different days may differ by added columns, so schemas are merged; the
    partition column is inferred from the folder names and prunes by filters on it.
    """
    path = f"{landing_root.rstrip('/')}/{table}"
    reader = spark.read.option("mergeSchema", "true").option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def local_day_window(ts: Column, first: date | str, last: date | str) -> Column:
    """Rows whose local (UTC-3) day lies in [first, last], as a range on the raw timestamp so that
    it pushes down to Parquet and JDBC sources."""
    lo = local_day_start(to_date(first))
    hi = local_day_start(to_date(last) + timedelta(days=1))
    return (ts >= ts_lit(lo)) & (ts < ts_lit(hi))


def extract_days(first: date | str, last: date | str) -> list[date]:
    d, out = to_date(first), []
    while d <= to_date(last):
        out.append(d)
        d += timedelta(days=1)
    return out


def jdbc_day_predicates(ts_column: str, days: Iterable[date]) -> list[str]:
    """One WHERE predicate per local day: Spark reads each day in its own partition."""
    preds = []
    for d in days:
        lo = local_day_start(d).strftime("%Y-%m-%d %H:%M:%S+00")
        hi = local_day_start(d + timedelta(days=1)).strftime("%Y-%m-%d %H:%M:%S+00")
        preds.append(f"{ts_column} >= '{lo}' AND {ts_column} < '{hi}'")
    return preds


def jdbc_extract(spark: SparkSession, url: str, query: str, ts_column: str, first: date | str, last: date | str,
                 properties: dict | None = None) -> DataFrame:
    """Read a window of local days from the operational database, one partition per day.

    `query` is a sub-select over the source table; each partition runs it with one day's range.
    A consistent snapshot across partitions needs a read replica or one partition per table.
    """
    props = {"fetchsize": "10000", **(properties or {})}
    return spark.read.jdbc(url, f"({query}) AS t", predicates=jdbc_day_predicates(ts_column, extract_days(first, last)),
                           properties=props)


def read_text_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """CSV export with a header, every column read as text (counts are parsed tolerantly later)."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).option("header", "true").csv(path)


def count_reconcile(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per table, rows in two copies of a layer (table_name, rows each) and whether they agree."""
    l = left.select("table_name", F.col("rows").alias("rows_left"))
    r = right.select("table_name", F.col("rows").alias("rows_right"))
    j = l.join(r, "table_name", "full")
    return j.withColumn("equal", F.coalesce(F.col("rows_left") == F.col("rows_right"), F.lit(False)))


def missing_tables(spark: SparkSession, root: str, names: Iterable[str]) -> list[str]:
    """Tables among `names` that cannot be read below `root` (checked before a build starts)."""
    from pyspark.errors import AnalysisException

    from speaklake.sources.tables import read_table

    missing = []
    for n in names:
        try:
            read_table(spark, root, n).schema
        except AnalysisException:
            missing.append(n)
    return missing


def require_tables(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    gone = missing_tables(spark, root, names)
    if gone:
        raise FileNotFoundError(f"missing tables below {root}: {', '.join(gone)}")


def merge_delete(target: DataFrame | None, keys: DataFrame, on: list[str]) -> DataFrame | None:
    """Target without the rows whose key is in `keys`; nothing to do when the target does not exist."""
    if target is None:
        return None
    return target.join(keys.select(*on).distinct(), on, "left_anti")
