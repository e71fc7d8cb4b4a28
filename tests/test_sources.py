import datetime as dt
import tempfile

from pyspark.sql import functions as F

from speaklake.sources.landing import (
    count_reconcile, jdbc_day_predicates, local_day_window, merge_delete, missing_tables, read_landing,
)
from speaklake.plans.quality import build_table_counts


def test_local_day_window_and_predicates(spark):
    # Made-up instants around the local midnight (03:00 UTC).
    rows = [(dt.datetime(2026, 9, 29, 2, 59, tzinfo=dt.timezone.utc),), (dt.datetime(2026, 9, 29, 3, 0, tzinfo=dt.timezone.utc),),
            (dt.datetime(2026, 10, 1, 2, 59, tzinfo=dt.timezone.utc),), (dt.datetime(2026, 10, 1, 3, 0, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    assert df.where(local_day_window(F.col("ts"), "2026-09-29", "2026-09-30")).count() == 2
    p = jdbc_day_predicates("created_at", [dt.date(2026, 9, 29)])
    assert p == ["created_at >= '2026-09-29 03:00:00+00' AND created_at < '2026-09-30 03:00:00+00'"]


def test_landing_partitions_union_by_name(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1,)], "a int").write.parquet(f"{root}/t/dt=2026-09-29")
    spark.createDataFrame([(2, "x")], "a int, b string").write.parquet(f"{root}/t/dt=2026-09-30")
    df = read_landing(spark, root, "t")
    assert sorted(df.columns) == ["a", "b", "dt"]
    assert df.where(F.col("dt") == F.lit(dt.date(2026, 9, 30))).select("b").first()[0] == "x"


def test_counts_reconcile_and_missing(spark, root):
    a = build_table_counts(spark, root)
    rec = count_reconcile(a, a).collect()
    assert all(r.equal for r in rec) and len(rec) == 7
    assert missing_tables(spark, root, ["attempts", "attempt_phonemes"]) == ["attempt_phonemes"]
    assert merge_delete(None, a, ["table_name"]) is None
    assert merge_delete(a, a.where("table_name = 'users'"), ["table_name"]).count() == 6
