"""Streaming jobs give the batch results of their twins over the same tables, also when rerun."""

import datetime as dt
import tempfile
from collections import deque

import pytest
from pyspark.sql import functions as F

from speaklake.operators import beacons as operators
from speaklake.operators.beacons import admission, by_busy_hours, gap_sessions, trailing_counts, valid_beacons
from speaklake.plans import beacons as B
from speaklake.sources.tables import SCHEMAS, Tables, table_path
from speaklake.streaming import jobs
from speaklake.streaming.incremental import state_root
from speaklake.streaming.visitors import admit, current_sessions, session_slots


@pytest.fixture(scope="module")
def stream_spark(spark):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return spark


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_page_views_equal_batch_fold(stream_spark, root):
    cols = ["pv", "vid", "created_at", "updated_at", "dur_s", "max_scroll", "clicked_cta", "utm_source", "device"]
    got = rows(jobs.stream_visit_upsert(stream_spark, root), cols)
    want = rows(B.build_visit_beacon_upsert(Tables(stream_spark, root).beacons), cols)
    assert got == want
    assert rows(jobs.stream_visit_upsert(stream_spark, root), cols) == want


def test_stream_sessions_and_admission_equal_batch(stream_spark, root):
    t = Tables(stream_spark, root)
    cols = ["vid", "session_start", "session_end", "beacons", "pageviews"]
    assert rows(jobs.stream_sessions(stream_spark, root), cols) == rows(gap_sessions(valid_beacons(t.beacons)), cols)
    cols = ["vid", "accepted", "refused"]
    assert rows(jobs.stream_rate_limit(stream_spark, root), cols) == rows(B.build_admission_totals(t.beacons), cols)


def test_stream_online_windows_within_tolerance(stream_spark, root):
    t = Tables(stream_spark, root)
    exact = (valid_beacons(t.beacons).groupBy(F.window("received_at", "5 minutes", "1 minute").alias("w"))
             .agg(F.countDistinct("vid").alias("n")).select(F.col("w.start").alias("s"), F.col("w.end").alias("e"), "n"))
    want = {(r.s, r.e): r.n for r in exact.collect()}
    got = {(r.window_start, r.window_end): r.visitors for r in jobs.stream_online_now(stream_spark, root).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= (1 if n <= 20 else 0.1 * n), (k, got[k], n)


def test_streams_read_tables_stored_in_parts(stream_spark, root, tmp_path):
    t = Tables(stream_spark, root)
    t.beacons.repartition(3).write.parquet(f"{tmp_path}/beacons.parquet")
    cols = ["vid", "session_start", "session_end", "beacons", "pageviews"]
    assert rows(jobs.stream_sessions(stream_spark, str(tmp_path)), cols) == rows(gap_sessions(valid_beacons(t.beacons)), cols)


def test_stream_online_windows_count_beacons_of_any_lateness(stream_spark, root, tmp_path):
    beacons = Tables(stream_spark, root).beacons
    middle = beacons.selectExpr("percentile_approx(unix_micros(received_at), 0.5) as m").first()["m"]
    newer = f"unix_micros(received_at) >= {middle}"
    wanted = jobs.stream_online_now(stream_spark, root).collect()
    # The older half of the beacons lands after the newer one has been counted.
    beacons.where(newer).coalesce(1).write.parquet(f"{tmp_path}/beacons.parquet")
    assert 0 < jobs.stream_online_now(stream_spark, str(tmp_path)).count() < len(wanted)
    beacons.where(f"not {newer}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/beacons.parquet")
    got = {r["window_start"]: r["visitors"] for r in jobs.stream_online_now(stream_spark, str(tmp_path)).collect()}
    assert set(got) == {r["window_start"] for r in wanted}
    assert all(abs(got[r["window_start"]] - r["visitors"]) <= max(1, 0.05 * r["visitors"]) for r in wanted)


def test_late_beacons_and_restarts(stream_spark, root, tmp_path):
    # The beacons land in four parts by time, but a fifth of them two days late. Each run goes on where the last one stopped.
    beacons = Tables(stream_spark, root).beacons
    first = beacons.selectExpr("min(received_at) as t").first()["t"]
    delay = F.when(F.abs(F.hash("pv", "dur")) % 5 == 0, F.expr("interval 46 hours")).otherwise(F.expr("interval 0 hours"))
    part = F.least(F.floor(F.datediff(F.col("received_at") + delay, F.lit(first)) / 4), F.lit(3))
    beacons = beacons.withColumn("part", part).persist()
    sessions, totals = ["vid", "session_start", "session_end", "beacons", "pageviews"], ["vid", "accepted", "refused"]
    for i in range(4):
        beacons.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(f"{tmp_path}/beacons.parquet")
        landed = beacons.where(F.col("part") <= i).drop("part")
        assert rows(jobs.stream_sessions(stream_spark, str(tmp_path)), sessions) == rows(gap_sessions(valid_beacons(landed)), sessions)
        assert rows(jobs.stream_rate_limit(stream_spark, str(tmp_path)), totals) == rows(B.build_admission_totals(landed), totals)


def test_sessions_follow_from_slots_without_python(spark):
    # Made-up beacons of one visitor, in seconds: a session goes on after exactly 30 idle minutes, and ends after a second more.
    beacons = spark.createDataFrame([("v", p, dt.datetime.fromtimestamp(1_699_999_200 + t, dt.timezone.utc)) for p, t in
                                     (("a", 10), ("a", 1700), ("b", 3500), ("b", 5301), ("b", 5302), ("a", 5303))], "vid string, pv string, received_at timestamp")
    sessions = current_sessions(session_slots(beacons))
    assert "InPandas" not in sessions._jdf.queryExecution().toString()
    assert sorted((int(r["session_start"].timestamp()) - 1_699_999_200, int(r["session_end"].timestamp()) - 1_699_999_200, r["beacons"], r["pageviews"])
                  for r in sessions.collect()) == [(10, 5300, 3, 2), (5301, 7103, 3, 2)]


def test_admission_state_of_one_visitor():
    # Hits made up for the test: with two allowed an hour, refused ones don't count.
    minute = 60_000_000
    accepted = deque()
    assert admit([(0, 1), (10 * minute, 3), (59 * minute, 1)], accepted, limit=2) == (2, 3)
    assert admit([(60 * minute, 1), (65 * minute, 1), (70 * minute, 5)], accepted, limit=2) == (2, 5)


def test_corrected_attempts_raise_no_alert(stream_spark, tmp_path):
    # Made up for the test: an attempt of 97 minutes turns out to have been scored by the browser.
    hour = [dt.datetime(2026, 9, 1, h, tzinfo=dt.timezone.utc) for h in range(3)]
    rows = {"attempts": [{"attempt_id": 1, "user_id": u, "created_at": hour[0], "engine": e, "audio_ms": 97 * 60_000, "extracted_at": hour[n]}
                         for u, e, n in (("a", "azure", 1), ("a", "browser", 2))] + [
                        {"attempt_id": 2, "user_id": "b", "created_at": hour[0], "engine": "azure", "audio_ms": 97 * 60_000, "extracted_at": hour[1]}],
            "users": [{"user_id": u, "snapshot": dt.date(2026, 9, 1), "plan": "trial"} for u in "ab"], "deleted_users": []}
    for name, table in rows.items():
        stream_spark.createDataFrame(table, SCHEMAS[name]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [(r["user_id"], r["alert_at"].astimezone(dt.timezone.utc)) for r in jobs.stream_quota_alerts(stream_spark, str(tmp_path)).collect()] == [("b", hour[0])]


def test_equal_beacons_are_refused_one_by_one(spark):
    # Made up for the test: four beacons that only differ in their campaign.
    at = dt.datetime(2026, 9, 20, tzinfo=dt.timezone.utc)
    beacons = spark.createDataFrame([(at, "p", "v", 1, 1, c) for c in "abcd"], "received_at timestamp, pv string, vid string, dur int, sc int, uc string")
    assert admission(beacons, 1).selectExpr("sum(accepted)").first()[0] == 1


def test_many_hits_of_one_visitor(spark):
    """Made-up hits, one a second for three hours: counts come from running sums, and admission holds no visitor whole."""
    hits = spark.range(10800).select(F.lit("v").alias("vid"), F.timestamp_seconds(F.col("id") + 1_700_000_000).alias("received_at"),
                                     F.lit("p").alias("pv"), F.lit(1).alias("dur"), F.lit(1).alias("sc"))
    counts = trailing_counts(hits, "vid", "received_at", 3600)
    assert "unboundedpreceding" in counts._jdf.queryExecution().toString().lower()
    assert [r.n for r in counts.orderBy("received_at").collect()] == [min(i + 1, 3600) for i in range(10800)]
    admitted = admission(hits)
    assert "FlatMapGroupsInPandas" not in admitted._jdf.queryExecution().toString()
    assert [r.accepted for r in admitted.orderBy("received_at").collect()] == [int(i % 3600 < 400) for i in range(10800)]


def test_only_busy_hours_are_replayed(spark):
    # Made-up hits, in minutes, with two allowed an hour. "b" has three in two hours of the clock, but never within 60 minutes.
    hits = {"a": [50, 55, 65, 111, 300, 301], "b": [50, 55, 115, 120], "c": [0]}
    table = spark.createDataFrame([(v, dt.datetime.fromtimestamp(1_699_999_200 + 60 * m, dt.timezone.utc), "p", 1, 1) for v, times in hits.items() for m in times],
                                  "vid string, received_at timestamp, pv string, dur int, sc int")
    quiet, busy = by_busy_hours(table, 2)
    assert sorted(r["vid"] for r in quiet.collect()) == ["a", "a", "b", "c"] and busy.count() == 7
    refused = [(r["vid"], (int(r["received_at"].timestamp()) - 1_699_999_200) // 60) for r in admission(table, 2).where("accepted = 0").collect()]
    assert refused == [("a", 65)]


def test_beacons_are_told_apart_where_they_are_read(spark, monkeypatch):
    # Made-up hits in one minute, with two allowed an hour; one has no time and one no visitor.
    minute = dt.datetime.fromtimestamp(1_699_999_200, dt.timezone.utc)
    table = spark.createDataFrame([("a", minute), ("a", minute), ("a", minute), ("b", minute), ("b", None), (None, minute)], "vid string, received_at timestamp")
    few = by_busy_hours(table, 2)
    assert all("Exchange hashpartitioning" not in part._jdf.queryExecution().executedPlan().toString() for part in few)
    monkeypatch.setattr(operators, "FEW_HOURS", 0)
    many = by_busy_hours(table, 2)
    assert [sorted(str(r.vid) for r in part.collect()) for part in few] == [sorted(str(r.vid) for r in part.collect()) for part in many] == [["None", "b", "b"], ["a"] * 3]


def test_page_view_stream_reads_a_landing_of_many_files_at_once(stream_spark, root, tmp_path):
    Tables(stream_spark, root).beacons.limit(650).repartition(65).write.parquet(f"{tmp_path}/beacons.parquet")
    jobs.stream_visit_upsert(stream_spark, str(tmp_path))
    log = stream_spark.read.parquet(f"{state_root(stream_spark, 'visit_upsert', table_path(str(tmp_path), 'beacons'))}/log")
    assert log.select("batch_id").distinct().count() == 1
