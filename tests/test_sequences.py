"""Sequential rules checked against plain-Python replays over real and made-up rows."""

import datetime as dt

import pandas as pd
import pytest

from speaklake.operators.beacons import admission, assign_sessions, trailing_counts, valid_beacons
from speaklake.plans import beacons as B
from speaklake.sources.tables import Tables
from tests import replays as ref


@pytest.fixture(scope="module")
def beacons_pdf(root):
    return pd.read_parquet(f"{root}/beacons.parquet")


def _utc(ts):
    return pd.Timestamp(ts).tz_localize("UTC") if pd.Timestamp(ts).tzinfo is None else pd.Timestamp(ts).tz_convert("UTC")


@pytest.mark.parametrize("limit", [20, 400])
def test_admission_matches_replay(spark, root, beacons_pdf, limit):
    want = ref.admission(ref.valid(beacons_pdf), limit)
    got = {r.vid: [r.accepted, r.refused] for r in B.build_admission_totals(Tables(spark, root).beacons, limit).collect()}
    assert got == want
    if limit == 20:
        assert any(v[1] for v in want.values())


def test_rolling_counts_match_brute_force(spark):
    # Made-up beacon times of one visitor, including equal times and a gap of exactly an hour.
    base = dt.datetime(2026, 9, 20, 10, 0, tzinfo=dt.timezone.utc)
    secs = [0, 0, 10, 1800, 3599, 3600, 3600, 7300, 7300, 10900, 20000]
    rows = [("v", base + dt.timedelta(seconds=s)) for s in secs]
    df = spark.createDataFrame(rows, "vid string, received_at timestamp")
    got = sorted((r.received_at, r.n) for r in trailing_counts(df, "vid", "received_at", 3600).collect())
    want = sorted((t, sum(1 for _, u in rows if t - dt.timedelta(seconds=3600) < u <= t)) for _, t in rows)
    assert [(a.replace(tzinfo=None), n) for a, n in want] == [(a.replace(tzinfo=None) if a.tzinfo else a, n) for a, n in got]


def test_sessions_match_replay(spark, root, beacons_pdf):
    want = ref.sessions(ref.valid(beacons_pdf))
    got = {(r.vid, r.pv): (r.session_index, r.session_started, r.session_source)
           for r in B.build_sessionize_30m(Tables(spark, root).beacons).collect()}
    assert set(got) == set(want)
    for k, (i, started, src, _) in want.items():
        gi, gs, gsrc = got[k]
        assert (gi, gsrc) == (i, src), k
        assert pd.Timestamp(gs).tz_localize(None) == pd.Timestamp(started).tz_convert("UTC").tz_localize(None)


def test_attribution_matches_replay(spark, root, beacons_pdf):
    want = ref.attribution(ref.valid(beacons_pdf))
    got = {r.vid: r for r in B.build_attribution_30d(Tables(spark, root).beacons).collect()}
    assert set(got) == set(want)
    for vid, (t, src, uc, ut, refh, ia) in want.items():
        g = got[vid]
        assert (g.source, g.campaign, g.content, g.ref_host, g.inapp) == (src, uc, ut, refh, ia), vid
        assert pd.Timestamp(g.attributed_at) == pd.Timestamp(t).tz_convert("UTC").tz_localize(None)


def test_review_ladder_and_removal(spark):
    from speaklake.operators.review import replay_reviews

    d = dt.date(2026, 9, 1)
    # Made-up history: miss, then on-time hits up the ladder until removal, then a new miss.
    plan = [(0, True), (1, False), (4, False), (11, False), (25, False), (55, False), (56, True), (56, False), (58, False)]
    rows = [("u", "word", d + dt.timedelta(days=o), i, w) for i, (o, w) in enumerate(plan)]
    df = spark.createDataFrame(rows, "user_id string, word string, day date, ord int, weak boolean")
    got = {(r.user_id, r.word): (r.interval_days, r.next_due, r.misses, r.hits, r.last_day)
           for r in replay_reviews(df).collect()}
    assert got == ref.reviews(rows)
    assert got[("u", "word")][2:4] == (1, 1)


def _naive(ts):
    return pd.Timestamp(ts).tz_convert("UTC").tz_localize(None) if pd.Timestamp(ts).tzinfo else pd.Timestamp(ts)


@pytest.mark.parametrize("bucket_s", [300, 3600])
def test_sessions_with_small_buckets_match_replay(spark, root, beacons_pdf, bucket_s):
    # Narrow buckets make almost every session cross bucket borders, exercising the carried state.
    want = ref.sessions(ref.valid(beacons_pdf))
    got = {(r.vid, r.pv): (r.session_index, _naive(r.session_started), r.session_source, r.open_ref)
           for r in assign_sessions(valid_beacons(Tables(spark, root).beacons), bucket_s=bucket_s).collect()}
    assert set(got) == set(want)
    for k, (i, started, src, opener) in want.items():
        assert got[k] == (i, _naive(started), src, opener.ref), k


@pytest.mark.parametrize("bucket_s", [300, 86400])
def test_gap_sessions_match_replay(spark, root, beacons_pdf, bucket_s):
    from speaklake.operators.beacons import gap_sessions

    want = {(v, _naive(s)): (_naive(e), n, p) for (v, s), (e, n, p) in ref.gap_sessions(ref.valid(beacons_pdf)).items()}
    got = {(r.vid, _naive(r.session_start)): (_naive(r.session_end), r.beacons, r.pageviews)
           for r in gap_sessions(valid_beacons(Tables(spark, root).beacons), bucket_s=bucket_s).collect()}
    assert got == want


def test_approx_daily_visitors_within_five_percent(spark, root):
    from pyspark.sql import functions as F

    from speaklake.functions.columns import local_date

    b = valid_beacons(Tables(spark, root).beacons, ("vid",))
    exact = {r.day: (r.beacons, r.n) for r in b.groupBy(local_date("received_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("beacons"), F.countDistinct("vid").alias("n")).collect()}
    got = {r.day: (r.beacons, r.visitors) for r in B.build_approx_daily_visitors(Tables(spark, root).beacons).collect()}
    assert set(got) == set(exact)
    for d, (n, v) in exact.items():
        assert got[d][0] == n and abs(got[d][1] - v) <= 0.05 * v
