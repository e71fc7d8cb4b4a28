"""Plain-Python statements of the sequential rules, used as brute-force checks of the Spark jobs."""

from __future__ import annotations

import re
from collections import defaultdict, deque
from datetime import timedelta

import pandas as pd

BOT = re.compile(r"(?i)bot|crawl|spider|preview|headless|slurp|facebookexternalhit|lighthouse|pingdom|uptime")


def canon(v):
    if v is None:
        return None
    s = re.sub(r"^(?i:urn:uuid:)", "", v)
    s = re.sub(r"[{}\-]", "", s)
    if not re.fullmatch(r"[0-9a-fA-F]{32}", s):
        return None
    s = s.lower()
    return f"{s[:8]}-{s[8:12]}-{s[12:16]}-{s[16:20]}-{s[20:]}"


def valid(df: pd.DataFrame) -> pd.DataFrame:
    df = df[~df.user_agent.fillna("").map(lambda u: bool(BOT.search(u)))].copy()
    for c in ("pv", "vid", "sid"):
        df[c] = df[c].map(canon)
    return df.dropna(subset=["pv", "vid", "sid"])


def ordered(df):
    return df.sort_values(["vid", "received_at", "pv", "dur", "sc"], kind="mergesort")


def admission(df: pd.DataFrame, limit: int):
    """(vid -> [accepted, refused]) replaying every beacon in order."""
    out = defaultdict(lambda: [0, 0])
    for vid, g in ordered(df).groupby("vid", sort=False):
        acc = deque()
        for t in g.received_at:
            while acc and acc[0] <= t - timedelta(seconds=3600):
                acc.popleft()
            if len(acc) >= limit:
                out[vid][1] += 1
            else:
                acc.append(t)
                out[vid][0] += 1
    return dict(out)


def sessions(df: pd.DataFrame):
    """{(vid, pv): (index, started, source)} by the session rules, replayed beacon by beacon."""
    res = {}
    for vid, g in ordered(df).groupby("vid", sort=False):
        prev = None
        seen = set()
        idx, started, src = 0, None, None
        for r in g.itertuples():
            us = r.us.lower()
            if r.pv not in seen:
                seen.add(r.pv)
                gap = prev is None or (r.received_at - prev).total_seconds() > 1800
                if gap or (us != "" and us != src):
                    idx, started, src = idx + 1, r.received_at, us
                    opener = r
                res[(vid, r.pv)] = (idx, started, src, opener)
            prev = r.received_at
    return res


def attribution(df: pd.DataFrame):
    s = sessions(df)
    out = {}
    loads = sorted(((k[0], v[3].received_at if False else None, k, v) for k, v in s.items()), key=lambda x: x[0])
    per_vid = defaultdict(list)
    for (vid, pv), (idx, started, src, opener) in s.items():
        per_vid[vid].append((pv, opener))
    firsts = {}
    for r in ordered(df).itertuples():
        firsts.setdefault((r.vid, r.pv), r)
    for vid, items in per_vid.items():
        evs = sorted(((firsts[(vid, pv)], op) for pv, op in items), key=lambda x: (x[0].received_at, x[0].pv, x[0].dur, x[0].sc))
        touch = None
        for load, op in evs:
            t = load.received_at
            if op.us.lower() != "" or ((touch is None or (t - touch[0]).total_seconds() > 2_592_000) and (op.ref != "" or op.ia != "")):
                touch = (t, op.us.lower(), op.uc, op.ut, op.ref, op.ia)
        if touch:
            out[vid] = touch
    return out


TRANSFER = {"basico": 21.90, "pro": 27.90, "intensivo": 38.90}


def entitlement(events: pd.DataFrame, erased: set):
    e = events[(events.method == "pix") & (events.status == "approved") & ~events.user_id.isin(erased)]
    e = e.sort_values(["received_at", "event_at"]).drop_duplicates("provider_ref", keep="first")
    e = e[[abs(float(a) - TRANSFER.get(t, 29.90)) <= 0.01 + 1e-9 for a, t in zip(e.amount, e.tier)]]
    out = {}
    for uid, g in e.sort_values(["received_at", "provider_ref"]).groupby("user_id"):
        end = None
        for t in g.received_at:
            end = max(t, end) + timedelta(days=30) if end is not None else t + timedelta(days=30)
        out[uid] = (len(g), g.received_at.min(), end)
    return out


def subscription(events: pd.DataFrame, erased: set):
    e = events[(events.method == "card") & ~events.user_id.isin(erased)]
    out = {}
    for uid, g in e.sort_values(["event_at", "received_at", "provider_ref", "status"]).groupby("user_id"):
        plan, paid, mp = "trial", None, None
        for r in g.itertuples():
            if r.status == "authorized":
                cand = (r.next_payment_at if pd.notna(r.next_payment_at) else r.event_at + timedelta(days=31)) + timedelta(days=3)
                if not (plan in ("active", "canceled") and paid is not None and paid > cand):
                    paid = cand
                plan = "active"
            elif r.status in ("cancelled", "paused"):
                if plan == "active":
                    plan = "canceled"
            mp = r.status
        out[uid] = (plan, paid, mp)
    return out


LADDER = [1, 3, 7, 14, 30]


def reviews(events):
    """events: iterable of (user, word, day, ord, weak) -> {(user, word): (interval, due, misses, hits, last)}."""
    state = {}
    for user, word, day, _, weak in sorted(events, key=lambda x: (x[0], x[1], x[3])):
        k = (user, word)
        it = state.get(k)
        if weak:
            m = it["misses"] if it else 0
            h = it["hits"] if it else 0
            state[k] = {"i": 1, "due": day + timedelta(days=1), "misses": m + 1, "hits": h, "last": day}
        elif it and it["due"] <= day:
            pos = LADDER.index(it["i"])
            if pos + 1 >= len(LADDER):
                del state[k]
            else:
                it["i"] = LADDER[pos + 1]
                it["due"] = day + timedelta(days=it["i"])
                it["hits"] += 1
                it["last"] = day
    return {k: (v["i"], v["due"], v["misses"], v["hits"], v["last"]) for k, v in state.items()}


def gap_sessions(df: pd.DataFrame, idle_s: int = 1800):
    """{(vid, start): (end, beacons, pageviews)} for runs of beacons at most idle_s apart."""
    out = {}
    for vid, g in df.sort_values(["vid", "received_at"]).groupby("vid", sort=False):
        start = prev = None
        pvs = set()
        n = 0
        for r in g.itertuples():
            if prev is None or (r.received_at - prev).total_seconds() > idle_s:
                if start is not None:
                    out[(vid, start)] = (prev + timedelta(seconds=idle_s), n, len(pvs))
                start, n, pvs = r.received_at, 0, set()
            n += 1
            pvs.add(r.pv)
            prev = r.received_at
        out[(vid, start)] = (prev + timedelta(seconds=idle_s), n, len(pvs))
    return out
