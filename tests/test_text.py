"""Text jobs and pseudonyms checked against brute force and exact round trips."""

import hashlib
import hmac
import re

import pandas as pd
import pytest
from speaklake.plans import text as T
from speaklake.sources.tables import Tables


def _bigrams(s):
    w = re.findall(r"[a-z']+", s.lower())
    return [f"{a} {b}" for a, b in zip(w, w[1:])]


def test_assisted_overlap_matches_all_pairs(spark, root):
    docs = pd.read_parquet(f"{root}/documents.parquet")
    bench = pd.read_parquet(f"{root}/benchmark.parquet")
    items = {i: set(_bigrams(t)) for i, t in zip(bench.item_id, bench.text)}
    want = {}
    for d, text in zip(docs.doc_id, docs.text):
        if text is None:
            continue
        a = _bigrams(text)
        if len(a) < 4:
            continue
        for i, s in items.items():
            m = sum(1 for b in a if b in s)
            if m / len(a) >= 0.4:
                cur = want.get((d, i))
                if cur is None or (m / len(a), len(a)) > (cur[1], cur[0]):
                    want[(d, i)] = (len(a), m / len(a))
    t = Tables(spark, root)
    got = {(r.doc_id, r.item_id): (r.bigrams, r.share) for r in T.build_assisted_overlap(t.documents, t.benchmark).collect()}
    assert set(got) == set(want)
    for k, (n, s) in want.items():
        assert got[k][0] == n and abs(got[k][1] - s) < 1e-12


def test_assisted_overlap_small_rows(spark):
    # Made-up answers and suggestions: one copy, one unrelated, one too short, one repeated id.
    docs = spark.createDataFrame([(1, "I led the migration of the billing system to the cloud", "en", "x", 0),
                                  (2, "Completely different words appear in this answer here", "en", "x", 0),
                                  (3, "Too short", "en", "x", 0),
                                  (4, "I led the migration of the billing system to the cloud", "en", "x", 0),
                                  (4, "something else entirely with many other different words", "en", "x", 0)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    items = spark.createDataFrame([(10, "Say: I led the migration of the billing system.")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.bigrams, round(r.share, 4)) for r in T.build_assisted_overlap(docs, items).collect()}
    assert got == {(1, 10): (10, 0.7), (4, 10): (10, 0.7)}


def test_assisted_overlap_of_repeated_and_missing_rows(spark):
    # Made-up answers: one landed three times, one without an id, one without text; and a suggestion without an id.
    copied, text = "we moved the whole billing system", "we moved the whole billing system and we moved the team"
    docs = spark.createDataFrame([(1, text), (1, text), (1, text), (None, copied), (2, None), (3, "")], "doc_id long, text string")
    items = spark.createDataFrame([(10, copied), (10, copied), (None, copied), (11, None), (12, "and we moved the team")], "item_id long, text string")
    found = T.build_assisted_overlap(docs, items)
    got = {(r.doc_id, r.item_id): (r.bigrams, round(r.share, 4)) for r in found.collect()}
    assert got == {(1, 10): (10, 0.7), (1, 12): (10, 0.6), (None, 10): (5, 1.0), (None, 12): (5, 0.4)}
    # Neither whole texts nor word pairs that no suggestion holds are exchanged.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\([^)]*text#", plan) and "LeftOuter" not in plan


def test_star_coverage_small_rows(spark):
    # Made-up interview answers.
    docs = spark.createDataFrame([(1, "Last year I had to migrate the jobs. I built a pipeline and it reduced costs.", "en", "x", 0),
                                  (2, "Nothing relevant here", "en", "x", 0), (3, None, "en", "x", 0)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: (r.situation, r.task, r.action, r.result, r.score) for r in T.build_star_coverage(docs).collect()}
    assert got == {1: (True, True, True, True, 100), 2: (False, False, False, False, 0), 3: (False, False, False, False, 0)}


def test_redacted_documents_hold_no_contacts(spark, root):
    """Every document comes out once; one is marked as redacted exactly if its text changed, and no address is left."""
    docs = pd.read_parquet(f"{root}/documents.parquet")
    got = T.build_pii_redact(Tables(spark, root).documents).toPandas()
    assert sorted(got.doc_id) == sorted(docs.doc_id)
    before = set(zip(docs.doc_id, docs.text))
    for doc_id, text, changed in zip(got.doc_id, got.text, got.redacted):
        if text is not None:
            assert changed == ((doc_id, text) not in before)
            assert not re.search(r"[a-z0-9]@[a-z0-9-]+[.][a-z]{2}|https?://[a-z]", text)
    assert got.redacted.any()
