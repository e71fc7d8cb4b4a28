"""Small cases, made up for the tests, of rules that the tables rarely exercise."""

import datetime as dt
import time
from types import SimpleNamespace

import pytest
from speaklake.plans.quality import build_dq_pii_scan


def tables(spark):
    one = spark.createDataFrame([("a",), ("b",), ("own",)], "user_id string")
    items = [("a", "word"), ("b", "word"), ("b", "other"), ("own", "third")]
    reviews = spark.createDataFrame([(u, w, dt.date(2026, 6, 1)) for u, w in items], "user_id string, word string, snapshot date")
    return SimpleNamespace(attempts=one, interview_sessions=one, users=one, review_items=reviews)


def test_personal_data_scan_of_addresses_and_long_runs(spark):
    # Made up for the test: addresses, near misses, and payloads without a blank.
    found = ["a@b.c", "see ana@mail.example.org now", "x@y z@w.v"]
    clean = ["@b.c", "a@@b.c", "a@.b", "a@b.", "a@b .c", "a@ b.c", "a b", None]
    rows = spark.createDataFrame([(x,) for x in found + clean + ["x" * 100_000] * 4], "note string")
    start = time.monotonic()
    assert [tuple(r) for r in build_dq_pii_scan({"t": rows}).collect()] == [("t", "note", len(found))]
    assert time.monotonic() - start < 15
