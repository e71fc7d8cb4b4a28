"""Laws of the landing extract and the bronze ingest: whole days are replaced, erasure is idempotent, reruns agree."""

import glob
import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from speaklake.plans import lake, leads
from speaklake.plans.quality import build_suppress_deleted, suppress
from speaklake.sources.tables import Tables


def test_suppression_is_idempotent(spark, root):
    t = Tables(spark, root)
    tables = {n: getattr(t, n) for n in ("attempts", "attempt_words", "visits", "users", "review_items")}
    once = suppress(tables, t.deleted_users)
    again = build_suppress_deleted(once, t.deleted_users).collect()
    assert all(r.removed == 0 for r in again)
    first = {r.table_name: r.removed for r in build_suppress_deleted(tables, t.deleted_users).collect()}
    assert first["attempts"] > 0


def test_bronze_counts_repeat(spark, root):
    a = {r.table_name: r.rows for r in lake.bronze_ingest(spark, root).collect()}
    b = {r.table_name: r.rows for r in lake.bronze_ingest(spark, root).collect()}
    assert a == b and a["deleted_users"] > 0


def test_extract_replaces_whole_days_and_publishes_no_personal_data(spark, root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    key = "q" * 32  # made-up key for the test
    m = lake.run_extract(spark, root, out, key, "2026-09-29", "2026-09-30")
    assert m["status"] == "ok" and m["key_id"] == hashlib.sha256(key.encode()).hexdigest()[:8]
    lake.run_extract(spark, root, out, key, "2026-09-30", "2026-09-30")
    assert spark.read.parquet(f"{out}/visits").count() == 0  # no visits in the window, and readable all the same
    want = {(r["table_name"], str(r["day"])): r["rows"] for r in lake.daily_extract(spark, root).collect()}
    for (name, day), rows in want.items():
        part = "snapshot" if name in lake.SNAPSHOTS else "dt"
        landed = spark.read.parquet(f"{out}/{name}").where(F.col(part) == day)
        assert landed.count() == rows == m["counts"][f"{name}/{day}"]
        assert not {"name", "email", "raw", "user_id", "vid", "signup_vid", "pv", "sid"} & set(landed.columns)
        for c in landed.columns:
            if c.endswith("_key"):
                assert landed.where(~F.col(c).rlike("^[0-9a-f]{32}$")).count() == 0


def test_csv_export_format(spark, root):
    t = Tables(spark, root)
    export = leads.build_leads_csv_export(t.users, t.attempts, t.deleted_users)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/leads"
    leads.write_csv_export(export, out)
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    data = open(files[0], "rb").read()
    assert data.startswith("﻿".encode("utf-8") + b'"nome","email"')
    lines = data.split(b"\r\n")
    assert len([x for x in lines if x]) == export.count() + 1
    assert all(x.startswith(b'"') and x.endswith(b'"') for x in lines[1:] if x)


def test_bronze_window_replace_is_idempotent(spark, root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    want = {r["table_name"]: r["rows"] for r in lake.bronze_ingest(spark, root).collect()}
    for first in ("2026-06-01", "2026-09-01"):
        lake.run_bronze(spark, root, out, first, "2026-09-30")
        assert {name: spark.read.parquet(f"{out}/{name}").count() for name in want} == want
    assert {"_ingested_at", "_source_file"} <= set(spark.read.parquet(f"{out}/attempts").columns)


def test_csv_cells_are_spreadsheet_safe(spark):
    import datetime as dt

    # Made-up account rows with values a spreadsheet would treat as formulas.
    users = spark.createDataFrame([
        ("u1", dt.date(2026, 9, 30), "=HYPERLINK(1)", "+5@x.test", True, "trial", 1, "B2",
         dt.datetime(2026, 9, 1, 12, 0, 0, tzinfo=dt.timezone.utc), None, None, "-camp", "@src"),
        ("u2", dt.date(2026, 9, 30), "Ana", None, False, "active", 2, None,
         dt.datetime(2026, 9, 2, 12, 0, 0, 500, tzinfo=dt.timezone.utc),
         dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc), None, None, None)],
        "user_id string, snapshot date, name string, email string, email_verified boolean, plan string, level int, "
        "target_level string, created_at timestamp, paid_until timestamp, trial_ends_at timestamp, signup_campaign string, "
        "signup_source string")
    for c, t in [("signup_vid", "string"), ("tier", "string"), ("track", "string"), ("sub_started_at", "timestamp"),
                 ("mp_status", "string"), ("wants_subscription_at", "timestamp"), ("signup_content", "string"),
                 ("promo_code", "string"), ("is_admin", "boolean"), ("reminder_2d_at", "timestamp"),
                 ("reminder_end_at", "timestamp")]:
        users = users.withColumn(c, F.lit(None).cast(t))
    attempts = spark.createDataFrame([(1, "u2", dt.datetime(2026, 9, 3, tzinfo=dt.timezone.utc), "azure", 90000, 75.5,
                                       dt.datetime(2026, 9, 3, 1, tzinfo=dt.timezone.utc))],
                                     "attempt_id long, user_id string, created_at timestamp, engine string, audio_ms int, "
                                     "main_score double, extracted_at timestamp")
    deleted = spark.createDataFrame([], "user_id string, signup_vid string")
    rows = {r.nome: r for r in leads.build_leads_csv_export(users, attempts, deleted).collect()}
    bad = rows["'=HYPERLINK(1)"]
    assert bad.email == "'+5@x.test" and bad.campanha == "'-camp" and bad.origem == "'@src"
    assert bad.cadastro == "2026-09-01T12:00:00+00:00" and bad.pago_ate == "" and bad.email_confirmado == "true"
    ana = rows["Ana"]
    assert ana.rank == 1 and ana.cadastro == "2026-09-02T12:00:00.000500+00:00"
    assert (ana.treinos, ana.min_audio, ana.nota_media, ana.situacao) == ("1", "1.5", "75.5", "paying")
