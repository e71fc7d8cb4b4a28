"""The lake job against a rebuild in SQL, and over small tables made up for the tests."""

import datetime as dt

import pytest

from speaklake.operators.partitions import replace_partitions
from speaklake.operators.quality import QualityError
from speaklake.plans import refresh
from speaklake.sources.tables import SCHEMAS
from tests.oracle import assert_matches_sql

KEY = "k" * 32  # made up for the test
FIRST, SECOND = "2026-09-10", "2026-09-11"


def moment(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 9, day, hour, tzinfo=dt.timezone.utc)


def attempt(number: int, user: str, landed: int, score: float = 80.0, item: str = "w:one") -> dict:
    payload = '{"result": {"words": [{"expected": "one", "phonemes": [{"p": "w", "score": 70}, {"p": "ah", "score": null}]}]}}'
    return {"attempt_id": number, "user_id": user, "created_at": moment(9), "level": 1, "item_id": item, "engine": "azure", "main_score": score,
            "audio_ms": 1000, "used_llm": False, "raw": payload, "extracted_at": moment(landed)}


def word(number: int, seq: int, landed: int, heard: str = "one") -> dict:
    return {"attempt_id": number, "seq": seq, "expected": "one", "heard": heard, "status": "ok", "extracted_at": moment(landed)}


def user(name: str, day: int) -> dict:
    return {"user_id": name, "snapshot": dt.date(2026, 9, day), "name": "Made Up", "email": "made@up.test", "signup_vid": f"v-{name}", "level": 1,
            "plan": "trial", "email_verified": True, "created_at": moment(1), "is_admin": False}


def visit(pv: str, vid: str, landed: int, seconds: int) -> dict:
    return {"pv": pv, "vid": vid, "sid": "s", "created_at": moment(9), "updated_at": moment(9), "path": "/", "dur_s": seconds, "extracted_at": moment(landed)}


# Attempt 1 is corrected, 2 belongs to an account that is erased on the second day, 3 turns bad and 4 good. The words of 4
# land only with its first, bad version; those of 5 land before it.
TABLES = {
    "attempts": [attempt(1, "ana", 10, 50.0), attempt(1, "ana", 11, 55.0), attempt(2, "bob", 10), attempt(3, "ana", 10), attempt(3, "ana", 11, 101.0),
                 attempt(4, "ana", 10, -1.0), attempt(4, "ana", 11, 60.0), attempt(5, "ana", 11, item="f:my own words")],
    "attempt_words": [word(1, 0, 10), word(1, 0, 11, "won"), word(2, 0, 10), word(2, 1, 11), word(3, 0, 10), word(4, 0, 10), word(5, 0, 10), word(6, 0, 10)],
    "visits": [visit("p1", "v-bob", 10, 1), visit("p2", "v-ana", 10, 1), visit("p2", "v-ana", 11, 9)],
    "users": [user("ana", 10), user("bob", 10), user("ana", 11)],
    "review_items": [{"user_id": u, "word": "one", "interval_days": 1, "snapshot": dt.date(2026, 9, 10)} for u in ("ana", "bob")],
    "deleted_users": [{"user_id": "bob", "signup_vid": "v-bob", "deleted_at": moment(11), "snapshot": dt.date(2026, 9, 11)}],
}


def write_tables(spark, folder, tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def contents(spark, lake):
    return {name: sorted(map(str, spark.read.parquet(f"{lake}/{name}").collect()))
            for name in [*(f"silver/{t}" for t in refresh.COUNTED), "waiting/attempt_words", "gold/user_daily_progress"]}


def test_runs_merge_erase_and_repeat(spark, tmp_path):
    root, lake = write_tables(spark, tmp_path / "in", TABLES), str(tmp_path / "lake")
    totals = {r["table_name"]: (r["landed"], r["total"]) for r in refresh.refresh(spark, root, lake, FIRST, KEY).collect()}
    assert totals == {"attempts": (4, 3), "attempt_words": (6, 3), "visits": (2, 2), "users": (2, 2), "review_items": (2, 2)}
    totals = {r["table_name"]: (r["landed"], r["total"]) for r in refresh.refresh(spark, root, lake, SECOND, KEY).collect()}
    assert totals == {"attempts": (4, 3), "attempt_words": (2, 3), "visits": (1, 1), "users": (1, 1), "review_items": (0, 1)}
    attempts = {r["attempt_id"]: r for r in spark.read.parquet(f"{lake}/silver/attempts").collect()}
    assert {i: r["main_score"] for i, r in attempts.items()} == {1: 55.0, 4: 60.0, 5: 80.0}
    assert attempts[5]["item_id"] == "f:" and [(p["phoneme"], p["score"]) for p in attempts[1]["phonemes"]] == [("w", 70.0)]
    assert {(r["attempt_id"], r["heard"]) for r in spark.read.parquet(f"{lake}/silver/attempt_words").collect()} == {(1, "won"), (4, "one"), (5, "one")}
    assert {r["attempt_id"] for r in spark.read.parquet(f"{lake}/waiting/attempt_words").collect()} == {3, 6}
    assert not {"name", "email", "raw", "user_id"} & set(spark.read.parquet(f"{lake}/landing/users").columns)
    after = contents(spark, lake)
    refresh.refresh(spark, root, lake, SECOND, KEY)
    assert contents(spark, lake) == after
    refresh.refresh(spark, root, lake, SECOND, KEY, rebuild=True)
    assert contents(spark, lake) == after


def test_personal_data_stops_the_run(spark, tmp_path):
    root = write_tables(spark, tmp_path / "in", TABLES | {"attempt_words": [word(1, 0, 10, "write to made@up.test")]})
    with pytest.raises(QualityError, match="heard"):
        refresh.refresh(spark, root, str(tmp_path / "lake"), FIRST, KEY)
    assert not (tmp_path / "lake").exists()


def test_new_rows_are_prepared_once(spark, tmp_path, monkeypatch):
    # Made-up words: one comes twice, one has no attempt id.
    root, lake = write_tables(spark, tmp_path / "in", TABLES | {"attempt_words": [word(1, 0, 10), word(1, 0, 10), word(None, 0, 10), word(6, 0, 10)]}), str(tmp_path / "lake")
    stored = []
    scan = refresh.build_dq_pii_scan
    monkeypatch.setattr(refresh, "build_dq_pii_scan", lambda tables: stored.extend((rows, rows.storageLevel.useDisk) for rows in tables.values()) or scan(tables))
    refresh.refresh(spark, root, lake, FIRST, KEY)
    assert [r["attempt_id"] for r in spark.read.parquet(f"{lake}/silver/attempt_words").collect()] == [1]
    assert {r["attempt_id"] for r in spark.read.parquet(f"{lake}/waiting/attempt_words").collect()} == {None, 6}
    assert len(stored) == 6 and all(on_disk and not rows.storageLevel.useDisk for rows, on_disk in stored)


def test_three_runs_equal_a_rebuild(spark, root):
    assert_matches_sql(refresh.lake_refresh(spark, root), refresh.LAKE_REFRESH_SQL, root)


def test_a_partition_is_written_as_one_file(spark, tmp_path):
    replace_partitions(spark.range(1000).selectExpr("id", "id % 5 AS part").repartition(8), f"{tmp_path}/t", "part")
    assert sorted(len(list(p.glob("*.parquet"))) for p in (tmp_path / "t").glob("part=*")) == [1] * 5
    assert spark.read.parquet(f"{tmp_path}/t").count() == 1000
