"""Answer scores, practice sentences, word difficulty, payments, account history and personal data against plain replays."""

import datetime as dt
import glob
import json
import os
import re
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from speaklake.plans import accounts, answers, difficulty, history, personal_data
from speaklake.sources.tables import Tables
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

NUMBERS = "zero one two three four five six seven eight nine ten eleven twelve".split()
ALIASES = {"sequel": "sql", "pi": "py", "pie": "py"} | {str(i): w for i, w in enumerate(NUMBERS)}


def tokens(text):
    text = re.sub(r"[^a-z0-9' ]+", " ", (text or "").lower().replace("’", "'"))
    return [ALIASES.get(w, w) for w in (x.replace("'", "") for x in text.split(" ")) if w]


def coverage(transcript, terms):
    said = " " + " ".join(tokens(transcript))
    missing = [t for t in terms or [] if " " + t not in said]
    return (round(100 * (len(terms) - len(missing)) / len(terms)) if terms else 0), missing


def scored(transcript, reply, terms):
    covered, found = coverage(transcript, terms)[0], re.search(r"\{.*\}", reply or "", re.S)
    try:
        reply = json.loads(found[0])
        score = reply.get("score", 0)
        assert isinstance(score, int | float) and not isinstance(score, bool)
    except (TypeError, ValueError, AssertionError):
        return covered, None, covered, [], []
    grammar = max(0, min(100, int(score)))
    pairs = [(e["wrong"], e["right"]) for e in reply.get("errors", [])[:4] if e.get("wrong") and e.get("right")]
    return covered, grammar, round((covered + grammar) / 2), [p[0] for p in pairs], [p[1] for p in pairs]


# Answers and replies made up for the test.
QUESTIONS = [(1, "explain", "q", ["partit", "art", "group by", "py", "art"]), (2, "explain", "q", None), (3, "star", "q", None), (4, "explain", "q", [])]
ANSWERS = [
    (1, 1, "A partition; GROUP, by the pie", 'Sure: {"score": 88.9, "errors": [{"wrong": "a", "right": "b"}, {"wrong": "c"}, {"wrong": "", "right": "d"}, {"right": "e"}, '
                                            '{"wrong": "f", "right": "g"}]} Done'),
    (2, 1, "", None), (3, 1, "start group bytes", '{"score": 51'), (4, 2, "x", '{"score": 250}'), (5, 3, "star", '{"score": 1}'), (6, 9, "lost", None),
    (7, 4, "x", '{"errors": []}'), (8, 1, "art", '{"score": "90", "errors": [{"wrong": "a", "right": "b"}]}'), (9, 1, "part art", "no object"),
    (10, 1, "pi’s art", '{"score": -3}'), (11, 1, "art", '{"score": null}'), (12, 1, "art", "} {"), (13, 1, "art", '{"score": 45, "natural": "a {b} c"}')]


def test_answers(spark, root):
    made_up = (spark.createDataFrame(ANSWERS, "attempt_id long, question_id long, transcript string, reply string"),
               spark.createDataFrame(QUESTIONS, "question_id long, kind string, text string, terms array<string>"))
    t = Tables(spark, root)
    for rows, questions in (made_up, (t.answers, t.questions)):
        terms = {q["question_id"]: q["terms"] for q in questions.collect() if q["kind"] == "explain"}
        asked = {r["attempt_id"]: r for r in rows.collect() if r["question_id"] in terms}
        got = {r["attempt_id"]: (r["coverage"], r["missing"]) for r in answers.build_keyword_coverage(rows, questions).collect()}
        assert got == {i: coverage(r["transcript"], terms[r["question_id"]]) for i, r in asked.items()}
        got = {r[0]: tuple(r)[1:] for r in answers.build_answer_scores(rows, questions).collect()}
        assert got == {i: scored(r["transcript"], r["reply"], terms[r["question_id"]]) for i, r in asked.items()}


def test_word_difficulty(spark, root):
    t = Tables(spark, root)
    tries = difficulty.scored_tries(t.attempts, t.attempt_words, t.deleted_users).collect()
    users, u = np.unique([r["user_id"] for r in tries], return_inverse=True)
    words, w = np.unique([r["word"] for r in tries], return_inverse=True)
    hit, x = np.array([r["hit"] for r in tries], float), np.zeros(len(users) + len(words))
    pairs = np.zeros((len(tries), len(x)))
    pairs[np.arange(len(tries)), u] = pairs[np.arange(len(tries)), len(users) + w] = 1
    for _ in range(20):
        p = 1 / (1 + np.exp(-pairs @ x))
        x -= np.linalg.solve((pairs.T * (p * (1 - p))) @ pairs + np.eye(len(x)), pairs.T @ (p - hit) + x)
    want = dict(zip(words.tolist(), (1 / (1 + np.exp(-x[len(users):]))).tolist(), strict=True))
    got = difficulty.build_word_difficulty(t.attempts, t.attempt_words, t.deleted_users).collect()
    assert {r["word"] for r in got} == set(want) and sum(r["tries"] for r in got) == len(tries)
    assert max(abs(r["hit_rate"] / want[r["word"]] - 1) for r in got) < 1e-3
    assert difficulty.build_word_difficulty(t.attempts.where("false"), t.attempt_words, t.deleted_users).count() == 0


def moment(day: int) -> dt.datetime:
    return dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_history_and_personal_data_equal_sql(spark, sf):
    t = data_root(sf)
    assert_matches_sql(history.account_history(spark, t), history.ACCOUNT_HISTORY_SQL, t)
    assert_matches_sql(personal_data.personal_data_export(spark, t), personal_data.PERSONAL_DATA_EXPORT_SQL, t)


def test_history_grows_by_snapshots(spark, tmp_path):
    # Made up for the test: b changes its plan and back, c is away for a day and returns unchanged, d is erased on day 4.
    days = {1: {"a": "trial", "b": "trial", "c": "trial", "d": "trial"}, 2: {"a": "trial", "b": "active", "d": "trial"},
            3: {"a": "trial", "b": "trial", "c": "trial", "d": "active"}, 4: {"a": "active", "b": "trial", "c": "trial", "e": None}}
    rows = [(u, dt.date(2026, 9, d), plan, None, 1) for d, accounts in days.items() for u, plan in accounts.items()]
    users = spark.createDataFrame(rows, "user_id string, snapshot date, plan string, tier string, level int")
    path = str(tmp_path / "history")
    for d in (1, 2, 3, 4, 4):
        day, deleted = dt.date(2026, 9, d), spark.createDataFrame([("d",)] if d == 4 else [], "user_id string")
        if d == 4:
            kept = glob.glob(f"{path}/ended=2026-09-02/*")
        history.add_snapshot(users.where(users.snapshot == day), day, deleted, path)
        so_far = history.build_account_history(users.where(users.snapshot <= day), deleted)
        table = spark.read.parquet(path).selectExpr("user_id", "version", "plan", "tier", "level", "valid_from", "try_to_date(ended) as valid_to")
        assert sorted(map(str, table.collect())) == sorted(map(str, so_far.collect()))
    assert kept and glob.glob(f"{path}/ended=2026-09-02/*") == kept  # what ended earlier keeps its files


def test_one_file_per_account(spark, root, tmp_path):
    t = Tables(spark, root)
    asked = t.attempts.select("user_id").distinct().limit(5)
    records = personal_data.account_records(t, asked)
    want = {(r["user_id"], r["table_name"]): r["count"] for r in records.groupBy("user_id", "table_name").count().collect()}
    personal_data.write_exports(records, str(tmp_path / "export"))
    got = defaultdict(int)
    for folder in glob.glob(f"{tmp_path}/export/user_id=*"):
        files, user = glob.glob(f"{folder}/part-*"), folder.split("user_id=")[1]
        assert len(files) == 1 and os.path.getsize(files[0])
        with open(files[0], encoding="utf-8") as file:
            for line in map(json.loads, file):
                got[user, line["table"]] += 1
                assert line["record"].get("user_id", user) == user
    assert got == want and want


def test_reminders_are_sent_once(spark, root, tmp_path):
    t, sent = Tables(spark, root), str(tmp_path / "sent")
    kinds = set()
    for day in (0, 0, 2):
        at = dt.datetime(2026, 9, 28, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        due = accounts.build_trial_reminders(t.users, t.deleted_users, at)
        new = accounts.unsent(due, sent).select("user_id", "kind").collect()
        assert not kinds & {tuple(r) for r in new}
        kinds |= {tuple(r) for r in new}
        assert kinds >= {(r["user_id"], r["kind"]) for r in due.collect()}
        if new:
            accounts.record_sent(spark.createDataFrame(new), sent, at)
    assert len(kinds) == spark.read.parquet(sent).where("sent_at is not null").count() > 0
