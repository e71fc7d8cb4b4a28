"""Balance of sign-up months against SQL, and the watch on landed tables against a plain replay."""

import datetime as dt
import statistics

import pytest

from speaklake.plans import cohorts, watch
from speaklake.sources.tables import Tables
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_cohort_margin(spark, sf):
    assert_matches_sql(cohorts.cohort_margin(spark, data_root(sf)), cohorts.COHORT_MARGIN_SQL, data_root(sf))


def replayed(rows, keys, columns, last_day):
    """Expected (day, rows, usual, verdict, lost columns) from rows given as dicts."""
    by_day = {}
    for r in rows:
        if r["dt"] <= last_day:
            by_day.setdefault(r["dt"], []).append(r)
    counts, filled, out = [], [], []
    day = min(by_day, default=last_day + dt.timedelta(1))
    while day <= last_day:
        here = by_day.get(day, [])
        n, has = len({tuple(r[k] for k in keys) for r in here}), {c for c in columns if any(r[c] is not None for r in here)}
        usual = statistics.median(counts[-14:]) if counts else None
        verdict = "missing" if not n else "ok" if usual is None else "low" if 2 * n < usual else "high" if n > 2 * usual else "ok"
        out.append((day, n, usual, verdict, sorted(set().union(*filled[-14:]) - has) if n else []))
        counts.append(n)
        filled.append(has)
        day += dt.timedelta(1)
    return out


def test_landing_watch(spark, root):
    last, first = dt.date(2026, 9, 30), dt.date(2026, 9, 1)
    # Page views made up for the test: a gap, a jump, a repeated landing and a column that is lost on the last day.
    made_up = [(f"p{day}-{i % 9}", "" if day < 29 else None, first + dt.timedelta(day)) for day in range(31) if day not in (3, 4) for i in range({10: 9, 29: 1}.get(day, 4))]
    made_up += made_up[:3]
    small = spark.createDataFrame(made_up, "pv string, path string, dt date")
    t = Tables(spark, root)
    for table, keys in ((small, ["pv"]), (small.limit(0), ["pv"]), (t.visits, ["pv"]), (t.attempts.drop("raw"), ["attempt_id"])):
        days = watch.watched_days(table, "x", keys, last)
        got = sorted(tuple(r)[1:] for r in days.collect())
        assert got == replayed([r.asDict() for r in table.collect()], keys, table.columns, last)
    days = watch.watched_days(small, "x", ["pv"], last)
    assert watch.alert(days, last) == ["x"]
    assert watch.alert(days, last - dt.timedelta(3)) == []
