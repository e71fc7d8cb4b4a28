import pytest

from speaklake.plans import gold
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (gold.gold_user_daily_progress, gold.GOLD_USER_DAILY_PROGRESS_SQL),
    (gold.gold_phoneme_difficulty, gold.GOLD_PHONEME_DIFFICULTY_SQL),
    (gold.gold_level_progression, gold.GOLD_LEVEL_PROGRESSION_SQL),
    (gold.gold_funnel_by_source, gold.GOLD_FUNNEL_BY_SOURCE_SQL),
    (gold.gold_weekly_retention, gold.GOLD_WEEKLY_RETENTION_SQL),
    (gold.gold_daily_cost, gold.GOLD_DAILY_COST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_gold_matches_reference_sql(spark, fn, sql, folder):
    root = data_root(folder)
    assert_matches_sql(fn(spark, root), sql, root)
