"""How hard each word is to say, whoever practised it.

Hard words are often practised by good learners, so plain hit rates mislead. Each try is modelled by the ability of its
learner and the ease of its word, both drawn towards 0. The best abilities and eases are found in turns: a Newton step for all
learners, then one for all words. What both sides share, a shift up of one and down of the other, would settle slowly, so it
is solved directly. Tries are first added up by learner and word; each turn only moves sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.operators.current import current_attempts, current_words, drop_erased
from speaklake.operators.materialize import keep
from speaklake.sources.tables import Tables

PRECISE = 1e-4  # largest step, in log odds, at which the fit ends
LONGEST_STEP = 2.0


def stepped(cells: DataFrame, side: str, own: DataFrame, other: DataFrame) -> DataFrame:
    """One Newton step for every member of a side: its value and the step taken."""
    chance = 1 / (1 + F.exp(-F.col("value") - F.col("against")))
    sums = (cells.join(own.select(side, "value"), side).join(other, [c for c in other.columns if c != "against"]).groupBy(side)
            .agg(F.first("value").alias("value"), F.sum(F.col("hits") - F.col("tries") * chance).alias("slope"),
                 F.sum(F.col("tries") * chance * (1 - chance)).alias("bend")))
    step = (F.col("slope") - F.col("value")) / (F.col("bend") + 1)
    step = F.least(F.greatest(step, F.lit(-LONGEST_STEP)), F.lit(LONGEST_STEP))
    return keep(sums.select(side, (F.col("value") + step).alias("value"), step.alias("step")))


def fit_abilities(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ability per user_id and ease per word, from tries and hits per pair."""
    users, words = (keep(cells.select(c).distinct().withColumn("value", F.lit(0.0))) for c in ("user_id", "word"))
    shift, members = 0.0, users.count() + words.count()
    while members:
        users = stepped(cells, "user_id", users.withColumn("value", F.col("value") + shift), words.select("word", (F.col("value") - shift).alias("against")))
        words = stepped(cells, "word", words.withColumn("value", F.col("value") - shift), users.select("user_id", F.col("value").alias("against")))
        most = F.max(F.abs("step"))
        (total_a, most_a), (total_b, most_b) = (rows.agg(F.sum("value"), most).first() for rows in (users, words))
        shift = (total_b - total_a) / members
        if max(most_a, most_b, abs(shift)) < PRECISE:
            break
    return users.select("user_id", "value"), words.select("word", "value")


def scored_tries(attempts: DataFrame, words: DataFrame, deleted: DataFrame) -> DataFrame:
    """user_id, word and whether it was said right, for every expected word of accounts that still exist."""
    a = drop_erased(current_attempts(attempts.select("attempt_id", "user_id", "created_at", "extracted_at")), deleted)
    w = current_words(words).where(F.col("expected").isNotNull())
    return w.join(a.select("attempt_id", "user_id"), "attempt_id").select("user_id", F.col("expected").alias("word"), (F.col("status") == "ok").alias("hit"))


def rate(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


def build_word_difficulty(attempts: DataFrame, words: DataFrame, deleted: DataFrame) -> DataFrame:
    cells = keep(scored_tries(attempts, words, deleted).groupBy("user_id", "word")
                 .agg(F.count("*").alias("tries"), F.count_if("hit").alias("hits")))
    eases = fit_abilities(cells)[1]
    return (cells.groupBy("word").agg(F.sum("tries").alias("tries")).join(eases, "word")
            .select("word", "tries", rate(F.col("value")).alias("hit_rate")))


def word_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Per word, how often a learner of ordinary ability says it right."""
    t = Tables(spark, root)
    return build_word_difficulty(t.attempts, t.attempt_words, t.deleted_users)
