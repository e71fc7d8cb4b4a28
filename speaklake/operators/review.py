"""Spaced-repetition state replayed from practice results.

Per (learner, word), in attempt order: a weak result resets the item to a 1-day interval (and
creates it, counting a miss); an on-time correct result moves the interval 1 -> 3 -> 7 -> 14 -> 30,
and past 30 the item is removed; anything else changes nothing.

Instead of replaying every (learner, word) history one event at a time, the history is cut at
weak results into segments. A segment starts at interval 1, and each later step needs the first
correct result on or after the current due day, so at most five "first event after the due day"
rounds settle every segment at once. Misses and hits then follow from which segments ended by
removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speaklake.operators.materialize import keep

# Interval after n on-time steps (n = 0..4); a fifth step removes the item.
LADDER = (1, 3, 7, 14, 30)


def _ladder(step) -> F.Column:
    e = None
    for i, v in enumerate(LADDER):
        e = F.when(step == i, F.lit(v)) if e is None else e.when(step == i, F.lit(v))
    return e


def replay_reviews(events: DataFrame) -> DataFrame:
    """events: user_id, word, day (date), ord (orderable), weak (bool). One row per item alive at the end."""
    w = Window.partitionBy("user_id", "word").orderBy("ord").rowsBetween(Window.unboundedPreceding, 0)
    e = keep(events.withColumn("seg", F.sum(F.col("weak").cast("int")).over(w)))
    starts = e.where("weak").select("user_id", "word", "seg", F.col("day").alias("start_day"))
    ok = e.where(~F.col("weak") & (F.col("seg") > 0)).select("user_id", "word", "seg", "day")
    keys = ["user_id", "word", "seg"]
    st = starts.select(*keys, F.lit(0).alias("step"), F.col("start_day").alias("last_day"),
                       F.date_add("start_day", 1).alias("due"))
    state_cols = ["step", "last_day", "due"]
    for _ in range(len(LADDER)):
        # One left join per round (the state is referenced once, so rounds do not recompute each other).
        o = ok.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("day").alias("_d"))
        cond = [st[k] == o[f"_o_{k}"] for k in keys] + [o["_d"] >= st["due"], st["step"] < len(LADDER)]
        step = (st.join(o, cond, "left").groupBy(*keys, *state_cols).agg(F.min("_d").alias("_d")))
        st = step.select(*keys,
                         F.when(F.col("_d").isNotNull(), F.col("step") + 1).otherwise(F.col("step")).alias("step"),
                         F.coalesce("_d", "last_day").alias("last_day"),
                         F.when(F.col("_d").isNotNull() & (F.col("step") + 1 < len(LADDER)),
                                F.date_add("_d", _ladder(F.col("step") + 1)))
                         .otherwise(F.col("due")).alias("due"))
    st = keep(st)
    removed = F.col("step") >= len(LADDER)
    per_item = st.groupBy("user_id", "word").agg(
        F.max("seg").alias("_last"),
        F.max(F.when(removed, F.col("seg"))).alias("_last_removed"),
        F.max_by(F.struct("step", "last_day", "due"), "seg").alias("_end"))
    alive = per_item.where(F.col("_end.step") < len(LADDER))
    born = F.coalesce(F.col("_last_removed") + 1, F.lit(1))
    life = st.join(alive.select("user_id", "word", born.alias("_born")), ["user_id", "word"]) \
        .where(F.col("seg") >= F.col("_born")) \
        .groupBy("user_id", "word").agg(F.count(F.lit(1)).cast("int").alias("misses"),
                                        F.sum("step").cast("int").alias("hits"))
    return (alive.join(life, ["user_id", "word"])
            .select("user_id", "word", _ladder(F.col("_end.step")).alias("interval_days"),
                    F.col("_end.due").alias("next_due"), "misses", "hits", F.col("_end.last_day").alias("last_day")))
