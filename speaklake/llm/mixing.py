"""Mix sources to target weights along a curriculum.

Each source has a weight at the start and at the end of training, with a straight line between. Its mean weight
sets how many words the mix takes from it; the line sets when. The demand for a source up to time t is the
integral of its weight, and inverting it turns a document's place in its source into a training position: the time
at which demand reaches it. Sources that run dry are passed again, at most `passes` times; what they can't give
goes to the others by weight.

Null sources form a source of their own, placed last. A null text has size 0: it stands in the plan but gives no
words. Repeated rows count as documents each. The order within a source is a hash of the id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speaklake.llm.totals import with_total_before
from speaklake.operators.materialize import keep

#: Weights at the start and at the end of training, for the sources in turn: their means are 5, 2 and 1.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
SHARE, PASSES = 1.5, 2


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedule: tuple[tuple[float, float], ...] = SCHEDULE, share: float = SHARE,
                   passes: int = PASSES) -> DataFrame:
    """From one row per source (source, source_size): its number in code point order, its weights and its target.

    Targets follow the mean weights up to `passes` times the source's size. Sources are filled in the order in which
    they reach that limit: the first that stays below it, and all after it, share the rest by weight.
    """
    table = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in schedule))
    everything = Window.partitionBy(F.lit(0))
    full = F.col("source_size") * F.lit(float(passes))
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    return (sizes.withColumn("source_no", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("_w", F.element_at(table, (F.col("source_no") % len(schedule) + 1).cast("int")))
            .withColumn("start_weight", F.col("_w.a")).withColumn("end_weight", F.col("_w.b")).drop("_w")
            .withColumn("weight", (F.col("start_weight") + F.col("end_weight")) / 2)
            .withColumn("limit", full)
            .withColumn("_left", F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("_level", F.col("_left") / F.sum("weight").over(rest))
            .withColumn("_fits", F.col("_level") * F.col("weight") <= F.col("limit"))
            .withColumn("_common", F.first(F.when(F.col("_fits"), F.col("_level")), ignorenulls=True)
                        .over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.least("limit", F.coalesce(F.col("_common") * F.col("weight"), F.col("limit"))))
            .drop("_left", "_level", "_fits", "_common", "limit", "weight"))


def training_time(share: Column, start: Column, end: Column) -> Column:
    """The time in 0 to 1 at which the integral of a weight that runs from start to end reaches `share` of its total."""
    slope = (end - start) / 2
    return F.when(F.abs(slope) < 1e-9, share).otherwise(
        (F.sqrt(F.greatest(start * start / 4 + slope * share * (start + end) / 2, F.lit(0.0))) - start / 2) / slope)


def planned(rows: DataFrame, schedule: tuple[tuple[float, float], ...], share: float, passes: int) -> DataFrame:
    """Add to rows that have doc_id, source, size, _hash and _tie: source_size, target, and the positions and words of
    the passes that take the document."""
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), schedule, share, passes)
    placed = with_total_before(rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))),
                               "source_no", "_hash", "size", "_before", "doc_id", "_tie")
    visits = F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), lambda k: k * F.col("source_size") + F.col("_before"))
    goal = F.floor(F.col("target"))
    made = F.filter(visits, lambda at: (at < goal) & (F.col("size") > 0))
    positions = F.transform(made, lambda at: training_time(at / F.col("target"), F.col("start_weight"), F.col("end_weight")))
    return placed.withColumn("words", F.transform(made, lambda at: F.least("size", goal - at))).withColumn("positions", positions)


def measured(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id").alias("_hash"), F.xxhash64("text").alias("_tie"), *more)


def mix_plan(docs: DataFrame, schedule: tuple[tuple[float, float], ...] = SCHEDULE, share: float = SHARE,
             passes: int = PASSES) -> DataFrame:
    """Mix the documents and report on each: doc_id, size in words, source_size, target of its source, words taken over
    all passes, the training positions (0 to 1) at which the passes reach it, and its places in the mixed corpus, from 0.
    At the end of a source's demand a document may be taken in part, so the words taken from a source equal its target."""
    rows = planned(keep(measured(docs, F.monotonically_increasing_id().alias("_id"))), schedule, share, passes)
    about = ("_id", "doc_id", "size", "source_size", "target", "positions")
    visits = rows.select(*about, "_hash", "_tie", F.inline_outer(F.arrays_zip(F.col("positions").alias("position"), F.col("words").alias("taken"))))
    # Documents that the mix leaves out stay in the table without a place; they count as nothing.
    ordered = with_total_before(
        visits.withColumn("_all", F.lit(0)).withColumn("_one", F.col("position").isNotNull().cast("int"))
        .withColumn("_order", F.coalesce(((F.col("position") - 0.5) * 2.0**63).cast("long"), "_hash")),
        "_all", "_order", "_one", "place", "position", "_hash", "doc_id", "_tie")
    return (ordered.groupBy(*about).agg(F.coalesce(F.sum("taken"), F.lit(0)).cast("long").alias("taken"),
                                        F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(), F.col("place")))).alias("places"))
            .select("doc_id", "size", "source_size", "target", "taken", "positions", "places"))


def mixed_corpus(docs: DataFrame, schedule: tuple[tuple[float, float], ...] = SCHEDULE, share: float = SHARE,
                 passes: int = PASSES) -> DataFrame:
    """The documents in training order, each as often as the mix passes it, with the columns they had.

    Documents are written whole here, also where a source's demand ends within one.
    """
    rows = planned(measured(docs, F.struct(*docs.columns).alias("_row")), schedule, share, passes)
    return (rows.select("_row", "_hash", F.explode("positions").alias("_position"))
            .repartitionByRange("_position", "_hash").sortWithinPartitions("_position", "_hash").select("_row.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all of `documents` in training order: 150 % of their words, by source weights 5, 2 and 1 in turn."""
    return mix_plan(spark.read.parquet(f"{root}/documents.parquet"))
