"""Spoken answers and the words in them: term coverage, final scores, and practice sentences for words said badly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speaklake.functions.text import answer_tokens
from speaklake.plans.extract import build_attempt_rollup
from speaklake.sources.tables import Tables

CORRECTIONS = 4  # errors of a reply that are shown to the learner
DRILLS = 3  # practice sentences per attempt


def build_keyword_coverage(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Which terms of its question each answer mentions. A term counts from the beginning of a word and may end within one."""
    terms = F.coalesce("terms", F.array().cast("array<string>"))
    asked = questions.where(F.col("kind") == "explain").select("question_id", terms.alias("terms"))
    said = F.concat(F.lit(" "), F.array_join(answer_tokens(F.col("transcript")), " "))
    rows = answers.join(asked, "question_id").withColumn("_said", said)
    missing = F.filter("terms", lambda term: ~F.contains(F.col("_said"), F.concat(F.lit(" "), term)))
    n = F.size("terms")
    coverage = F.when(n > 0, F.bround(100 * (n - F.size("missing")) / n)).otherwise(0)
    return rows.withColumn("missing", missing).select("attempt_id", "question_id", coverage.cast("int").alias("coverage"), "missing")


def said_text(value: Column) -> Column:
    """A field of a correction as text; null when it is absent or empty."""
    return F.nullif(F.try_variant_get(value, "$", "string"), F.lit(""))


def build_answer_scores(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Coverage, the language model's grammar score, their mean, and up to four corrections.

    A reply may stand within other text, so it is read from its first brace to its last. What can't be read as an object with
    a numeric score (or none, which is 0) counts as no reply.
    """
    covered = build_keyword_coverage(answers, questions).select("attempt_id", "coverage")
    found = F.try_parse_json(F.regexp_extract("reply", r"(?s)\{.*\}", 0))
    rows = covered.join(answers.select("attempt_id", found.alias("_reply")), "attempt_id")
    given = F.try_variant_get("_reply", "$.score", "variant")
    numeric = F.schema_of_variant(given).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    score = F.when(given.isNull(), 0).when(numeric, F.least(F.greatest(F.try_variant_get(given, "$", "double"), F.lit(0.0)), F.lit(100.0)))
    rows = rows.withColumn("grammar", F.when(F.schema_of_variant("_reply").startswith("OBJECT"), score.cast("int")))
    errors = F.coalesce(F.when(F.col("grammar").isNotNull(), F.try_variant_get("_reply", "$.errors", "array<variant>")), F.array().cast("array<variant>"))
    pairs = F.transform(F.slice(errors, 1, CORRECTIONS), lambda e: F.struct(
        said_text(F.try_variant_get(e, "$.wrong", "variant")).alias("said"), said_text(F.try_variant_get(e, "$.right", "variant")).alias("better")))
    rows = rows.withColumn("_pairs", F.filter(pairs, lambda p: p["said"].isNotNull() & p["better"].isNotNull()))
    final = F.coalesce(F.bround((F.col("coverage") + F.col("grammar")) / 2).cast("int"), "coverage")
    return rows.select("attempt_id", "coverage", "grammar", final.alias("final"), F.col("_pairs.said").alias("said"), F.col("_pairs.better").alias("better"))


def sentence_index(sentences: DataFrame) -> DataFrame:
    """Per word the first sentences that contain it, one id for each text: as many as one attempt can take."""
    texts = sentences.groupBy("text").agg(F.min("sentence_id").alias("sentence_id"))
    words = texts.select("sentence_id", F.explode(F.array_distinct(answer_tokens(F.col("text")))).alias("word"))
    first = F.row_number().over(Window.partitionBy("word").orderBy("sentence_id"))
    return (words.withColumn("_n", first).where(F.col("_n") <= DRILLS).groupBy("word")
            .agg(F.array_sort(F.collect_list("sentence_id")).alias("choices")))


def build_drill_lookup(words: DataFrame, sentences: DataFrame) -> DataFrame:
    """Up to three sentences per attempt for its weak words, in their order; each word takes the first one not yet taken."""
    weak = build_attempt_rollup(words).select("attempt_id", F.posexplode("weak").alias("place", "word"))
    found = weak.join(sentence_index(sentences), "word").groupBy("attempt_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "word", "choices"))).alias("found"))

    def take(taken: Column, item: Column) -> Column:
        free = F.filter(item["choices"], lambda s: ~F.exists(taken, lambda t: t["sentence_id"] == s))
        new = F.array(F.struct(item["word"].alias("word"), F.get(free, 0).alias("sentence_id")))
        return F.when((F.size(taken) < DRILLS) & (F.size(free) > 0), F.concat(taken, new)).otherwise(taken)

    taken = F.aggregate("found", F.array().cast("array<struct<word:string,sentence_id:bigint>>"), take)
    rows = found.select("attempt_id", F.posexplode(taken).alias("rank", "_t"))
    return (rows.select("attempt_id", (F.col("rank") + 1).alias("rank"), "_t.word", "_t.sentence_id")
            .join(sentences, "sentence_id").select("attempt_id", "rank", "word", "sentence_id", "text"))


def keyword_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of a question's terms that each answer mentions, and the missing ones."""
    t = Tables(spark, root)
    return build_keyword_coverage(t.answers, t.questions)


def answer_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of each answer to an open question, with corrections."""
    t = Tables(spark, root)
    return build_answer_scores(t.answers, t.questions)


def drill_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Practice sentences for the words said badly in each attempt."""
    t = Tables(spark, root)
    return build_drill_lookup(t.attempt_words, t.sentences)
