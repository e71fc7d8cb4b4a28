"""Text jobs over documents and conversations: whitespace cleaning, answer tokens, personal-data
redaction, copied-answer detection against suggested answers, and conversation transcripts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speaklake.functions.text import answer_tokens, bigrams, clean_whitespace, redact, star_parts, words_az
from speaklake.sources.tables import Tables

# An answer copies a suggestion when this share of its word pairs occurs in it, over enough pairs.
COPY_SHARE = 0.4
MIN_BIGRAMS = 4
# Longest answer text kept in a transcript line, and the text shown for an empty answer.
TRANSCRIPT_CUT = 1500
NO_ANSWER = "(no answer)"


def numbered_documents(documents: DataFrame) -> DataFrame:
    """Documents with row_no: 1-based position among rows of a doc_id in (text, lang, source) order."""
    w = Window.partitionBy("doc_id").orderBy(F.col("text").asc_nulls_first(), F.col("lang").asc_nulls_first(),
                                             F.col("source").asc_nulls_first())
    return documents.withColumn("row_no", F.row_number().over(w).cast("long"))


def build_text_clean(documents: DataFrame) -> DataFrame:
    return numbered_documents(documents).select("doc_id", "row_no", clean_whitespace(F.col("text")).alias("text"))


def build_token_normalize(documents: DataFrame) -> DataFrame:
    return numbered_documents(documents).select("doc_id", "row_no", answer_tokens(F.col("text")).alias("tokens"))


def build_pii_redact(documents: DataFrame) -> DataFrame:
    return numbered_documents(documents).select(
        "doc_id", "row_no", redact(F.col("text")).alias("text"),
        (F.col("text") != redact(F.col("text"))).alias("redacted"))


def build_assisted_overlap(documents: DataFrame, benchmark: DataFrame, share: float = COPY_SHARE,
                           min_bigrams: int = MIN_BIGRAMS) -> DataFrame:
    """Answers whose word pairs mostly occur in a suggested answer, without pairing every answer with every item.

    1. Most bigram occurrences of an answer are in no item. They are only counted (n); the others are brought together
       by answer.
    2. Bound: an answer can reach the share with some item only if at least t = ceil(share * n) of its occurrences are in
       any item at all; other answers are dropped.
    3. Exact prefix filter on the rest: occurrences found in items are ordered by how many items hold the bigram, and a
       pair reaching t matches must share a bigram among all but the last t - 1 of them, which yields the candidate pairs.
    4. Candidates are verified with full counts.
    """
    answers = (documents.select("doc_id", "text").where(F.col("text").isNotNull())
               .withColumn("unit", F.xxhash64("doc_id", "text")).withColumn("_w", words_az(F.col("text"))))
    occ = answers.select("unit", "doc_id", (F.size("_w") - 1).cast("long").alias("n"), F.posexplode(bigrams(F.col("_w"))).alias("pos", "bg"))
    items = (benchmark.withColumn("_w", words_az(F.col("text")))
             .select("item_id", F.explode(bigrams(F.col("_w"))).alias("bg")).distinct())
    item_df = items.groupBy("bg").agg(F.count(F.lit(1)).alias("df"))
    # Repeated documents rows meet here too, so that they count once.
    occ = occ.join(item_df, "bg").repartition("unit").distinct()
    need = F.ceil(F.col("n") * F.lit(share)).cast("long")
    per_unit = Window.partitionBy("unit")
    occ = (occ.withColumn("_reach", F.count(F.lit(1)).over(per_unit))
           .where((F.col("n") >= min_bigrams) & (F.col("_reach") >= need)))
    ranked = occ.withColumn("r", F.row_number().over(per_unit.orderBy("df", "bg", "pos")))
    prefix = ranked.where(F.col("r") <= F.col("_reach") - need + 1).select("unit", "bg").distinct()
    cand = prefix.join(items, "bg").select("unit", "item_id").distinct()
    counts = occ.groupBy("unit", "doc_id", "n", "bg").agg(F.count(F.lit(1)).alias("c"))
    matched = (counts.join(cand, "unit").join(items, ["item_id", "bg"])
               .groupBy("unit", "doc_id", "item_id", "n").agg(F.sum("c").alias("m")))
    scored = matched.withColumn("share", (F.col("m") / F.col("n")).cast("double")).where(F.col("m") >= F.col("n") * F.lit(share))
    best = scored.groupBy("doc_id", "item_id").agg(F.max_by(F.struct("share", "n"), F.struct("share", "n")).alias("_b"))
    return best.select("doc_id", "item_id", F.col("_b.n").cast("long").alias("bigrams"), F.col("_b.share").alias("share"))


def build_transcript(conversations: DataFrame, cut: int = TRANSCRIPT_CUT) -> DataFrame:
    text = F.when(F.col("text").isNull() | (F.col("text") == ""), F.lit(NO_ANSWER)).otherwise(F.substring("text", 1, cut))
    line = F.concat(F.lit("["), F.coalesce(F.col("role"), F.lit("")), F.lit("] "), text)
    t = conversations.select("conv_id", F.struct(F.col("turn"), F.col("role"), F.col("text"), line.alias("line")).alias("t"))
    g = t.groupBy("conv_id").agg(F.count(F.lit(1)).alias("turns"), F.array_sort(F.collect_list("t")).alias("_ts"))
    return g.select("conv_id", "turns", F.array_join(F.transform("_ts", lambda x: x.getField("line")), "\n").alias("transcript"))


def build_star_coverage(documents: DataFrame) -> DataFrame:
    """Per answer: which STAR parts its words cover and the score parts/4 x 100."""
    d = numbered_documents(documents).withColumn("_t", answer_tokens(F.col("text")))
    parts = star_parts(F.col("_t"))
    score = sum((p.cast("int") for p in list(parts.values())[1:]), list(parts.values())[0].cast("int")) * 25
    return d.select("doc_id", "row_no", *[p.alias(n) for n, p in parts.items()], score.cast("int").alias("score"))


def star_coverage(spark: SparkSession, root: str) -> DataFrame:
    """STAR structure coverage of every answer text."""
    return build_star_coverage(Tables(spark, root).documents)


def text_clean(spark: SparkSession, root: str) -> DataFrame:
    """Documents with normalized whitespace."""
    return build_text_clean(Tables(spark, root).documents)


def token_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Documents as spoken-answer word tokens."""
    return build_token_normalize(Tables(spark, root).documents)


def pii_redact(spark: SparkSession, root: str) -> DataFrame:
    """Documents with personal-detail lines dropped and personal data replaced by a marker."""
    return build_pii_redact(Tables(spark, root).documents)


def assisted_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Answer and suggestion pairs where the answer copies at least 40 % of its word pairs."""
    t = Tables(spark, root)
    return build_assisted_overlap(t.documents, t.benchmark)


def transcript_build(spark: SparkSession, root: str) -> DataFrame:
    """One labelled transcript text per conversation."""
    return build_transcript(Tables(spark, root).conversations)
