"""Parsing of the JSON scoring payload stored in attempts.raw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only the nested words/phonemes branch is parsed; other fields are read by path.
WORDS_SCHEMA = "struct<result: struct<words: array<struct<expected: string, phonemes: array<struct<p: string, score: double>>>>>>"


def usage_present(raw: Column) -> Column:
    """True when raw holds a JSON object at result.llm.usage."""
    return F.coalesce(F.ltrim(F.get_json_object(raw, "$.result.llm.usage")).startswith("{"), F.lit(False))


def usage_tokens(raw: Column, field: str) -> Column:
    """Integer token count at result.llm.usage.<field>; null when absent, null or not an integer."""
    v = F.get_json_object(raw, f"$.result.llm.usage.{field}")
    return F.when(v.rlike(r"^-?[0-9]+$"), v.try_cast("int"))


def explode_phonemes(attempts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per scored phoneme element of each attempt's payload.

    word_seq and phoneme_seq are 0-based positions in result.words and in the word's phoneme
    list (elements with a null score keep their position). `keep` names attempt columns to carry.
    """
    keep = keep or []
    parsed = attempts.select("attempt_id", *keep, F.from_json("raw", WORDS_SCHEMA).alias("_j"))
    words = parsed.select("attempt_id", *keep, F.posexplode(F.col("_j.result.words")).alias("word_seq", "_w"))
    ph = words.select("attempt_id", *keep, "word_seq",
                      F.posexplode(F.col("_w.phonemes")).alias("phoneme_seq", "_p"))
    return (ph.select("attempt_id", *keep, F.col("word_seq").cast("int"), F.col("phoneme_seq").cast("int"),
                      F.col("_p.p").alias("phoneme"), F.col("_p.score").alias("score"))
            .where(F.col("score").isNotNull()))


def phoneme_list(raw: Column) -> Column:
    """The scored phonemes of a payload as a list of (word_seq, phoneme_seq, phoneme, score); empty when there are none."""
    words = F.from_json(raw, WORDS_SCHEMA)["result"]["words"]

    def of_word(word: Column, i: Column) -> Column:
        found = F.transform(word["phonemes"], lambda p, j: F.struct(
            i.alias("word_seq"), j.alias("phoneme_seq"), p["p"].alias("phoneme"), p["score"].alias("score")))
        return F.coalesce(F.filter(found, lambda x: x["score"].isNotNull()), F.array())

    return F.coalesce(F.flatten(F.transform(words, of_word)), F.array())
