"""Rebuild conversations from messages that quote each other.

Replies repeat what they answer in lines that begin with ">", nested once per level. The quoted lines of a level are
one passage. Its hash, taken without case, marks and blanks, finds the message that wrote it. Of several with the
same words, those that themselves quote the next level come first, then the earliest. Only an earlier message (a
smaller id) can be answered.

A passage that nobody wrote as a whole may be an excerpt, or several with answers between them. Its lines and
paragraphs are looked up one by one, and the earlier message that holds more than half of those found is answered, the
one with most of them first. If there is none, the earliest message with the rarest of them is. So a greeting that
thousands wrote is never compared with all of them on its own account.

Messages whose quotes are found nowhere, or that quote nothing, begin a conversation. Null texts and texts of quotes
alone have no words of their own, so nobody answers them. Of messages with a repeated id, one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speaklake.operators.materialize import keep

PASSAGE = "xxhash64(nullif(array_join(transform(filter(lines, l -> l.level = {0}), l -> l.plain), ''), ''))"
# Lines of other levels and lines without words part the paragraphs.
PARTS = r"""array_distinct(transform(filter(concat(
    transform(filter(lines, l -> l.level = {0}), l -> l.plain),
    split(array_join(transform(lines, l -> if(l.level = {0} and l.plain <> '', l.plain, '\n')), ''), '\n')), p -> p <> ''), p -> xxhash64(p)))"""


def parsed(messages: DataFrame) -> DataFrame:
    """message_id, the text without quotes, hashes of its own words and of the passages at levels 1 and 2, and hashes of
    the lines and paragraphs of its own words (parts) and of level 1 (quoted)."""
    marks = r"regexp_extract(l, '^((?:> ?)*)', 1)"
    split = F.expr(rf"transform(split(coalesce(text, ''), '\n'), l -> struct(length(replace({marks}, ' ', '')) as level, substring(l, length({marks}) + 1) as text))")
    plain = F.expr(r"transform(lines, l -> struct(l.level, l.text, regexp_replace(lower(l.text), '[^\\p{L}\\p{N}]+', '') as plain))")
    empty = F.xxhash64(F.lit(None).cast("string"))
    own, first, second = (F.nullif(F.expr(PASSAGE.format(i)), empty).alias(n) for i, n in enumerate(("own", "first", "second")))
    parts, quoted = (F.expr(PARTS.format(i)).alias(n) for i, n in enumerate(("parts", "quoted")))
    return (messages.where("message_id is not null").select(F.col("message_id").cast("long"), split.alias("lines")).select("message_id", plain.alias("lines"))
            .select("message_id", F.trim(F.expr("array_join(transform(filter(lines, l -> l.level = 0), l -> l.text), '\n')")).alias("text"), own, first, second, parts, quoted)
            .groupBy("message_id").agg(F.min(F.struct("text", "own", "first", "second", "parts", "quoted")).alias("m")).select("message_id", "m.*"))


def excerpts(asked: DataFrame, said: DataFrame) -> DataFrame:
    """message_id and source: the hash of the earlier words that hold most of the parts that the message quotes."""
    texts = keep(said.groupBy("own", "parts").agg(F.min("message_id").alias("since")))
    held = texts.select("own", "since", F.explode("parts").alias("part"))
    known = held.groupBy("part").agg(F.count("*").alias("n"), F.min("since").alias("earliest"), F.min_by("own", "since").alias("by"))
    found = keep(asked.select("message_id", F.explode("quoted").alias("part")).join(known, "part").where("earliest < message_id")
                 .groupBy("message_id").agg(F.sort_array(F.collect_list(F.struct("n", "part", "by"))).alias("found")))
    # Who holds more than half of the parts holds one of the rarer half.
    rarer = found.where("size(found) > 1").select("message_id", F.explode(F.expr("slice(found.part, 1, int(ceil(size(found) / 2)))")).alias("part"))
    pairs = rarer.join(held.select("part", "since"), "part").where("since < message_id").select("message_id", "since").distinct()
    best = (pairs.join(texts, "since").join(found, "message_id")
            .select("message_id", "since", "own", F.size("found").alias("n"), F.size(F.array_intersect("found.part", "parts")).alias("shared"))
            .where("2 * shared > n").groupBy("message_id").agg(F.max(F.struct("shared", -F.col("since"), "own")).alias("best")))
    return found.join(best, "message_id", "left").select("message_id", F.coalesce("best.own", F.col("found")[0]["by"]).alias("source"))


def conversations(messages: DataFrame) -> DataFrame:
    """Per message: conversation (id of the message that began it), depth (0 there), the message it answers, its text
    without quotes. Sorted by conversation, depth and message_id they read in order of reply."""
    rows = keep(parsed(messages))
    said = rows.where("own is not null")
    strict = said.groupBy("own", F.coalesce("first", F.lit(0)).alias("before")).agg(F.min("message_id").alias("exact"))
    loose = said.groupBy("own").agg(F.min("message_id").alias("any"))
    unknown = (rows.where("first is not null").join(loose.withColumnRenamed("own", "first"), "first", "left")
               .where("any is null or any >= message_id").select("message_id", "quoted"))
    linked = (rows.join(excerpts(unknown, said), "message_id", "left")
              .select("message_id", F.coalesce("source", "first").alias("own"), F.coalesce("second", F.lit(0)).alias("before"))
              .join(strict, ["own", "before"], "left").join(loose, "own", "left")
              .select("message_id", F.expr("case when exact < message_id then exact when any < message_id then any end").alias("answers")))
    # Each round follows the way up twice as far, so a few rounds reach the first message of the longest exchange.
    # Messages that have reached theirs stay out of the next rounds.
    up = keep(linked.select("message_id", "answers", F.coalesce("answers", "message_id").alias("top"), F.col("answers").isNotNull().cast("int").alias("depth"),
                            F.col("answers").isNotNull().alias("climbs")))
    while not up.where("climbs").isEmpty():
        above = up.select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        climbed = up.where("climbs").join(above, "top").select("message_id", "answers", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"),
                                                               (F.col("higher") != F.col("top")).alias("climbs"))
        up = keep(up.where("not climbs").unionByName(climbed))
    return up.join(rows.select("message_id", "text"), "message_id").select(F.col("top").alias("conversation"), "depth", "message_id", "answers", "text")
