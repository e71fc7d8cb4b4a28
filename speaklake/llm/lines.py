"""Remove runs of lines that the corpus has held before.

A run counts from three lines or from 100 bytes, so a single long line is one too. It is removed wherever the same
lines also stand earlier: in a document with a smaller id, or before in the same one. A document shorter than that is
removed if an earlier one holds the same lines and no others.

Only the shortest runs that count are compared, at most three lines each. They overlap, so together they cover every
longer repeated run from its first line to its last, as if each match were extended both ways. Each selects the lowest
of its line hashes as fingerprint (winnowing): equal runs select equal fingerprints, so those whose fingerprint is
found once in the corpus need no further look.

Lines are compared without blanks around them. Empty lines don't count, and go if they stand within a removed run. A
null text is an empty one. Rows without an id come first; rows with equal id and text count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speaklake.llm.repeats import NO_ID

RUN, LONG = 3, 100


def keyed(docs: DataFrame) -> DataFrame:
    """doc, tie and text: documents with what tells them apart."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("tie"), text.alias("text"))


def windows(rows: DataFrame, run: int) -> DataFrame:
    """The shortest runs that count: doc, tie, numbers of the first and the last line, fingerprint, hash of all lines."""
    filled = F.expr(r"transform(split(text, '\n'), l -> if(l rlike '\\S', struct(xxhash64(trim(l)) as hash, octet_length(trim(l)) as bytes), null))")
    lines = (rows.select("doc", "tie", filled.alias("lines")).dropDuplicates(["doc", "tie"])
             .select("doc", "tie", F.posexplode("lines").alias("line", "l")).where("l is not null").select("doc", "tie", "line", "l.*"))
    order = Window.partitionBy("doc", "tie").orderBy("line")
    ahead = lines.select("doc", "tie", "line", F.lag("line").over(order).isNull().alias("begins"),
                         *(F.lead(c, k).over(order).alias(f"{c}{k}") for k in range(run) for c in ("line", "hash", "bytes")))

    def counts(first: int, size: int) -> Column:
        return F.lit(size == run) | F.coalesce(sum(F.col(f"bytes{first + k}") for k in range(size)) >= LONG, F.lit(False))

    def window(size: int, *kind: Column) -> Column:
        hashes = [F.col(f"hash{k}") for k in range(size)]
        return F.struct(F.col(f"line{size - 1}").alias("last"), F.array_min(F.array(*hashes)).alias("fingerprint"), F.xxhash64(*hashes, *kind).alias("content"))

    found = []
    for size in range(1, run + 1):
        there = F.col(f"hash{size - 1}").isNotNull()
        # Two shorter runs that count cover this one.
        covered = counts(0, size - 1) & counts(1, size - 1) if size > 1 else F.lit(False)
        found.append(F.when(there & counts(0, size) & ~covered, window(size)))
        if size < run:
            whole = F.col("begins") & there & F.col(f"hash{size}").isNull()
            found.append(F.when(whole & ~counts(0, size), window(size, F.lit("whole"))))
    return ahead.select("doc", "tie", "line", F.explode(F.filter(F.array(*found), lambda w: w.isNotNull())).alias("w")).select("doc", "tie", "line", "w.*")


def repeated_runs(found: DataFrame) -> DataFrame:
    """Per document the line ranges to remove, in order and without overlaps, from its windows."""
    shared = found.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    near = found.join(shared, "fingerprint")
    first = near.groupBy("fingerprint", "content").agg(F.min(F.struct("doc", "tie", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = near.join(first, ["fingerprint", "content"]).where("struct(doc, tie, line) <> first").select("doc", "tie", "line", "last")
    before = Window.partitionBy("doc", "tie").orderBy("line")
    apart = F.coalesce(F.col("line") > F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (later.withColumn("apart", apart.cast("int")).withColumn("number", F.sum("apart").over(before))
            .groupBy("doc", "tie", "number").agg(F.min("line").alias("line"), F.max("last").alias("last"))
            .groupBy("doc", "tie").agg(F.sort_array(F.collect_list(F.struct("line", "last"))).alias("gone")))


def without_repeated_lines(docs: DataFrame, run: int = RUN) -> DataFrame:
    """doc_id, n_lines, n_removed and the text that is left."""
    rows = keyed(docs)
    split = (rows.join(repeated_runs(windows(rows, run)), ["doc", "tie"], "left")
             .select("doc", "text", F.coalesce("gone", F.expr("cast(array() as array<struct<line int, last int>>)")).alias("gone"),
                     F.split("text", "\n").alias("lines")))
    # What stands between two removed ranges, before the first and after the last.
    kept = F.expr("""flatten(transform(sequence(0, size(gone)), k ->
        slice(lines, if(k = 0, 0, gone[greatest(k - 1, 0)].last + 1) + 1,
              if(k = size(gone), size(lines), gone[least(k, size(gone) - 1)].line) - if(k = 0, 0, gone[greatest(k - 1, 0)].last + 1))))""")
    return split.select(F.expr(f"nullif(doc, {NO_ID}L)").alias("doc_id"), F.size("lines").cast("long").alias("n_lines"),
                        F.expr("aggregate(gone, 0L, (n, g) -> n + g.last - g.line + 1)").alias("n_removed"),
                        F.when(F.size("gone") == 0, F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """`documents` without the runs of lines that repeat earlier ones."""
    return without_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
