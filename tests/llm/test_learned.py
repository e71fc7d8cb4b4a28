"""Held-out accuracy of the learned filters, and an exact round trip for quotations."""

import os

import numpy as np
from pyspark.sql import functions as F

from speaklake.llm import quality, toxicity
from speaklake.llm.quotations import conversations


def tables(spark, *names):
    return [spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{n}.parquet")) for n in names]


def test_toxicity_on_rows_that_took_no_part_in_learning(spark):
    docs, labels = tables(spark, "documents", "labels")
    scored = toxicity.score_documents(docs, toxicity.fit_scorer(docs, labels)).join(labels, "doc_id").where(toxicity.HELD_OUT)
    n = {(r["toxic"], r["predicted"]): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] / (n[1, 1] + n[1, 0]) > 0.8
    assert n[0, 1] / (n[0, 1] + n[0, 0]) < 0.03


def test_quality_rules_on_labels_they_have_not_seen(spark):
    docs, labels = tables(spark, "documents", "labels")
    judged = quality.quality_report(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed")
    n = {(r["quality"], r["kept"]): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert n.get((1, False), 0) / n[1, True] < 0.02
    assert n.get((0, True), 0) / n[0, False] < 0.1


def test_quality_rules_learn_from_every_labelled_document(spark):
    # Made-up measures of 12000 good rows, alike but for one statistic, and one bad row far from them.
    rows = spark.range(12001).selectExpr("id as doc_id", "false as base_failed", "transform(sequence(1, 9), i -> if(id = 12000, 50D, 0D) + pmod(hash(id, i), 100) / 100D) as shape")
    labels = spark.range(12001).selectExpr("id as doc_id", "int(id < 12000) as quality")
    for bad in (12000, 7, 4321):  # whichever row is the only bad one, it must be seen
        marked = labels.withColumn("quality", (F.col("doc_id") != bad).cast("int"))
        assert quality.fit_rules(rows, marked) is not None
    forest, threshold = quality.fit_rules(rows, labels)
    lengths = quality.path_lengths(forest, np.array([r["shape"] for r in rows.orderBy("doc_id").select("shape").collect()]))
    assert lengths[-1] < threshold and (lengths[:-1] < threshold).sum() <= 60


def test_conversations_from_quotes(spark):
    # Messages made up for the test; 3 and 4 answer 2, 6 quotes nothing that was said, 8 says what 1 said.
    messages = [(1, "Hello there"), (2, "> Hello there\nHow are you?"), (3, "> > Hello there\n> How are you?\nFine"), (4, "> how are  you\nBusy"),
                (5, ">> How are you?\n> Fine\nGood"), (6, "> lost words\nWhat?"), (7, None), (8, "Hello there"), (9, "> Hello there"), (9, "> Hello there")]
    got = {r["message_id"]: (r["conversation"], r["depth"], r["answers"], r["text"])
           for r in conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert got == {1: (1, 0, None, "Hello there"), 2: (1, 1, 1, "How are you?"), 3: (1, 2, 2, "Fine"), 4: (1, 2, 2, "Busy"), 5: (1, 3, 3, "Good"),
                   6: (6, 0, None, "What?"), 7: (7, 0, None, ""), 8: (8, 0, None, "Hello there"), 9: (1, 1, 1, "")}


def test_conversations_from_excerpts(spark):
    # Messages made up for the test. 1 and 2 hold single lines of what 3 says.
    plan = "Hi all,\n\nthe hall is free on Monday.\nWe could rehearse there.\n\nWho brings the lamps?\n\nThanks"
    messages = [(1, "Hi all,\nlunch is late.\nThanks"), (2, "Who brings the lamps?\nNot me."), (3, plan),
                (4, "> the hall is free on Monday.\n> We could rehearse there.\nGood idea"),
                (5, "> We could rehearse there.\nYes\n> Who brings the lamps?\nI do\n> Thanks\nWelcome"),
                (6, "> the hall is free\n> on Monday. We could\n> rehearse there.\nWhich hall?"),
                (7, "> > We could rehearse there.\n> I do\nGreat"), (8, "> lunch is late.\nAgain?"), (9, "> Never said.\nWhat?"),
                (10, "> said later\nToo early"), (11, "This was\nsaid later")]
    got = {r["message_id"]: r["answers"] for r in conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3, 5: 3, 6: 3, 7: 5, 8: 1, 9: None, 10: None, 11: None}
