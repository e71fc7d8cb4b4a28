"""The corpus pipeline as a whole: what it drops, and the order in which it leaves the documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from speaklake.llm import components


def test_shards_are_in_training_order(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    corpus_pipeline.source_mix(spark, docs, root).write.parquet(f"{tmp_path}/mixed")
    mixed = spark.read.parquet(f"{tmp_path}/mixed")
    corpus_pipeline.shards(spark, mixed, root).write.parquet(f"{tmp_path}/shards")
    wanted = [r["doc_id"] for r in mixed.orderBy("_metadata.file_name", "_metadata.row_index").select("doc_id").collect()]
    rows = spark.read.parquet(f"{tmp_path}/shards").orderBy("_metadata.file_name", "_metadata.row_index").collect()
    assert len({r["shard"] for r in rows}) == 8 and len(rows) == len(wanted)
    for shard in range(8):
        places = [r["position"] for r in rows if r["shard"] == shard]
        assert places == sorted(places)
    assert [r["doc_id"] for r in sorted(rows, key=lambda r: r["position"])] == wanted


def test_pipeline_drops_copies_and_benchmark_passages(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    kept = corpus_pipeline.run(spark, root)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert 0 < kept.select("doc_id").distinct().count() < docs.count()
    assert kept.select("doc_id", "text").distinct().groupBy("text").count().where("count > 1").count() == 0
    item = spark.read.parquet(f"{root}/benchmark.parquet").where(F.length("text") > 200).first()["text"]
    assert kept.where(F.contains("text", F.lit(item))).count() == 0


def test_components_of_few_and_of_many_links(spark, monkeypatch):
    links = [(i, i + 1) for i in range(20, 60)] + [(5, 90), (90, 5), (7, 7), (3, 5)] + [(100, i) for i in range(101, 160)]
    wanted = {i: 20 for i in range(20, 61)} | {3: 3, 5: 3, 90: 3} | {i: 100 for i in range(100, 160)}
    table = spark.createDataFrame(links, "a long, b long").repartition(3)
    for most in (1000, 0):
        monkeypatch.setattr(components, "ONE_TASK", most)
        assert {r["node"]: r["component"] for r in components.components(table).collect()} == wanted
