"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard the documents of a folder of tables.

Each stage takes (spark, documents, folder of tables) and works on what the one before it kept. `run` writes every
stage's result to the shared folder in spark.checkpoint.dir and reads it again, so a lost executor costs one stage. These folders
stay, as the returned rows are read from the last one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speaklake.llm.decontamination import without_benchmark
from speaklake.llm.mixing import mixed_corpus
from speaklake.llm.near_duplicates import without_near_duplicates
from speaklake.llm.quality import keep_good
from speaklake.llm.sharding import sharded_corpus
from speaklake.session import checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents by the weights of their sources, and put them in training order."""
    return mixed_corpus(docs)


def shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the corpus into shards of equal size, each in training order: that of the files and rows it was written in."""
    position = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    return sharded_corpus(docs.withColumn("position", position), order="position")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
