"""From raw documents to the shards of a training corpus.

Each stage takes (spark, documents, folder of tables) and returns the documents
it keeps with their columns; the last one adds their shard. ``run`` writes what
a stage returns and hands the written table to the next, so a lost executor
costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.session import new_run_folder
from llm.decontamination import decontaminate
from llm.mixing import mix_documents
from llm.sharding import shard_documents
from llm.similarity import one_of_each_group
from llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts predicted as toxic by a model of the labelled documents."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample the documents towards the target shares of sources, languages and topics."""
    return mix_documents(docs).where("sampled").select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document a shard of limited size."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the sharded corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
