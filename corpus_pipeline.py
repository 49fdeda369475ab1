"""From raw documents to a training mix: five stages, each writing its documents as Parquet.

Each stage takes (spark, docs, folder) and returns the documents that go on. docs are
those that the stage before kept; folder holds the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.llm.components import written
from listlens.llm.decontamination import find_benchmark_items
from listlens.llm.jaccard_join import jaccard_groups
from listlens.llm.mixing import mix_sources
from listlens.llm.passage_dedup import remove_repeated_passages
from listlens.llm.quality_rules import judge_quality


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the quality rules; rows without an id are dropped too."""
    verdicts = judge_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.join(verdicts.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").where("doc_id is not null")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group, and one row of it."""
    others = jaccard_groups(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(others.distinct(), "doc_id", "left_anti").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that a document with a smaller id has too; n_chars follows the text."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def sample_the_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    return mix_sources(docs).where("kept").drop("kept")


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", sample_the_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in folder; each reads what the one before wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus")
    return docs
