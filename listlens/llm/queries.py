"""Runnable jobs over a folder of corpus tables: job(spark, folder) returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.llm.decontamination import find_benchmark_items
from listlens.llm.graded_quality import grade_documents
from listlens.llm.jaccard_join import jaccard_groups
from listlens.llm.license_scan import scan_licenses
from listlens.llm.main_text import extract_main_text
from listlens.llm.mixing import mix_sources
from listlens.llm.packing import pack_documents
from listlens.llm.quality_rules import judge_quality
from listlens.llm.warc import payload_summary, read_archives, write_archives
from listlens.sources.storage import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies: doc_id, n_shingles, component_id."""
    return jaccard_groups(_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return scan_licenses(_table(spark, folder, "documents"))


def graded_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected grade: 0 for bad text, 1 for good but toxic text, 2 for the rest."""
    ratings = _table(spark, folder, "labels").selectExpr("doc_id", "if(quality = 0, 0, if(toxic = 1, 1, 2)) as grade")
    return grade_documents(_table(spark, folder, "documents"), ratings)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to WARC archives and summarise what reads back."""
    path = run_folder(spark, "archives")
    write_archives(_table(spark, folder, "pages"), path)
    return payload_summary(read_archives(spark, path))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule results and classifier verdict of each document."""
    return judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, sampling probability and whether the mix has it."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability", "kept")


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences, with a check value of its tokens."""
    packed = pack_documents(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
