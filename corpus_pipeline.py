"""Prepare a text corpus for training, from raw documents to token files.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps;
the last one returns what it wrote. ``source_dir`` holds ``documents``,
``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.llm import decontamination, jobs, mixing, simhash, toxicity
from emporia.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from the labels finds toxic."""
    return toxicity.without_toxic(docs, jobs.fitted_toxicity(spark, source_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.without_benchmark(
        docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents as often as their source's weight wants."""
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write token files and list every text in them."""
    return jobs.write_token_store(spark, docs).documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again by the next."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
