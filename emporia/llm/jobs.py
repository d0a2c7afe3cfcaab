"""Runnable corpus jobs: each takes a session and the folder holding the tables
``documents``, ``benchmark``, ``labels`` and ``pages`` and returns its result.
``formatted_conversations`` takes the conversations themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import (
    chat,
    decontamination,
    html_text,
    mixing,
    quality,
    repeats,
    resampling,
    simhash,
    toxicity,
    url_filter,
)
from emporia.llm.tokens import TokenStore
from emporia.session import new_run_folder

TOKENIZER = "word_bpe_49k.json"  # a file of the folder that TOKENIZER_DIR names
END_ID = 2


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the words and benchmark items it shares.

    ``items_sha256`` is the digest of the comma-joined ids of these items.
    """
    found = decontamination.contamination(_table(spark, source_dir, "documents"),
                                          _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with a digest of what is left after removing repeated passages."""
    kept = repeats.without_repeats(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the words that a weighted mix of sources takes of it."""
    return mixing.mix(_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from fitting, to measure accuracy on it: a fifth of all."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fitted_toxicity(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """A toxicity model learned from the labels that are not held out."""
    labels = _table(spark, source_dir, "labels").where(~held_out("doc_id"))
    return toxicity.fit_toxicity(_table(spark, source_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its toxicity score."""
    score = toxicity.toxicity(F.col("text"), fitted_toxicity(spark, source_dir))
    return _table(spark, source_dir, "documents") \
        .select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page with the rule its URL falls under and the verdict."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.rule_table(spark, url_filter.RULES)).drop("url")


def write_token_store(spark: SparkSession, documents: DataFrame) -> TokenStore:
    """Encode documents into a new token store under the checkpoint folder."""
    return TokenStore.write(documents, new_run_folder(spark, "tokens"),
                            os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place and checksum in the token files, read back by key."""
    documents = _table(spark, source_dir, "documents")
    return write_token_store(spark, documents).documents(documents)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page with its visible text."""
    return _table(spark, source_dir, "pages").select(
        "page_id", html_text.page_text(F.col("html")).alias("text"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its quality measures and verdict."""
    return quality.judge_quality(_table(spark, source_dir, "documents"))


def target_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its rank in a draw that favours texts like the benchmark's."""
    drawn = resampling.resample(_table(spark, source_dir, "documents"),
                                _table(spark, source_dir, "benchmark"))
    return drawn.drop("n_words")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted texts.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the
    text under the loss mask.
    """
    formatted = chat.format_conversations(conversations)
    turns = F.array_join(F.transform("read", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = chat.learned_text("text", "learned")
    return formatted.withColumn("read", chat.read_turns(F.col("text"))).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
